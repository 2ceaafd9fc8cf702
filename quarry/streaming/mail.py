"""New mail sorted into an inbox and a spam table as it arrives."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.text import NaiveBayes
from quarry.plans.mail import fit_spam_filter, message_words, messages
from quarry.session import materialize, path_exists, scratch_path
from quarry.streaming.feeds import append_new_keys
from quarry.streaming.source import run_to_end, stream_table

#: Mail from this time on is new.
NEW_MAIL = datetime(2026, 1, 1, tzinfo=timezone.utc)
FOLDERS = {"ham": "inbox", "spam": "spam"}


def mail_stream_spam_filter(spark: SparkSession, base_dir: str, work_path: str | None = None, since: datetime = NEW_MAIL,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Train the spam filter on mail received before ``since`` and sort newer mail with it, batch by batch.

    The saved filter in the work folder is used by every later run, so what
    a message is taken for never depends on when it arrives. A message is
    stored once, however often it is delivered.
    """
    work = work_path or scratch_path(spark, "mail_stream")
    chosen = f"{work}/filter"
    if not path_exists(spark, f"{chosen}/_SUCCESS"):  # names the folder of the filter, once that is complete
        past = messages(spark, base_dir, ("message_id", "folder", "subject", "body", "received_at")).where(F.col("received_at") < since)
        folder = f"{work}/filter-{uuid.uuid4().hex}"
        fit_spam_filter(past).save(folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.parquet(chosen)
    model = NaiveBayes.load(spark, spark.read.schema("folder string").parquet(chosen).first().folder)

    def sort_mail(batch: DataFrame, _epoch: int) -> None:
        said = F.when(F.col("prediction") == 1, "spam").otherwise("ham")
        new = materialize(batch.select("message_id", "received_at", message_words().alias("words")).dropDuplicates(["message_id"]))
        scored = new.join(model.predict(new, "message_id", "words"), "message_id")
        scored = materialize(scored.select("message_id", "received_at", said.alias("predicted_folder")))
        for folder, table in FOLDERS.items():
            append_new_keys(scored.where(F.col("predicted_folder") == folder), f"{work}/{table}", "message_id", "received_at")

    new = stream_table(spark, base_dir, "mail_messages", max_files_per_trigger).where(F.col("received_at") >= since)
    run_to_end(new.writeStream.foreachBatch(sort_mail), f"{work}/checkpoint")
    columns = "message_id bigint, received_at timestamp, predicted_folder string"
    sorted_mail = spark.createDataFrame([], columns)
    for path in (f"{work}/{table}" for table in FOLDERS.values()):
        if path_exists(spark, path):
            sorted_mail = sorted_mail.union(spark.read.schema(columns).parquet(path).select(sorted_mail.columns))
    return sorted_mail
