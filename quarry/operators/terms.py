"""Term statistics over token arrays: sparse counts, hashed buckets, TF-IDF.

Counts are computed as ``(doc, term, n)`` rows by exploding tokens and
aggregating, which needs no driver-side vocabulary and grows with the data.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of hashed buckets (2^18, the HashingTF default).
HASH_BUCKETS = 1 << 18


def term_counts(docs: DataFrame, doc: str, tokens: str) -> DataFrame:
    """``(doc, term, n)`` for every term occurring in a document's tokens."""
    return (docs.select(doc, F.explode(tokens).alias("term"))
            .groupBy(doc, "term").agg(F.count(F.lit(1)).alias("n")))


def hashed_term_counts(docs: DataFrame, doc: str, tokens: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """``(doc, bucket, n)`` using Spark ML's HashingTF (MurmurHash3 x86-32, seed 42)."""
    hashed = HashingTF(inputCol=tokens, outputCol="_v", numFeatures=buckets).transform(docs.select(doc, tokens))
    return (hashed.select(doc, F.unwrap_udt("_v").alias("v"))
            .select(doc, F.explode(F.arrays_zip("v.indices", "v.values")).alias("e"))
            .select(doc, F.col("e.indices").alias("bucket"), F.col("e.values").cast("bigint").alias("n")))


def tf_idf(counts: DataFrame, doc: str, n_docs: Column, salts: int = 16) -> DataFrame:
    """``(doc, term, weight)`` with weight = n * ln((N + 1) / (df + 1)).

    ``n_docs`` is the number of documents N, typically a scalar subquery.
    Document frequencies are joined back on the term. A term may occur in
    most documents, so its rows are dealt to ``salts`` keys, each of which
    has a copy of the frequency.
    """
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    copies = df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = counts.withColumn("salt", F.pmod(F.hash(doc), F.lit(salts)))
    weight = F.col("n") * F.ln((n_docs + 1).cast("double") / (F.col("df") + 1).cast("double"))
    return salted.join(copies, ["term", "salt"]).select(doc, "term", weight.alias("weight"))
