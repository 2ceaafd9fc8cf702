"""Cell history, the user's own reducers, active users, erasure and landed folders."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import whitespace_tokens
from quarry.operators.history import CellHistory
from quarry.operators.keyed import CELL_SCHEMA
from quarry.operators.metrics import threshold_curve
from quarry.plans import cells, purchases, reviews, users, visit_models
from quarry.session import read_table
from quarry.sources.text import land_folder, numbered_lines
from tests.oracle import assert_same


def test_telling_words_against_counts_in_python(spark, odd):
    sentiments = dict(tuple(r) for r in reviews.labelled(spark, odd).where("review is not null").select("review_id", "sentiment").collect())
    size, docs = Counter(sentiments.values()), {"0": Counter(), "1": Counter()}
    for r in reviews.refined_tokens(spark, odd).collect():
        if r.review_id in sentiments:
            docs[sentiments[r.review_id]].update(set(r.refined) - {""})
    got = reviews.review_telling_words(spark, odd).collect()
    assert {r.word: (r.n_pos, r.n_neg) for r in got} == {w: (docs["1"][w], docs["0"][w]) for w in docs["0"] | docs["1"]}
    for r in got:
        assert r.score == pytest.approx(math.log((r.n_pos + 1) / (size["1"] + 2)) - math.log((r.n_neg + 1) / (size["0"] + 2)))
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)


def test_a_lookup_reads_only_files_that_can_hold_the_key(spark, tmp_path):
    def writes(keys, version):
        return spark.createDataFrame([(f"{k:05d}", "profile", "name", f"v{version}", version) for k in keys], CELL_SCHEMA)

    history = CellHistory(spark, str(tmp_path / "cells"))
    assert history.periods_of("00007").count() == 0
    history.append(writes(range(1000), 1), n_files=10)
    history.append(writes(range(0, 1000, 2), 2), n_files=10)
    assert history.files().count() == 20
    assert len(history.files_of("00500")) == 2  # one per batch
    assert history.files_of("7") == []
    assert [tuple(r)[3:] for r in history.periods_of("00500").orderBy("valid_from").collect()] == [("v1", 1, 2), ("v2", 2, None)]
    assert [tuple(r)[3:] for r in history.periods_of("00501").collect()] == [("v1", 1, None)]
    history.append(writes(range(0, 1000, 2), 2))  # delivered again
    assert history.periods_of("00500").count() == 2


def test_conflicting_versions_end_a_period_and_start_none(spark, tmp_path):
    rows = [("k", "f", "q", v, n) for v, n in [("a", 1), ("a", 2), ("b", 3), ("c", 3), ("c", 4), (None, 5), ("c", 6), ("d", 7)]]
    history = CellHistory(spark, str(tmp_path / "cells"))
    history.append(spark.createDataFrame(rows, CELL_SCHEMA))
    assert [tuple(r)[3:] for r in history.periods_of("k").orderBy("valid_from").collect()] == [("a", 1, 3), ("c", 4, 7), ("d", 7, None)]


def test_active_users_skip_days_and_count_once(spark):
    day = dt.date(2025, 3, 1)
    seen = [(1, 0), (1, 0), (1, 6), (2, 0), (3, 35), (None, 4), (4, None)]
    df = spark.createDataFrame([(u, None if d is None else day + dt.timedelta(d)) for u, d in seen], "user_id bigint, day date")
    got = [((r.day - day).days, *r[1:]) for r in users.active_users(df).orderBy("day").collect()]
    assert got == [(0, 2, 2, 2, 2), (6, 1, 2, 2, 0), (35, 1, 1, 2, 1)]


def test_erasing_again_removes_nothing_and_a_rerun_goes_on(spark, odd, tmp_path):
    someone = read_table(spark, odd, "film_ratings").groupBy("user_id").count().orderBy(F.desc("count")).limit(3)
    gone = someone.select("user_id").union(someone.select("user_id")).union(spark.createDataFrame([(None,)], "user_id bigint"))
    first = {r.table_name: r for r in users.user_data_erasure(spark, odd, gone, str(tmp_path / "a")).collect()}
    assert len(first) == 3 and first["film_ratings"].n_removed > 0 and first["film_ratings"].n_users == 3
    listed = spark.read.parquet(str(tmp_path / "a" / "_tables"))
    (tmp_path / "again").mkdir()
    for r in listed.collect():
        (tmp_path / "again" / f"{r.table_name}.parquet").symlink_to(r.folder)
    again = users.user_data_erasure(spark, str(tmp_path / "again"), gone, str(tmp_path / "b")).collect()
    assert {(r.table_name, r.n_removed) for r in again} == {(t, 0) for t in first}
    assert {r.table_name: r for r in users.user_data_erasure(spark, odd, gone, str(tmp_path / "a")).collect()} == first
    assert spark.read.parquet(str(tmp_path / "a" / "_tables")).count() == 3


def test_user_numbers_of_odd_lines(spark):
    lines = ["12 000803 4 99", " \t0012\t000803", "12", "12x 1 2", "x 12", "", "-3 1", "9" * 30 + " 1", "12,1 4"]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(users.first_number("line")).collect()
    assert [r[0] for r in got] == [12, 12, 12, None, None, None, -3, None, None]


def test_line_numbers_of_files_read_by_several_tasks(spark, tmp_path):
    folder = tmp_path / "in put+1"
    (folder / "deep" / "er").mkdir(parents=True)
    rnd = random.Random(1)
    texts = {f"deep/{i}.txt": [rnd.choice(["", "x" * rnd.randrange(200), "é\r", " padded "]) for _ in range(rnd.randrange(900))] for i in range(4)}
    texts |= {"deep/er/a b.xml": ["one", "", "two"], "A.TXT": ["upper"], "c.csv": ["no"], "e{1}.txt": ["braces"]}
    for name, lines in texts.items():
        (folder / name).write_bytes("\n".join(lines).encode() + (b"\n" if lines and lines[-1] == "" else b""))
    (folder / "empty.txt").write_bytes(b"")
    want = {(name, i + 1, line) for name, lines in texts.items() if name.endswith((".txt", ".xml")) for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        landed = land_folder(spark, str(folder), ["*.txt", "*.xml", "deep*", "[ab].txt"], str(tmp_path / "out"))
        assert numbered_lines(spark, str(folder), ["*.txt"]).rdd.getNumPartitions() > 4
        rows = [tuple(r) for r in landed.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_threshold_curve_against_all_pairs(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice([0, 1, 1]), rnd.randrange(12) / 12) for _ in range(200)]
    got = threshold_curve(spark.createDataFrame(rows, "label int, probability double")).collect()
    assert [r.threshold for r in got] == sorted({p for _, p in rows}, reverse=True)
    pairs = [(p > q) + (p == q) / 2 for y, p in rows if y for z, q in rows if not z]
    for r in got:
        hit = [y for y, p in rows if p >= r.threshold]
        assert (r.tp, r.fp) == (sum(hit), len(hit) - sum(hit)) and r.tp + r.fp + r.tn + r.fn == 200
        assert r.auc == pytest.approx(sum(pairs) / len(pairs)) and r.precision == pytest.approx(r.tp / (r.tp + r.fp))
    alone = threshold_curve(spark.createDataFrame([(0, 0.5)], "label int, probability double")).first()
    assert (alone.recall, alone.auc, alone.fp) == (None, None, 1)


def test_threshold_curve_of_the_visit_model(spark, sf001):
    curve = visit_models.visit_threshold_curve(spark, sf001).collect()
    assert curve[-1].tn == curve[-1].fn == 0 and curve[0].auc >= 0.8
    assert all(a.tp <= b.tp and a.fp <= b.fp for a, b in zip(curve, curve[1:]))


def test_many_large_amounts_do_not_overflow(spark):
    lines = [("f", "7,1," + "9" * 26 + ".25")] * 40 + [("f", "7,1,-0.25")] * 40 + [("f", "8,1,0.10")] * 3
    got = dict(tuple(r) for r in purchases.spend_per_customer(spark.createDataFrame(lines, "file_name string, line string")).collect())
    assert got[7] == pytest.approx(40 * (10.0 ** 26 - 1), rel=1e-15) and got[8] == 0.3


def test_a_long_run_of_blanks_takes_linear_time(spark):
    texts = [("a" + " " * 200_000 + "b  ",)]
    tokens = spark.createDataFrame(texts, "t string").select(F.size(whitespace_tokens("t"))).first()[0]
    assert tokens == 200_001
