import os
import shutil

import duckdb
import pytest

from quarry.plans import cells
from quarry.streaming import feeds, ratings
from tests.oracle import assert_same


def _split_copy(src_dir, name, dst_dir, parts, order="1"):
    """Write a table as a folder of several Parquet files, in ``order``, so that the stream sees several micro-batches.

    Rows are numbered once, so ties in ``order`` cannot move a row between files.
    """
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT *, row_number() OVER (ORDER BY {order}) AS _rn "
                f"FROM '{src_dir}/{name}.parquet'")
    n = con.execute("SELECT count(*) FROM t").fetchall()[0][0]
    step = max(1, -(-n // parts))
    folder = dst_dir / f"{name}.parquet"
    folder.mkdir()
    for i in range(parts):
        con.execute(f"COPY (SELECT * EXCLUDE (_rn) FROM t WHERE _rn > {i * step} AND _rn <= {(i + 1) * step}) "
                    f"TO '{folder}/part-{i:03d}.parquet'")


def test_film_counts(spark, odd, tmp_path):
    assert_same(ratings.rating_stream_film_counts(spark, odd, str(tmp_path / "w")), odd, ratings.FILM_COUNTS_SQL)


def test_film_counts_restart_does_not_double_count(spark, odd, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    _split_copy(odd, "film_ratings", src, 4, order="loaded_at")
    work = str(tmp_path / "w")
    first = ratings.rating_stream_film_counts(spark, str(src), work, max_files_per_trigger=2)
    assert_same(first, odd, ratings.FILM_COUNTS_SQL)
    again = ratings.rating_stream_film_counts(spark, str(src), work, max_files_per_trigger=2)
    assert_same(again, odd, ratings.FILM_COUNTS_SQL)


def test_daily_windows(spark, odd, tmp_path):
    work = str(tmp_path / "w")
    assert_same(ratings.rating_stream_daily_windows(spark, odd, work), odd, ratings.DAILY_WINDOWS_SQL)
    late = ratings.late_rows(spark, work)
    n_late = duckdb.sql(f"SELECT count(*) FROM '{odd}/film_ratings.parquet' "
                        "WHERE loaded_at > rated_at + INTERVAL 7 DAY").fetchall()[0][0]
    assert (late.count() if late is not None else 0) == n_late


def test_final_days_agree_with_running_counts(spark, odd, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    _split_copy(odd, "film_ratings", src, 4, order="loaded_at")
    work = str(tmp_path / "w")
    result = ratings.rating_stream_daily_windows(spark, str(src), work, max_files_per_trigger=1)
    assert_same(result, odd, ratings.DAILY_WINDOWS_SQL)
    final = {(r.day, r.film_id): r.n for r in spark.read.parquet(f"{work}/final").collect()}
    current = {(r.day, r.film_id): r.n for r in result.collect()}
    assert final and all(current[key] == n for key, n in final.items())
    assert max(day for day, _ in final) < max(day for day, _ in current)


def test_review_dedup_restart(spark, odd, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    _split_copy(odd, "film_reviews", src, 3, order="posted_at")
    work = str(tmp_path / "w")
    feeds.review_stream_dedup(spark, str(src), work, max_files_per_trigger=1)
    out = feeds.review_stream_dedup(spark, str(src), work, max_files_per_trigger=1)
    assert_same(out, odd, feeds.REVIEW_STREAM_DEDUP_SQL)


def test_cell_stream_equals_scan(spark, odd, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    _split_copy(odd, "cell_puts", src, 3, order="version")
    out = feeds.cell_put_stream_apply(spark, str(src), str(tmp_path / "w"), max_files_per_trigger=1)
    assert_same(out, odd, cells.CELL_TABLE_SCAN_SQL)


def test_landed_ingest_rerun_adds_nothing(spark, odd, tmp_path):
    work = str(tmp_path / "w")
    feeds.landed_file_ingest(spark, odd, work)
    out = feeds.landed_file_ingest(spark, odd, work)
    assert_same(out, odd, feeds.LANDED_FILE_INGEST_SQL)
    shutil.rmtree(tmp_path / "w" / "checkpoint")  # a lost checkpoint: files are recognised as landed
    out = feeds.landed_file_ingest(spark, odd, work)
    assert_same(out, odd, feeds.LANDED_FILE_INGEST_SQL)
    files = feeds.landed_files(spark, work)
    assert files.count() == files.select("file_name").distinct().count() == out.select("file_name").distinct().count()


@pytest.mark.parametrize("job,sql", [(ratings.rating_stream_film_counts, ratings.FILM_COUNTS_SQL),
                                     (ratings.rating_stream_daily_windows, ratings.DAILY_WINDOWS_SQL)])
def test_files_read_newest_first_lose_nothing(spark, odd, tmp_path, job, sql):
    _split_copy(odd, "film_ratings", tmp_path, 4, order="loaded_at DESC")
    assert_same(job(spark, str(tmp_path), str(tmp_path / "w"), max_files_per_trigger=1), odd, sql)


TABLE_OF = {ratings.rating_stream_film_counts: "film_ratings", ratings.rating_stream_daily_windows: "film_ratings",
            feeds.cell_put_stream_apply: "cell_puts", feeds.review_stream_dedup: "film_reviews", feeds.landed_file_ingest: "text_lines"}


@pytest.mark.parametrize("job", TABLE_OF, ids=lambda job: job.__name__)
def test_part_files_added_later_and_neighbouring_tables(spark, odd, tmp_path, job):
    name = TABLE_OF[job]
    _split_copy(odd, name, tmp_path, 3)
    shutil.copy(f"{odd}/{name}.parquet", tmp_path / f"{name}_old.parquet")  # another table, not to be read
    last = tmp_path / f"{name}.parquet" / "part-002.parquet"
    last.rename(tmp_path / "later")
    job(spark, str(tmp_path), str(tmp_path / "w"))
    (tmp_path / "later").rename(last)
    grown = job(spark, str(tmp_path), str(tmp_path / "w"))
    whole = job(spark, odd, str(tmp_path / "whole"))
    assert sorted(map(str, grown.collect())) == sorted(map(str, whole.collect()))
    assert grown.count() > 0


@pytest.mark.parametrize("name, job, sql", [
    ("text_lines", feeds.landed_file_ingest, feeds.LANDED_FILE_INGEST_SQL),
    ("film_reviews", feeds.review_stream_dedup, feeds.REVIEW_STREAM_DEDUP_SQL),
    ("cell_puts", feeds.cell_put_stream_apply, cells.CELL_TABLE_SCAN_SQL),
    ("film_ratings", ratings.rating_stream_film_counts, ratings.FILM_COUNTS_SQL),
    ("film_ratings", ratings.rating_stream_daily_windows, ratings.DAILY_WINDOWS_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_empty_part_files_come_first_in_the_middle_and_last(spark, odd, tmp_path, name, job, sql):
    _split_copy(odd, name, tmp_path, 5)
    folder = tmp_path / f"{name}.parquet"
    empty = tmp_path / "empty"
    duckdb.connect().execute(f"COPY (SELECT * FROM '{odd}/{name}.parquet' LIMIT 0) TO '{empty}' (FORMAT parquet)")
    for i, part in enumerate(sorted(folder.iterdir())):
        if i in (0, 2, 4):  # the rows of these parts move to the one after or before them
            shutil.copy(part, folder / f"part-{i:03d}b.parquet")
            shutil.copy(empty, part)
    shutil.copy(empty, folder / "part-999.parquet")
    for age, part in enumerate(sorted(folder.iterdir())):  # streams take the oldest file first
        os.utime(part, (1_700_000_000 + age, 1_700_000_000 + age))
    work = str(tmp_path / "w")
    assert_same(job(spark, str(tmp_path), work, max_files_per_trigger=1), odd, sql)
    assert_same(job(spark, str(tmp_path), work, max_files_per_trigger=1), odd, sql)
