"""Chat samples and WARC archives: exact round trips over rows made up for the tests."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, warc
from quarry.session import read_table, scratch_path

MARKED = ["<|end|>", "<\\|end|>", "<|turn|>user<|says|>", "<", "|", "\\", "a<", "|>b", "", " ", "é漢😀", "\n\n x"]


def test_escapes_are_reversible_and_hide_all_marks():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices([*MARKED, "<|"], k=rng.randrange(6)))
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text)


def test_turns_and_learned_text_come_back(spark):
    rng = random.Random(2)
    # Made-up conversations whose texts try to forge the template.
    told = {c: [(rng.choice(["user", "assistant", "<|x"]), "".join(rng.choices(MARKED, k=rng.randrange(5)))) for _ in range(rng.randrange(1, 7))] for c in range(60)}
    rows = [(c, t, r, x, "extra") for c, turns in told.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, turns string")).collect()
    assert len(got) == len(told)
    for r in got:
        assert chat.read_back(r.formatted) == told[r.conv_id]
        assert chat.learned_text(r.formatted, r.token_starts, r.token_ends, r.loss_mask) == "".join(x for role, x in told[r.conv_id] if role == "assistant")


def test_odd_conversations(spark):
    rows = [(None, 0, None, None), (None, None, "assistant", "hi"), (1, 1, "assistant", None), (1, 1, "assistant", None)]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(frame).collect()}
    assert got == {None: (2, 2), 1: (2, 0)}
    assert chat.conversation_digests(frame.limit(0)).count() == 0


def test_reader_takes_concatenated_members_and_finds_damage():
    bodies = [b"", b"x", bytes(range(256)) * 9000, "é\r\n\r\n".encode() * 5]
    packed = b"".join(warc.warc_record(i, "http://a.example/ü", b, len(b), hashlib.sha1(b).digest()) for i, b in enumerate(bodies))
    records = list(warc.read_records(io.BytesIO(packed)))
    assert [block.partition(b"\r\n\r\n")[2] for _, block in records] == bodies
    assert gzip.decompress(packed).count(b"WARC/1.1\r\n") == len(bodies)
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(packed[:len(packed) // 2])))
    forged = gzip.compress(gzip.decompress(packed).replace(b"\xc3\xa9\r\n", b"\xc3\xa8\r\n", 1))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(forged)))
    assert list(warc.read_records(io.BytesIO(b""))) == []


def test_copies_become_revisits(spark):
    long = "<p>" + "é" * 600
    rows = [(1, "u", long), (2, None, long), (3, "u", long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u\n v", ""), (None, "u", long)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id bigint, url string, html string, kept_id int")
    back = warc.read_archives(warc.write_archives(pages, scratch_path(spark, "test-archives"))).collect()
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes, r.payload_digest) for r in back)
    size = {i: (t or "").encode() for i, _, t in rows}
    want = [(i or 0, "revisit" if i in (1, 2) else "response", 3 if i in (1, 2) else 0, len(size[i]), hashlib.sha1(size[i]).hexdigest()) for i, _, _ in rows]
    assert got == sorted(want)
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch_path(spark, "test-archives"))).count() == 0


def test_whole_pages_table_comes_back(spark, sf0001):
    pages = read_table(spark, sf0001, "pages").select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("d"))
    back = warc.archive_pages(spark, sf0001).select("page_id", F.col("payload_digest").alias("d"))
    assert pages.exceptAll(back).count() == back.exceptAll(pages).count() == 0
