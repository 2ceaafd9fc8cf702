"""WARC archives: a writer for page tables and a sequential reader.

Every record is a gzip member of its own. The reader inflates an archive
piece by piece, takes each record's block by its content length and verifies
its digest, so memory is bounded by one record, not by the archive. Pages
whose content was archived under another page become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize, read_table, rewrite, scratch_path

#: Shorter payloads are always written in full.
REVISIT_BYTES = 1000
#: An archive is closed once it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def warc_record(page_id, url: str | None, payload: bytes, payload_size: int, payload_sha1: bytes, refers_to=None,
                date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit of the page ``refers_to`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
            "WARC-Date": date, "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"),
            "WARC-Payload-Digest": base32_sha1(payload_sha1), "WARC-Block-Digest": base32_sha1(hashlib.sha1(block).digest())}
    if refers_to is not None:
        head |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(lines.encode() + block + b"\r\n\r\n") + packer.flush()


class _Inflated:
    """The inflated bytes of concatenated gzip members, read on demand."""

    def __init__(self, source: BinaryIO):
        self.source, self.ready, self.packed = source, bytearray(), b""
        self.member = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        if self.member.eof:
            self.packed, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
        data = self.member.unconsumed_tail or self.packed or self.source.read(READ_BYTES)
        self.packed = b""
        inflated = self.member.decompress(data, READ_BYTES)
        self.ready += inflated
        return bool(data or inflated)

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to and with ``mark``; None at the end of the archive."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark))
            if not self.more():
                if self.ready.strip():
                    raise ValueError("the archive ends inside a record's header")
                return None
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("the archive ends inside a record")
        out = bytes(memoryview(self.ready)[:size])
        del self.ready[:size]
        return out


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record, in order.

    Raises ValueError if the archive is cut off or a block does not match its digest.
    """
    data = _Inflated(source)
    while (head := data.until(b"\r\n\r\n")) is not None:
        version, *lines = head.decode().strip().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record where one should begin: {version[:40]!r}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = data.take(int(headers["content-length"]))
        wanted = headers.get("warc-block-digest")
        if wanted and wanted != base32_sha1(hashlib.sha1(block).digest()):
            raise ValueError(f"digest mismatch in {headers.get('warc-record-id')}")
        data.take(4)
        yield headers, block


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` below ``folder``; returns ``(path, records)`` per archive file.

    Of pages with equal content of at least ``revisit_bytes``, the one with
    the largest id is a response and the others revisit it; rows that repeat
    its id are responses too, and so are pages without an id. Null content is
    empty. ``folder`` must be in a store that all executors reach. Each task
    attempt writes files of its own, and only those of finished tasks are
    returned.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    listed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    copies = (listed.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").select("sha1", "kept_id"))
    copies = rewrite(copies)  # with its real size known, pages are only shuffled if it is too large to be broadcast
    refers_to = F.when(F.col("page_id") != F.col("kept_id"), F.col("kept_id"))
    records = listed.join(copies, "sha1", "left").select("page_id", "url", "payload", "sha1", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, done = None, "", 0
        for batch in batches:
            for page_id, url, body, sha1, refers in zip(*(batch.column(i) for i in range(5)), strict=True):
                if out is None:
                    path, done = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                body = body.as_py()
                out.write(warc_record(page_id.as_py(), url.as_py(), body, len(body), bytes.fromhex(sha1.as_py()), refers.as_py(), date))
                done += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [done]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [done]})

    return materialize(records.mapInArrow(write, "path string, records bigint"))


def _page_number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(archives: DataFrame) -> DataFrame:
    """The page records of all archives named by ``archives(path)``, a task per partition of that table.

    Columns ``page_id, url, record_type, payload_bytes, payload_digest``
    (SHA-1 in hex), ``refers_to`` and ``payload`` (null for revisits). A
    response's payload is checked against its digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for path in (p.as_py() for b in batches for p in b.column(0)):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as source:
                for headers, block in read_records(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = next(int(line[15:]) for line in http.decode().split("\r\n") if line.lower().startswith("content-length:"))
                    sha1 = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
                    is_response = headers["warc-type"] == "response"
                    if is_response and (len(payload) != size or hashlib.sha1(payload).digest() != sha1):
                        raise ValueError(f"payload mismatch in {headers['warc-record-id']}")
                    rows.append((_page_number(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], size,
                                 sha1.hex(), _page_number(headers.get("warc-refers-to")), payload if is_response else None))
                    held += len(payload)
                    if held > READ_BYTES or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r, strict=True)) for r in rows], kinds)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, r, strict=True)) for r in rows], kinds)

    return archives.select("path").mapInArrow(
        read, "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives the pages table in the shared folder and lists the records as read back."""
    archives = write_archives(read_table(spark, base_dir, "pages"), scratch_path(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
