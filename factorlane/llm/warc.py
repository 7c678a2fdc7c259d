"""WARC archives: a writer with revisit records and a reader that splits files.

Every record is a gzip member of its own.  A reading task gets a range of bytes.  It
looks for the gzip magic in it, takes a place for the start of a record only if what
follows decompresses to a WARC header, and reads the records that start inside its
range to their end, wherever that is.  So one large archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlane.llm.dealing import deal
from factorlane.session import ensure_checkpoint_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads of fewer bytes are stored every time they occur.
MIN_REVISIT_BYTES = 0
#: Bytes of an archive that one task looks through.
SPLIT_BYTES = 32 << 20
#: Bytes of an archive that a task keeps at hand.
BUFFER_BYTES = 4 << 20
_LOOK = 1 << 16
_PAGE = "urn:page:"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{page_id}>",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns (path, bytes) of each.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id is
    stored and the others refer to it.  NULL html is an empty payload.  ``folder`` is any
    location that pyarrow's file systems reach from every executor.  A task writes a file of
    its own name, so one that is repeated leaves an unlisted file behind, never a broken archive.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    full = pages.select(
        "page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("key", F.unhex(F.sha1("payload"))).withColumn("dealt", deal("page_id", pages.count()))
    # Pages of one payload are dealt to many tasks; only ids and digests of repeated ones are joined with them.
    cells = (
        full.where(F.octet_length("payload") >= min_bytes)
        .groupBy("key", "dealt").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    )
    repeated = cells.groupBy("key").agg(F.min("first_id").alias("first_id"), F.sum("n").alias("n")).where("n > 1")
    first = cells.select("key", "dealt").join(repeated.select("key", "first_id"), "key")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    records = full.join(first, ["key", "dealt"], "left").select("page_id", "url", "payload", refers_to.cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            while batch is not None:
                for page_id, url, payload, refers in batch.itertuples(index=False):
                    out.write(format_record(page_id, url, payload, None if refers is None else int(refers), date))
                batch = next(batches, None)
            size = out.tell()
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    written = records.mapInPandas(write, "path string, bytes long").collect()  # a row for each file
    return spark.createDataFrame(written, "path string, bytes long")


def _next_record(file, at: int, end: int) -> int | None:
    """Start of the first record in [at, end), or None."""
    while at < end:
        file.seek(at)
        seen = file.read(_LOOK)
        found = seen.find(MAGIC)
        if found < 0:
            if len(seen) < _LOOK:
                return None
            at += len(seen) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return None
        if len(seen) - found < 1024:
            file.seek(at)
            seen, found = file.read(_LOOK), 0
        try:
            if zlib.decompressobj(31).decompress(seen[found:], len(VERSION)) == VERSION:
                return at
        except zlib.error:
            pass
        at += 1
    return None


def _member(file, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``at`` and where the next one starts."""
    file.seek(at)
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        packed = file.read(_LOOK)
        if not packed:
            raise ValueError(f"the record at byte {at} is cut off")
        parts.append(unpacker.decompress(packed))
        at += len(packed)
    return b"".join(parts), at - len(unpacker.unused_data)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, payload) of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].strip("<>").removeprefix(_PAGE)) if name in fields else None
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        return page("warc-record-id"), int(_fields(http)["content-length"]), stated, "revisit", page("warc-refers-to"), None
    if digest(payload) != stated:
        raise ValueError(f"record {fields['warc-record-id']}: the payload does not match its digest")
    return page("warc-record-id"), len(payload), stated, fields["warc-type"], None, payload


def records_in_range(file, start: int, end: int) -> Iterator[tuple]:
    """Records of an open archive that start in [start, end)."""
    at = start
    while (at := _next_record(file, at, end)) is not None:
        record, at = _member(file, at)
        yield parse_record(record)


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Records of ``archives`` (path, bytes), each file read in ranges of ``split_bytes``.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to
    and payload (NULL for revisits, or for all if ``payloads`` is false).  A stored payload
    that does not match its digest, or a record that is cut off, is an error.
    """
    splits = archives.select(
        "path", "bytes", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {split_bytes}L)")).alias("start")
    )
    n = max(1, splits.count())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, start in batch.itertuples(index=False):
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                rows, held = [], 0
                # Looking for a record and unpacking it go over the same bytes, which are read once.
                with io.BufferedReader(files.open_input_file(name), BUFFER_BYTES) as file:
                    for row in records_in_range(file, start, min(size, start + split_bytes)):
                        rows.append(row if payloads else (*row[:-1], None))
                        held += row[1]
                        if held > 8 << 20:
                            yield _frame(rows)
                            rows, held = [], 0
                yield _frame(rows)

    return splits.repartition(n).mapInPandas(read, RECORDS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
    return frame.astype({"refers_to": "Int64"})
