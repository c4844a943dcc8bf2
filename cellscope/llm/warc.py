"""WARC archives of web pages: a writer, and a sequential reader.

Each record is a gzip member of its own.  The reader takes an archive in
small pieces, inflates one member after the other, frames the record by its
content length and checks its digests.  A page whose payload another page has
is a ``revisit`` record that refers to that page's ``response``.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.exact_dedup import digest_groups
from cellscope.llm.files import locate, one_per_task, write_files

VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PIECE_BYTES = 1 << 16
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


class DigestError(ValueError):
    """A record's content doesn't match its digest or its length."""


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, level: int = 6) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, whose block keeps only the HTTP headers."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    headers += [
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
    content = VERSION + b"\r\n" + "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return squeeze.compress(content) + squeeze.flush()


def members(stream: BinaryIO, piece_bytes: int = PIECE_BYTES) -> Iterator[bytes]:
    """The content of each gzip member of a stream in turn, inflated piece by piece."""
    inflate, parts, rest = zlib.decompressobj(31), [], b""
    while piece := rest or stream.read(piece_bytes):
        parts.append(inflate.decompress(piece))
        rest = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:  # even if too little was left to inflate a byte
        raise DigestError("the archive ends within a record")


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (x.partition(b":") for x in lines.split(b"\r\n")[1:])
    return {k.decode().strip().lower(): v.decode().strip() for k, _, v in pairs}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The page records of an archive in turn; raises :class:`DigestError` for a damaged one."""
    for content in members(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        found = _headers(head)
        size = int(found["content-length"])
        block = rest[:size]
        if rest[size:] != b"\r\n\r\n" or found["warc-block-digest"] != f"sha1:{digest(block)}":
            raise DigestError(f"record {found.get('warc-record-id')} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, claimed = found["warc-type"], found["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and digest(payload) != claimed:
            raise DigestError(f"the payload of {found.get('warc-record-id')} is damaged")
        yield {
            "page_id": _page(found["warc-record-id"]),
            "url": found.get("warc-target-uri"),
            "record_type": kind,
            "refers_to": _page(found.get("warc-refers-to")),
            "payload_bytes": int(_headers(http)["content-length"]),
            "payload_digest": claimed,
            "payload": payload if kind == "response" else None,
        }


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0, keep_largest: bool = True) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``); returns the list of archives.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest (or smallest) id is the response and the others revisit
    it.  A null html is an empty payload; a null url is left out.  Rows that
    repeat an id are all records; a page without an id is always a response.
    """
    groups = digest_groups(pages, "page_id", F.col("html"), keep_largest)
    revisits = groups.where((F.col("id") != F.col("keep_id")) & (F.col("n_bytes") >= min_revisit_bytes))
    # An id may repeat with other content: the digest tells which of its rows is meant.
    known = revisits.select(F.col("id").alias("page_id"), F.col("digest").alias("_digest"), F.col("keep_id").alias("refers_to")).distinct()
    rows = (
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).cast("binary").alias("html"))
        .withColumn("_digest", F.sha2("html", 256))
        .join(known, ["page_id", "_digest"], "left")
        .select("page_id", "url", "html", "refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch], store: fs.FileSystem, path: str) -> dict | None:
        n, size = 0, 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    page_id, url, html, refers_to = (x.as_py() for x in row)
                    packed = record(page_id, url, html, refers_to, date)
                    out.write(packed)
                    n, size = n + 1, size + len(packed)
        return {"n_records": n, "n_bytes": size} if n else None

    return write_files(rows, folder, ".warc.gz", write, "n_records long, n_bytes long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of a list of archives (column ``path``), with its payload; null for revisits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = locate(path)
                part, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for row in read_records(stream):
                        part.append(row)
                        size += row["payload_bytes"]
                        if size > 8_000_000 or len(part) == 1000:
                            yield pa.RecordBatch.from_pylist(part, RECORDS)
                            part, size = [], 0
                yield pa.RecordBatch.from_pylist(part, RECORDS)

    return one_per_task(archives.select("path")).mapInArrow(run, RECORD_SCHEMA)


RECORDS = pa.schema([
    (c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
    for c in RECORD_SCHEMA.split(", ")
])
