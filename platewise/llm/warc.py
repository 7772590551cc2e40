"""Web archives (WARC 1.1): writing page tables and reading archives back.

Every record is its own gzip member. Pages with equal payloads are stored once, as a
response record; the others become revisit records that refer to it. The reader takes an
archive as a stream: it unpacks member by member, cuts each record by its content length
and verifies its digest, so it holds one record at a time.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.files import create, read_stream
from platewise.llm.support import shuffle_partitions
from platewise.session import materialize

#: An archive ends once it has so many bytes.
ARCHIVE_BYTES = 256_000_000
_CHUNK = 1 << 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 64  # record number of a page without an id
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


class ArchiveError(ValueError):
    """An archive is cut short, badly framed, or fails a digest."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_name(page_id: int | None) -> str:
    """Record id with the page id in its low 64 bits."""
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id % (1 << 64))}>"


def page_of(name: str) -> int | None:
    number = uuid.UUID(name.strip("<>")).int
    return None if number >= _NO_ID else number - (1 << 64) * (number >> 63)


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response, or with a revisit if ``refers_to`` names the page that has the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split("\r\n")).replace("\n", " ").replace("\r", " "),
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": record_name(refers_to) if revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The unpacked content of each gzip member."""
    unpacker, parts, fresh = zlib.decompressobj(31), [], True
    data = stream.read(_CHUNK)
    while data:
        fresh = False
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error as e:
            raise ArchiveError(str(e)) from e
        data = unpacker.unused_data if unpacker.eof else b""
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts, fresh = zlib.decompressobj(31), [], True
        data = data or stream.read(_CHUNK)
    if not fresh:
        raise ArchiveError("the archive ends within a record")


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {k.lower(): v.strip() for k, _, v in pairs}


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and block of a record, after its frame and digest are verified."""
    head, gap, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields.get("content-length", -1))
    if not head.startswith(b"WARC/") or not gap or size < 0 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError("a record doesn't match its content length")
    block = rest[:size]
    if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
        raise ArchiveError(f"{fields.get('warc-record-id')} fails its digest")
    return fields, block


def read_records(stream: BinaryIO) -> Iterator[tuple]:
    """Rows as in ``RECORDS`` for the response and revisit records of an archive."""
    for content in members(stream):
        fields, block = parse_record(content)
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if not revisit and digest != sha1_base32(payload):
            raise ArchiveError(f"{fields.get('warc-record-id')} fails its payload digest")
        yield (
            page_of(fields["warc-record-id"]),
            fields.get("warc-target-uri"),
            None if revisit else payload,
            int(_fields(http)["content-length"]),  # a revisit keeps the headers of the full response
            digest,
            fields["warc-type"],
            page_of(fields["warc-refers-to"]) if revisit else None,
        )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns the list of archives.

    The payload is the page in UTF-8, empty if it is null. Among equal payloads of at least
    ``min_revisit_bytes`` bytes, the row with the largest page_id is the response and the
    others refer to it; rows that share that id are all responses. A row without an id is a
    response. Line breaks in a URL become spaces; a null URL is left out.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    held = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    repeated = materialize(
        held.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("sha")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("sha").alias("same"), "holder")
    )
    refers_to = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    rows = held.join(repeated, F.col("sha") == F.col("same"), "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, size = None, 0
        for batch in batches:
            for page_id, url, html, other in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    address, stream = create(folder, ".warc.gz")
                size += stream.write(make_record(page_id, url, html.encode(), other, date))
                if size >= ARCHIVE_BYTES:
                    stream.close()
                    yield pa.RecordBatch.from_pydict({"archive": [address]})
                    stream, size = None, 0
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"archive": [address]})

    return materialize(rows.mapInArrow(write, "archive string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in the column ``archive``, as in ``RECORDS``.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` describe the full
    payload. A damaged archive fails the job with the reason.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in (a for b in batches for a in b.column(0).to_pylist()):
            rows, size = [], 0
            with read_stream(address) as stream:
                for row in read_records(stream):
                    rows.append(row)
                    size += len(row[2] or b"") + 200
                    if size > 4_000_000:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    return archives.select("archive").repartition(shuffle_partitions(archives.sparkSession), "archive").mapInArrow(read, RECORDS)
