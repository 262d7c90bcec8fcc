"""Writes web pages to WARC archives and reads such archives in splits.

Each record is a gzip member of its own. Spark's text source does the byte
work on any file system it knows: a gzip member's header serves as the line
separator, so a task scans its byte range for headers and owns the records
that start inside it. Every candidate is then decompressed and its WARC header
decoded, and bytes that only look like a header are put back together.

Archives keep Spark's part names; a name must not end in ``.gz``, or Hadoop
unpacks the file as one stream before it can be split.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text import slices

GZIP = 31  # zlib's window size for gzip members
#: The header of the members written here; its length leaves no room for chance matches.
HEADER = bytes.fromhex("1f8b0800000000000003")
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) into a
    new folder ``path``.

    The payload is the html in UTF-8; a null html is empty. Of rows with equal
    payloads of at least ``min_revisit_bytes`` the one with the largest page_id
    is written whole, the others as revisits of it; smaller payloads are all
    written whole. Rows that repeat the largest page_id are written whole too.
    An empty table gives a folder without records.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    marked = rows.join(shared.select("digest", "first"), "digest", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            members = []
            for row in part.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                first = None if row["page_id"] == row["first"] else row["first"]
                members.append(_member(_record(row["page_id"], row["url"], row["html"].encode(), digest, first, date)))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    # text lines may hold any bytes, and an empty member between two records is none to a reader
    writer = marked.mapInArrow(run, "member binary").select(F.col("member").cast("string")).write
    writer.option("encoding", "ISO-8859-1").option("lineSep", _member(b"").decode("latin-1")).text(path)


def _parse(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next((int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(payload))
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"], "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }


def records(chunks: Iterator[tuple[object, bytes]], header: bytes = HEADER) -> Iterator[dict]:
    """Parses records from what lies between gzip headers; ``chunks`` gives
    the byte range each chunk comes from, and the chunk. A member that its own
    data seems to end, by holding a header's bytes, goes on with the next chunk.
    Members with other headers are read from what follows the one before."""
    member, done, where = None, [], None
    for place, chunk in chunks:
        if member and place != where:
            raise ValueError("a record is cut off at the end of a byte range")
        where = place
        if not member and not chunk:  # before the first header of a file
            continue
        rest = header + chunk
        while rest:
            if not member:
                member, done = zlib.decompressobj(GZIP), []
            done.append(member.decompress(rest))
            rest = member.unused_data.lstrip(b"\0")  # members may be padded
            if member.eof:
                data, member = b"".join(done), None
                if data.startswith(b"WARC/"):
                    yield _parse(data)
    if member:
        raise ValueError("a record is cut off at the end of an archive")


def read_archives(spark: SparkSession, path: str, header: bytes = HEADER) -> DataFrame:
    """A row per record. ``payload_digest`` is bare base32 SHA-1; it and
    ``payload_bytes`` tell of the whole payload for revisits too, whose own
    ``payload`` is empty. A payload that does not match its digest, or a record
    that breaks off, fails the read.

    Each file must begin with ``header``, else the read fails; later members
    may have any gzip header, but files are split only at ``header``."""
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", header.decode("latin-1")).text(path)
    ranges = lines.select(F.col("value").cast("binary").alias("value"), "_metadata.file_path", "_metadata.file_block_start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                for value, file, start in zip(*(batch.column(i) for i in range(3))):
                    yield (file.as_py(), start.as_py()), value.as_py()

        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORDS.split(", "))])
        held, size = [], 0
        for record in records(chunks(), header):
            held.append(record)
            size += len(record["payload"]) + 500
            if size > 4_000_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return ranges.mapInArrow(run, RECORDS)
