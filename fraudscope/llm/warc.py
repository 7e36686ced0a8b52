"""Web archives (WARC 1.1): writing pages with revisits, and reading segmented records back.

A payload is sent in chunked transfer framing, as crawlers record it, and a
record longer than ``SEGMENT_BYTES`` continues in further records that name
the first one.  Reading groups the records of one origin, orders them by
segment number, checks the total length and removes the chunk framing.

Archives go to the shared folder through Spark's text writer, whose line
separator is the blank line pair that ends a record.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fraudscope.llm.common import written
from fraudscope.session import run_folder, table_path

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
RECORDS_PER_FILE = 4_000  # with full segments, an archive file holds at most 64 MB
REVISIT_FROM_BYTES = 0
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
RECORD_END = "\r\n\r\n"
RECORD_SCHEMA = (
    "record_id string, record_type string, origin_id string, segment int, total_length long, "
    "page_id long, url string, digest string, refers_to string, block binary"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base32 letters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: str, block: bytes, fields: dict) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>"} | fields | {"Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _page_records(page: dict, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    url = page["url"] and "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"])
    fields = {"WARC-Date": date, "WARC-Target-URI": url, "Page-ID": page["page_id"]}
    fields["WARC-Payload-Digest"] = "sha1:" + page["digest"]
    record_id = f"urn:page:{page['page_id']}:{page['digest']}"
    if page["record_type"] == "revisit":
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        refers_to = f"<urn:page:{page['best']}:{page['digest']}>"
        yield _record("revisit", record_id, b"", fields | {"WARC-Profile": profile, "WARC-Refers-To": refers_to})
        return
    block = HTTP_HEAD + _chunked(page["payload"])
    starts = range(0, len(block), SEGMENT_BYTES)
    for number, start in enumerate(starts, 1):
        own = dict(fields) if number == 1 else {"WARC-Date": date, "WARC-Segment-Origin-ID": f"<{record_id}>"}
        if len(starts) > 1:
            own["WARC-Segment-Number"] = number
        if len(starts) == number > 1:
            own["WARC-Segment-Total-Length"] = len(block)
        name = record_id if number == 1 else f"{record_id}:{number}"
        yield _record("response" if number == 1 else "continuation", name, block[start : start + SEGMENT_BYTES], own)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per page (``page_id``, ``url``, ``html``), payload the html in UTF-8 (null: empty).

    Of pages with equal payloads of at least ``REVISIT_FROM_BYTES``, the one
    with the largest ``page_id`` is stored and the others refer to it.  Rows
    that repeat page and payload get equal records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    best = rows.groupBy("digest").agg(F.max("page_id").alias("best"))
    stored = (F.octet_length("payload") < REVISIT_FROM_BYTES) | F.col("page_id").eqNullSafe(F.col("best"))
    rows = rows.join(best, "digest").withColumn("record_type", F.when(stored, "response").otherwise("revisit"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 200):
                found = [r for page in batch.slice(part, 200).to_pylist() for r in _page_records(page, date)]
                yield pa.record_batch({"record": pa.array(found, pa.binary())})

    text = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    text.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).option(
        "compression", "gzip"
    ).text(folder)


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of one archive file, by their stated lengths. A cut-off last record keeps the bytes it has."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(fields.get("content-length", 0))
        name = fields.get("warc-record-id", "").strip("<>")
        number = lambda key: int(fields[key]) if fields.get(key, "").lstrip("-").isdigit() else None
        yield {
            "record_id": name,
            "record_type": fields.get("warc-type"),
            "origin_id": fields.get("warc-segment-origin-id", name).strip("<>"),
            "segment": number("warc-segment-number"),
            "total_length": number("warc-segment-total-length"),
            "page_id": number("page-id"),
            "url": fields.get("warc-target-uri"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "block": data[start:at],
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, gzipped or plain, as they stand."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, part = content.as_py(), []
                for record in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    part.append(record)
                    if len(part) == 200:
                        yield pa.RecordBatch.from_pylist(part, schema)
                        part = []
                yield pa.RecordBatch.from_pylist(part, schema)

    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in RECORD_SCHEMA.split(", "))])
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(records, RECORD_SCHEMA)


@F.arrow_udf(BinaryType())
def http_payload(block: pa.Array) -> pa.Array:
    """Body of a recorded HTTP answer, without head and chunk framing."""
    return pa.array([_body(x.as_py()) for x in block], pa.binary())


def _body(block: bytes | None) -> bytes | None:
    head, mark, rest = (block or b"").partition(b"\r\n\r\n")
    if not mark or b"transfer-encoding: chunked" not in head.lower():
        return rest if mark else block
    parts, at = [], 0
    while (size := CHUNK_SIZE.match(rest, at)) and int(size[1], 16):
        at = size.end() + int(size[1], 16)
        parts.append(rest[size.end() : at])
        at += 2
    return b"".join(parts)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per response or revisit, its segments joined in order.

    ``complete`` is false when segments are missing or the stated total length
    differs; such a record keeps the bytes that can be read.  A repeated
    segment counts once.  Records without a segment number are whole as they
    stand and are not moved.
    """
    segmented = F.col("segment").isNotNull() | F.col("record_type").eqNullSafe("continuation")
    first = F.col("segment") == 1
    own = ["record_id", "record_type", "page_id", "url", "digest", "refers_to"]
    single = records.where(~segmented).select(*own, F.lit(True).alias("complete"), http_payload("block").alias("payload"))
    records = records.where(segmented).withColumn("segment", F.coalesce("segment", F.lit(1)))
    whole = records.groupBy("origin_id").agg(
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        *[F.max(F.when(first, F.col(c))).alias(c) for c in own],
    )
    block = F.aggregate("parts.block", F.lit(b""), lambda joined, part: F.concat(joined, part))
    whole = whole.withColumn("block", block)
    numbers = F.col("parts.segment")
    complete = numbers == F.sequence(F.lit(1), F.size("parts"))
    complete &= F.coalesce(F.octet_length("block") == F.col("total_length"), F.size("parts") == 1)
    return single.unionByName(whole.select(*own, complete.alias("complete"), http_payload("block").alias("payload")))


def archived_pages(records: DataFrame) -> DataFrame:
    """Pages of reassembled records: size and digest of the full payload, and the page a revisit refers to."""
    pages = records.where("complete").select(
        "record_id", "page_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", base32_sha1(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
    )
    pages = written(pages, "archived_pages")  # so that payloads are put together once
    stored = pages.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("best"), F.col("payload_bytes").alias("stored_bytes")
    )
    stored = stored.dropDuplicates(["refers_to"])  # repeated rows are stored under one name
    return pages.join(stored, "refers_to", "left").select(
        "page_id",
        F.coalesce("stored_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("best").alias("refers_to"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report what they hold."""
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return archived_pages(reassemble(read_records(spark, folder)))
