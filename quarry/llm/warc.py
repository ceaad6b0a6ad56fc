"""Web archives (WARC 1.1) written and read through Spark.

Payloads become rows of a chunked record table: record, chunk number, bytes, and the digest of everything up to
there. Each chunk is one archive record; a payload of several chunks uses the format's own segments, so neither
writer nor reader holds more than a chunk besides the source row. Files go through Spark's text writer, which
works with any store and drops the output of lost tasks.

The reader splits files at the line that starts a record. The writer ends a chunk early wherever a payload
contains that line itself, so a split is never wrong.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
RECORD_START = (GAP + VERSION).encode()
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
ID_START, ID_END = "<urn:x-record:", ">"


def chunk_ends(data: bytes, size: int) -> Iterator[int]:
    """Where each chunk of ``data`` ends: after ``size`` bytes, or inside the first line that could be taken for the
    start of a record. Empty data is one empty chunk."""
    begin, lead, tail = 0, GAP.encode(), VERSION[-2:].encode()
    while True:
        end = min(begin + size, len(data))
        clash = (lead + data[begin:end] + tail).find(RECORD_START)
        if clash >= 0:
            end = min(end, begin + clash + 2)
        yield end
        begin = end
        if begin >= len(data):
            return


CHUNK_SCHEMA = "record_id long, chunk_no int, last boolean, chunk binary, bytes_so_far long, digest_so_far string"


def payload_chunks(records: DataFrame, size: int = 1 << 20, with_bytes: bool = True) -> DataFrame:
    """Chunk rows of ``records`` (record_id, payload string; null: empty).

    digest_so_far is the base32 SHA-1 of the payload up to the end of the chunk; that of the last chunk is the
    payload's. With ``with_bytes`` false only the last rows come, without their bytes.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for record, payload in zip(batch.column(0), batch.column(1)):
                data = (payload.as_py() or "").encode("utf-8", "surrogatepass")
                digest, begin = hashlib.sha1(), 0
                for n, end in enumerate(chunk_ends(data, size)):
                    part, last = data[begin:end], end == len(data)
                    digest.update(part)
                    begin = end
                    if with_bytes or last:
                        rows.append((record.as_py(), n, last, part if with_bytes else None, end,
                                     base64.b32encode(digest.digest()).decode()))
                        held += len(part)
                    if held >= 8 << 20:
                        yield _chunk_batch(rows)
                        rows, held = [], 0
            if rows:
                yield _chunk_batch(rows)
                rows, held = [], 0

    return records.select("record_id", "payload").mapInArrow(split, CHUNK_SCHEMA)


def _chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["record_id", "chunk_no", "last", "chunk", "bytes_so_far", "digest_so_far"]
    kinds = (pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def _header(name: str, value: Column) -> Column:
    """``name: value`` and a line end; nothing for null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _uri(record: Column, chunk: Column | None = None) -> Column:
    suffix = F.when(chunk > 0, F.concat(F.lit(":"), chunk.cast("string"))).otherwise("") if chunk is not None else F.lit("")
    return F.concat(F.lit(ID_START), record.cast("string"), suffix, F.lit(ID_END))


def write_archives(records: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0, size: int = 1 << 20) -> None:
    """Write ``records`` (record_id unique, url, payload) as gzipped archives to the new folder ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest record_id is
    a response and the others are revisits that refer to it. ``captured_at`` (UTC, as 2024-01-31T00:00:00Z) dates
    the records. Null payloads are empty; null urls leave the target out; an empty table gives empty archives.
    """
    sizes = payload_chunks(records, size, with_bytes=False).select(
        "record_id", F.col("digest_so_far").alias("digest"), F.col("bytes_so_far").alias("bytes"))
    firsts = sizes.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("record_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    known = sizes.join(firsts, "digest", "left").select(
        "record_id", "digest", "bytes", F.when((F.col("first") != F.col("record_id")) & (F.col("bytes") >= min_revisit_bytes), F.col("first")).alias("refers_to"))
    urls = records.select("record_id", F.regexp_replace("url", r"[\x00-\x20]+", "").alias("url"))
    chunks = payload_chunks(records, size).select("record_id", "chunk_no", "last", "chunk")
    rows = chunks.join(known.join(urls, "record_id"), "record_id")
    revisit, first = F.col("refers_to").isNotNull(), F.col("chunk_no") == 0
    rows = rows.where(~revisit | first).sortWithinPartitions("record_id", "chunk_no")
    http = F.when(first, F.lit(HTTP_HEAD)).otherwise("").cast("binary")
    block = F.concat(http, F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("chunk")))
    split = ~revisit & (~first | ~F.col("last"))
    kind = F.when(revisit, "revisit").when(first, "response").otherwise("continuation")
    head = F.concat(
        F.lit(VERSION), _header("WARC-Type", kind), _header("WARC-Record-ID", _uri(F.col("record_id"), F.col("chunk_no"))),
        _header("WARC-Date", F.lit(captured_at)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, _uri(F.col("refers_to")))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("X-Payload-Length", F.col("bytes")),
        _header("WARC-Segment-Number", F.when(split, F.col("chunk_no") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(split & ~first, _uri(F.col("record_id")))),
        _header("WARC-Segment-Total-Length", F.when(split & F.col("last"), F.col("bytes") + len(HTTP_HEAD))),
        _header("Content-Type", F.lit("application/http; msgtype=response")), _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"))
    # Cast back to a string without a change of bytes: chunks may end inside a character.
    rows.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", GAP).option(
        "compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in ``path``, one row per segment: record_id, type, segment (0 for a record in one
    piece), stated_digest, stated_bytes, refers_to and payload (the segment's bytes without HTTP headers)."""
    raw = spark.read.option("lineSep", GAP + VERSION).text(path).where(F.octet_length("value") > 0)
    head = F.substring_index("value", GAP, 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    rows = raw.select(F.col("value").cast("binary").alias("data"), F.octet_length(head).alias("skip"), head.alias("head"))
    number = lambda c: F.regexp_extract(c, ID_START + r"(-?\d+)", 1).cast("long")
    http = F.when(F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) == 1, len(HTTP_HEAD)).otherwise(0)
    return rows.select(
        number(field("WARC-Record-ID")).alias("record_id"), field("WARC-Type").alias("type"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(0)).alias("segment"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        field("X-Payload-Length").cast("long").alias("stated_bytes"),
        F.when(field("WARC-Refers-To").isNotNull(), number(field("WARC-Refers-To"))).alias("refers_to"),
        F.substring("data", F.col("skip") + len(GAP) + 1 + http, field("Content-Length").cast("int") - http).alias("payload"))


def archived_payloads(records: DataFrame) -> DataFrame:
    """Length and digest of every archived record, measured on the bytes read back.

    Records in one piece are digested where they are read. Segments of longer ones are brought together, sorted and
    digested one after another. Revisits have what their headers state. Returns record_id, payload_bytes,
    payload_digest, type and refers_to.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, size = None, None, 0
        for batch in batches:
            out = []
            for record, segment, payload in zip(*batch.columns):
                if digest is not None and (segment.as_py() <= 1 or record.as_py() != current):
                    out.append((current, size, base64.b32encode(digest.digest()).decode()))
                    digest = None
                if digest is None:
                    current, digest, size = record.as_py(), hashlib.sha1(), 0
                digest.update(payload.as_buffer())
                size += len(payload.as_buffer())
            if out:
                yield batch_of(out)
        if digest is not None:
            yield batch_of([(current, size, base64.b32encode(digest.digest()).decode())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))],
                                          names=["record_id", "payload_bytes", "payload_digest"])

    schema, columns = "record_id long, payload_bytes long, payload_digest string", ("record_id", "segment", "payload")
    whole = records.where("type = 'response' and segment = 0").select(*columns).mapInArrow(measure, schema)
    parts = records.where("segment > 0").select(*columns).repartition("record_id").sortWithinPartitions("record_id", "segment")
    found = whole.unionByName(parts.mapInArrow(measure, schema)).withColumn("type", F.lit("response")).withColumn(
        "refers_to", F.lit(None).cast("long"))
    revisits = records.where("type = 'revisit'").select(
        "record_id", F.col("stated_bytes").alias("payload_bytes"), F.col("stated_digest").alias("payload_digest"), "type", "refers_to")
    return found.unionByName(revisits)
