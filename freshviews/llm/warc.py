"""Web archives (WARC 1.1) whose repeated payloads are stored once.

Headers are shuffled by payload digest to elect one original per payload;
every other record becomes a revisit that names the original. The list of
originals is a written table, so where Spark finds it small enough to broadcast
no payload is shuffled; a larger one is joined by a shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freshviews.llm.store import stored

#: Payloads below this size are always stored: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
#: Payload bytes of an archive file, which bound what one task reads back at once; a larger payload has a file of its own.
FILE_BYTES = 64 << 20
#: Payloads up to each of these sizes share files, ``FILE_BYTES`` divided by the size to a file.
SHARED_SIZES = (32 << 10, 1 << 20)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"

READ_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages(page_id, url, html)`` with ``payload_bytes, payload_digest, record_type, refers_to``.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the largest
    ``page_id`` is the response and the others revisit it. A null payload is
    empty. Where the largest id is repeated, all its rows are responses; where
    all ids of a payload are null, all are responses too. An empty table gives
    no rows.
    """
    payload = F.coalesce("html", F.lit(""))
    headed = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"),
                          F.sha1(payload.cast("binary")).alias("payload_digest"))
    originals = stored(headed.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                       .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                       .where("copies > 1 AND original IS NOT NULL").drop("copies"), "originals")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return headed.join(originals, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in a value can't start another header."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7f]", "%20")), F.lit(""))


def write_archives(records: DataFrame, path: str, captured_at: dt.datetime | None = None) -> None:
    """Write what :func:`resolve_revisits` returns as uncompressed WARC files, one record a row.

    A response holds an HTTP reply with the payload, a revisit only headers.
    Records end with two line breaks, which Spark's text writer puts there as
    its line separator, so archives reach any storage that Spark writes to.
    Larger payloads are written in passes of their own, with fewer to a file;
    the first pass tells whether there are any. Without records there are only
    empty files. A page id that repeats gives records of the same name.
    """
    when = F.lit((captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    revisit = F.col("record_type") == "revisit"
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                     F.col("payload_bytes"), F.lit("\r\n\r\n"), F.col("html"))
    block = F.when(revisit, "").otherwise(reply)
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"),
        _header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        _header("WARC-Date", when), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _header("X-Payload-Length", F.when(revisit, F.col("payload_bytes"))),
        _header("Content-Type", F.when(~revisit, "application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n\r\n"), block)
    size, above = F.when(revisit, 0).otherwise(F.col("payload_bytes")), -1
    for limit in (*SHARED_SIZES, None):
        seen = Observation()
        own = (size > above) & (size <= limit if limit else F.lit(True))
        rows = records.observe(seen, F.max(size).alias("largest")).where(own).select(record.alias("value"))
        (rows.write.mode("append" if above >= 0 else "errorifexists").option("lineSep", "\r\n\r\n")
         .option("maxRecordsPerFile", FILE_BYTES // limit if limit else 1).text(path))
        if limit is None or (seen.get["largest"] or 0) <= limit:
            break
        above = limit


def parse_records(content: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (lower-case names) and content block of each record of an uncompressed archive."""
    data, at = bytes(content), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        size = int(headers["content-length"])
        yield headers, content[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _page_id(urn: str | None) -> int | None:
    value = (urn or "").strip("<>").removeprefix(RECORD_ID)
    return int(value) if value and value != "none" else None


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(memoryview(content.as_buffer())):
                    kind, payload = headers["warc-type"], None
                    size, digest = int(headers.get("x-payload-length", 0)), headers["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response":
                        payload = bytes(block).partition(b"\r\n\r\n")[2]
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((_page_id(headers["warc-record-id"]), headers.get("warc-target-uri"), size, digest, kind,
                                 _page_id(headers.get("warc-refers-to")), payload if with_payload else None))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
                names = [x.split()[0] for x in READ_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [()] * 7, kinds, strict=True)], names)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the archives under ``path``.

    Size and digest of a response are measured on the payload as stored;
    those of a revisit are what its headers say of the original payload.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    return files.select("content").mapInArrow(_read(with_payload), READ_SCHEMA)
