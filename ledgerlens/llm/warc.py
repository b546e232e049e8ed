"""Web archives (WARC 1.1): write captures, read archives, put each capture's records together.

A capture is written as three records: the response (or, where an equal payload is stored
already, a revisit that refers to it), its request and its metadata. The latter two name the
first in ``WARC-Concurrent-To``; reading joins them again into one nested row per capture.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, text_or_empty
from ledgerlens.session import scratch_path, ship_package

#: Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 1000
#: Captures per archive file. A file is read by one task as a whole.
CAPTURES_PER_FILE = 5000
#: Copies of each group's answer, so that a payload with very many copies is joined in as many parts.
SPREAD = 32
ID_PREFIX = "urn:capture:"
END = "\r\n\r\n"
RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
           "date string, declared_sha1 string, declared_bytes long, payload binary")


def _record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing line ends; a header whose value is null is left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), record_id, F.lit(">"),
                    F.concat_ws("", *lines), F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Add ``_sha1`` and ``_response``: the id that stores the payload, null where the row stores it itself.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the largest id is the response.
    """
    payload = text_or_empty(payload_col)
    large = F.octet_length(payload) >= LEAST_REVISIT_BYTES
    groups = (pages.where(large).groupBy(F.sha1(payload).alias("_sha1"))
              .agg(F.max(id_col).alias("_response"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .select("_sha1", "_response", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part")))
    part = F.when(large, F.pmod(F.xxhash64(id_col), F.lit(SPREAD)).cast("int"))
    return (pages.withColumn("_sha1", F.sha1(payload)).withColumn("_part", part)
            .join(groups, ["_sha1", "_part"], "left").drop("_part")
            .withColumn("_response", F.when(F.col("_response") != F.col(id_col), F.col("_response"))))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write every row of ``pages`` as a capture to gzipped WARC files below ``path``.

    A null payload counts as empty, a null URL leaves out its header. Rows that repeat the id of a
    response are responses too.
    """
    payload, now = text_or_empty("payload"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = with_revisits(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload")), "id", "payload")
    record_id = F.concat(F.lit(ID_PREFIX), F.coalesce(F.col("id").cast("string"), F.lit("")))
    url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    revisit = F.col("_response").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit(END))
    common = [("WARC-Target-URI", url), ("WARC-Date", now)]
    response = _record(F.when(revisit, "revisit").otherwise("response"), record_id, [
        *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_sha1"))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("_response").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response"))], F.when(revisit, http).otherwise(F.concat(http, payload)))
    beside = [*common, ("WARC-Concurrent-To", F.concat(F.lit("<"), record_id, F.lit(">")))]
    request = _record(F.lit("request"), F.concat(record_id, F.lit(":request")), [*beside, ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{END}")))
    metadata = _record(F.lit("metadata"), F.concat(record_id, F.lit(":metadata")), [*beside, ("Content-Type", F.lit("application/warc-fields"))],
                       F.concat(F.lit("payloadCharacters: "), F.length(payload).cast("string"), F.lit("\r\n")))
    (rows.select(F.concat_ws(END, response, request, metadata).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, by the lengths that the headers state."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4:at]


def _row(headers: dict[str, str], block: bytes) -> tuple:
    kind, stated = headers.get("warc-type"), None
    if kind in ("response", "revisit") and headers.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        found = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        stated = int(found[1]) if found else None
    ids = [headers[k].strip("<>") if k in headers else None for k in ("warc-record-id", "warc-concurrent-to", "warc-refers-to")]
    return (ids[0], kind, ids[1], ids[2], headers.get("warc-target-uri"), headers.get("warc-date"),
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, stated, block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``, gzipped or not; HTTP headers are taken off payloads."""
    ship_package(spark)
    names = [x.split()[0] for x in RECORDS.split(", ")]
    schema = pa.schema([(n, {"declared_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer().to_pybytes()
                rows = [_row(*r) for r in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data)]
                for i in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 1000]), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return (files.mapInArrow(parse, RECORDS)
            .withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_sha1", F.sha1("payload")))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata as nested rows (null if missing).

    Of several requests or metadata records beside one capture, that with the smallest record id is taken.
    """
    def beside(kind: str) -> DataFrame:
        fields = F.struct("record_id", "date", F.col("payload").cast("string").alias("content"))
        return (records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.min_by(fields, "record_id").alias(kind)))

    captures = records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")
    return captures.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each page's payload and record."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    captures = assemble_captures(read_records(spark, path))

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, {len(ID_PREFIX) + 1}) as bigint)")

    full = F.col("type") == "response"
    return captures.select(
        page("record_id").alias("page_id"), F.when(full, F.col("payload_bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(full, F.col("payload_sha1")).otherwise(F.col("declared_sha1")).alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), "target_uri", F.col("request.record_id").alias("request_id"), F.col("metadata.content").alias("metadata"))
