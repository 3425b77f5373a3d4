"""Write pages to WARC archives and read them back, reassembling segmented records."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    sequence,
    sha1,
    size,
    sort_array,
    str_to_map,
    struct,
    unhex,
    when,
)

from tallyhouse.llm import warc_records
from tallyhouse.llm.binary_files import read_files, write_chunks
from tallyhouse.llm.steps import settle
from tallyhouse.workers import map_batches, map_partitions

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 4 * 2**20
_RECORDS_SCHEMA = pa.schema({"head": pa.string(), "block": pa.binary()})


@dataclass(frozen=True)
class ArchiveLayout:
    """Limits on record block size, HTTP chunk size and records per file (which bounds the file size)."""

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    records_per_file: int = 4 * 1024

    def __post_init__(self):
        if (
            min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1
            or self.segment_bytes > 2**23
        ):
            raise ValueError("All sizes must be positive, and a segment 8 MB at most.")


def _page_records(page: dict, warc_date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    payload_digest = warc_records.format_digest(page["sha1"])
    headers = {
        "WARC-Type": "response" if page["revisits"] is None else "revisit",
        "WARC-Record-ID": warc_records.record_id(page["page_id"], payload_digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    if page["revisits"] is None:
        body = warc_records.encode_chunked(page["payload"], layout.chunk_bytes)
    else:
        response_id = warc_records.record_id(page["revisits"], payload_digest)
        headers = headers | {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": response_id,
        }
        body = b""
    return warc_records.compressed_segments(
        headers, _HTTP_HEAD + body, layout.segment_bytes
    )


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Return each page's id, url, ``payload``, ``sha1`` and ``revisits`` (the id of the page it duplicates, if any)."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed = pages.select(
        col("page_id").cast("long"), col("url").cast("binary"), payload
    )
    hashed = hashed.withColumn("sha1", unhex(sha1("payload")))
    by_digest = hashed.filter(length("payload") >= min_revisit_bytes).groupBy("sha1")
    originals = (
        by_digest.agg(F.min("page_id").alias("revisits"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Materialize so Spark can broadcast a small table instead of shuffling the pages, or else split skewed join keys.
    return hashed.join(settle(originals), "sha1", "left").withColumn(
        "revisits", nullif("revisits", "page_id")
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one individually gzipped record per (``page_id``, ``url``, ``html``) row to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record
    and the others become revisits of it. Large records are segmented, and their segments may span multiple files.

    Null html is treated as empty and a null url as ``about:blank``. A page with a null id is never a revisit target.
    Rows with the same id and html are all written, as copies of the same record. Extra columns are ignored.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    marked_pages = mark_revisits(pages, min_revisit_bytes)

    def serialize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = [
            member
            for page in batch.to_pylist()
            for member in _page_records(page, warc_date, layout)
        ]
        return pa.record_batch({"chunk": members})

    # A gzip member ends with its 4-byte uncompressed size, whose last byte is zero for sizes below 16 MB.
    write_chunks(
        map_batches(marked_pages, serialize_batch, "chunk binary"),
        path,
        ".warc.gz",
        "\0",
        layout.records_per_file,
    )


def _split_files(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[pa.RecordBatch]:
    """Parse WARC files and yield either segments or unsegmented records, with headers as ``name:value`` lines."""
    rows, batch_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        for headers, block in warc_records.iter_records(content.as_py()):
            if segmented == ("warc-segment-number" in headers and block is not None):
                rows.append(
                    {"head": "\n".join(map(":".join, headers.items())), "block": block}
                )
                batch_bytes += len(rows[-1]["head"]) + len(block or b"")
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _header(name: str) -> Column:
    return nullif(regexp_extract("head", f"(?md)^{name}:(.*)$", 1), lit(""))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return each segmented record's first-segment ``head``, reassembled ``block`` and ``problem``, if any.

    Segments are deduplicated and counted first, so a group is never larger than the single record it produces.
    """
    origin_id = coalesce(
        _header("warc-segment-origin-id"), _header("warc-record-id"), md5("head")
    ).alias("origin")
    segment_number = _header("warc-segment-number").try_cast("int").alias("number")
    deduplicated = segments.groupBy(origin_id, segment_number, "block").agg(
        F.min("head").alias("head"), count("*").alias("copies")
    )
    records = deduplicated.groupBy("origin").agg(
        sort_array(collect_list(struct("number", "head", "copies", "block"))).alias(
            "parts"
        ),
        F.max(_header("warc-segment-total-length").try_cast("long")).alias("total"),
    )
    reassembled = records.withColumn(
        "block", array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    )
    is_complete = col("total").isNotNull() & (
        col("parts.number") == sequence(lit(1), size("parts"))
    )
    error = when(~is_complete, "missing_segment").when(
        length("block") != col("total"), "wrong_length"
    )
    first_segment = col("parts")[0]
    copy_number = explode(sequence(lit(1), first_segment["copies"])).alias("copy")
    return reassembled.select(
        first_segment["head"].alias("head"),
        "block",
        error.alias("problem"),
        copy_number,
    ).drop("copy")


def _extract_payload(record: dict) -> tuple[bytes | None, str | None, str | None]:
    """Return the payload, payload digest and error code (if any) of a logical record."""
    block = record["block"]
    expected = record["stated_digest"]
    if record["problem"] or block is None:
        return None, None, record["problem"] or "unreadable"
    if record["record_type"] == "revisit":
        return None, expected, None
    payload = warc_records.http_payload(block) if record["is_http"] else block
    if payload is None:
        return None, None, "broken_framing"
    actual = warc_records.digest(payload)
    is_comparable = expected and len(expected) == len(actual)
    return (
        payload,
        actual,
        (
            "wrong_digest"
            if is_comparable and expected.lower() != actual.lower()
            else None
        ),
    )


def _extract_batch_payloads(batch: pa.RecordBatch) -> pa.RecordBatch:
    payloads, digests, errors = zip(
        *map(_extract_payload, batch.drop_columns("head").to_pylist()), strict=True
    )
    arrays = [
        pa.array(payloads, pa.binary()),
        pa.array(digests, pa.string()),
        pa.array(errors, pa.string()),
    ]
    return pa.record_batch(
        [batch["head"], *arrays], ["head", "payload", "digest", "problem"]
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at ``path`` into one row per logical record. Each file must fit in memory.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``payload_digest``
    (unprefixed Base32), ``payload`` (null for revisits), ``problem`` and ``headers`` (keyed by lowercase name).
    Corrupt data does not fail the job; ``problem`` is set to 'unreadable' (the rest of the file is skipped),
    'missing_segment', 'wrong_length', 'broken_framing' or 'wrong_digest'. Only segments are shuffled.
    """
    unsegmented, segments = (
        map_partitions(
            read_files(spark, path),
            partial(_split_files, segmented=segmented),
            "head string, block binary",
        )
        for segmented in (False, True)
    )
    records = unsegmented.unionByName(
        _reassemble_segments(segments), allowMissingColumns=True
    )
    headers = str_to_map("head", lit("\n"), lit(":"))
    with_metadata = records.withColumn("headers", headers).selectExpr(
        *records.columns,
        "headers['warc-type'] AS record_type",
        "headers['warc-payload-digest'] AS stated_digest",
        "headers['content-type'] ILIKE 'application/http%' AS is_http",
    )
    with_payloads = map_batches(
        with_metadata,
        _extract_batch_payloads,
        "head string, payload binary, digest string, problem string",
    )
    return with_payloads.withColumn("headers", headers).selectExpr(
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "try_cast(headers['page-id'] AS long) AS page_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to_record",
        "substring_index(digest, ':', -1) AS payload_digest",
        "payload",
        "problem",
        "headers",
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit from the response it references, adding that page's id as ``refers_to``.

    These columns are null if the response is missing. ``records`` is scanned three times, so materialize it first.
    Responses are materialized before the join so that Spark can split partitions skewed by a heavily revisited one.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    responses = non_revisits.groupBy(col("record_id").alias("refers_to_record"))
    originals = settle(
        responses.agg(F.min(struct("page_id", *inherited_cols)).alias("original"))
    )
    resolved_cols = {name: col("original")[name] for name in inherited_cols} | {
        "refers_to": col("original.page_id")
    }
    revisits = (
        records.filter(is_revisit)
        .join(originals, "refers_to_record", "left")
        .withColumns(resolved_cols)
    )
    return non_revisits.unionByName(revisits.drop("original"), allowMissingColumns=True)
