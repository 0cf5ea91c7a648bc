"""Deduplicate WARC archives by storing each payload once and later captures as revisit records.

Only headers are shuffled by digest. The first capture of each payload is found by aggregation and
joined back with a salted join, which handles skew however often a payload occurs in a crawl.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.joins import skew_join
from typefill.execution.scratch import ScratchDir, materialize, stage
from typefill.llm.selection import exclude_by_keys
from typefill.llm.warc_files import (
    MAX_FILE_BYTES,
    PAGE_ID_FIELD,
    read_records,
    write_records,
)

# Below this payload size, a revisit record saves no space because its header is longer.
MIN_PAYLOAD_BYTES = 100

# WARC 1.1 profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _build_captures(pages: DataFrame, payload_column: str) -> DataFrame:
    """Return `(capture, n_bytes, payload)`; `capture` sorts by page id, nulls last."""
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    url = F.coalesce("url", F.lit("about:blank"))
    for char in "\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    capture = F.struct(
        F.isnull("page_id").alias("lacks_id"),
        F.col("page_id"),
        url.alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    return pages.select(
        capture.alias("capture"),
        F.length(payload).alias("n_bytes"),
        payload.alias("payload"),
    )


def _record_id(capture: Column, date: str) -> Column:
    """Build a name-based UUID so that a revisit can derive its original's id without a lookup."""
    name_hash = F.md5(F.concat(F.lit(date), F.to_json(capture)))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_record(
    warc_type: str, date: str, payload: Column, fields: dict[str, Column]
) -> Column:
    capture = F.col("capture")
    http_header = F.format_string(_HTTP_HEADER, "n_bytes")
    fields = {
        "WARC-Type": F.lit(warc_type),
        "WARC-Record-ID": _record_id(capture, date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": capture["url"],
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": F.concat(
            F.lit("sha256:"), F.lower(F.hex(capture["digest"]))
        ),
        **fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(headers.cast("binary"), payload, F.lit(b"\r\n\r\n")).alias("record")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_payload_bytes: int = MIN_PAYLOAD_BYTES,
    payload_column: str = "html",
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write one WARC record with a newly generated header for each `(page_id, url, payload)` row.

    Among identical payloads of at least `min_payload_bytes`, the row with the smallest page id
    (ties broken by URL) is written as a response and the rest as revisits. A null payload becomes
    empty and a null URL becomes `about:blank`. Rows with a null id sort last and omit the page id
    header. Exact duplicate rows produce duplicate records. Extra columns are ignored, empty input
    produces an archive with no files, and writing fails if `output_dir` already holds an archive.
    """
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = _build_captures(pages, payload_column)
    original = F.col("original")
    with ScratchDir(pages.sparkSession) as scratch:
        candidates = captures.filter(F.col("n_bytes") >= min_payload_bytes).drop(
            "payload"
        )
        headers = scratch.stage(candidates)
        by_digest = headers.rows.withColumn("digest", F.col("capture.digest"))
        originals = (
            by_digest.groupBy("digest")
            .agg(F.min("capture").alias("original"), F.count("*").alias("n_captures"))
            .filter(F.col("n_captures") > 1)
        )
        duplicates = skew_join(by_digest, originals, ["digest"], at_most=headers.n_rows)
        revisits = scratch.keep(duplicates.filter(F.col("capture") != original))
        responses = exclude_by_keys(
            captures, F.col("capture"), revisits.select("capture")
        )
        revisit_fields = {
            "WARC-Profile": F.lit(_REVISIT_PROFILE),
            "WARC-Refers-To": _record_id(original, date),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": F.lit(date),
        }
        records = responses.select(
            _build_record("response", date, F.col("payload"), {})
        ).union(
            revisits.select(_build_record("revisit", date, F.lit(b""), revisit_fields))
        )
        write_records(records, output_dir, max_file_bytes)


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return response and revisit records with metadata for the payload they store or reference.

    `payload_bytes` and `payload_digest` (SHA-256) are computed from the stored payload, and
    `refers_to` is the page id of a revisit's original. Each revisit is joined on `stated_digest`
    to the response with the smallest page id; these columns are null for unmatched revisits.
    """
    is_response = F.col("record_type") == "response"
    payload_columns = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        *(["payload"] if with_payloads else []),
    ]
    record_columns = ["page_id", "url", "record_type", "record_id"]
    captures = stage(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            *record_columns,
            "stated_digest",
            F.when(is_response, F.struct(*payload_columns)).alias("facts"),
        )
    )
    responses = captures.rows.filter(is_response)
    revisits = captures.rows.filter(~is_response)
    original = F.min(F.struct(F.isnull("page_id"), "page_id", "facts")).alias(
        "original"
    )
    originals = responses.groupBy("stated_digest").agg(original)
    resolved = skew_join(
        revisits, originals, ["stated_digest"], "left", captures.n_rows
    ).select(
        *record_columns,
        "original.facts.*",
        F.col("original.page_id").alias("refers_to"),
    )
    return resolved.unionByName(
        responses.select(*record_columns, "facts.*"), allowMissingColumns=True
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = MIN_PAYLOAD_BYTES,
) -> DataFrame:
    """Rewrite a directory of archives with deduplicated payloads and return unresolved revisits."""
    resolved = resolve_revisits(read_records(spark, source), with_payloads=True)
    write_archives(
        resolved.filter(F.isnotnull("payload")), target, min_payload_bytes, "payload"
    )
    return materialize(
        resolved.filter(F.isnull("payload")).select("page_id", "url", "record_id")
    )
