"""All pages and URLs in these tests are synthetic."""

import gzip
import hashlib
import re
import zlib
from datetime import datetime, timezone

import pytest

from tests.llm.support import make_df, generate_text, write_corpus
from tests.support import assert_same_rows
from typefill.llm import queries
from typefill.llm.revisits import deduplicate_archives, resolve_revisits, write_archives
from typefill.llm.warc_files import read_records

WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 5\r\n\r\n" * 3
)
PAYLOADS = [
    None,
    "",
    "x" * 99,
    "é" * 50,
    WARC_LIKE_PAYLOAD,
    generate_text(1, 200_000),
    generate_text(2, 50),
]
PAGES = [
    (50 - n, f"http://example.org/{n}", text) for n, text in enumerate(PAYLOADS * 2)
]
PAGES += [(100 + n, "http://example.org/hot", generate_text(2, 50)) for n in range(30)]
PAGES += [
    (-7, None, generate_text(3, 50)),
    (3, "http://example.org/a\r\nWARC-Type: x", generate_text(3, 50)),
]


def expected_rows(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def read_stored_records(archive_dir):
    """Yield the WARC headers and content block of each gzip member."""
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            remaining = decompressor.unused_data


def test_query_reports_responses_and_revisits(spark, tmp_path, as_if_huge):
    result_df = queries.archive_pages(spark, write_corpus(tmp_path, pages=PAGES))
    assert_same_rows(result_df, expected_rows(PAGES))


def test_writes_valid_archives_with_deduplicated_payloads(spark, tmp_path):
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    pages_df = make_df(spark, "page_id url html", PAGES)
    write_archives(
        pages_df, str(tmp_path), captured_at=captured_at, max_file_bytes=2000
    )
    records = {
        record[0]["WARC-Record-ID"]: record for record in read_stored_records(tmp_path)
    }
    assert len(records) == len(PAGES) and len(list(tmp_path.glob("*.warc.gz"))) > 8
    for record_id, (headers, block) in records.items():
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", record_id
        )
        assert headers["WARC-Date"] == "2025-01-02T03:04:05Z"
        assert int(headers["Content-Length"]) == len(block)
        if headers["WARC-Type"] == "revisit":
            original_headers, original_block = records[headers["WARC-Refers-To"]]
            digest = hashlib.sha256(original_block.removeprefix(block)).hexdigest()
            assert headers["WARC-Payload-Digest"] == f"sha256:{digest}"
            assert (
                headers["WARC-Refers-To-Target-URI"]
                == original_headers["WARC-Target-URI"]
            )

    # Simulate a duplicate file left behind by a failed task.
    (tmp_path / "stray.warc.gz").write_bytes(
        next(tmp_path.glob("*.warc.gz")).read_bytes()
    )
    restored_df = resolve_revisits(
        read_records(spark, str(tmp_path)), with_payloads=True
    )
    expected = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert_same_rows(restored_df.select("page_id", "payload"), expected)
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages_df, str(tmp_path))


def make_external_warc_record(record_type, url, payload, digest):
    block = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nWARC-Payload-Digest: {digest}"
        f"\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_deduplicates_external_archives(spark, tmp_path):
    source_dir = tmp_path / "old crawl"
    target_dir = tmp_path / "new"
    payload = b"\xff\x00" * 100
    source_dir.mkdir()
    (source_dir / "1.warc").write_bytes(
        make_external_warc_record("request", "a", b"", "")
        + make_external_warc_record("response", "a", payload, "sha1:A")
    )
    later_records = [
        ("response", "b", payload, "sha1:A"),
        ("revisit", "c", b"", "sha1:A"),
    ]
    later_records += [("revisit", "orphan", b"", "sha1:B")]
    (source_dir / "2.warc.gz").write_bytes(
        b"".join(gzip.compress(make_external_warc_record(*r)) for r in later_records)
    )
    unresolved_df = deduplicate_archives(spark, str(source_dir), str(target_dir))
    assert [row.url for row in unresolved_df.collect()] == ["orphan"]
    assert_same_rows(
        read_records(spark, str(target_dir)).select("url", "record_type", "payload"),
        [("a", "response", payload), ("b", "revisit", b""), ("c", "revisit", b"")],
    )


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_external_warc_record("response", "a", b"x" * 50, "")[:-20]
    )
    with pytest.raises(Exception, match="cut short"):
        read_records(spark, str(tmp_path)).collect()


def test_handles_ties_duplicates_null_ids_and_column_conflicts(spark, tmp_path):
    rows = [(None, "a"), (2, "b"), (2, "b"), (2, "c")]
    pages_df = make_df(
        spark, "page_id url html payload", [(*row, "x" * 100, "y") for row in rows]
    )
    write_archives(pages_df, str(tmp_path))
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    assert_same_rows(
        resolved_df.select("page_id", "url", "refers_to"),
        [(None, "a", 2), (2, "b", None), (2, "b", None), (2, "c", 2)],
    )
