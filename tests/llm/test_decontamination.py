import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows
from typefill.llm import queries
from typefill.llm.arrays import concat_ranges
from typefill.llm.decontamination import drop_contaminated, find_contamination
from typefill.llm.fm_index import FmIndex, build_suffix_array

SYMBOLS = st.lists(st.integers(0, 2), max_size=90)


def find_words(text):
    return list(
        re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text).decode())
    )


def brute_force_contamination(text, items, window):
    """Compute expected contamination by checking every benchmark n-gram at every position."""
    matches = find_words(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = [match[0] for match in find_words(item)]
        size = min(window, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    starts = [
        matches[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        matches[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        list(zip(starts, ends)),
    )


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_array_matches_naive_sort(symbols):
    text = [symbol + 1 for symbol in symbols] + [0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text)).tolist() == expected


@given(
    st.lists(SYMBOLS, max_size=4), st.lists(st.integers(0, 2), min_size=1, max_size=4)
)
@settings(deadline=None)
def test_fm_index_finds_all_matches_within_document_boundaries(docs, phrase):
    docs = [[0, 1, 2], *docs]
    index = FmIndex(
        np.array(sum(docs, [])), np.array([*map(len, docs)]), sample_every=5
    )
    rows = concat_ranges(
        *index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    )
    positions = [(doc, start) for doc in docs for start in range(len(doc))]
    expected = [
        n for n, (doc, i) in enumerate(positions) if doc[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize("window, shard_bytes", [(10, 1 << 22), (3, 700)])
def test_find_contamination_matches_brute_force(spark, window, shard_bytes):
    long_item = generate_text(1, 30)
    passage = " ".join(long_item.split()[4:22])
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (2, "two, words"),
        (3, "again " * 12),
    ]
    items += [
        (4, None),
        (5, "..."),
        (None, "한국어 русский"),
        (6, "never seen anywhere"),
    ]
    texts = EDGE_CASE_TEXTS + [
        f"é😀 {generate_text(2, 20)}; {passage.upper()}! {generate_text(3, 9)} two words {passage}",
        " ".join(long_item.split()[:9]),
        " ".join(long_item.split()[9:]),
        f"{generate_text(4, 20_000)} {long_item}",
        passage,
        passage,
    ]
    benchmark_df = make_df(spark, "item_id text", items)
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, window, "text", shard_bytes
    )
    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        *_, spans = expected = brute_force_contamination(text, items, window)
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            [*map(tuple, row.spans)],
        ) == expected
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        assert row.clean_text == text


def test_searches_all_blocks_of_large_benchmark(spark):
    benchmark_df = make_df(
        spark, "item_id text", [(n, f"item{n} says{n}") for n in range(9000)]
    )
    docs_df = make_documents_df(spark, ["item7 says7 item8999 says8999"])
    (row,) = find_contamination(docs_df, benchmark_df).collect()
    assert (row.item_ids, row.n_hit, len(row.spans)) == (["7", "8999"], 4, 1)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = make_df(
        spark,
        "doc_id text spans",
        [(1, "a b", "x"), (1, "a b", "x"), (None, "c", None)],
    )
    benchmark_df = make_df(spark, "item_id text n_hit", [(1, "A b", "x")])
    result_df = find_contamination(docs_df, benchmark_df)
    assert_same_rows(
        result_df.select("doc_id", F.size("spans")), [(1, 1), (1, 1), (None, 0)]
    )
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), [(None, "c", None)])
    assert_same_rows(drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_query_matches_reference_sql_without_shuffle(spark, test_data):
    data_dir = test_data / "sf0.001"
    result_df = queries.benchmark_overlap(spark, str(data_dir))
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("EvalPython") == 1
    )
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(result_df.select(expected.schema.names), expected)
