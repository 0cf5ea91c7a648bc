"""Batches with too many keys to broadcast must not shuffle the entire stored graph."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_change_row,
    parse_rows,
    rows,
    make_input_df,
)
from typefill.execution import key_filter
from typefill.execution.key_filter import BloomKeyFilter
from typefill.plans.incremental import StoredStatements
from typefill.sources import batch_table
from typefill.sources.tables import TYPE_PREDICATE

EDGES = [("en", f"s{n}", "p", "o") for n in range(300)] + parse_rows("s1 p o, s2 p o")


@pytest.fixture
def statements(spark, shuffles, as_if_huge, monkeypatch, tmp_path):
    monkeypatch.setattr(batch_table, "_ROWS_PER_PIECE", 10)
    store = StoredStatements(spark, str(tmp_path), TYPE_PREDICATE)
    store.seed(
        make_input_df(spark, "graph_edges", EDGES),
        make_input_df(spark, "type_assertions", []),
        "first",
    )
    return store


@pytest.fixture
def feed(spark):
    changes = [
        make_change_row(1, "delete", "s1 p o", 0),
        make_change_row(2, "add", "new p o", 0),
    ]
    return make_input_df(spark, "triple_changes", changes)


@pytest.mark.parametrize(
    "max_words, most_candidates", [(key_filter.MAX_WORDS, 1000), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_words, most_candidates
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    keys_df = spark.range(10_000).select("id", F.nullif("id", F.lit(0)).alias("key"))
    splits = BloomKeyFilter.of(keys_df.filter("id % 50 = 0").select("key")).split(
        keys_df
    )
    candidate_ids, excluded_ids = ([row_id for row_id, _ in rows(df)] for df in splits)
    assert sorted(candidate_ids + excluded_ids) == list(range(10_000))
    assert (
        set(range(0, 10_000, 50)) <= set(candidate_ids)
        and len(candidate_ids) <= most_candidates
    )


def test_release_is_shuffled_once_and_looked_up_by_bucket(statements, shuffles, feed):
    assert sum("object" in columns for columns in shuffles()) == 1
    statements.merge(feed)
    diff_df = statements.differences(0).select("subject", "copies")
    assert_same_rows(diff_df, [("s1", -2), ("new", 1)])


def test_unchanged_statements_bypass_merge(statements, feed):
    statements.merge(feed)
    upsert = statements.states._upsert
    combine_spy = mock.Mock(wraps=upsert.combine)
    statements.states._upsert = upsert._replace(combine=combine_spy)
    expected = [(f"s{n}", 1 + (n == 2)) for n in range(300) if n != 1] + [("new", 1)]
    assert_same_rows(statements.present().select("subject", "copies"), expected)
    assert combine_spy.call_args.args[0].count() < 30
