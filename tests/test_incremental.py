"""Tests that incremental updates match a full recompute regardless of how the change feed is batched."""

import pytest

from tests.support import (
    assert_same_rows,
    make_change_row,
    parse_rows,
    rows,
    stop_at,
    make_input_df,
)
from typefill.operators.changes import apply_changes
from typefill.operators.profiles import build_resource_profiles
from typefill.operators.rows import split_statements
from typefill.operators.statistics import ContingencyTable
from typefill.plans import incremental, publication, stored_scoring
from typefill.sources.batch_table import BatchTable, DifferentRelease
from typefill.sources.exports import read_ntriples
from typefill.sources.statistics_store import StatisticsStore
from typefill.sources.tables import TYPE_PREDICATE, read_graph
from typefill.vocabulary import RDF_TYPE

CHANGE_FEED = [
    make_change_row(1, "add", "e p x", 0),
    make_change_row(2, "delete", "e p x", 10),
    make_change_row(3, "add", "b p x", 0),
    make_change_row(4, "delete", "gone q far", 0),
    make_change_row(5, "delete", "gone a Rare", 0),
    make_change_row(6, "add", "u a T", 0),
    make_change_row(7, "add", "f p x", 0),
    make_change_row(8, "touch", "b p x", 0),
]


def graph(spark):
    return (
        make_input_df(
            spark,
            "graph_edges",
            parse_rows("b p x, b p x, c p x, d p x, u p x, gone q far"),
        ),
        make_input_df(spark, "type_assertions", parse_rows("b T, c T, d T, gone Rare")),
    )


def feed(spark, changes):
    return make_input_df(spark, "triple_changes", changes)


def make_updated_graph(spark):
    return apply_changes(*graph(spark), feed(spark, CHANGE_FEED), TYPE_PREDICATE)


def test_change_feed_handles_partial_late_and_duplicate_batches(spark, tmp_path):
    for batch in (CHANGE_FEED[1:], CHANGE_FEED[:1], CHANGE_FEED):
        merged_df = incremental.apply_change_feed(
            *graph(spark), feed(spark, batch), str(tmp_path), TYPE_PREDICATE
        )
    assert_same_rows(merged_df, make_updated_graph(spark))
    invalid_df = incremental.StoredStatements(spark, str(tmp_path)).invalid.read()
    assert rows(invalid_df.select("change_id")) == [(8,)]


def test_rejects_different_release(spark, tmp_path):
    (edges, assertions), changes = graph(spark), feed(spark, CHANGE_FEED)
    incremental.apply_change_feed(edges, assertions, changes, str(tmp_path))
    with pytest.raises(DifferentRelease):
        incremental.apply_change_feed(
            edges.distinct(), assertions, changes, str(tmp_path)
        )


def test_single_change_scans_small_fraction_of_stored_state(
    spark, tables, tmp_path, monkeypatch
):
    scanned_fractions = []
    original_lookup = BatchTable.lookup

    def recording_lookup(table, *args, **kwargs):
        matched_df = original_lookup(table, *args, **kwargs)
        seed_df = table.read(before=0)
        scanned_files = set(matched_df.inputFiles()) & set(seed_df.inputFiles())
        scanned_fractions.append(
            spark.read.parquet(*scanned_files).count() / seed_df.count()
        )
        return matched_df

    monkeypatch.setattr(BatchTable, "lookup", recording_lookup)
    batches = [feed(spark, CHANGE_FEED[:1])]
    incremental.refresh_statistics(*read_graph(spark, tables), batches, str(tmp_path))
    assert len(scanned_fractions) == 2 and max(scanned_fractions) < 0.2


def test_refresh_after_interruption_matches_full_refit(spark, tmp_path):
    def refresh(*change_batches):
        batch_dfs = [feed(spark, changes) for changes in change_batches]
        return incremental.refresh_statistics(
            *graph(spark), batch_dfs, str(tmp_path), TYPE_PREDICATE
        )

    def is_last_write(table, part, _):
        return table.path.endswith("/model") and part.number == 0

    with stop_at(BatchTable, "_write", is_last_write):
        refresh(CHANGE_FEED[1:4])
    model = refresh(CHANGE_FEED[:1] + CHANGE_FEED[3:6], CHANGE_FEED[2:])

    recomputed = ContingencyTable.of(
        build_resource_profiles(
            *split_statements(make_updated_graph(spark)), copies="copies"
        )
    )
    assert_same_rows(model, recomputed.weighted_distributions().select(model.columns))
    assert rows(model.select("type", "percentage")) == [("T", 0.8)]

    store = StatisticsStore(spark, f"{tmp_path}/store")
    incremental.RunningStatistics(spark, str(tmp_path)).save_to(store)
    assert rows(stored_scoring.score_untyped(store.load())) == [("en", "f", "T", 0.8)]
    assert_same_rows(
        store.load().untyped_resources.drop("resource_md5"), parse_rows("f, x")
    )


def test_changeset_exports_added_and_retracted_statements(spark, tmp_path):
    def export(changes):
        return publication.export_changeset(
            *graph(spark), feed(spark, changes), str(tmp_path), TYPE_PREDICATE
        )

    export(CHANGE_FEED)
    for subdir, resource in (("added", "f"), ("retracted", "u")):
        lines = rows(read_ntriples(spark, f"{tmp_path}/{subdir}"))
        assert lines == [("en", f"<{resource}> <{RDF_TYPE}> <T> .")]
    assert rows(export([])) == []
    assert rows(read_ntriples(spark, f"{tmp_path}/added")) == []
