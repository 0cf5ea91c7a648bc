"""Test that jobs avoid unnecessary shuffles."""

from unittest import mock

from tests.support import (
    assert_same_rows,
    make_change_row,
    parse_rows,
    make_input_df,
    write_tables,
)
from typefill.execution.scratch import ScratchDir
from typefill.operators.changes import build_initial_state
from typefill.plans import publication
from typefill.plans.incremental import StoredProfiles
from typefill.queries.estimates import approx_score_quantiles


def test_approx_quantiles_do_not_shuffle_scores(spark, shuffles, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    graph = {
        "graph_edges": parse_rows("a p o, b p o"),
        "type_assertions": parse_rows("a T"),
    }
    quantiles_df = approx_score_quantiles(session, write_tables(tmp_path, **graph))
    quantiles_df.explain("formatted")
    assert not any("score" in columns for columns in shuffles())
    assert_same_rows(
        quantiles_df,
        [("en", "T", is_known, 1, 0.5, 0.5, 0.5) for is_known in (False, True)],
    )


def test_stored_profiles_are_shuffled_once_per_update(spark, shuffles, tmp_path):
    graph = make_input_df(spark, "graph_edges", parse_rows("a p b")), make_input_df(
        spark, "type_assertions", []
    )
    profiles = StoredProfiles(spark, str(tmp_path))
    profiles.seed(*graph, "first")
    with ScratchDir(spark) as scratch:
        added_df = scratch.keep(build_initial_state(*graph))
        shuffles()
        _, updated_df = profiles.update(0, added_df, scratch)
    # One shuffle counts the changed links, and another merges those counts with the profiles.
    assert len(shuffles()) == 2
    assert_same_rows(updated_df.select("resource", "degree"), [("a", 2), ("b", 2)])


def test_changeset_merges_only_potentially_changed_statements(spark, tmp_path):
    edges_df = make_input_df(
        spark, "graph_edges", [("en", f"s{n}", "p", f"o{n}") for n in range(100)]
    )
    assertions_df = make_input_df(
        spark, "type_assertions", [("en", f"s{n}", "T") for n in range(99)]
    )
    feed_df = make_input_df(
        spark, "triple_changes", [make_change_row(1, "delete", "s99 p o99", 0)]
    )
    with mock.patch.object(
        publication, "apply_changes", wraps=publication.apply_changes
    ) as merge_spy:
        changeset_df = publication.export_changeset(
            edges_df, assertions_df, feed_df, str(tmp_path)
        )
    assert sum(df.count() for df in merge_spy.call_args.args[:2]) < 20
    assert_same_rows(changeset_df, [("en", "s99", "T", "delete", 0.99)])
