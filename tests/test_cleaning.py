"""Tests that graph cleaning avoids unnecessary shuffles."""

from unittest import mock

from tests.support import assert_same_rows, parse_rows, make_input_df
from typefill.execution.joins import BROADCAST_LIMIT
from typefill.operators.profiles import explode_assertions, build_profiles
from typefill.plans import completion


def test_rows_without_aliases_skip_shuffle_join(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT[0], 0)
    canonical_edges = [("en", f"s{n}", "p", f"o{n}") for n in range(200)]
    edges = make_input_df(
        session,
        "graph_edges",
        canonical_edges * 2 + parse_rows("a p o0, s1 p b, a p b"),
    )
    assertions = make_input_df(
        session, "type_assertions", parse_rows("a T, s0 T, s2 T")
    )
    redirects = make_input_df(session, "resource_redirects", parse_rows("a s0, b o1"))
    with mock.patch.object(
        completion, "replace_aliases", wraps=completion.replace_aliases
    ) as replace_aliases_spy:
        cleaned = completion.clean_graph(edges, assertions, redirects, str(tmp_path))
    assert sum(call.args[0].count() for call in replace_aliases_spy.call_args_list) < 20
    assert_same_rows(cleaned[0], canonical_edges + parse_rows("s0 p o1"))
    assert_same_rows(cleaned[1], parse_rows("s0 T, s2 T"))


def test_deduplicated_assertions_skip_count_shuffle(spark, shuffles):
    edges = make_input_df(spark, "graph_edges", parse_rows("a p b"))
    assertions = make_input_df(
        spark, "type_assertions", [*parse_rows("a T, a U"), ("en", "b", None)]
    )
    profiles = build_profiles(edges, assertions, are_distinct=True)
    # One shuffle aggregates the link counts, and one merges them with the assertions.
    assert len(shuffles()) == 2
    assert_same_rows(
        explode_assertions(profiles), [("en", "a", "T", 1), ("en", "a", "U", 1)]
    )
