"""Tests that compare the iterative graph algorithms with brute-force traversals."""

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    parse_rows,
    read_records,
    rows,
    make_input_df,
    write_tables,
)
from typefill.execution.scratch import ScratchDir
from typefill.graph import numbering
from typefill.graph.closure import transitive_closure
from typefill.graph.redirects import resolve_redirects
from typefill.queries import graph


def make_chain_edges(prefix, length):
    return [("xl", f"{prefix}{n}", "p", f"{prefix}{n + 1}") for n in range(length)]


@pytest.fixture(scope="module")
def shapes(tables, tmp_path_factory):
    """Write the base tables plus an edition with long chains, cycles and a sparse random graph."""
    rng = random.Random(3)
    edges = [
        *make_chain_edges("line", 300),
        *make_chain_edges("ring", 20),
        *make_chain_edges("island", 9),
        *parse_rows(
            "ring20 p ring0, ring0 p line7, island9 p island0, fork p line150", "xl"
        ),
        *[
            ("xl", f"t{rng.randrange(90)}", "p", f"t{rng.randrange(90)}")
            for _ in range(100)
        ],
    ]
    assertions = parse_rows("line0 T, line300 T, t1 T, t2 T, t3 T", "xl")
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        graph_edges=read_records(tables, "graph_edges") + edges,
        type_assertions=read_records(tables, "type_assertions") + assertions,
    )


@pytest.fixture
def iterations(monkeypatch):
    """Record `ScratchDir.stage` calls as a proxy for iterations, each of which stages a few tables."""
    stage_calls, original_stage = [], ScratchDir.stage

    def recording_stage(*args, **kwargs):
        stage_calls.append(None)
        return original_stage(*args, **kwargs)

    monkeypatch.setattr(ScratchDir, "stage", recording_stage)
    return stage_calls


def expected_components(data_dir):
    links = brute_force.edges_to_links(read_records(data_dir, "graph_edges"))
    typed_nodes = set(brute_force.types(read_records(data_dir, "type_assertions")))
    out_degrees = Counter(source for source, _ in links)
    return [
        (
            *min(nodes),
            len(nodes),
            len(nodes & typed_nodes),
            sum(out_degrees[node] for node in nodes),
        )
        for nodes in brute_force.find_components(links)
    ]


def expected_distances(data_dir):
    adjacency = brute_force.build_adjacency(
        brute_force.edges_to_links(read_records(data_dir, "graph_edges"))
    )
    typed_nodes = set(brute_force.types(read_records(data_dir, "type_assertions")))

    def find_nearest_typed(node):
        for hops, level in enumerate(brute_force.bfs_levels(adjacency, node)):
            if level & typed_nodes:
                return hops, min(level & typed_nodes)[1]
        return None, None

    return [(*node, *find_nearest_typed(node)) for node in set(adjacency) - typed_nodes]


def assert_ranks(result, data_dir):
    ranks = brute_force.pagerank(read_records(data_dir, "graph_edges"))
    typed_nodes = brute_force.types(read_records(data_dir, "type_assertions"))
    expected = {node: rank for node, rank in ranks.items() if node not in typed_nodes}
    actual = rows(result)
    assert len(actual) == len(expected)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_components_converge_quickly_on_long_chain(spark, shapes, iterations):
    assert_same_rows(graph.graph_components(spark, shapes), expected_components(shapes))
    assert len(iterations) < 40


def test_distances_converge_quickly_on_long_chain(spark, shapes, iterations):
    expected = expected_distances(shapes)
    assert ("xl", "fork", 151, "line0") in expected
    assert_same_rows(graph.distance_to_typed(spark, shapes), expected)
    assert len(iterations) < 40


def test_distances_converge_quickly_on_long_ladder_graph(spark, tmp_path, iterations):
    cross_edges = [("xl", f"left{n}", "p", f"right{n}") for n in range(301)]
    data_dir = write_tables(
        tmp_path,
        graph_edges=make_chain_edges("left", 300)
        + make_chain_edges("right", 300)
        + cross_edges,
        type_assertions=parse_rows("left0 T", "xl"),
    )
    expected = [("xl", f"left{n}", n, "left0") for n in range(1, 301)]
    expected += [("xl", f"right{n}", n + 1, "left0") for n in range(301)]
    assert_same_rows(graph.distance_to_typed(spark, data_dir), expected)
    assert len(iterations) < 50


def test_pagerank(spark, shapes):
    assert_ranks(graph.rank_untyped_resources(spark, shapes), shapes)


def test_identity_clusters(spark, tables):
    links = [
        (row[:2], row[2:]) for row in read_records(tables, "language_links") if all(row)
    ]
    expected = [
        (*node, *min(nodes), len(nodes), len({lang for lang, _ in nodes}) < len(nodes))
        for nodes in brute_force.find_components(links)
        for node in nodes
    ]
    assert_same_rows(graph.identity_clusters(spark, tables), expected)


@pytest.fixture
def hubs(tmp_path):
    hub_edges = [
        edge
        for n in range(30)
        for edge in parse_rows(f"hub p out{n}, in{n} p hub, out{n} p end")
    ]
    edges = hub_edges + parse_rows("typed p near, near p in0, apart p away")
    return write_tables(
        tmp_path, graph_edges=edges, type_assertions=parse_rows("typed T")
    )


def test_hubs_are_salted_without_changing_results(spark, hubs, as_if_huge):
    assert_same_rows(graph.graph_components(spark, hubs), expected_components(hubs))
    assert_same_rows(graph.distance_to_typed(spark, hubs), expected_distances(hubs))
    assert_ranks(graph.rank_untyped_resources(spark, hubs), hubs)


def test_hash_collisions_do_not_merge_resources(spark, hubs, monkeypatch):
    monkeypatch.setattr(numbering, "HASH_BITS", 6)
    assert_same_rows(graph.distance_to_typed(spark, hubs), expected_distances(hubs))


def test_resolves_long_redirect_chains_and_leaves_cycles_unresolved(spark, iterations):
    redirects = [
        ("xl", source, target)
        for _, source, _, target in make_chain_edges("r", 70)
        + make_chain_edges("c", 40)
    ]
    resolved_df = resolve_redirects(
        make_input_df(
            spark, "resource_redirects", redirects + parse_rows("c40 c30", "xl")
        )
    )
    expected_acyclic = [("xl", f"r{n}", "r70", 70 - n) for n in range(70)]
    assert_same_rows(
        resolved_df, expected_acyclic + [("xl", f"c{n}", None, None) for n in range(41)]
    )
    assert len(iterations) < 12


def test_transitive_closure_finds_shortest_distances_in_cycle(spark):
    edges = spark.range(19).selectExpr("id AS source", "(id + 1) % 19 AS target")
    expected = [(a, b, (b - a) % 19) for a in range(19) for b in range(19) if a != b]
    assert_same_rows(transitive_closure(edges), expected)
