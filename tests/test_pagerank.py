"""Test block-partitioned PageRank against an iterative reference implementation."""

import random

import pytest

from tests import brute_force
from tests.support import parse_rows, make_input_df
from typefill.execution.joins import ROWS_PER_SALT_BUCKET
from typefill.graph.pagerank import pagerank


def assert_ranks(spark, edges, n_iterations, **options):
    graph = make_input_df(spark, "graph_edges", edges), make_input_df(
        spark, "type_assertions", []
    )
    ranks = pagerank(*graph, n_iterations, **options).collect()
    expected = brute_force.pagerank(edges, n_iterations)
    assert len(ranks) == len(expected)
    assert {row[:2]: row.importance for row in ranks} == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_iteration_shuffles_only_rank_contributions(spark, shuffles):
    other_shuffle_counts = []
    for n_iterations in (1, 3):
        assert_ranks(
            spark,
            parse_rows("a p b, a q b, b p c, c p a, c p c, c p d, e p a"),
            n_iterations,
        )
        shuffle_columns = shuffles()
        other_shuffle_counts.append(
            sum(
                columns != {"block", "sender", "amounts"} for columns in shuffle_columns
            )
        )
    assert (
        other_shuffle_counts[0] == other_shuffle_counts[1]
        and sum("amounts" in columns for columns in shuffle_columns) == 3
    )


def test_skewed_graph_matches_reference_with_small_blocks(spark):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set(ROWS_PER_SALT_BUCKET[0], 8)
    endpoints = [
        (int(40 * rng.random() ** 4), int(40 * rng.random() ** 2)) for _ in range(250)
    ]
    edges = [("en", f"n{source}", "p", f"n{target}") for source, target in endpoints]
    assert_ranks(session, edges + parse_rows("n0 p n1", "de"), 6, links_per_block=20)
