"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from tests import brute_force, odd_rows
from tests.support import read_records, rows, run_sql, write_tables
from typefill.queries import estimates
from typefill.queries.inference import SCORE_ALL_RESOURCES_SQL
from typefill.queries.statistics import TYPE_DISTRIBUTIONS_SQL


@pytest.fixture(scope="module")
def larger(test_data, tmp_path_factory):
    """Write a dataset large enough to exercise sketches and sampling, with one heavily duplicated edge."""
    source_dir = str(test_data / "sf0.01")
    duplicate_edges = [("xa", "x:s1", "x:copied", "x:hub")] * 3000
    distinct_edges = [("xa", f"x:many{n}", "x:copied", "x:hub") for n in range(20_000)]
    return write_tables(
        tmp_path_factory.mktemp("larger"),
        graph_edges=read_records(source_dir, "graph_edges")
        + odd_rows.GRAPH_EDGES
        + duplicate_edges
        + distinct_edges,
        type_assertions=read_records(source_dir, "type_assertions")
        + odd_rows.TYPE_ASSERTIONS,
    )


def test_approx_cardinalities_are_within_tolerance(spark, larger):
    groups = defaultdict(list)
    edges = brute_force.drop_incomplete_records(read_records(larger, "graph_edges"))
    for lang, subject, predicate, object_ in edges:
        groups[lang, predicate].append((subject, object_))
        groups[lang, ""].append((subject, object_))

    actual = rows(estimates.approx_graph_cardinalities(spark, larger))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for lang, predicate, n_edges, *estimated in actual:
        subjects, objects = map(set, zip(*groups[lang, predicate]))
        exact = [len(subjects), len(objects), len(subjects | objects)]
        assert n_edges == len(groups[lang, predicate])
        assert estimated == pytest.approx(exact, rel=0.04, abs=1)


def test_approx_score_quantiles_are_within_tolerance(spark, tables):
    assertions = set(read_records(tables, "type_assertions"))
    groups = defaultdict(list)
    for lang, resource, type_, score in rows(run_sql(tables, SCORE_ALL_RESOURCES_SQL)):
        groups[lang, type_, (lang, resource, type_) in assertions].append(score)

    actual = rows(estimates.approx_score_quantiles(spark, tables))
    assert sorted(row[:3] for row in actual) == sorted(groups)
    for row in actual:
        scores, n = sorted(groups[row[:3]]), row[3]
        assert n == len(scores)
        for q, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            lower_bound = scores[max(math.floor((q - 0.01) * n), 1) - 1]
            upper_bound = scores[min(math.ceil((q + 0.01) * n) + 1, n) - 1]
            assert lower_bound - 2e-9 <= estimate <= upper_bound + 2e-9


def test_sampled_distributions_are_within_tolerance(spark, larger):
    exact = {row[:4]: row[4] for row in rows(run_sql(larger, TYPE_DISTRIBUTIONS_SQL))}
    actual = rows(estimates.sampled_type_distributions(spark, larger))
    edge_counts = {row[:2]: row[5] for row in actual}
    estimated = {row[:4]: row[4] for row in actual}

    assert set(estimated) <= set(exact)
    assert edge_counts["xa", "x:copied"] == 23_000
    for key, percentage in exact.items():
        tolerance = (
            {"abs": 1e-12}
            if edge_counts[key[:2]] <= 1000
            else {"abs": 0.06, "rel": 0.06}
        )
        assert estimated.get(key, 0) == pytest.approx(percentage, **tolerance), key
