"""Test each query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_reference_sql, write_tables
from typefill.queries import catalog

QUERIES = catalog()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Together, these queries cover every salted join variant that replaces a broadcast or regular join.
QUERIES_WITH_SALTED_JOINS = [
    "complete_types_after_cleaning",
    "cross_language_agreement",
    "diff_releases",
    "disjoint_type_conflicts",
    "suspect_links",
    "type_link_summary",
    "untyped_evidence",
]


def run_queries_concurrently(spark, data_dir, query_names) -> dict[str, Future]:
    """Run queries in a thread pool, since one query on small tables leaves cores mostly idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def runs(request, spark, tables):
    """Run the queries selected for SQL comparison and return their futures by query name."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]
    return run_queries_concurrently(spark, tables, selected_names)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_its_sql(runs, tables, name):
    assert_matches_sql(runs[name].result(), tables, get_reference_sql(QUERIES[name]))


def test_results_match_sql_without_broadcast_joins(spark, tables, as_if_huge):
    for name, future in run_queries_concurrently(
        spark, tables, QUERIES_WITH_SALTED_JOINS
    ).items():
        assert_matches_sql(future.result(), tables, get_reference_sql(QUERIES[name]))


def test_complete_types_matches_sql_on_larger_graph(spark, test_data):
    query = QUERIES["complete_types"]
    data_dir = str(test_data / "sf0.01")
    assert_matches_sql(
        query(spark, data_dir).toArrow(), data_dir, get_reference_sql(query)
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    futures = run_queries_concurrently(spark, write_tables(tmp_path), QUERIES)
    outcomes = {
        name: fut.exception() or fut.result().num_rows for name, fut in futures.items()
    }
    assert {name: str(outcome) for name, outcome in outcomes.items() if outcome} == {}
