"""Scoring from stored statistics scales its task count with the number of candidates."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    list_data_files,
    get_reference_sql,
    write_tables,
)
from typefill.operators import scoring
from typefill.queries import inference


@pytest.fixture
def data_dir(tmp_path, monkeypatch):
    """Write 300 resources with four candidate types each, targeting about 25 resources per task."""
    monkeypatch.setattr(scoring, "NOMINEES_PER_TASK", 250)
    return write_tables(
        tmp_path / "graph",
        graph_edges=[("en", f"s{n}", "p", "o") for n in range(300)],
        type_assertions=[
            ("en", f"s{n}", f"T{k}") for n in range(280) for k in range(4)
        ],
        language_editions=[("en", "s")],
    )


def test_export_limits_candidates_per_scoring_task(spark, data_dir, tmp_path):
    query = inference.export_all_editions
    lines_df = query(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(lines_df.toArrow(), data_dir, get_reference_sql(query))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(tmp_path / "out" / "scores")
    ]
    assert sum(row_counts) == 1200 and max(row_counts) <= 200


def test_accept_untyped_limits_candidates_per_scoring_task(spark, data_dir):
    query = inference.accept_untyped
    with mock.patch.object(
        scoring, "accept_untyped", wraps=scoring.accept_untyped
    ) as accept_spy:
        assert_matches_sql(
            query(spark, data_dir).toArrow(), data_dir, get_reference_sql(query)
        )
    partition_counts_df = (
        accept_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    )
    row_counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(row_counts) == 1200 and max(row_counts) <= 200
