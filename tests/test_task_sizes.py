"""Tables larger than the target task size are split into more tasks without changing results."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, get_reference_sql, write_tables
from typefill.execution.task_sizes import TASK_BYTES
from typefill.queries import catalog
from typefill.sources.tables import read_table

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

QUERIES = [
    "score_all_resources",
    "export_all_editions",
    "materialize_superclasses",
    "accept_untyped",
    "cross_validate_by_type",
    "diff_releases",
    "table_quality_audit",
    "write_csv",
    "merge_inferred_types",
    "predicate_frequencies",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("graph"),
        graph_edges=[("en", f"s{n}", f"p{n % 3}", f"o{n % 7}") for n in range(900)],
        type_assertions=[("en", f"s{n}", f"T{n % 3}") for n in range(800)],
        ontology_axioms=[("T0", "subclass_of", "T1")],
        dump_lines=[("en", "properties", "<s1> <p1> <o2> .")],
        language_editions=[("en", "s")],
    )


@pytest.fixture
def session(spark):
    """Return a session with a 2 KiB target task size, so small tables span multiple tasks."""
    test_session = spark.newSession()
    test_session.conf.set(TASK_BYTES[0], 2048)
    test_session.conf.set("spark.sql.shuffle.partitions", 1)
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return test_session


def test_scan_and_shuffle_partition_counts_scale_with_table_size(session, tmp_path):
    max_partition_rows = []
    for n_edges in (3000, 9000):
        records = [("en", f"s{n}", "p", "o") for n in range(n_edges)]
        input_dir = write_tables(tmp_path / str(n_edges), graph_edges=records)
        edges_path = f"{input_dir}/graph_edges.parquet"
        pq.write_table(pq.read_table(edges_path), edges_path, row_group_size=100)
        edges_df = read_table(session, input_dir, "graph_edges")
        row_count_dfs = [
            df.groupBy(F.spark_partition_id()).count()
            for df in (edges_df, edges_df.distinct())
        ]
        max_partition_rows.append(
            [df.agg(F.max("count")).first()[0] for df in row_count_dfs]
        )
    assert all(after < 2 * before for before, after in zip(*max_partition_rows))


def test_preserves_user_configured_max_partition_bytes(session, data_dir):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "64m")
    read_table(session, data_dir, "graph_edges")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"


def test_small_table_does_not_change_session_config(session, data_dir):
    read_table(session, data_dir, "language_editions")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_with_small_tasks(session, data_dir, name):
    query = catalog()[name]
    assert_matches_sql(
        query(session, data_dir).toArrow(), data_dir, get_reference_sql(query)
    )
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "2048"
