"""Input helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.scratch import ScratchDir
from typefill.operators.ingest import extract_decoded_statements
from typefill.operators.profiles import build_profiles, build_resource_profiles
from typefill.operators.rows import split_statements
from typefill.operators.scoring import infer_types
from typefill.operators.statistics import ContingencyTable
from typefill.plans.stored_scoring import fit_statistics
from typefill.sources.line_files import ReleaseFiles, write_lines_lossless
from typefill.sources.statistics_store import StatisticsStore
from typefill.sources.tables import read_graph, read_table
from typefill.vocabulary import SCORE_FLOOR


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if set, otherwise a scratch directory with the application's lifetime."""
    return output or ScratchDir(spark).folder


def build_graph_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_profiles(*read_graph(spark, data_dir))


def compute_graph_counts(spark: SparkSession, data_dir: str) -> ContingencyTable:
    """Build the contingency table as one lazy plan, for queries that do not reuse the profiles."""
    return ContingencyTable.of(build_resource_profiles(*read_graph(spark, data_dir)))


def infer_accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_types(build_graph_profiles(spark, data_dir))


def infer_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_types(build_graph_profiles(spark, data_dir), SCORE_FLOOR)


def fit_statistics_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> StatisticsStore:
    """Fit statistics on the input tables, write them to `output/statistics` and return the store."""
    store = StatisticsStore(spark, f"{resolve_output_dir(spark, output)}/statistics")
    fit_statistics(*read_graph(spark, data_dir), store)
    return store


def stage_table_as_files(
    spark: SparkSession, data_dir: str, table_name: str, compression: str = "none"
) -> ReleaseFiles:
    """Write a table of text lines to a scratch directory as release files."""
    lines = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if compression != "none" and len(lines.inputFiles()) < parallelism:
        # Compression costs far more than a shuffle, so repartition first if there are few files.
        indexed_lines = lines.withColumn("position", F.monotonically_increasing_id())
        lines = indexed_lines.repartitionByRange(parallelism, "lang", "position")
    return write_lines_lossless(lines, resolve_output_dir(spark), compression)


def read_graph_from_dumps(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the new release's edges and type assertions from `dump_lines`."""
    return split_statements(
        extract_decoded_statements(read_table(spark, data_dir, "dump_lines"))
    )
