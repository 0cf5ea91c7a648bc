"""Graph structure queries: redirect chains, connected components, distances and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.graph import components, distances, pagerank, redirects
from typefill.queries.definitions import resolved_redirects_sql
from typefill.sources.tables import read_graph, read_table


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target."""
    return redirects.resolve_redirects(
        read_table(spark, data_dir, "resource_redirects")
    )


RESOLVE_REDIRECTS_SQL = (
    f"WITH {resolved_redirects_sql('resource_redirects')} SELECT * FROM resolved"
)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resources connected by language links and flag inconsistent clusters."""
    return components.identity_clusters(read_table(spark, data_dir, "language_links"))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each edition's connected components, including those with no typed resources."""
    return components.component_summary(*read_graph(spark, data_dir))


def distance_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest typed resource and its hop distance for each untyped resource."""
    return distances.find_nearest_typed(*read_graph(spark, data_dir))


def rank_untyped_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each untyped resource so the most central can be prioritized."""
    ranked = pagerank.pagerank(*read_graph(spark, data_dir))
    return ranked.filter(~F.col("is_typed")).drop("is_typed")
