"""Approximate queries that trade a known error margin for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typefill.operators import estimates
from typefill.operators.profiles import explode_assertions
from typefill.operators.scoring import score
from typefill.operators.statistics import Model
from typefill.queries.definitions import LOADED_CTES
from typefill.queries.inputs import build_graph_profiles
from typefill.sources.tables import read_graph, read_table


def approx_graph_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subject, object and resource counts per predicate and edition."""
    return estimates.estimate_cardinalities(read_table(spark, data_dir, "graph_edges"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles per type, separately for asserted and unasserted pairs."""
    profiles = build_graph_profiles(spark, data_dir)
    scores = score(profiles, Model.fit(profiles))
    return estimates.estimate_score_quantiles(scores, explode_assertions(profiles))


def approx_hub_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose in-degree is at least 0.2% of their edition's edge count."""
    return estimates.find_hub_objects(read_table(spark, data_dir, "graph_edges"))


APPROX_HUB_RESOURCES_SQL = f"""
    WITH {LOADED_CTES}
    SELECT lang, object AS resource, count(*) AS in_degree,
           sum(count(*)) OVER (PARTITION BY lang)::BIGINT AS n_edges
    FROM edges
    GROUP BY lang, object
    QUALIFY in_degree * 500 >= n_edges"""


def sampled_type_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate type distributions from a sample of about 1,000 links per predicate."""
    return estimates.estimate_type_distributions(*read_graph(spark, data_dir))
