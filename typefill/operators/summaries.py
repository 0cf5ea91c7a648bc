"""Exact summary statistics for a graph: degrees, link patterns and type coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable, skew_join
from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import materialize, stage
from typefill.functions.buckets import power_of_two_floor
from typefill.operators.profiles import build_type_sets
from typefill.operators.rows import filter_complete_edges
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    EDGE_KEY,
    RESOURCE_KEY,
    DIRECTION_OUTGOING,
)


def compute_degree_histogram(endpoints: DataFrame) -> DataFrame:
    """Count typed and untyped resources per edition in power-of-two degree buckets."""
    degree_from = power_of_two_floor(F.col("degree")).alias("degree_from")
    return endpoints.groupBy("lang", "is_typed", degree_from).agg(
        F.count("*").alias("n_resources"),
        F.sum("degree").alias("n_ends"),
        F.max("degree").alias("max_degree"),
    )


def count_type_links(edges: DataFrame, assertions: DataFrame) -> DataFrame:
    """Count edges by subject type, predicate and object type, using '' for untyped endpoints.

    Many resources have the same type set, so edges are pre-aggregated by type set. The counts are
    then expanded to individual types, one endpoint at a time.
    """
    set_key = F.unhex(F.md5(F.to_json("types")))
    edge_counts, resources = run_concurrently(
        edges.sparkSession,
        lambda: stage(
            filter_complete_edges(edges)
            .groupBy(EDGE_KEY)
            .agg(F.count("*").alias("n_edges"))
        ),
        lambda: materialize(build_type_sets(assertions).withColumn("set_key", set_key)),
    )
    type_lookup = LookupTable.measure(
        resources.select("set_key", F.explode("types").alias("type")).distinct()
    )

    def join_type_set(df: DataFrame, endpoint: str) -> DataFrame:
        type_sets = resources.select(
            "lang", F.col("resource").alias(endpoint), "set_key"
        )
        joined = skew_join(
            df,
            type_sets,
            ["lang", endpoint],
            "left",
            edge_counts.n_rows,
            keys_from=edge_counts.rows,
        )
        return joined.withColumnRenamed("set_key", f"{endpoint}_set")

    def sum_edge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(df.drop("n_edges").columns).agg(
            F.sum("n_edges").alias("n_edges")
        )

    def expand_type_set(df: DataFrame, endpoint: str) -> DataFrame:
        joined = type_lookup.join(
            df.withColumnRenamed(f"{endpoint}_set", "set_key"), ["set_key"], "left"
        )
        with_type = joined.withColumn(f"{endpoint}_type", F.coalesce("type", F.lit("")))
        return sum_edge_counts(with_type.drop("set_key", "type"))

    set_links = join_type_set(
        join_type_set(edge_counts.rows, "subject"), "object"
    ).drop("subject", "object")
    type_links = expand_type_set(
        expand_type_set(sum_edge_counts(set_links), "subject"), "object"
    )
    return type_links.select(
        "lang", "subject_type", "predicate", "object_type", "n_edges"
    )


def predicate_signatures(profiles: DataFrame) -> DataFrame:
    """Group subjects by their set of outgoing predicates and count resources and types."""
    outgoing = F.filter("ends", lambda entry: entry["outin"] == DIRECTION_OUTGOING)[
        "predicate"
    ]
    signature = F.array_join(F.sort_array(outgoing), " ").alias("signature")
    return (
        profiles.filter(F.array_contains("ends.outin", DIRECTION_OUTGOING))
        .select("lang", signature, "types")
        .select(
            "lang",
            "signature",
            F.posexplode_outer("types.type").alias("position", "type"),
        )
        .groupBy("lang", "signature")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_resources"),
            F.count_if(F.col("position").isNull()).alias("n_untyped"),
            F.count_distinct("type").alias("n_types"),
        )
    )


def compute_type_coverage(
    profiles: DataFrame, candidates: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Compute each edition's typed share of linked resources before and after inference."""
    baseline = (
        profiles.filter(F.col("degree") > 0)
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_resources"),
            F.count_if(~F.col("is_typed")).alias("n_untyped"),
        )
    )
    candidate_counts = (
        candidates.groupBy(RESOURCE_KEY)
        .agg(F.count_if(F.col("score") >= threshold).alias("n_accepted"))
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_with_candidate"),
            F.count_if(F.col("n_accepted") > 0).alias("n_completed"),
            F.sum("n_accepted").alias("n_new_pairs"),
        )
    )
    n_typed = F.col("n_resources") - F.col("n_untyped")
    return (
        baseline.join(candidate_counts, "lang", "left")
        .fillna(0)
        .withColumn("coverage_before", n_typed / F.col("n_resources"))
        .withColumn(
            "coverage_after", (n_typed + F.col("n_completed")) / F.col("n_resources")
        )
    )
