"""Cluster resources by the similarity of their link profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable, skew_join
from typefill.execution.scratch import ScratchDir, materialize, stage
from typefill.learning.features import with_direction
from typefill.vocabulary import RESOURCE_KEY

# Bias dimension, set to 1 for every point and to -||c||^2 / 2 for every centroid c. This makes the
# nearest centroid the one with the largest dot product.
_OFFSET_AXIS = 0


def _explode_vectors(points: DataFrame) -> DataFrame:
    offset = F.struct(
        F.lit(_OFFSET_AXIS).cast("long").alias("axis"), F.lit(1.0).alias("value")
    )
    return points.select("*", F.inline(F.array_append("vector", offset))).drop("vector")


def _compute_centroids(assigned_points: DataFrame, scratch: ScratchDir) -> LookupTable:
    """Return each cluster's weighted mean as sparse `(cluster_id, axis, centre, total)` rows."""
    cluster_window = Window.partitionBy("cluster_id")
    is_offset = F.col("axis") == _OFFSET_AXIS
    cluster_size = F.sum(F.when(is_offset, F.col("total"))).over(cluster_window)
    squared_norm = F.sum(F.when(~is_offset, F.col("mean") * F.col("mean"))).over(
        cluster_window
    )
    centroid = F.when(is_offset, -squared_norm / 2).otherwise(F.col("mean"))
    return LookupTable.measure(
        _explode_vectors(assigned_points)
        .groupBy("cluster_id", "axis")
        .agg(F.sum(F.col("n") * F.col("value")).alias("total"))
        .withColumn("mean", F.col("total") / cluster_size)
        .select("cluster_id", "axis", centroid.alias("centre"), "total"),
        scratch,
    )


def _assign_clusters(points: DataFrame, centroids: LookupTable) -> DataFrame:
    """Assign each point to its nearest centroid and return `(direction, cluster_id)`."""
    return (
        centroids.join(_explode_vectors(points), ["axis"])
        .groupBy("direction", "cluster_id")
        .agg(F.sum(F.col("value") * F.col("centre")).alias("closeness"))
        .groupBy("direction")
        .agg(
            F.max_by("cluster_id", F.struct("closeness", "cluster_id")).alias(
                "cluster_id"
            )
        )
    )


def _compute_inertia(centroids: LookupTable) -> float:
    """Return the within-cluster sum of squared distances, assuming unit-length points."""
    offsets = centroids.rows.filter(F.col("axis") == _OFFSET_AXIS)
    return (
        offsets.agg(F.sum(F.col("total") * (1 + 2 * F.col("centre")))).first()[0] or 0.0
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 20, tolerance: float = 1e-3
) -> DataFrame:
    """Run k-means on L2-normalized link counts across all editions.

    Returns `(lang, resource, cluster_id)`. Iteration stops when the relative decrease in inertia is
    at most `tolerance`. Identical profiles are collapsed into one weighted point, and the k most
    frequent are the initial centroids, so the result is deterministic. Vectors stay sparse
    regardless of the number of predicates.
    """
    resources = stage(
        with_direction(profiles).select(*RESOURCE_KEY, "direction", "vector")
    )
    with ScratchDir(profiles.sparkSession) as scratch:
        profile_counts = resources.rows.groupBy("direction", "vector").agg(
            F.count("*").alias("n")
        )
        points = scratch.keep(profile_counts)
        seeds = (
            points.orderBy(F.desc("n"), "direction")
            .limit(k)
            .agg(
                F.sort_array(F.collect_list(F.struct("n", "vector")), asc=False).alias(
                    "seeds"
                )
            )
            .select(F.posexplode("seeds").alias("cluster_id", "seed"))
            .select("cluster_id", "seed.*")
        )
        centroids, inertia = _compute_centroids(seeds, scratch), math.inf
        while True:
            centroids = _compute_centroids(
                points.join(_assign_clusters(points, centroids), "direction"), scratch
            )
            previous_inertia, inertia = inertia, _compute_inertia(centroids)
            if previous_inertia - inertia <= tolerance * abs(inertia):
                break
        clusters = materialize(_assign_clusters(points, centroids))
    members = resources.rows.drop("vector")
    assigned = skew_join(members, clusters, ["direction"], at_most=resources.n_rows)
    return assigned.select(*RESOURCE_KEY, "cluster_id")
