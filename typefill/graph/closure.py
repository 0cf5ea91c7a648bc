"""Transitive closure of a directed graph of terms, such as a class hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import skew_join
from typefill.execution.scratch import ScratchDir, StagedTable


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return `(source, target, distance)` for distinct nodes connected via `(source, target)` edges.

    Uses path doubling: a shortest path longer than all known paths is one of the longest known
    paths followed by another known path, so each iteration doubles the distance covered.
    Cycles are allowed.
    """
    scratch = ScratchDir(edges.sparkSession)

    def stage_shortest_paths(paths: DataFrame) -> StagedTable:
        grouped = paths.filter(F.col("source") != F.col("target")).groupBy(
            "source", "target"
        )
        return scratch.stage(
            grouped.agg(F.min("distance").alias("distance")), longest=F.max("distance")
        )

    closure = stage_shortest_paths(edges.withColumn("distance", F.lit(1)))
    max_distance = 1
    while closure.measures["longest"] == max_distance:
        heads = closure.rows.filter(F.col("distance") == max_distance).toDF(
            "source", "via", "head"
        )
        tails = closure.rows.toDF("via", "target", "tail")
        extended_paths = skew_join(
            heads, tails, ["via"], at_most=closure.n_rows
        ).select("source", "target", (F.col("head") + F.col("tail")).alias("distance"))
        previous = closure
        closure = stage_shortest_paths(closure.rows.union(extended_paths))
        scratch.discard(previous)
        max_distance *= 2
    return closure.rows
