"""Propagate types iteratively by feeding inferred types back in as assertions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution import filesystem
from typefill.execution.scratch import ScratchDir
from typefill.operators.profiles import build_resource_profiles, filter_untyped
from typefill.operators.scoring import score
from typefill.operators.statistics import ContingencyTable, Model
from typefill.vocabulary import ACCEPT_THRESHOLD, RESOURCE_KEY

_PAIRS = "lang string, resource string, type string, score double"


def _with_accepted(
    counts: ContingencyTable, profiles: DataFrame, accepted: DataFrame
) -> ContingencyTable:
    """Add the accepted types of untyped resources to the counts, without recounting links."""
    new_types = F.collect_list(F.struct("type", F.lit(1).cast("long").alias("copies")))
    types = accepted.groupBy(RESOURCE_KEY).agg(new_types.alias("types"))
    count_deltas = ContingencyTable.of(
        profiles.drop("types").join(types, RESOURCE_KEY)
    ).rows
    return ContingencyTable.summed(
        counts.rows.unionByName(count_deltas.filter(F.col("type").isNotNull()))
    )


def propagate_types(
    edges: DataFrame,
    assertions: DataFrame,
    output: str,
    max_iterations: int = 5,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Return accepted resource-type pairs with the iteration (`round_no`) that accepted them.

    Each iteration fits on the assertions plus all pairs accepted so far, then scores the remaining
    untyped resources. Results are checkpointed by input fingerprint and threshold, so an
    interrupted run resumes after its last completed iteration and different input starts over.
    """
    if max_iterations < 1:
        raise ValueError("At least one pass is needed")
    spark = edges.sparkSession
    row_hash = F.xxhash64(*RESOURCE_KEY, F.sort_array("ends"), F.sort_array("types"))
    results: list[DataFrame] = []
    with ScratchDir(spark) as scratch:
        profiles = scratch.stage(
            build_resource_profiles(edges, assertions), digest=F.bit_xor(row_hash)
        )
        run_dir = (
            f"{output}/input={profiles.measures['digest'] or 0}/threshold={threshold}"
        )
        counts = ContingencyTable(scratch.keep(ContingencyTable.of(profiles.rows).rows))
        untyped = filter_untyped(profiles.rows)
        for iteration in range(1, max_iterations + 1):
            if results:
                counts = ContingencyTable(
                    scratch.keep(_with_accepted(counts, untyped, results[-1]).rows)
                )
                untyped = scratch.keep(
                    untyped.join(results[-1], RESOURCE_KEY, "left_anti")
                )
            iteration_dir = f"{run_dir}/round_no={iteration}"
            if not filesystem.is_committed(spark, iteration_dir):
                accepted = score(untyped, Model.from_counts(counts), threshold)
                accepted.write.mode("overwrite").parquet(iteration_dir)
            stored_pairs = spark.read.schema(_PAIRS).parquet(iteration_dir)
            results.append(stored_pairs.withColumn("round_no", F.lit(iteration)))
            if stored_pairs.isEmpty():
                break
    return reduce(DataFrame.union, results)
