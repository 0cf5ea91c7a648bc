"""Attribute inferred types to the assertions they were learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.scratch import materialize
from typefill.operators import scoring
from typefill.operators.profiles import explode_assertions, filter_typed, filter_untyped
from typefill.operators.statistics import ContingencyTable, Model
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    EDITION_KEY,
    PREDICATE_DIRECTION_KEY,
    RESOURCE_TYPE_KEY,
    RESOURCE_KEY,
)


def _compute_link_influence(profiles: DataFrame, threshold: float) -> DataFrame:
    """Compute one typed link's contribution to accepted pairs per type, predicate and direction."""
    counts = ContingencyTable(materialize(ContingencyTable.of(profiles).rows))
    model = Model.from_counts(counts)
    pair_window = Window.partitionBy(RESOURCE_TYPE_KEY)
    total_vote = F.sum(scoring.vote()).over(pair_window)
    total_weight = F.sum(scoring.vote_weight()).over(pair_window)
    link_counts = counts.rows.filter(F.col("type").isNull()).drop("type")
    n_inferred = F.sum("n_pairs").over(Window.partitionBy("lang", "type"))
    return (
        scoring.get_candidate_evidence(
            scoring.generate_candidates(filter_untyped(profiles), model, threshold),
            model,
        )
        .select(
            *RESOURCE_TYPE_KEY,
            *PREDICATE_DIRECTION_KEY,
            F.try_divide(scoring.vote_weight(), total_vote).alias("leverage"),
            (F.col("end_key") == F.min("end_key").over(pair_window)).alias(
                "is_first_vote"
            ),
            scoring.rounded_ratio(total_vote, total_weight).alias("score"),
        )
        .transform(scoring.accept, threshold)
        .groupBy("lang", "type", *PREDICATE_DIRECTION_KEY)
        .agg(
            F.sum("leverage").alias("leverage"),
            F.count_if("is_first_vote").alias("n_pairs"),
        )
        .join(link_counts, [*EDITION_KEY, *PREDICATE_DIRECTION_KEY])
        .withColumns(
            {"worth": F.col("leverage") / F.col("n"), "n_inferred": n_inferred}
        )
        .select("lang", "type", *PREDICATE_DIRECTION_KEY, "worth", "n_inferred")
    )


def compute_assertion_influence(
    profiles: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Compute how many of a type's `n_inferred` accepted pairs each assertion accounts for.

    An assertion raises its type's percentage for each (predicate, direction) of its resource, so
    it contributes to every vote from that key. `influence` is the sum of these contributions.
    Aggregating by key first avoids joining assertions to inferred resources. Assertions that share
    no key with an accepted resource are omitted.
    """
    assertions = explode_assertions(
        filter_typed(profiles).repartition(*RESOURCE_KEY), "ends"
    )
    links = assertions.select(*RESOURCE_TYPE_KEY, "copies", F.inline("ends"))
    return (
        LookupTable.measure(_compute_link_influence(profiles, threshold))
        .join(links, ["lang", "type", *PREDICATE_DIRECTION_KEY])
        .groupBy(RESOURCE_TYPE_KEY)
        .agg(
            F.sum(F.col("worth") * F.col("copies") * F.col("tf")).alias("influence"),
            F.max("n_inferred").alias("n_inferred"),
        )
    )
