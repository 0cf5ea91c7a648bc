"""Score candidate types for a resource by weighted voting over its links.

    score(r,t) = sum(tf * percentage * weight) / sum(tf * weight)

Both sums cover only the predicate-direction pairs of r that were observed with t, so pairs never
observed with the type do not lower its score. The score is undefined if all weights are zero.

A score is a weighted mean of percentages and cannot exceed their maximum. `score` uses this bound
to prune most votes without affecting results: a type is a candidate only if its percentage reaches
the minimum score for one of the resource's predicate-direction pairs, and votes are aggregated
only for candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.task_sizes import estimate_task_count
from typefill.functions.buckets import rounded
from typefill.functions.iris import hash_term
from typefill.functions.tuning import evaluate_once, sort_prefix
from typefill.operators.profiles import filter_untyped
from typefill.operators.statistics import Model
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    PREDICATE_DIRECTION_KEY,
    RESOURCE_TYPE_KEY,
    RESOURCE_KEY,
    SCORE_DIGITS,
    SCORE_FLOOR,
)

# Tolerance larger than the maximum rounding error of a score.
_ROUNDING_SLACK = 10.0 ** (1 - SCORE_DIGITS)

VOTES_PER_TASK = 2_000_000
NOMINEES_PER_TASK = 2_000_000

# Approximate memory cost of a frequency row during per-resource aggregation, in candidate entries.
_ROOM_OF_FREQUENCY = 6


def vote_weight() -> Column:
    return F.col("tf") * F.col("weight")


def vote() -> Column:
    return F.col("tf") * F.col("percentage") * F.col("weight")


def rounded_ratio(votes: Column, weights: Column) -> Column:
    return rounded(F.try_divide(votes, weights))


def get_all_evidence(frequencies: DataFrame, model: Model) -> DataFrame:
    """Return all votes, unpruned: frequencies joined with `type`, `percentage` and `weight`."""
    return model.votes.join(frequencies, [*model.by, *PREDICATE_DIRECTION_KEY]).drop(
        "end_key", "type_key"
    )


def _estimate_task_count(
    frequencies: DataFrame, model: Model, row_cost: Column, cost_per_task: int
) -> int:
    """Estimate the task count, costing each frequency by an aggregate of its `end_key`'s votes."""
    key_counts = frequencies.groupBy(
        hash_term(*model.by, *PREDICATE_DIRECTION_KEY).alias("end_key")
    ).count()
    key_costs = model.per_end(row_cost.alias("work")).join(key_counts, ["end_key"])
    return estimate_task_count(key_costs, F.col("count") * F.col("work"), cost_per_task)


def repartition_by_votes(
    frequencies: DataFrame, model: Model, votes_per_task: int = VOTES_PER_TASK
) -> DataFrame:
    """Repartition stored frequencies based on the number of votes `get_all_evidence` will produce.

    Each frequency fans out to one vote per type observed with its predicate and direction, so
    Spark's size-based splits are a poor estimate of the work. The votes are counted first instead.
    Partitions are sorted by predicate-direction hash so that identical vote lists compress well.
    """
    n_tasks = _estimate_task_count(frequencies, model, F.count("*"), votes_per_task)
    repartitioned = frequencies.repartition(n_tasks, *model.by, "resource")
    ordered = repartitioned.sortWithinPartitions(
        hash_term(*model.by, *PREDICATE_DIRECTION_KEY)
    )
    # Catalyst eliminates a sort below a join unless there is a generator between them.
    return ordered.withColumn("tf", evaluate_once(F.col("tf")))


def _keyed_ends(by: Sequence[str]) -> Column:
    def to_keyed_struct(entry: Column) -> Column:
        key = hash_term(*by, entry["predicate"], entry["outin"])
        return F.struct(key.alias("end_key"), entry["tf"].alias("tf"))

    return F.transform("ends", to_keyed_struct).alias("ends")


def _partition_by_resource(
    links: DataFrame, by: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Shuffle only `(*by, resource, end_key, tf)` by resource, exploding profiles afterwards."""
    resource_cols = [*by, "resource"]
    repartition_args = resource_cols if n_tasks is None else [n_tasks, *resource_cols]
    if "ends" in links.columns:
        profiles = links.select(*resource_cols, _keyed_ends(by)).repartition(
            *repartition_args
        )
        return profiles.select(*resource_cols, F.inline_outer("ends"))
    frequencies = links.select(
        *resource_cols, hash_term(*by, *PREDICATE_DIRECTION_KEY).alias("end_key"), "tf"
    )
    return frequencies.repartition(*repartition_args)


def _is_strong(min_score: float) -> Column:
    return F.col("percentage") >= min_score - _ROUNDING_SLACK


def generate_candidates(
    links: DataFrame, model: Model, min_score: float, n_tasks: int | None = None
) -> DataFrame:
    """Return one row per resource with its voting `ends`, `total_weight` and `candidates`.

    `links` can be profiles or frequencies. They are partitioned by resource before the model join,
    so with a broadcast model, votes are generated and aggregated without another shuffle.
    """
    candidate_lookup = model.per_end(
        F.max("weight").alias("weight"),
        F.collect_list(F.when(_is_strong(min_score), F.col("type_key"))).alias(
            "nominees"
        ),
    )
    return (
        candidate_lookup.join(
            _partition_by_resource(links, model.by, n_tasks), ["end_key"]
        )
        .groupBy(sort_prefix("resource"), *model.by, "resource")
        .agg(
            F.collect_list(F.struct("end_key", "tf")).alias("ends"),
            F.sum(vote_weight()).alias("total_weight"),
            F.array_distinct(F.flatten(F.collect_list("nominees"))).alias("candidates"),
        )
        .drop("sort_prefix")
    )


def generate_asserted_candidates(profiles: DataFrame) -> DataFrame:
    """Convert profiles to the `generate_candidates` format, with asserted types as candidates."""
    type_keys = F.transform("types", lambda assertion: hash_term(assertion["type"]))
    return profiles.select(
        *RESOURCE_KEY, "degree", _keyed_ends(["lang"]), type_keys.alias("candidates")
    )


def get_candidate_evidence(resources: DataFrame, model: Model) -> DataFrame:
    """Return the votes of each resource's `ends` for its `candidates`, keeping other columns."""
    exploded = (
        resources.withColumn("type_key", F.explode("candidates"))
        .select("*", F.inline("ends"))
        .drop("candidates", "ends")
    )
    votes = model.votes.reduced(lambda df: df.drop(*model.by))
    return votes.join(exploded, ["end_key", "type_key"])


def _score(
    links: DataFrame,
    model: Model,
    min_score: float,
    total: Column,
    n_tasks: int | None = None,
) -> DataFrame:
    means = (
        get_candidate_evidence(
            generate_candidates(links, model, min_score, n_tasks), model
        )
        .groupBy(*model.by, "resource", "type_key")
        .agg(F.try_divide(F.sum(vote()), total).alias("mean"))
        .filter(F.col("mean") >= min_score - _ROUNDING_SLACK)
    )
    with_type_names = model.type_names().join(means, ["type_key"])
    scores = with_type_names.select(
        *model.by, "resource", "type", rounded(F.col("mean")).alias("score")
    )
    return accept(scores, min_score)


def score(
    links: DataFrame,
    model: Model,
    min_score: float = SCORE_FLOOR,
    n_tasks: int | None = None,
) -> DataFrame:
    """Score profiles or frequencies as `(lang, resource, type, score)`, filtered by `min_score`."""
    return _score(links, model, min_score, F.sum(vote_weight()), n_tasks)


def score_stored(
    frequencies: DataFrame, model: Model, min_score: float = SCORE_FLOOR
) -> DataFrame:
    """Run `score` in fixed-size tasks, for frequencies that are cheap to rescan.

    Each task holds one running sum per resource and candidate. Spark's size-based splits are a
    poor estimate of that number, so the candidates are counted first.
    """
    row_cost = F.count_if(_is_strong(min_score)) + _ROOM_OF_FREQUENCY
    n_tasks = _estimate_task_count(frequencies, model, row_cost, NOMINEES_PER_TASK)
    return score(frequencies, model, min_score, n_tasks)


def score_fully_normalized(
    links: DataFrame, model: Model, min_score: float = SCORE_FLOOR
) -> DataFrame:
    """Normalize by total weight, so links never observed with a type lower its score."""
    return _score(links, model, min_score, F.max("total_weight"))


def score_evidence(evidence: DataFrame, *keep: str) -> DataFrame:
    """Aggregate votes into a score per resource-type pair; null if the total weight is zero."""
    pair_score = rounded_ratio(F.sum(vote()), F.sum(vote_weight()))
    return evidence.groupBy(*RESOURCE_TYPE_KEY, *keep).agg(pair_score.alias("score"))


def accept(scores: DataFrame, threshold: float = ACCEPT_THRESHOLD) -> DataFrame:
    """Return all pairs scoring at or above the threshold; a resource may have several."""
    return scores.filter(F.col("score") >= threshold)


def accept_untyped(
    scores: DataFrame, untyped_resources: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Filter scores to the accepted pairs of untyped resources."""
    return accept(scores, threshold).join(untyped_resources, RESOURCE_KEY, "left_semi")


def infer_types(profiles: DataFrame, min_score: float = ACCEPT_THRESHOLD) -> DataFrame:
    """Fit a model on the profiles and score the untyped resources among them."""
    return score(filter_untyped(profiles), Model.fit(profiles), min_score)
