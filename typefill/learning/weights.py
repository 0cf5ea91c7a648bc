"""Fit vote weights to the known types."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.scratch import ScratchDir, materialize
from typefill.functions.iris import hash_term
from typefill.learning import kernels
from typefill.operators.profiles import filter_typed
from typefill.operators.statistics import Model
from typefill.vocabulary import EDITION_KEY, PREDICATE_DIRECTION_KEY

_DERIVATIVE_SCHEMA = (
    "lang string, axis bigint, loss double, slope double, curvature double"
)

# All weights are updated simultaneously, so each weight's step is damped and clipped.
_DAMPING = 0.5
_MAX_LOG_STEP = 2.0

# Absolute tolerance, so training stops even if the loss approaches 0 asymptotically.
_LOSS_EPSILON = 1e-6


def _shard_resources(resources: DataFrame, shard_counts: LookupTable) -> DataFrame:
    def hash_predicate_end(end: Column) -> Column:
        return hash_term("lang", end["predicate"], end["outin"])

    return shard_counts.join(resources, EDITION_KEY).select(
        "lang",
        F.pmod(F.xxhash64("resource"), "n_shards").alias("shard"),
        F.transform("ends", hash_predicate_end).alias("axes"),
        F.col("ends.tf").alias("tfs"),
        F.transform("types", lambda assertion: hash_term(assertion["type"])).alias(
            "labels"
        ),
    )


def _compute_derivatives(
    resources: DataFrame, votes: DataFrame, shard_counts: LookupTable
) -> DataFrame:
    """Return the edition's loss, gradient and curvature per predicate end, summed over shards."""
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    replicated_votes = shard_counts.join(votes, EDITION_KEY).withColumn(
        "shard", shard_ids
    )
    return (
        resources.groupBy("lang", "shard")
        .cogroup(replicated_votes.groupBy("lang", "shard"))
        .applyInPandas(kernels.loss_derivatives, _DERIVATIVE_SCHEMA)
        .groupBy("lang", "axis")
        .agg(*[F.sum(name).alias(name) for name in ("loss", "slope", "curvature")])
    )


def _next_weight(is_first_step: bool) -> Column:
    newton_step = F.coalesce(
        F.try_divide(-F.col("slope"), F.abs("curvature")), F.lit(0.0)
    )
    log_step = F.signum(newton_step) * F.least(
        _DAMPING * F.abs(newton_step), F.lit(_MAX_LOG_STEP)
    )
    updated = F.col("weight") * F.exp(log_step)
    # Duplicate assertions can push a percentage far above 1 and inflate its weight by peak^2, which
    # would take many steps to correct. Dividing by peak^4 on the first step inverts that factor.
    return (
        updated / F.pow(F.greatest("peak", F.lit(1.0)), 4) if is_first_step else updated
    )


def _has_converged(losses: list[float], tolerance: float) -> bool:
    """Return whether neither of the last two steps beat the best loss by a relative `tolerance`."""
    return (
        len(losses) > 2
        and min(losses[-2:]) >= (1 - tolerance) * min(losses[:-2]) - _LOSS_EPSILON
    )


def learn_weights(
    profiles: DataFrame,
    model: Model,
    tolerance: float = 0.005,
    resources_per_shard: int = 20_000,
) -> DataFrame:
    """Fit the vote weights and return `(lang, predicate, outin, base_weight, learned_weight)`.

    The loss is the squared error between scores and labels over all typed resources and types.
    Damped Gauss-Newton steps in log space keep the weights positive. Every step is evaluated on
    all typed resources and each edition keeps its best step, so its loss never increases. Training
    stops when the relative improvement over two steps is below `tolerance`.
    """
    typed_profiles = filter_typed(profiles)
    n_shards = F.ceil(F.count("*") / resources_per_shard).alias("n_shards")
    shard_counts = LookupTable.measure(typed_profiles.groupBy("lang").agg(n_shards))
    votes = model.votes.rows.withColumnsRenamed(
        {"end_key": "axis", "type_key": "label"}
    )
    percentages = votes.select("lang", "axis", "label", "percentage")
    weights = votes.groupBy("lang", "axis", *PREDICATE_DIRECTION_KEY).agg(
        F.max("weight").alias("weight"), F.max("percentage").alias("peak")
    )
    trials, losses = [], []
    with ScratchDir(profiles.sparkSession) as scratch:
        resources = scratch.keep(_shard_resources(typed_profiles, shard_counts))
        for step in count():
            weighted_votes = percentages.join(weights.select("axis", "weight"), "axis")
            derivatives = _compute_derivatives(resources, weighted_votes, shard_counts)
            trial = materialize(weights.join(derivatives, ["lang", "axis"]))
            trials.append(trial.withColumn("step", F.lit(step)))
            edition_losses = trial.groupBy("lang").agg(F.max("loss").alias("loss"))
            losses.append(edition_losses.agg(F.sum("loss")).first()[0] or 0.0)
            if _has_converged(losses, tolerance):
                break
            weights = trial.withColumn("weight", _next_weight(step == 0)).select(
                weights.columns
            )
    return (
        reduce(DataFrame.union, trials)
        .groupBy("lang", *PREDICATE_DIRECTION_KEY)
        .agg(
            F.min_by("weight", "step").alias("base_weight"),
            F.min_by("weight", F.struct("loss", "step")).alias("learned_weight"),
        )
    )
