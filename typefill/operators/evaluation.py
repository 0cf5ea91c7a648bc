"""Evaluate type inference against known types that are excluded from training.

Metrics are computed on test pairs, `(lang, resource, type, score, is_true)`: every predicted or
asserted pair of a test resource. `score` is null for an asserted pair that was not predicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.functions import buckets
from typefill.functions.tuning import sort_prefix
from typefill.operators.profiles import filter_typed
from typefill.operators.scoring import score
from typefill.operators.statistics import ContingencyTable, Model
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    RESOURCE_TYPE_KEY,
    RESOURCE_KEY,
    SCORE_FLOOR,
)

THRESHOLD_PERCENTS = list(range(5, 100, 5))
DEFAULT_PERCENT = round(ACCEPT_THRESHOLD * 100)


def join_ground_truth(scores: DataFrame, test_profiles: DataFrame) -> DataFrame:
    """Build test pairs by joining scores with the asserted types of the test resources.

    Both sides have one row per resource and are joined on the partition columns used for scoring.
    This avoids reshuffling the scores and shuffles each resource once rather than once per type.
    """
    join_keys = [column for column in scores.columns if column in test_profiles.columns]
    score_map = F.map_from_entries(F.collect_list(F.struct("type", "score"))).alias(
        "scores"
    )
    predictions = (
        scores.groupBy(sort_prefix("resource"), *join_keys)
        .agg(score_map)
        .drop("sort_prefix")
    )
    ground_truth = test_profiles.select(
        *join_keys, F.col("types.type").alias("asserted")
    )
    asserted_types = F.coalesce("asserted", F.array())
    scored_types = F.coalesce(F.map_keys("scores"), F.array())
    return (
        predictions.join(ground_truth, join_keys, "full")
        .withColumn("type", F.explode(F.array_union(asserted_types, scored_types)))
        .select(
            *RESOURCE_TYPE_KEY,
            F.try_element_at("scores", "type").alias("score"),
            F.array_contains(asserted_types, F.col("type"))
            .eqNullSafe(True)
            .alias("is_true"),
        )
    )


def held_out(profiles: DataFrame) -> DataFrame:
    """Return the profiles of the typed resources in the holdout set."""
    return filter_typed(profiles).filter(buckets.is_held_out(F.col("resource")))


def score_holdout_pairs(
    profiles: DataFrame, min_score: float = SCORE_FLOOR
) -> DataFrame:
    """Return test pairs from a model fitted without the types or links of held-out resources."""
    model = Model.fit(profiles.filter(~buckets.is_held_out(F.col("resource"))))
    test_profiles = held_out(profiles)
    return join_ground_truth(score(test_profiles, model, min_score), test_profiles)


def cross_validate(
    profiles: DataFrame, min_score: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return test pairs with out-of-fold scores for all typed resources.

    Per-fold counts are computed in one pass. Each model is built by summing the other folds.
    """
    group_keys = ["lang", "fold"]
    profiles_with_fold = profiles.withColumn(
        "fold", buckets.assign_fold(F.col("resource"))
    )
    other_folds = F.array_remove(F.lit(list(range(buckets.N_FOLDS))), F.col("fold"))
    training_counts = ContingencyTable.of(
        profiles_with_fold, group_keys
    ).rows.withColumn("fold", F.explode(other_folds))
    models = Model.from_counts(ContingencyTable.summed(training_counts, group_keys))
    test_profiles = filter_typed(profiles_with_fold)
    return join_ground_truth(score(test_profiles, models, min_score), test_profiles)


def _outcome_counts(threshold: float) -> list[Column]:
    is_predicted = F.col("score") >= threshold
    return [
        F.count_if(is_predicted).alias("n_predicted"),
        F.count_if(is_predicted & F.col("is_true")).alias("n_correct"),
        F.count_if("is_true").alias("n_actual"),
    ]


def _with_precision_and_recall(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumns(
        {
            "precision": F.try_divide("n_correct", "n_predicted"),
            "recall": F.try_divide("n_correct", "n_actual"),
        }
    )


def _f1() -> Column:
    return F.try_divide(
        2 * F.col("n_correct"), F.col("n_predicted") + F.col("n_actual")
    )


def _count_outcomes_by_threshold(pairs: DataFrame, group_column: str) -> DataFrame:
    """Count outcomes at every threshold, using a histogram to avoid one pass per threshold."""
    level = buckets.count_thresholds_reached(
        F.col("score"), [p / 100 for p in THRESHOLD_PERCENTS]
    )
    is_predicted = F.col("level") > F.col("position")

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        pairs.groupBy(group_column, "is_true", level.alias("level"))
        .agg(F.count("*").alias("n"))
        .select(
            "*",
            F.posexplode(F.lit(THRESHOLD_PERCENTS)).alias("position", "threshold_pct"),
        )
        .groupBy(group_column, "threshold_pct")
        .agg(
            sum_counts_if(is_predicted).alias("n_predicted"),
            sum_counts_if(is_predicted & F.col("is_true")).alias("n_correct"),
            sum_counts_if(F.col("is_true")).alias("n_actual"),
        )
    )


def sweep_thresholds(pairs: DataFrame) -> DataFrame:
    """Compute precision and recall per edition at thresholds from 5% to 95%."""
    return _with_precision_and_recall(_count_outcomes_by_threshold(pairs, "lang"))


def find_best_thresholds(pairs: DataFrame) -> DataFrame:
    """Return each type's highest F1-maximizing threshold and its F1 at the default threshold."""
    return (
        _count_outcomes_by_threshold(pairs, "type")
        .filter(F.col("n_actual") > 0)
        .groupBy("type")
        .agg(
            F.max(F.struct(_f1().alias("f1"), "threshold_pct", "n_actual")).alias(
                "best"
            ),
            F.max(F.when(F.col("threshold_pct") == DEFAULT_PERCENT, _f1())).alias(
                "default_f1"
            ),
        )
        .select("type", "best.threshold_pct", "best.n_actual", "best.f1", "default_f1")
    )


def evaluate_by_type(
    pairs: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Compute true positives, false positives, false negatives and F1 per edition and type."""
    return (
        pairs.groupBy("lang", "type")
        .agg(*_outcome_counts(threshold))
        .filter(F.col("n_predicted") + F.col("n_actual") > 0)
        .select(
            "lang",
            "type",
            F.col("n_correct").alias("true_pos"),
            (F.col("n_predicted") - F.col("n_correct")).alias("false_pos"),
            (F.col("n_actual") - F.col("n_correct")).alias("false_neg"),
            _f1().alias("f1"),
        )
    )


def evaluate_by_degree(
    pairs: DataFrame, test_profiles: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Compute precision and recall per edition and degree bucket of the test resources."""
    outcomes = pairs.groupBy(RESOURCE_KEY).agg(*_outcome_counts(threshold))
    totals = [F.sum(name).alias(name) for name in outcomes.drop(*RESOURCE_KEY).columns]
    return _with_precision_and_recall(
        outcomes.join(test_profiles.select(*RESOURCE_KEY, "degree"), RESOURCE_KEY)
        .groupBy(
            "lang", buckets.power_of_two_floor(F.col("degree")).alias("degree_from")
        )
        .agg(F.count("*").alias("n_resources"), *totals)
    )
