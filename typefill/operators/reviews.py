"""Sample proposed types for manual review and aggregate the review results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.scratch import materialize
from typefill.functions.buckets import count_thresholds_reached
from typefill.vocabulary import RESOURCE_TYPE_KEY

N_BANDS = 10


def _filter_completed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("is_correct").isNotNull())


def compute_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `(lang, resource, type, verdict)` by majority of distinct reviews, dropping ties."""
    return (
        _filter_completed_reviews(reviews)
        .select("review_id", *RESOURCE_TYPE_KEY, "is_correct")
        .distinct()
        .groupBy(RESOURCE_TYPE_KEY)
        .agg(F.sum(F.when(F.col("is_correct"), 1).otherwise(-1)).alias("margin"))
        .filter(F.col("margin") != 0)
        .select(*RESOURCE_TYPE_KEY, (F.col("margin") > 0).alias("verdict"))
    )


def stratified_sample(
    pairs: DataFrame, reviews: DataFrame, samples_per_type: int = 20
) -> DataFrame:
    """Deterministically sample up to `samples_per_type` unreviewed pairs per edition and type.

    Spark applies the rank limit before the shuffle too, so no task sorts a whole stratum.
    """
    stratum_keys = ["lang", "type"]
    unreviewed_pairs = materialize(
        pairs.join(
            _filter_completed_reviews(reviews).select(RESOURCE_TYPE_KEY).distinct(),
            RESOURCE_TYPE_KEY,
            "left_anti",
        )
    )
    pair_hash = F.md5(F.concat_ws(" ", "resource", "type"))
    sample_rank = F.row_number().over(
        Window.partitionBy(stratum_keys).orderBy(pair_hash, "resource")
    )
    return (
        unreviewed_pairs.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= samples_per_type)
        .join(
            unreviewed_pairs.groupBy(stratum_keys).agg(
                F.count("*").alias("stratum_size")
            ),
            stratum_keys,
        )
        .select(*stratum_keys, "resource", "score", "stratum_size")
    )


def compute_precision_by_band(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision from reviews per 0.1-wide score band. The last band has no upper bound."""
    band = count_thresholds_reached(
        F.col("score"), [b / N_BANDS for b in range(1, N_BANDS)]
    )
    return (
        candidates.join(compute_majority_verdicts(reviews), RESOURCE_TYPE_KEY, "left")
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("n_candidates"),
            F.count("verdict").alias("n_judged"),
            F.count_if("verdict").alias("n_correct"),
        )
        .withColumn("precision", F.try_divide("n_correct", "n_judged"))
    )
