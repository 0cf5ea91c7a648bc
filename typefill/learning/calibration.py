"""Calibrate vote scores into probabilities that a candidate is correct."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.scratch import stage
from typefill.functions.buckets import rounded
from typefill.vocabulary import RESOURCE_TYPE_KEY


def calibrate(
    candidates: DataFrame, verdicts: DataFrame, n_bins: int = 20
) -> DataFrame:
    """Add a calibrated `probability` column that is non-decreasing in the score.

    Labelled candidates are aggregated into score bins, so the isotonic regression fits at most
    `n_bins` + 1 points regardless of the number of verdicts. To smooth sparse bins, each bin gets
    one pseudo-observation equal to its mean score. If there are no verdicts, the probability
    falls back to the score capped at 1.
    """
    capped_score = F.least("score", F.lit(1.0))
    smoothed_count = F.count("*") + 1.0
    bins = stage(
        candidates.join(verdicts, RESOURCE_TYPE_KEY)
        .groupBy(F.floor(capped_score * n_bins).alias("bin"))
        .agg(
            F.avg(capped_score).alias("score"),
            ((F.count_if("verdict") + F.avg(capped_score)) / smoothed_count).alias(
                "share_right"
            ),
            smoothed_count.alias("size"),
        )
    )
    if not bins.n_rows:
        return candidates.withColumn("probability", capped_score)
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="share_right",
        weightCol="size",
        predictionCol="probability",
    )
    calibrated = regression.fit(bins.rows).transform(candidates)
    return calibrated.withColumn("probability", rounded(F.col("probability")))
