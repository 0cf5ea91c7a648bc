"""Queries that evaluate inference against held-out types and human judgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typefill.operators import evaluation, reviews
from typefill.queries.definitions import (
    DEGREE_FROM_EXPR,
    ENDS_CTES,
    GRAPH_CTES,
    LOADED_CTES,
    SCORES_CTES,
    model,
)
from typefill.queries.inputs import (
    infer_accepted_pairs,
    infer_candidate_pairs,
    build_graph_profiles,
)
from typefill.sources.tables import read_table
from typefill.vocabulary import ACCEPT_THRESHOLD


def _test_pairs_sql(hex_digits: str) -> str:
    """Return SQL for the test pairs of resources whose MD5 starts with one of `hex_digits`."""
    is_held_out = f"contains('{hex_digits}', md5(resource)[1])"
    return f"""
        WITH other_ends AS (SELECT * FROM ends WHERE NOT {is_held_out}),
        other_assertions AS (SELECT * FROM assertions WHERE NOT {is_held_out}),
        {model("other_ends", "other_assertions")}, {SCORES_CTES}
        SELECT lang, resource, type, degree, coalesce(score, 0) AS score,
               coalesce(is_true, false) AS is_true
        FROM scores
        FULL JOIN (SELECT *, true AS is_true FROM asserted) USING (lang, resource, type)
        JOIN resources USING (lang, resource)
        WHERE is_typed AND {is_held_out}"""


_HOLDOUT = f"{LOADED_CTES}, {ENDS_CTES}, tested AS ({_test_pairs_sql('0123')})"

_OUTCOMES = """
    count(*) FILTER (score >= threshold_pct / 100) AS n_predicted,
    count(*) FILTER (score >= threshold_pct / 100 AND is_true) AS n_correct,
    count(*) FILTER (is_true) AS n_actual"""

_RATES = (
    'n_correct / nullif(n_predicted, 0) AS "precision", n_correct / n_actual AS recall'
)

_AT_EVERY_THRESHOLD = (
    "(SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM tested)"
)


def holdout_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision and recall at each threshold to guide threshold selection."""
    return evaluation.sweep_thresholds(
        evaluation.score_holdout_pairs(build_graph_profiles(spark, data_dir))
    )


HOLDOUT_THRESHOLD_SWEEP_SQL = f"""
    WITH {_HOLDOUT}
    SELECT lang, threshold_pct, {_OUTCOMES}, {_RATES}
    FROM {_AT_EVERY_THRESHOLD}
    GROUP BY lang, threshold_pct"""


def holdout_quality_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision and recall by resource degree."""
    profiles = build_graph_profiles(spark, data_dir)
    pairs = evaluation.score_holdout_pairs(profiles, ACCEPT_THRESHOLD)
    return evaluation.evaluate_by_degree(pairs, evaluation.held_out(profiles))


HOLDOUT_QUALITY_BY_DEGREE_SQL = f"""
    WITH {_HOLDOUT}
    SELECT lang, {DEGREE_FROM_EXPR} AS degree_from, count(DISTINCT resource) AS n_resources,
           {_OUTCOMES}, {_RATES}
    FROM (SELECT *, 70 AS threshold_pct FROM tested)
    GROUP BY lang, degree_from"""


def cross_validate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold cross-validation over all typed resources and report metrics per type."""
    pairs = evaluation.cross_validate(build_graph_profiles(spark, data_dir))
    return evaluation.evaluate_by_type(pairs)


_ALL_FOLDS = " UNION ALL ".join(
    f"({_test_pairs_sql(hex_digits)})"
    for hex_digits in ("0123", "4567", "89ab", "cdef")
)

CROSS_VALIDATE_BY_TYPE_SQL = f"""
    WITH {LOADED_CTES}, {ENDS_CTES}
    SELECT lang, type, count(*) FILTER (score >= 0.7 AND is_true) AS true_pos,
           count(*) FILTER (NOT is_true) AS false_pos, count(*) FILTER (score < 0.7) AS false_neg,
           2 * true_pos / (2 * true_pos + false_pos + false_neg) AS f1
    FROM ({_ALL_FOLDS})
    WHERE score >= 0.7 OR is_true
    GROUP BY lang, type"""


def learn_type_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes holdout F1 for each type."""
    return evaluation.find_best_thresholds(
        evaluation.score_holdout_pairs(build_graph_profiles(spark, data_dir))
    )


LEARN_TYPE_THRESHOLDS_SQL = f"""
    WITH {_HOLDOUT},
    outcomes AS (
        SELECT type, threshold_pct, {_OUTCOMES}, 2 * n_correct / (n_predicted + n_actual) AS f1
        FROM {_AT_EVERY_THRESHOLD}
        GROUP BY type, threshold_pct
        HAVING n_actual > 0)
    SELECT type, threshold_pct, n_actual, f1,
           max(f1) FILTER (threshold_pct = 70) OVER (PARTITION BY type) AS default_f1
    FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY type ORDER BY f1 DESC, threshold_pct DESC) = 1"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 unreviewed inferred pairs per edition and type."""
    judgements = read_table(spark, data_dir, "type_reviews")
    return reviews.stratified_sample(infer_accepted_pairs(spark, data_dir), judgements)


REVIEW_SAMPLE_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, type, resource, score, count(*) OVER (PARTITION BY lang, type) AS stratum_size
    FROM accepted
    ANTI JOIN (FROM type_reviews WHERE is_correct IS NOT NULL) USING (lang, resource, type)
    QUALIFY row_number() OVER (
        PARTITION BY lang, type ORDER BY md5(resource || ' ' || type), resource) <= 20"""


def reviewed_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate precision per score band from human judgements."""
    judgements = read_table(spark, data_dir, "type_reviews")
    return reviews.compute_precision_by_band(
        infer_candidate_pairs(spark, data_dir), judgements
    )


REVIEWED_PRECISION_SQL = f"""
    WITH {GRAPH_CTES},
    verdicts AS (
        SELECT lang, resource, type, avg(is_correct::INT) > 0.5 AS verdict
        FROM (SELECT DISTINCT * FROM type_reviews)
        GROUP BY ALL
        HAVING avg(is_correct::INT) <> 0.5)
    SELECT len([b FOR b IN range(1, 10) IF score >= b / 10])::INT AS band, count(*) AS n_candidates,
           count(verdict) AS n_judged, count(*) FILTER (verdict) AS n_correct,
           n_correct / nullif(n_judged, 0) AS "precision"
    FROM candidates LEFT JOIN verdicts USING (lang, resource, type)
    GROUP BY band"""
