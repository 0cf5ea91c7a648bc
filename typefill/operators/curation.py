"""Graph curation reports: type suggestions, score explanations and likely errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.functions.buckets import rounded
from typefill.operators import scoring
from typefill.operators.profiles import explode_assertions, frequencies_of, filter_typed
from typefill.operators.rows import filter_complete_edges
from typefill.operators.statistics import ContingencyTable, Model
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    EDGE_KEY,
    PREDICATE_DIRECTION_KEY,
    DIRECTION_INCOMING,
    RESOURCE_TYPE_KEY,
    RESOURCE_KEY,
    SCORE_FLOOR,
)


def get_top_types(scores: DataFrame, k: int = 3) -> DataFrame:
    """Return the top k types per resource with their `type_rank`, breaking ties by type name."""
    rank_window = Window.partitionBy(RESOURCE_KEY).orderBy(F.desc("score"), "type")
    ranked = scores.select(
        *RESOURCE_KEY,
        F.row_number().over(rank_window).alias("type_rank"),
        "type",
        "score",
    )
    return ranked.filter(F.col("type_rank") <= k)


def get_top_votes(
    profiles: DataFrame, model: Model, threshold: float = ACCEPT_THRESHOLD, k: int = 3
) -> DataFrame:
    """Return the top k votes by score `contribution` for each accepted (resource, type) pair."""
    pair_window = Window.partitionBy(RESOURCE_TYPE_KEY)
    total_weight = F.sum(scoring.vote_weight()).over(pair_window)
    rank_window = pair_window.orderBy(
        rounded(F.col("contribution")).desc(), *PREDICATE_DIRECTION_KEY
    )
    return (
        scoring.get_candidate_evidence(
            scoring.generate_candidates(profiles, model, threshold), model
        )
        .select(
            *RESOURCE_TYPE_KEY,
            *PREDICATE_DIRECTION_KEY,
            "tf",
            F.try_divide(scoring.vote(), total_weight).alias("contribution"),
            scoring.rounded_ratio(
                F.sum(scoring.vote()).over(pair_window), total_weight
            ).alias("score"),
        )
        .transform(scoring.accept, threshold)
        .withColumn("vote_rank", F.row_number().over(rank_window))
        .filter(F.col("vote_rank") <= k)
        .select(
            *RESOURCE_TYPE_KEY,
            "vote_rank",
            *PREDICATE_DIRECTION_KEY,
            "tf",
            "contribution",
            "score",
        )
    )


def find_missing_types(
    profiles: DataFrame, model: Model, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Find high-confidence types that are not yet asserted for already typed resources."""
    typed_profiles = filter_typed(profiles)
    predictions = scoring.score(typed_profiles, model, threshold)
    return predictions.join(
        explode_assertions(typed_profiles), RESOURCE_TYPE_KEY, "left_anti"
    )


def find_unsupported_assertions(
    profiles: DataFrame, model: Model, min_score: float = SCORE_FLOOR
) -> DataFrame:
    """Return asserted types that score below `min_score`, with the resource's `degree`."""
    evidence = scoring.get_candidate_evidence(
        scoring.generate_asserted_candidates(filter_typed(profiles)), model
    )
    scores = scoring.score_evidence(evidence, "degree")
    return scores.filter(F.col("score") < min_score).select(
        *RESOURCE_TYPE_KEY, "score", "degree"
    )


def _compute_object_similarity(profiles: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each object's types to its predicate's type distribution."""
    is_incoming = F.col("outin") == DIRECTION_INCOMING
    sum_of_squares = F.sum(F.col("percentage") * F.col("percentage"))
    distributions = LookupTable.measure(
        ContingencyTable.of(profiles)
        .distributions()
        .filter(is_incoming)
        .withColumn(
            "norm", F.sqrt(sum_of_squares.over(Window.partitionBy("lang", "predicate")))
        )
        .select("lang", "predicate", "type", "percentage", "norm")
    )
    object_types = (
        frequencies_of(filter_typed(profiles), "types")
        .filter(is_incoming)
        .select(*RESOURCE_KEY, "predicate", F.explode("types.type").alias("type"))
    )
    # An object is part of the distribution it is compared with, so each of its types has a row.
    cosine = F.sum("percentage") / (F.max("norm") * F.sqrt(F.count("*")))
    return (
        distributions.join(object_types, ["lang", "predicate", "type"])
        .groupBy("lang", "predicate", F.col("resource").alias("object"))
        .agg(rounded(cosine).alias("confidence"))
    )


def find_implausible_links(
    edges: DataFrame, profiles: DataFrame, min_confidence: float = 0.25
) -> DataFrame:
    """Find distinct links whose object types are outliers for the predicate."""
    outliers = LookupTable.measure(
        _compute_object_similarity(profiles).filter(
            F.col("confidence") < min_confidence
        )
    )
    links = (
        filter_complete_edges(edges).groupBy(EDGE_KEY).agg(F.count("*").alias("copies"))
    )
    flagged = outliers.join(links, ["lang", "predicate", "object"])
    return flagged.select(*EDGE_KEY, "confidence", "copies")
