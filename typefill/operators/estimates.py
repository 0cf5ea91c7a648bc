"""Fast statistics for large graphs, computed by shuffling sketches and samples, not all rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.scratch import materialize
from typefill.functions.tuning import sort_prefix
from typefill.operators.profiles import (
    count_assertions,
    build_profiles_from_counts,
    predicate_frequencies,
)
from typefill.operators.rows import filter_complete_edges
from typefill.operators.statistics import ContingencyTable
from typefill.vocabulary import PREDICATE_DIRECTION_KEY, RESOURCE_KEY

ALL_PREDICATES = ""

# Hash buckets per possible hub; an edition has at most 1 / `min_share` hubs.
_BUCKETS_PER_HUB = 32


def estimate_cardinalities(edges: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct subjects, objects and resources per predicate and per edition.

    Edition totals use '' as the predicate. A single pass builds two HyperLogLog sketches per
    predicate, and all other estimates come from their unions. The default sketch size gives a
    standard error of 0.8%.
    """
    return (
        filter_complete_edges(edges)
        .withColumns(
            {endpoint: F.xxhash64(endpoint) for endpoint in ("subject", "object")}
        )
        .groupBy("lang", "predicate")
        .agg(
            F.count("*").alias("n_edges"),
            F.hll_sketch_agg("subject", log2_registers).alias("subjects"),
            F.hll_sketch_agg("object", log2_registers).alias("objects"),
        )
        .withColumn("predicate", F.explode(F.array("predicate", F.lit(ALL_PREDICATES))))
        .groupBy("lang", "predicate")
        .agg(
            F.sum("n_edges").alias("n_edges"),
            F.hll_union_agg("subjects").alias("subjects"),
            F.hll_union_agg("objects").alias("objects"),
        )
        .select(
            "lang",
            "predicate",
            "n_edges",
            F.hll_sketch_estimate("subjects").alias("n_subjects"),
            F.hll_sketch_estimate("objects").alias("n_objects"),
            F.hll_sketch_estimate(F.hll_union("subjects", "objects")).alias(
                "n_resources"
            ),
        )
    )


def estimate_score_quantiles(
    scores: DataFrame, assertions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each type's p10, p50 and p90 scores, separately for asserted and unasserted pairs.

    `assertions` holds distinct (resource, type) pairs. The relative rank error is at most
    1/`accuracy`.
    """
    group_key = ["lang", "type", "is_asserted"]
    # Scores are already partitioned by resource, so joining on that key avoids reshuffling them.
    asserted_types = assertions.groupBy(RESOURCE_KEY).agg(
        F.collect_list("type").alias("asserted")
    )
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return (
        scores.join(asserted_types.hint("shuffle_hash"), RESOURCE_KEY, "left")
        .withColumn("is_asserted", F.array_contains("asserted", F.col("type")))
        .fillna({"is_asserted": False})
        .groupBy(sort_prefix(*group_key), *group_key)
        .agg(
            F.count("*").alias("n_scores"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ],
        )
        .drop("sort_prefix")
    )


def find_hub_objects(edges: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find objects that receive at least `min_share` of their edition's links, with exact degrees.

    The first pass counts links in a fixed number of hash buckets. A hub's bucket must itself reach
    `min_share`, so the second pass only counts the objects in those few buckets.
    """
    n_buckets = math.ceil(_BUCKETS_PER_HUB / min_share)
    targets = filter_complete_edges(edges).select(
        "lang",
        F.col("object").alias("resource"),
        F.pmod(F.xxhash64("object"), F.lit(n_buckets)).alias("bucket"),
    )
    in_degree = F.count("*").alias("in_degree")
    meets_min_share = F.col("in_degree") / F.col("n_edges") >= min_share
    heavy_buckets = LookupTable.measure(
        targets.groupBy("lang", "bucket")
        .agg(in_degree)
        .withColumn("n_edges", F.sum("in_degree").over(Window.partitionBy("lang")))
        .filter(meets_min_share)
        .drop("in_degree")
    )
    return (
        heavy_buckets.join(targets, ["lang", "bucket"])
        .groupBy(RESOURCE_KEY)
        .agg(in_degree, F.max("n_edges").alias("n_edges"))
        .filter(meets_min_share)
    )


def estimate_type_distributions(
    edges: DataFrame, assertions: DataFrame, sample_size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate type distributions from a sample of about `sample_size` links per predicate.

    Results are exact for predicates with at most `sample_size` links.
    """
    stratum_key = ["lang", "predicate"]
    edges = filter_complete_edges(edges)
    stratum_sizes = LookupTable.measure(
        edges.groupBy(stratum_key).agg(F.count("*").alias("n_edges"))
    )
    sampled_edges = stratum_sizes.join(
        edges.withColumn("lot", F.rand(seed)), stratum_key
    ).filter(F.col("lot") < sample_size / F.col("n_edges"))
    frequencies = materialize(predicate_frequencies(sampled_edges))
    sampled_resources = LookupTable.measure(frequencies.select(RESOURCE_KEY).distinct())
    type_counts = count_assertions(
        sampled_resources.join(assertions, RESOURCE_KEY, "left_semi")
    )
    distributions = ContingencyTable.of(
        build_profiles_from_counts(frequencies, type_counts)
    ).distributions()
    return stratum_sizes.join(distributions, stratum_key).select(
        "lang", *PREDICATE_DIRECTION_KEY, "type", "percentage", "n_edges"
    )
