"""Approximate nearest-neighbour search from untyped to typed resources by link profile."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable, skew_join
from typefill.execution.scratch import materialize, stage
from typefill.learning import kernels
from typefill.learning.features import with_direction
from typefill.vocabulary import RESOURCE_KEY

_DIRECTION_KEYS = ["lang", "direction"]
_MATCH_SCHEMA = "lang string, direction binary, neighbour string, similarity double"

_SIGNATURE_LENGTH = 4
_HASH_RANGE = 2**30


def _minhash_signature(vector: Column, ordering: Column) -> Column:
    """Compute a weighted MinHash signature, sampling axes in proportion to their squared value.

    All vectors use the same hash functions, so more similar vectors tend to share a longer
    signature prefix.
    """

    def sample_axis(position: Column) -> Column:
        def draw_arrival_time(component: Column) -> Column:
            axis_hash = F.pmod(
                F.xxhash64(component["axis"], ordering, position), F.lit(_HASH_RANGE)
            )
            time = -F.log((axis_hash + 0.5) / _HASH_RANGE) / (
                component["value"] * component["value"]
            )
            return F.struct(time.alias("time"), component["axis"].alias("axis"))

        return F.array_min(F.transform(vector, draw_arrival_time))["axis"]

    return F.transform(F.lit(list(range(_SIGNATURE_LENGTH))), sample_axis)


def _top_k_per_group(
    df: DataFrame, k: int, group_cols: list[str], *order_cols: Column | str
) -> DataFrame:
    """Return the top k rows per group. Spark applies the limit per partition before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).where(F.col("position") <= k)


def _find_axis_matches(entries: DataFrame, k: int) -> DataFrame:
    """Score each query against the k examples with the largest value on each of its axes.

    The result is exact for single-axis queries, which are by far the most common.
    """
    examples = entries.where(F.col("neighbour").isNotNull()).select(
        "lang", "neighbour", F.col("vector").alias("example"), F.inline("vector")
    )
    top_examples = _top_k_per_group(
        examples, k, ["lang", "axis"], F.desc("value"), "neighbour"
    )
    queries = entries.where(F.col("neighbour").isNull()).select(
        *_DIRECTION_KEYS, "vector", F.explode("vector.axis").alias("axis")
    )

    def add_product(acc: Column, component: Column) -> Column:
        index = F.array_position("example.axis", component["axis"]).cast("int") - 1
        return acc + component["value"] * F.coalesce(
            F.get("example.value", index), F.lit(0.0)
        )

    cosine = F.aggregate("vector", F.lit(0.0), add_product)
    pairs = LookupTable.measure(top_examples).join(queries, ["lang", "axis"])
    return pairs.select(*_DIRECTION_KEYS, "neighbour", cosine.alias("similarity"))


def _find_block_matches(entries: DataFrame, k: int, block_size: int) -> DataFrame:
    """Find each query's top k examples within its block, once per signature ordering."""
    sort_cols = ["ordering", "lang", "signature", "direction"]
    return (
        entries.select(
            *_DIRECTION_KEYS,
            "neighbour",
            F.col("vector.axis").alias("axes"),
            F.col("vector.value").alias("values"),
            F.posexplode("signatures").alias("ordering", "signature"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("signature")
        .mapInPandas(
            partial(kernels.nearest_in_blocks, k=k, block_size=block_size),
            _MATCH_SCHEMA,
        )
    )


def find_similar_typed(
    profiles: DataFrame, k: int = 5, n_orderings: int = 2, block_size: int = 2048
) -> DataFrame:
    """Find up to k similar typed resources for each untyped resource.

    Returns `(lang, resource, neighbour, similarity)`. The cosine similarities of link counts are
    exact, but the search is approximate. Distinct untyped profiles are the queries and typed
    resources are the examples. Two searches are combined: a per-axis search, which always finds a
    match if any example has nonzero similarity, and a search within blocks of similar profiles,
    which finds close matches on multiple axes. Both scale linearly with the number of profiles,
    regardless of skew.
    """
    linked_profiles = with_direction(profiles.where(F.col("degree") > 0))
    resources = stage(
        linked_profiles.select(*RESOURCE_KEY, "is_typed", "direction", "vector")
    )
    signatures = [
        _minhash_signature(F.col("vector"), F.lit(ordering))
        for ordering in range(n_orderings)
    ]
    # Deduplicate identical profiles: at most k typed rows and one untyped row are needed for each.
    entries = materialize(
        _top_k_per_group(
            resources.rows, k, ["direction", "lang", "is_typed"], "resource"
        )
        .where(F.col("is_typed") | (F.col("position") == 1))
        .select(
            *_DIRECTION_KEYS,
            "vector",
            F.when(F.col("is_typed"), F.col("resource")).alias("neighbour"),
            F.array(*signatures).alias("signatures"),
        )
    )
    matches = (
        _find_axis_matches(entries, k)
        .union(_find_block_matches(entries, k, block_size))
        .where(F.col("similarity") > 0)
        .groupBy(*_DIRECTION_KEYS, "neighbour")
        .agg(F.least(F.max("similarity"), F.lit(1.0)).alias("similarity"))
    )
    top_matches = _top_k_per_group(
        matches, k, _DIRECTION_KEYS, F.desc("similarity"), "neighbour"
    )
    untyped = resources.rows.where(~F.col("is_typed")).select(
        *RESOURCE_KEY, "direction"
    )
    neighbours = skew_join(
        untyped, top_matches, _DIRECTION_KEYS, at_most=resources.n_rows
    )
    return neighbours.select(*RESOURCE_KEY, "neighbour", "similarity")
