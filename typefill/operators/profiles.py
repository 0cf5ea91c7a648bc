"""Build profiles that summarize each resource's links and asserted types.

A profile table has one row per edition and resource:

    ends      array of (predicate, outin, tf): link counts per predicate and direction
    types     array of (type, copies): assertion counts per type
    degree    the sum of `tf`; 0 for a resource that occurs in assertions only
    is_typed  whether the resource has any assertion

Links and assertions are pre-aggregated, so array sizes are bounded by the number of predicates
and types, and even a hub with a third of all links produces one normal-sized row. Most of the
library reads this table, which avoids joins between edges and assertions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.scratch import materialize
from typefill.functions.tuning import sort_prefix
from typefill.operators.rows import filter_complete_assertions, filter_complete_edges
from typefill.vocabulary import (
    PREDICATE_DIRECTION_KEY,
    RESOURCE_TYPE_KEY,
    RESOURCE_KEY,
    DIRECTION_OUTGOING,
)


def _n_rows(copies: str | None) -> Column:
    return F.count("*") if copies is None else F.sum(copies)


def explode_edge_ends(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows, replacing subject and object with `resource` and `outin`."""
    endpoints = F.posexplode(F.array("subject", "object")).alias("outin", "resource")
    return filter_complete_edges(edges).select("*", endpoints).drop("subject", "object")


def predicate_frequencies(edges: DataFrame, copies: str | None = None) -> DataFrame:
    """Count links as `(lang, resource, predicate, outin, tf)`. `copies` names a weight column."""
    return (
        explode_edge_ends(edges)
        .groupBy(*RESOURCE_KEY, *PREDICATE_DIRECTION_KEY)
        .agg(_n_rows(copies).alias("tf"))
    )


def compute_end_frequencies(edges: DataFrame, direction: int) -> DataFrame:
    """Compute `predicate_frequencies` for one direction: subjects only or objects only."""
    resource = F.col("subject" if direction == DIRECTION_OUTGOING else "object").alias(
        "resource"
    )
    counts = filter_complete_edges(edges).groupBy("lang", resource, "predicate").count()
    return counts.select(*RESOURCE_KEY, "predicate", F.lit(direction), "count").toDF(
        *RESOURCE_KEY, *PREDICATE_DIRECTION_KEY, "tf"
    )


def count_assertions(
    assertions: DataFrame, copies: str | None = None, are_distinct: bool = False
) -> DataFrame:
    """Count assertions as `(lang, resource, type, copies)`. `copies` names a weight column.

    Set `are_distinct` to skip the shuffle; the caller must guarantee there are no duplicate pairs.
    """
    complete_assertions = filter_complete_assertions(assertions)
    if are_distinct:
        weight = F.lit(1) if copies is None else F.col(copies)
        return complete_assertions.select(
            *RESOURCE_TYPE_KEY, weight.cast("long").alias("copies")
        )
    return complete_assertions.groupBy(RESOURCE_TYPE_KEY).agg(
        _n_rows(copies).alias("copies")
    )


def _partition_by_resource(
    frequencies: DataFrame, assertion_counts: DataFrame
) -> DataFrame:
    counts = frequencies.unionByName(assertion_counts, allowMissingColumns=True)
    return counts.repartition(*RESOURCE_KEY)


def _aggregate_profiles(counts: DataFrame) -> DataFrame:
    is_endpoint = F.col("tf") > 0
    is_assertion = F.col("copies") > 0
    return (
        counts.groupBy(sort_prefix(*RESOURCE_KEY), *RESOURCE_KEY)
        .agg(
            F.collect_list(
                F.when(is_endpoint, F.struct(*PREDICATE_DIRECTION_KEY, "tf"))
            ).alias("ends"),
            F.collect_list(F.when(is_assertion, F.struct("type", "copies"))).alias(
                "types"
            ),
            F.coalesce(F.sum("tf"), F.lit(0)).alias("degree"),
            (F.count_if(is_assertion) > 0).alias("is_typed"),
        )
        .drop("sort_prefix")
    )


def build_profiles_from_counts(
    frequencies: DataFrame, assertion_counts: DataFrame
) -> DataFrame:
    """Build profiles from `predicate_frequencies` and `count_assertions`, omitting zero counts."""
    return _aggregate_profiles(_partition_by_resource(frequencies, assertion_counts))


def build_profiles_from_partial_counts(
    frequencies: DataFrame, assertion_counts: DataFrame
) -> DataFrame:
    """Build profiles from partial counts, summing them without an extra shuffle."""
    grouped_counts = _partition_by_resource(frequencies, assertion_counts).groupBy(
        *RESOURCE_KEY, *PREDICATE_DIRECTION_KEY, "type"
    )
    return _aggregate_profiles(
        grouped_counts.agg(F.sum("tf").alias("tf"), F.sum("copies").alias("copies"))
    )


def build_resource_profiles(
    edges: DataFrame,
    assertions: DataFrame,
    copies: str | None = None,
    are_distinct: bool = False,
) -> DataFrame:
    """Build a graph's profiles as a lazy DataFrame."""
    return build_profiles_from_counts(
        predicate_frequencies(edges, copies),
        count_assertions(assertions, copies, are_distinct),
    )


def build_profiles(
    edges: DataFrame,
    assertions: DataFrame,
    copies: str | None = None,
    are_distinct: bool = False,
) -> DataFrame:
    """Materialize a graph's profiles as a scratch table so that each input is read only once."""
    return materialize(build_resource_profiles(edges, assertions, copies, are_distinct))


def filter_untyped(profiles: DataFrame) -> DataFrame:
    """Keep linked resources that have no type assertions."""
    return profiles.filter(~F.col("is_typed") & (F.col("degree") > 0))


def filter_typed(profiles: DataFrame) -> DataFrame:
    """Keep linked resources that have at least one type assertion."""
    return profiles.filter(F.col("is_typed") & (F.col("degree") > 0))


def frequencies_of(profiles: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Explode profiles back into `predicate_frequencies` rows."""
    return profiles.select(*RESOURCE_KEY, *extra_columns, F.inline("ends"))


def explode_assertions(profiles: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Explode profiles back into `count_assertions` rows."""
    return profiles.select(*RESOURCE_KEY, *extra_columns, F.inline("types"))


def build_endpoints(edges: DataFrame, assertions: DataFrame) -> DataFrame:
    """Return `(lang, resource, degree, is_typed)` for linked resources, without profile arrays."""
    endpoint_rows = explode_edge_ends(edges).select(
        *RESOURCE_KEY, F.lit(False).alias("is_assertion")
    )
    assertion_rows = filter_complete_assertions(assertions).select(
        *RESOURCE_KEY, F.lit(True).alias("is_assertion")
    )
    return (
        endpoint_rows.unionByName(assertion_rows)
        .groupBy(RESOURCE_KEY)
        .agg(
            F.count_if(~F.col("is_assertion")).alias("degree"),
            F.bool_or("is_assertion").alias("is_typed"),
        )
        .filter(F.col("degree") > 0)
    )


def build_type_sets(assertions: DataFrame) -> DataFrame:
    """Return `(lang, resource, types)` with each resource's sorted, distinct asserted types."""
    types = F.sort_array(F.collect_set("type")).alias("types")
    return filter_complete_assertions(assertions).groupBy(RESOURCE_KEY).agg(types)
