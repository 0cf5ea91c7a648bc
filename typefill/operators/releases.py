"""Compare the links, models and inferred types of two releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import skew_join
from typefill.execution.key_filter import BloomKeyFilter
from typefill.execution.scratch import materialize, stage
from typefill.operators.changes import ADD, DELETE
from typefill.operators.statistics import ContingencyTable
from typefill.vocabulary import (
    EDGE_KEY,
    EDITION_KEY,
    PREDICATE_DIRECTION_KEY,
    RESOURCE_TYPE_KEY,
)


def _union_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def _symmetric_difference(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Return keys present in only one table, with their value columns and a `change_kind`."""
    value_columns = [column for column in old.columns if column not in key]
    return (
        _union_releases(old, new)
        .groupBy(key)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
            *[F.max(column).alias(column) for column in value_columns],
        )
        .filter(F.col("in_new") != F.col("in_old"))
        .select(
            *key,
            F.when(F.col("in_new"), ADD).otherwise(DELETE).alias("change_kind"),
            *value_columns,
        )
    )


def diff_links(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return added and deleted links for the subjects present in the new dump.

    A Bloom filter drops nearly all old links of other subjects at scan time, before the comparison.
    """
    covered_subjects = materialize(new_edges.select("lang", "subject").distinct())
    filtered_old_edges, _ = BloomKeyFilter.of(covered_subjects).split(
        old_edges.select(EDGE_KEY)
    )
    changes = stage(
        _symmetric_difference(filtered_old_edges, new_edges.select(EDGE_KEY), EDGE_KEY)
    )
    return skew_join(
        changes.rows, covered_subjects, ["lang", "subject"], "left_semi", changes.n_rows
    )


def diff_pairs(old_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Return added and deleted pairs, each with its score from the release that contains it."""
    return _symmetric_difference(old_pairs, new_pairs, RESOURCE_TYPE_KEY)


def model_drift(old: ContingencyTable, new: ContingencyTable) -> DataFrame:
    """Return both weights and the distributions' L1 distance (`shift`) per predicate direction."""
    is_new = F.col("is_new")
    signed_percentage = F.when(is_new, F.col("percentage")).otherwise(
        -F.col("percentage")
    )
    return (
        _union_releases(old.weighted_distributions(), new.weighted_distributions())
        .groupBy(*EDITION_KEY, *PREDICATE_DIRECTION_KEY, "type")
        .agg(
            F.max(F.when(~is_new, F.col("weight"))).alias("old_weight"),
            F.max(F.when(is_new, F.col("weight"))).alias("new_weight"),
            F.abs(F.sum(signed_percentage)).alias("shift"),
        )
        .groupBy(*EDITION_KEY, *PREDICATE_DIRECTION_KEY)
        .agg(
            F.max("old_weight").alias("old_weight"),
            F.max("new_weight").alias("new_weight"),
            F.sum("shift").alias("shift"),
        )
    )
