"""Resolve redirect aliases, including multi-hop chains, to their canonical resources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.key_filter import BloomKeyFilter
from typefill.execution.scratch import materialize
from typefill.graph.chains import resolve_chains
from typefill.operators.rows import is_complete
from typefill.vocabulary import RESOURCE_KEY


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """Return `(lang, resource, final_target, hops)` for each alias.

    `final_target` and `hops` are null if the redirect chain enters a cycle. An alias with multiple
    targets uses the lexicographically smallest one.
    """
    pointers = (
        redirects.filter(is_complete([*RESOURCE_KEY, "redirects_to"]))
        .groupBy(RESOURCE_KEY)
        .agg(F.min("redirects_to").alias("redirects_to"))
        .select(
            F.struct(*RESOURCE_KEY).alias("node"),
            F.struct("lang", F.col("redirects_to").alias("resource")).alias("target"),
        )
    )
    return resolve_chains(pointers).select(
        "node.*",
        F.col("last.resource").alias("final_target"),
        F.col("hops").cast("int"),
    )


def build_alias_lookup(redirects: DataFrame) -> LookupTable:
    """Build the lookup table for `replace_aliases`, excluding aliases with no final target."""
    resolved = resolve_redirects(redirects).filter(F.col("final_target").isNotNull())
    return LookupTable.measure(
        resolved.select("lang", F.col("resource").alias("alias"), "final_target")
    )


def replace_aliases(
    rows: DataFrame, columns: Sequence[str], aliases: LookupTable
) -> DataFrame:
    """Replace every alias in `columns` with its final target."""
    for column in columns:
        joined = aliases.join(
            rows.withColumn("alias", F.col(column)), ["lang", "alias"], "left"
        )
        rows = joined.withColumn(column, F.coalesce("final_target", column)).select(
            rows.columns
        )
    return rows


def build_alias_filter(aliases: LookupTable) -> BloomKeyFilter:
    """Materialize a Bloom filter for `split_by_aliases` that stays small for any alias count."""
    alias_filter = BloomKeyFilter.of(aliases.rows.select("lang", "alias"))
    return replace(alias_filter, words=materialize(alias_filter.words))


def split_by_aliases(
    rows: DataFrame, columns: Sequence[str], alias_filter: BloomKeyFilter
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have an alias in `columns` and the rest, without a shuffle."""
    flagged, may_have_alias = rows, F.lit(False)
    for column in columns:
        flagged = alias_filter.mark(
            flagged, f"_{column}_is_candidate", ["lang", column]
        )
        may_have_alias |= F.col(f"_{column}_is_candidate")
    return flagged.filter(may_have_alias).select(rows.columns), flagged.filter(
        ~may_have_alias
    ).select(rows.columns)
