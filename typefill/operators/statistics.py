"""Fit the weighted-voting type inference model from resource profiles.

For a predicate-direction pair k and a type t:

    probability(t)  = assertions of t / linked resources
    percentage(t,k) = (link with k, assertion of t) pairs on the same resource / links with k
    weight(k)       = sum of (percentage - probability)^2 over the types observed with k

Duplicate rows are counted and values are not clamped, so all three can exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.scratch import ScratchDir
from typefill.functions.iris import hash_term
from typefill.operators.rows import filter_complete_assertions
from typefill.vocabulary import EDITION_KEY, PREDICATE_DIRECTION_KEY


def count_types(assertions: DataFrame) -> DataFrame:
    """Count assertions as `(lang, type, n)`, including duplicates and unlinked resources."""
    return (
        filter_complete_assertions(assertions)
        .groupBy("lang", "type")
        .agg(F.count("*").alias("n"))
    )


def type_priors(type_counts: DataFrame, resources: DataFrame) -> DataFrame:
    """Compute only the priors, from `count_types` output and one row per linked resource."""
    resource_counts = resources.groupBy("lang").agg(F.count("*").alias("n"))
    return _compute_priors(
        type_counts.unionByName(resource_counts, allowMissingColumns=True), EDITION_KEY
    )


def _with_share(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return per-type counts with their `share` of the group total (the null-type row)."""
    is_total = F.col("type").isNull()
    total = F.max(F.when(is_total, F.col("n"))).over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", F.col("n") / total).filter(~is_total)


def _compute_priors(marginal_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return _with_share(marginal_counts, by).select(
        *by, "type", F.col("n").alias("type_count"), F.col("share").alias("probability")
    )


def _sum_squared_deviations() -> Column:
    deviation = F.col("percentage") - F.col("probability")
    return F.sum(deviation * deviation)


@dataclass(frozen=True)
class ContingencyTable:
    """Counts of predicate-direction pairs by type, with marginal totals, used to fit a model.

    `rows` has the schema `(*by, predicate, outin, type, n)`, where null marks a marginal total:

        pair  type  n
        k     t     (link with k, assertion of t) pairs
        k     null  links with k
        null  t     assertions of t
        null  null  linked resources

    All counts are additive over resources, so a graph's counts equal the sum of the counts of its
    partitions. Incremental updates and cross-validation rely on this.
    """

    rows: DataFrame
    by: Sequence[str] = (
        "lang",
    )  # grouping columns, with one independent model per group

    @classmethod
    def of(
        cls, profiles: DataFrame, by: Sequence[str] = EDITION_KEY
    ) -> ContingencyTable:
        """Count cells and marginals in one pass by appending a wildcard to `ends` and `types`."""
        wildcard_predicate = F.expr(
            "named_struct('predicate', string(null), 'outin', int(null), 'tf', 1L)"
        )
        wildcard_type = F.expr("named_struct('type', string(null), 'copies', 1L)")
        cells = (
            profiles.withColumn("types", F.array_append("types", wildcard_type))
            .select(
                *by,
                "degree",
                "types",
                F.inline(F.array_append("ends", wildcard_predicate)),
            )
            .select(*by, "degree", *PREDICATE_DIRECTION_KEY, "tf", F.inline("types"))
            .filter(F.col("type").isNotNull() | (F.col("degree") > 0))
        )
        return cls.summed(cells.withColumn("n", F.col("tf") * F.col("copies")), by)

    @classmethod
    def summed(
        cls, partial_counts: DataFrame, by: Sequence[str] = EDITION_KEY
    ) -> ContingencyTable:
        """Sum partial counts, which may be negative, and drop cells that total zero."""
        sums = partial_counts.groupBy(*by, *PREDICATE_DIRECTION_KEY, "type").agg(
            F.sum("n").alias("n")
        )
        return cls(sums.filter(F.col("n") != 0), by)

    def priors(self) -> DataFrame:
        """Return `(*by, type, type_count, probability)`.

        `probability` is null if the group has no linked resources.
        """
        return _compute_priors(self.rows.filter(F.col("predicate").isNull()), self.by)

    def distributions(self) -> DataFrame:
        """Return `(*by, predicate, outin, type, n_matches, percentage)` for observed cells."""
        shares = _with_share(
            self.rows.filter(F.col("predicate").isNotNull()),
            [*self.by, *PREDICATE_DIRECTION_KEY],
        )
        return shares.withColumnsRenamed({"n": "n_matches", "share": "percentage"})

    def distributions_with_priors(self) -> DataFrame:
        """Return the distributions with each type's `type_count` and prior `probability`."""
        is_marginal = F.col("predicate").isNull()
        type_window = Window.partitionBy("type", *self.by)

        def get_marginal(column: str) -> Column:
            return F.max(F.when(is_marginal, F.col(column))).over(type_window)

        return (
            _with_share(self.rows, [*self.by, *PREDICATE_DIRECTION_KEY])
            .withColumns(
                {"type_count": get_marginal("n"), "probability": get_marginal("share")}
            )
            .filter(~is_marginal)
            .withColumnsRenamed({"n": "n_matches", "share": "percentage"})
        )

    def weights(self) -> DataFrame:
        """Return `(*by, predicate, outin, weight)` for pairs observed with a typed resource."""
        grouped = self.distributions_with_priors().groupBy(
            *self.by, *PREDICATE_DIRECTION_KEY
        )
        return grouped.agg(_sum_squared_deviations().alias("weight"))

    def weighted_distributions(self) -> DataFrame:
        """Return the distributions with type priors and the predicate-direction `weight`."""
        weight = _sum_squared_deviations().over(
            Window.partitionBy(*self.by, *PREDICATE_DIRECTION_KEY)
        )
        return self.distributions_with_priors().withColumn("weight", weight)


@dataclass(frozen=True)
class Model:
    """Lookup table of type votes: `(*by, predicate, outin, type, percentage, weight)`.

    Its size depends on the vocabulary rather than the graph size. It is still measured, and a
    model too large to broadcast falls back to a salted join. The hashed `end_key` and `type_key`
    allow joining and aggregating votes on numeric keys instead of IRIs.
    """

    votes: LookupTable
    by: Sequence[str] = ("lang",)

    @classmethod
    def fit(cls, profiles: DataFrame) -> Model:
        return cls.from_counts(ContingencyTable.of(profiles))

    @classmethod
    def from_counts(cls, counts: ContingencyTable) -> Model:
        return cls.from_votes(counts.weighted_distributions(), counts.by)

    @classmethod
    def from_tables(cls, distributions: DataFrame, weights: DataFrame) -> Model:
        return cls.from_votes(
            distributions.join(weights, [*EDITION_KEY, *PREDICATE_DIRECTION_KEY])
        )

    @classmethod
    def from_votes(cls, votes: DataFrame, by: Sequence[str] = EDITION_KEY) -> Model:
        keyed_votes = votes.select(
            *by, *PREDICATE_DIRECTION_KEY, "type", "percentage", "weight"
        ).withColumns(
            {
                "end_key": hash_term(*by, *PREDICATE_DIRECTION_KEY),
                "type_key": hash_term("type"),
            }
        )
        return cls(LookupTable.measure(keyed_votes), by)

    def using(self, scratch: ScratchDir) -> Model:
        """Return a copy whose temporary join data is cleaned up with the given scratch directory."""
        return replace(self, votes=replace(self.votes, scratch=scratch))

    def per_end(self, *aggregates: Column) -> LookupTable:
        """Aggregate the votes by `end_key`."""
        return self._per_key(
            "end_key", F.struct(*self.by, *PREDICATE_DIRECTION_KEY), *aggregates
        )

    def type_names(self) -> LookupTable:
        """Return the `(type_key, type)` lookup table."""
        return self._per_key(
            "type_key", F.col("type"), F.collect_set("type")[0].alias("type")
        )

    def _per_key(self, key: str, term: Column, *aggregates: Column) -> LookupTable:
        """Aggregate by `key`, failing on a hash collision instead of merging unrelated votes."""
        collision_check = F.assert_true(
            F.size(F.collect_set(term)) == 1, f"Two terms have the same {key}"
        )

        def aggregate_votes(votes: DataFrame) -> DataFrame:
            aggregated = votes.groupBy(key).agg(
                collision_check.alias("check"), *aggregates
            )
            return aggregated.filter(F.col("check").isNull()).drop("check")

        return self.votes.reduced(aggregate_votes)
