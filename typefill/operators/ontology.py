"""Infer and validate types using `(term, axiom, other_term)` axioms shared by all editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.scratch import materialize
from typefill.execution.task_sizes import estimate_task_count
from typefill.graph.closure import transitive_closure
from typefill.operators.profiles import build_type_sets
from typefill.operators.rows import filter_complete_assertions, is_complete
from typefill.operators.statistics import ContingencyTable
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    EDITION_KEY,
    PREDICATE_DIRECTION_KEY,
    DIRECTION_INCOMING,
    RESOURCE_TYPE_KEY,
    RESOURCE_KEY,
    DIRECTION_OUTGOING,
)

SUBCLASS_OF = "subclass_of"
DISJOINT_WITH = "disjoint_with"
DOMAIN = "domain"
RANGE = "range"
KEPT = "kept"
WITHDRAWN = "withdrawn"
IMPLIED = "implied"

IMPLIED_PER_TASK = 500_000

_TYPES_PER_SLICE = 16


def _filter_axioms(axioms: DataFrame, kind: str) -> DataFrame:
    terms = ["term", "other_term"]
    return axioms.filter((F.col("axiom") == kind) & is_complete(terms)).select(terms)


def compute_superclasses(axioms: DataFrame) -> DataFrame:
    """Return transitive superclasses as `(type, superclass, distance)`, excluding self-pairs."""
    subclass_edges = _filter_axioms(axioms, SUBCLASS_OF).toDF("source", "target")
    return transitive_closure(subclass_edges).toDF("type", "superclass", "distance")


def get_declarations(axioms: DataFrame) -> DataFrame:
    """Return the distinct declared domains and ranges as `(predicate, type, outin)`."""
    domains = _filter_axioms(axioms, DOMAIN).withColumn(
        "outin", F.lit(DIRECTION_OUTGOING)
    )
    ranges = _filter_axioms(axioms, RANGE).withColumn(
        "outin", F.lit(DIRECTION_INCOMING)
    )
    return domains.union(ranges).toDF("predicate", "type", "outin").distinct()


def with_superclasses(
    pairs: DataFrame, axioms: DataFrame, implied_per_task: int = IMPLIED_PER_TASK
) -> DataFrame:
    """Expand distinct pairs with their superclasses and the minimum distance from an input type.

    A task holds all pairs of its resources, and a deep hierarchy can expand a small input into
    many rows. A separate pass therefore counts the expanded rows to choose the partition count.
    """
    ancestor_struct = F.struct(F.col("superclass").alias("type"), "distance")
    ancestor_lookup = LookupTable.measure(
        compute_superclasses(axioms)
        .groupBy("type")
        .agg(F.collect_list(ancestor_struct).alias("ancestors"))
    )
    self_entry = F.array(F.struct("type", F.lit(0).alias("distance")))
    type_counts = ancestor_lookup.join(
        filter_complete_assertions(pairs).groupBy("type").count(), ["type"], "left"
    )
    n_implied = F.col("count") * (1 + F.coalesce(F.array_size("ancestors"), F.lit(0)))
    # Repartition by resource before exploding to avoid shuffling the expanded rows.
    type_sets = build_type_sets(pairs).repartition(
        estimate_task_count(type_counts, n_implied, implied_per_task), *RESOURCE_KEY
    )
    distinct_pairs = type_sets.select(*RESOURCE_KEY, F.explode("types").alias("type"))
    return (
        ancestor_lookup.join(distinct_pairs, ["type"], "left")
        .select(
            *RESOURCE_KEY,
            F.inline(F.coalesce(F.concat(self_entry, "ancestors"), self_entry)),
        )
        .groupBy(RESOURCE_TYPE_KEY)
        .agg(F.min("distance").alias("distance"))
    )


def filter_most_specific(pairs: DataFrame, axioms: DataFrame) -> DataFrame:
    """Keep each resource's most specific types. Types in a subclass cycle are equivalent."""
    superclasses = compute_superclasses(axioms).select("type", "superclass")
    reversed_edges = superclasses.toDF("superclass", "type")
    strict_superclasses = LookupTable.measure(
        superclasses.join(reversed_edges, ["type", "superclass"], "left_anti")
    )
    pairs = materialize(pairs)
    implied_pairs = (
        strict_superclasses.join(pairs, ["type"])
        .select(*RESOURCE_KEY, "superclass")
        .toDF(*RESOURCE_TYPE_KEY)
    )
    return pairs.join(implied_pairs, RESOURCE_TYPE_KEY, "left_anti")


def find_disjoint_conflicts(pairs: DataFrame, axioms: DataFrame) -> DataFrame:
    """Find each resource's disjoint types as `type_a` < `type_b`, including superclasses.

    Extra columns in `pairs` must be constant per resource and are preserved. Each type's declared
    disjoint types are looked up in the resource's type set, which avoids a self-join of the
    resource's types.
    """
    group_keys = pairs.drop("type").columns
    disjoint_lookup = LookupTable.measure(
        _filter_axioms(axioms, DISJOINT_WITH)
        .filter(F.col("term") != F.col("other_term"))
        .select(
            F.least("term", "other_term").alias("type_a"),
            F.greatest("term", "other_term").alias("type_b"),
        )
        .distinct()
    )
    disjoint_types = disjoint_lookup.rows.select(
        F.explode(F.array("type_a", "type_b")).alias("superclass")
    )
    disjoint_ancestor_lookup = LookupTable.measure(
        compute_superclasses(axioms)
        .join(disjoint_types, "superclass", "left_semi")
        .select("superclass", "type")
        .union(disjoint_types.distinct().withColumn("type", F.col("superclass")))
    )
    conflict_candidates = (
        disjoint_ancestor_lookup.join(pairs, ["type"])
        .groupBy(group_keys)
        .agg(F.collect_set("superclass").alias("types"))
        .filter(F.size("types") > 1)
        .withColumn("type_a", F.explode("types"))
    )
    return (
        disjoint_lookup.join(conflict_candidates, ["type_a"])
        .filter(F.array_contains("types", F.col("type_b")))
        .select(*group_keys, "type_a", "type_b")
    )


def _build_closure_lookup(axioms: DataFrame) -> LookupTable:
    """Map each type to its superclass `closure` and the types disjoint with it (`opposites`)."""
    disjoint_axioms = _filter_axioms(axioms, DISJOINT_WITH).filter(
        F.col("term") != F.col("other_term")
    )
    disjoint_pairs = disjoint_axioms.union(
        disjoint_axioms.select("other_term", "term")
    ).toDF("member", "opposite")
    superclasses = compute_superclasses(axioms).select(
        "type", F.col("superclass").alias("member")
    )
    distinct_types = (
        superclasses.select("type").union(disjoint_pairs.select("member")).distinct()
    )
    return LookupTable.measure(
        superclasses.union(distinct_types.select("type", "type"))
        .join(disjoint_pairs, "member", "left")
        .groupBy("type")
        .agg(
            F.collect_set("member").alias("closure"),
            F.collect_set("opposite").alias("opposites"),
        )
    )


def resolve_conflicts(scores: DataFrame, axioms: DataFrame) -> DataFrame:
    """Greedily resolve disjointness conflicts, giving each scored or implied pair a `status`.

    A resource's types are processed by descending score, with ties broken by name. A type is
    `withdrawn` if any member of its closure (itself and its superclasses) is disjoint with another
    member or with an already accepted type, and `kept` otherwise. Any remaining superclasses of
    the kept types are added as `implied`, with a null score.
    """
    empty_array = F.array().cast("array<string>")
    candidate_struct = F.struct(
        -F.col("score"),
        "type",
        "score",
        F.coalesce("closure", F.array("type")).alias("closure"),
        F.coalesce("opposites", empty_array).alias("opposites"),
    )

    def merge_if_consistent(accepted_types: Column, candidate: Column) -> Column:
        merged_types = F.array_union(accepted_types, candidate.closure)
        return F.when(
            F.arrays_overlap(merged_types, candidate.opposites), accepted_types
        ).otherwise(merged_types)

    def build_result(type_: Column, status: Column, score: Column) -> Column:
        return F.struct(
            type_.alias("type"), status.alias("status"), score.alias("score")
        )

    # A withdrawn type cannot be re-added as a superclass: its subclasses inherit the conflict.
    def assign_status(candidate: Column) -> Column:
        status = F.when(F.array_contains("held", candidate.type), KEPT).otherwise(
            WITHDRAWN
        )
        return build_result(candidate.type, status, candidate.score)

    implied_results = F.transform(
        F.array_except("held", "claims.type"),
        lambda type_: build_result(type_, F.lit(IMPLIED), F.lit(None).cast("double")),
    )
    return (
        _build_closure_lookup(axioms)
        .join(scores, ["type"], "left")
        .groupBy(RESOURCE_KEY)
        .agg(F.sort_array(F.collect_list(candidate_struct)).alias("claims"))
        .withColumn("held", F.aggregate("claims", empty_array, merge_if_consistent))
        .select(
            *RESOURCE_KEY,
            F.inline(F.concat(F.transform("claims", assign_status), implied_results)),
        )
    )


def infer_entailed_types(frequencies: DataFrame, axioms: DataFrame) -> DataFrame:
    """Infer types from declared domains and ranges, counting the supporting edge endpoints."""
    entailments = LookupTable.measure(get_declarations(axioms)).join(
        frequencies, PREDICATE_DIRECTION_KEY
    )
    return entailments.groupBy(RESOURCE_TYPE_KEY).agg(F.sum("tf").alias("n_ends"))


def induce_declarations(
    counts: ContingencyTable,
    axioms: DataFrame,
    min_percentage: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Find the rarest dominant type per predicate and direction, and compare it with the axioms."""
    declared_types = (
        get_declarations(axioms)
        .groupBy(PREDICATE_DIRECTION_KEY)
        .agg(F.collect_list("type").alias("declared"))
    )
    status = (
        F.when(F.col("declared").isNull(), "undeclared")
        .when(F.array_contains("declared", F.col("rarest.type")), "confirmed")
        .otherwise("differs")
    )
    return (
        counts.distributions_with_priors()
        .filter(F.col("percentage") >= min_percentage)
        .groupBy(*EDITION_KEY, *PREDICATE_DIRECTION_KEY)
        .agg(F.min(F.struct("type_count", "type", "percentage")).alias("rarest"))
        .join(declared_types, PREDICATE_DIRECTION_KEY, "left")
        .select(
            *EDITION_KEY,
            *PREDICATE_DIRECTION_KEY,
            "rarest.type",
            "rarest.percentage",
            status.alias("status"),
        )
    )


def type_implications(
    assertions: DataFrame,
    axioms: DataFrame,
    min_support: int = 5,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine `type -> implied_type` association rules and flag those declared in the ontology.

    Resources with identical types are aggregated into one weighted set, so later steps scale with
    the number of distinct sets rather than resources. Types below `min_support` are pruned first,
    and large sets are sliced to spread pair generation across tasks.
    """
    set_counts = (
        build_type_sets(assertions)
        .groupBy("lang", "types")
        .agg(F.count("*").alias("n"))
    )
    sets_with_id = materialize(
        set_counts.withColumn("set", F.monotonically_increasing_id())
    )
    set_members = sets_with_id.select(
        "lang", "set", "n", F.explode("types").alias("type")
    )
    frequent_types = LookupTable.measure(
        set_members.groupBy("lang", "type")
        .agg(F.sum("n").alias("n_type"))
        .filter(F.col("n_type") >= min_support)
    )
    declared_rules = compute_superclasses(axioms).withColumnRenamed(
        "superclass", "implied_type"
    )
    slice_starts = F.sequence(F.lit(1), F.size("types"), F.lit(_TYPES_PER_SLICE))
    return (
        frequent_types.join(set_members, ["lang", "type"])
        .groupBy("lang", "set", "n")
        .agg(F.sort_array(F.collect_list(F.struct("type", "n_type"))).alias("types"))
        .withColumn("start", F.explode(slice_starts))
        .repartition("set", "start")
        .select("*", F.inline(F.slice("types", "start", _TYPES_PER_SLICE)))
        .withColumn("implied_type", F.explode("types.type"))
        .filter(F.col("implied_type") != F.col("type"))
        .groupBy("lang", "type", "implied_type")
        .agg(
            F.sum("n").alias("n_both"),
            (F.sum("n") / F.max("n_type")).alias("confidence"),
        )
        .filter(
            (F.col("n_both") >= min_support) & (F.col("confidence") >= min_confidence)
        )
        .join(declared_rules, ["type", "implied_type"], "left")
        .withColumn("is_declared", F.col("distance").isNotNull())
        .select("lang", "type", "implied_type", "n_both", "confidence", "is_declared")
    )
