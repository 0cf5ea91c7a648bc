"""Queries that validate and enrich asserted and inferred types using the ontology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typefill.operators import ontology
from typefill.operators.profiles import frequencies_of, filter_untyped
from typefill.operators.scoring import infer_types
from typefill.plans.publication import publish_consistent, with_origin
from typefill.queries.definitions import GRAPH_CTES
from typefill.queries.inputs import (
    infer_accepted_pairs,
    compute_graph_counts,
    build_graph_profiles,
    resolve_output_dir,
)
from typefill.sources.editions import store_editions
from typefill.sources.tables import read_table
from typefill.vocabulary import RESOURCE_TYPE_KEY, SCORE_FLOOR

# `reach`: reflexive transitive closure of the subclass axioms. Skips visited types to avoid cycles.
_REACH = """
    reach AS (
        WITH RECURSIVE steps AS (
            SELECT DISTINCT term, other_term FROM ontology_axioms WHERE axiom = 'subclass_of'),
        walks AS (
            SELECT DISTINCT type, [type] AS passed FROM type_assertions
            UNION ALL
            SELECT type, list_append(passed, other_term)
            FROM walks JOIN steps ON term = passed[-1]
            WHERE NOT list_contains(passed, other_term))
        SELECT type, passed[-1] AS reached, min(len(passed) - 1)::INT AS distance
        FROM walks
        GROUP BY ALL)"""

_DECLARED = """
    declared AS (
        SELECT DISTINCT term AS predicate, (axiom = 'range')::INT AS outin, other_term AS type
        FROM ontology_axioms
        WHERE axiom IN ('domain', 'range'))"""


def _read_axioms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontology_axioms")


def materialize_superclasses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each resource's asserted types together with all their superclasses."""
    assertions = read_table(spark, data_dir, "type_assertions")
    expanded_types = ontology.with_superclasses(
        assertions, _read_axioms(spark, data_dir)
    )
    return store_editions(
        expanded_types, f"{resolve_output_dir(spark, output)}/completed_types"
    )


MATERIALIZE_SUPERCLASSES_SQL = f"""
    WITH {GRAPH_CTES}, {_REACH}
    SELECT lang, resource, reached AS type, min(distance) AS distance
    FROM asserted JOIN reach USING (type)
    GROUP BY lang, resource, reached"""


def most_specific_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each resource's inferred types to those with no inferred subclass."""
    return ontology.filter_most_specific(
        infer_accepted_pairs(spark, data_dir), _read_axioms(spark, data_dir)
    )


MOST_SPECIFIC_INFERRED_TYPES_SQL = f"""
    WITH {GRAPH_CTES}, {_REACH},
    below AS (SELECT type, reached FROM reach EXCEPT SELECT reached, type FROM reach)
    SELECT * FROM accepted
    ANTI JOIN (SELECT lang, resource, reached AS type FROM accepted JOIN below USING (type))
    USING (lang, resource, type)"""


def disjoint_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources whose asserted or inferred types violate a disjointness axiom."""
    assertions = read_table(spark, data_dir, "type_assertions")
    resource_types = with_origin(
        assertions, infer_accepted_pairs(spark, data_dir)
    ).drop("score")
    conflicts = ontology.find_disjoint_conflicts(
        resource_types, _read_axioms(spark, data_dir)
    )
    return conflicts.select("lang", "resource", "type_a", "type_b", "origin")


DISJOINT_TYPE_CONFLICTS_SQL = f"""
    WITH {GRAPH_CTES}, {_REACH},
    held AS (
        SELECT DISTINCT lang, resource, reached, origin
        FROM (
            SELECT *, 'asserted' AS origin FROM asserted
            UNION ALL
            SELECT lang, resource, type, 'inferred' FROM accepted)
        JOIN reach USING (type))
    SELECT DISTINCT lang, resource, least(term, other_term) AS type_a,
                    greatest(term, other_term) AS type_b, origin
    FROM held a
    JOIN held b USING (lang, resource, origin)
    JOIN ontology_axioms ON term = a.reached AND other_term = b.reached
    WHERE axiom = 'disjoint_with' AND term <> other_term"""


def domain_range_entailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer types for untyped resources from domain and range axioms, and join voting scores."""
    profiles = build_graph_profiles(spark, data_dir)
    entailed = ontology.infer_entailed_types(
        frequencies_of(filter_untyped(profiles)), _read_axioms(spark, data_dir)
    )
    return entailed.join(infer_types(profiles, SCORE_FLOOR), RESOURCE_TYPE_KEY, "left")


DOMAIN_RANGE_ENTAILMENT_SQL = f"""
    WITH {GRAPH_CTES}, {_DECLARED}
    SELECT lang, resource, type, count(*) AS n_ends, score
    FROM ends
    JOIN untyped USING (lang, resource)
    JOIN declared USING (predicate, outin)
    LEFT JOIN candidates USING (lang, resource, type)
    GROUP BY ALL"""


def induce_domains_and_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each predicate's domain and range from the data and compare with the axioms."""
    return ontology.induce_declarations(
        compute_graph_counts(spark, data_dir), _read_axioms(spark, data_dir)
    )


INDUCE_DOMAINS_AND_RANGES_SQL = f"""
    WITH {GRAPH_CTES}, {_DECLARED},
    induced AS (
        SELECT * FROM distributions JOIN priors USING (lang, type)
        WHERE percentage >= 0.7
        QUALIFY row_number() OVER (
            PARTITION BY lang, predicate, outin ORDER BY type_count, type) = 1)
    SELECT lang, predicate, outin, i.type, percentage,
           CASE WHEN count(d.type) = 0 THEN 'undeclared'
                WHEN bool_or(d.type = i.type) THEN 'confirmed'
                ELSE 'differs' END AS status
    FROM induced i LEFT JOIN declared d USING (predicate, outin)
    GROUP BY ALL"""


def mine_type_implications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine high-confidence association rules between types to find potentially missing axioms."""
    assertions = read_table(spark, data_dir, "type_assertions")
    return ontology.type_implications(assertions, _read_axioms(spark, data_dir))


MINE_TYPE_IMPLICATIONS_SQL = f"""
    WITH {GRAPH_CTES}, {_REACH},
    rules AS (
        SELECT lang, a.type, b.type AS implied_type, count(*) AS n_both,
               count(*) / any_value(n) AS confidence
        FROM (SELECT *, count(*) OVER (PARTITION BY lang, type) AS n FROM asserted) a
        JOIN asserted b USING (lang, resource)
        WHERE a.type <> b.type
        GROUP BY ALL)
    SELECT rules.*, distance IS NOT NULL AS is_declared
    FROM rules LEFT JOIN reach ON reach.type = rules.type AND reached = implied_type
    WHERE n_both >= 5 AND confidence >= 0.9"""


def publish_consistent_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve conflicts by keeping the higher-scoring type, then add superclasses and export."""
    accepted = infer_accepted_pairs(spark, data_dir)
    axioms = _read_axioms(spark, data_dir)
    return publish_consistent(accepted, axioms, resolve_output_dir(spark, output))
