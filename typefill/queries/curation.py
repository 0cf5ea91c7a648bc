"""Curation queries: type suggestions, explanations, error detection and cross-language checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.operators import curation, influence, languages
from typefill.operators.profiles import build_endpoints, build_type_sets, filter_untyped
from typefill.operators.statistics import Model
from typefill.queries.definitions import GRAPH_CTES
from typefill.queries.inputs import (
    infer_accepted_pairs,
    infer_candidate_pairs,
    build_graph_profiles,
)
from typefill.sources.tables import read_graph, read_table


def top_types_per_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate types per untyped resource, whether accepted or not."""
    return curation.get_top_types(infer_candidate_pairs(spark, data_dir))


TOP_TYPES_PER_RESOURCE_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, resource,
           row_number() OVER (PARTITION BY lang, resource ORDER BY score DESC, type)::INT
               AS type_rank,
           type, score
    FROM candidates
    QUALIFY type_rank <= 3"""


def explain_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three (predicate, direction) pairs that contribute most to each inferred type."""
    profiles = build_graph_profiles(spark, data_dir)
    return curation.get_top_votes(filter_untyped(profiles), Model.fit(profiles))


EXPLAIN_INFERRED_TYPES_SQL = f"""
    WITH {GRAPH_CTES},
    parts AS (
        SELECT *, tf * percentage * weight
                  / sum(tf * weight) OVER (PARTITION BY lang, resource, type) AS contribution
        FROM evidence JOIN accepted USING (lang, resource, type))
    SELECT lang, resource, type,
           row_number() OVER (
               PARTITION BY lang, resource, type
               ORDER BY round(contribution, 9) DESC, predicate, outin)::INT AS vote_rank,
           predicate, outin, tf, contribution, score
    FROM parts
    QUALIFY vote_rank <= 3"""


def missing_types_of_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional types for resources that are already typed."""
    profiles = build_graph_profiles(spark, data_dir)
    return curation.find_missing_types(profiles, Model.fit(profiles))


MISSING_TYPES_OF_TYPED_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT * FROM scores
    SEMI JOIN asserted a USING (lang, resource)
    ANTI JOIN asserted b USING (lang, resource, type)
    WHERE score >= 0.7"""


def suspect_type_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag asserted types with little support from the resource's links."""
    profiles = build_graph_profiles(spark, data_dir)
    return curation.find_unsupported_assertions(profiles, Model.fit(profiles))


SUSPECT_TYPE_ASSERTIONS_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, resource, type, score, degree
    FROM scores JOIN asserted USING (lang, resource, type) JOIN resources USING (lang, resource)
    WHERE score < 0.05"""


def suspect_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag links whose object types deviate from the predicate's object type distribution."""
    edges = read_table(spark, data_dir, "graph_edges")
    return curation.find_implausible_links(edges, build_graph_profiles(spark, data_dir))


SUSPECT_LINKS_SQL = f"""
    WITH {GRAPH_CTES},
    usual AS (SELECT * FROM distributions WHERE outin = 1),
    norms AS (SELECT lang, predicate, sqrt(sum(pow(percentage, 2))) AS norm FROM usual GROUP BY ALL)
    SELECT lang, subject, predicate, object,
           round(sum(coalesce(percentage, 0)) / (any_value(norm) * sqrt(count(*))), 9)
               AS confidence,
           copies
    FROM (SELECT *, count(*) AS copies FROM edges GROUP BY ALL)
    JOIN (SELECT lang, resource AS object, type FROM asserted) USING (lang, object)
    JOIN norms USING (lang, predicate)
    LEFT JOIN usual USING (lang, predicate, type)
    GROUP BY ALL
    HAVING confidence < 0.25"""


_COUNTERPART_TYPES = """
    stated AS (
        SELECT * FROM language_links
        WHERE resource <> '' AND other_resource <> '' AND other_lang NOT IN ('', lang)),
    counterpart_types AS (
        SELECT c.*, type
        FROM (FROM stated UNION SELECT other_lang, other_resource, lang, resource FROM stated) c
        JOIN asserted a ON a.lang = other_lang AND a.resource = other_resource)"""


def cross_language_type_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest types for untyped resources from their counterparts in other editions."""
    edges, assertions = read_graph(spark, data_dir)
    return languages.transfer_types(
        build_endpoints(edges, assertions).filter(~F.col("is_typed")),
        read_table(spark, data_dir, "language_links"),
        build_type_sets(assertions),
    )


CROSS_LANGUAGE_TYPE_TRANSFER_SQL = f"""
    WITH {GRAPH_CTES}, {_COUNTERPART_TYPES},
    totals AS (
        SELECT lang, resource, count(DISTINCT (other_lang, other_resource)) AS n_typed_counterparts
        FROM counterpart_types SEMI JOIN untyped USING (lang, resource)
        GROUP BY ALL)
    SELECT lang, resource, type, count(*) AS n_support, n_typed_counterparts
    FROM counterpart_types JOIN totals USING (lang, resource)
    GROUP BY ALL"""


def cross_language_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inferred types with the asserted types of counterparts in other editions."""
    return languages.compute_agreement(
        infer_accepted_pairs(spark, data_dir),
        read_table(spark, data_dir, "language_links"),
        build_type_sets(read_table(spark, data_dir, "type_assertions")),
    )


CROSS_LANGUAGE_AGREEMENT_SQL = f"""
    WITH {GRAPH_CTES}, {_COUNTERPART_TYPES},
    checks AS (
        SELECT lang, resource, a.type, other_lang, bool_or(a.type = c.type) AS is_confirmed
        FROM accepted a JOIN counterpart_types c USING (lang, resource)
        GROUP BY ALL)
    SELECT lang, other_lang, count(*) AS n_checked, count(*) FILTER (is_confirmed) AS n_confirmed,
           n_confirmed / n_checked AS agreement
    FROM checks
    GROUP BY lang, other_lang"""


def trace_assertion_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each assertion's influence on the inferred types to prioritize verification."""
    return influence.compute_assertion_influence(build_graph_profiles(spark, data_dir))


TRACE_ASSERTION_INFLUENCE_SQL = f"""
    WITH {GRAPH_CTES},
    cast_votes AS (
        SELECT lang, type, predicate, outin,
               tf * weight / sum(tf * percentage * weight) OVER (PARTITION BY lang, resource, type)
                   AS leverage
        FROM evidence SEMI JOIN accepted USING (lang, resource, type)),
    parts AS (
        SELECT lang, resource, type, predicate, outin, tf / n_links AS part
        FROM assertions
        JOIN frequencies USING (lang, resource)
        JOIN (SELECT lang, predicate, count(*) AS n_links FROM edges GROUP BY ALL)
            USING (lang, predicate))
    SELECT lang, resource, type, sum(part * leverage) AS influence, n_inferred
    FROM parts
    JOIN cast_votes USING (lang, type, predicate, outin)
    JOIN (SELECT lang, type, count(*) AS n_inferred FROM accepted GROUP BY ALL) USING (lang, type)
    GROUP BY ALL"""
