"""Data quality and profiling queries to run before inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typefill.operators import audits, summaries
from typefill.operators.profiles import build_endpoints, build_resource_profiles
from typefill.operators.scoring import infer_types
from typefill.plans import conversion
from typefill.queries.definitions import (
    DEGREE_FROM_EXPR,
    GRAPH_CTES,
    LINK_PATTERN,
    LOADED_CTES,
    TERM_PATTERN,
)
from typefill.queries.inputs import build_graph_profiles, resolve_output_dir
from typefill.sources.tables import read_graph, read_table
from typefill.vocabulary import SCORE_FLOOR


def dump_line_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the lines the converter keeps and drops, and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "dump_lines")
    return conversion.audit_dumps(lines, resolve_output_dir(spark, output))


DUMP_LINE_AUDIT_SQL = rf"""
    SELECT lang, dataset,
           CASE WHEN starts_with(value, '#') THEN 'comment'
                WHEN regexp_matches(value, '^[ \t]*$') THEN 'blank'
                WHEN regexp_matches(value, '{LINK_PATTERN}') THEN 'link'
                WHEN NOT regexp_matches(value, '\.[ \t]*$') THEN 'malformed'
                WHEN regexp_matches(value, '^{TERM_PATTERN}{TERM_PATTERN}[ \t]*"') THEN 'literal'
                WHEN regexp_matches(value, '^({TERM_PATTERN}{TERM_PATTERN})?[ \t]*_:') THEN 'blank_node'
                ELSE 'malformed' END AS kind,
           count(*) AS n_lines, max(length(value))::INT AS max_length
    FROM dump_lines
    GROUP BY ALL"""


def table_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate and overlong rows and those with escapes or non-BMP text."""
    edges, assertions = read_graph(spark, data_dir)
    return audits.audit_table_quality(edges, "graph_edges").union(
        audits.audit_table_quality(assertions, "type_assertions")
    )


TABLE_QUALITY_AUDIT_SQL = r"""
    WITH both_tables AS (
        SELECT lang, 'graph_edges' AS table_name, [subject, predicate, object] AS fields
        FROM graph_edges
        UNION ALL
        SELECT lang, 'type_assertions', [resource, type] FROM type_assertions),
    checked AS (
        SELECT *, list_bool_and([coalesce(f, '') <> '' FOR f IN fields]) AS ok,
               array_to_string(fields, ' ') AS text
        FROM both_tables)
    SELECT lang, table_name, count(*) AS n_rows, count(*) FILTER (NOT ok) AS n_incomplete,
           count(*) FILTER (ok) - count(DISTINCT fields) FILTER (ok) AS n_repeats,
           count(*) FILTER (ok AND list_max([length(f) FOR f IN fields]) > 1000) AS n_overlong,
           count(*) FILTER (ok AND regexp_matches(text, '\\u[[:xdigit:]]{4}')) AS n_escaped,
           count(*) FILTER (ok AND regexp_matches(text, '[\x{10000}-\x{10FFFF}]')) AS n_wide
    FROM checked
    GROUP BY ALL"""


def iri_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resource IRIs that collide under a case- and accent-insensitive collation."""
    return audits.find_case_collisions(build_endpoints(*read_graph(spark, data_dir)))


def foreign_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links the namespace filter would drop, grouped by target host."""
    return audits.count_external_links(
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "language_editions"),
    )


FOREIGN_LINK_HOSTS_SQL = f"""
    WITH {LOADED_CTES}
    SELECT lang,
           translate(regexp_extract(object, '://([^/?#:]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           count(*) AS n_edges, count(DISTINCT subject) AS n_subjects,
           count(DISTINCT object) AS n_objects
    FROM edges LEFT JOIN language_editions USING (lang)
    WHERE starts_with(object, resource_prefix) IS NOT TRUE
    GROUP BY ALL"""


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree histogram of typed and untyped resources."""
    return summaries.compute_degree_histogram(
        build_endpoints(*read_graph(spark, data_dir))
    )


DEGREE_PROFILE_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, is_typed, {DEGREE_FROM_EXPR} AS degree_from, count(*) AS n_resources,
           sum(degree)::BIGINT AS n_ends, max(degree) AS max_degree
    FROM resources
    GROUP BY ALL"""


def type_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by subject type, predicate and object type."""
    return summaries.count_type_links(*read_graph(spark, data_dir))


TYPE_LINK_SUMMARY_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT e.lang, coalesce(s.type, '') AS subject_type, predicate,
           coalesce(o.type, '') AS object_type, count(*) AS n_edges
    FROM edges e
    LEFT JOIN asserted s ON s.lang = e.lang AND s.resource = subject
    LEFT JOIN asserted o ON o.lang = e.lang AND o.resource = object
    GROUP BY ALL"""


def predicate_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects by their set of predicates to find signatures with missing types."""
    return summaries.predicate_signatures(
        build_resource_profiles(*read_graph(spark, data_dir))
    )


PREDICATE_SIGNATURES_SQL = f"""
    WITH {LOADED_CTES},
    subjects AS (
        SELECT lang, subject AS resource,
               string_agg(DISTINCT predicate, ' ' ORDER BY predicate) AS signature
        FROM edges
        GROUP BY ALL)
    SELECT lang, signature, count(DISTINCT resource) AS n_resources,
           count(*) FILTER (type IS NULL) AS n_untyped, count(DISTINCT type) AS n_types
    FROM subjects LEFT JOIN assertions USING (lang, resource)
    GROUP BY ALL"""


def type_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each edition's type coverage before and after inference."""
    profiles = build_graph_profiles(spark, data_dir)
    return summaries.compute_type_coverage(profiles, infer_types(profiles, SCORE_FLOOR))


TYPE_COVERAGE_REPORT_SQL = f"""
    WITH {GRAPH_CTES},
    gains AS (
        SELECT lang, resource, count(*) FILTER (score >= 0.7) AS n FROM candidates GROUP BY ALL)
    SELECT lang, count(*) AS n_resources, count(*) FILTER (NOT is_typed) AS n_untyped,
           count(n) AS n_with_candidate, count(*) FILTER (n > 0) AS n_completed,
           coalesce(sum(n), 0)::BIGINT AS n_new_pairs,
           (n_resources - n_untyped) / n_resources AS coverage_before,
           (n_resources - n_untyped + n_completed) / n_resources AS coverage_after
    FROM resources LEFT JOIN gains USING (lang, resource)
    GROUP BY lang"""
