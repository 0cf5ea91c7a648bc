"""Data quality checks on raw dumps and loaded tables for rows that would distort inference."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import skew_join
from typefill.execution.scratch import materialize, stage
from typefill.functions import iris, ntriples
from typefill.operators.ingest import mark_namespace
from typefill.operators.rows import filter_complete_edges, is_complete

# The longest IRI, in code points, that fits the columns of a typical relational store.
MAX_IRI_LENGTH = 1000


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `kind` and `length`, and set `value` to null unless it is malformed."""
    line = F.col("value")
    classified = lines.withColumns(
        {"kind": ntriples.line_kind(line), "length": F.length(line)}
    )
    return classified.withColumn(
        "value", F.when(F.col("kind") == ntriples.MALFORMED, line)
    )


def summarize_line_kinds(classified: DataFrame) -> DataFrame:
    """Return the line count and maximum line length per edition, dataset and line kind."""
    return classified.groupBy("lang", "dataset", "kind").agg(
        F.count("*").alias("n_lines"), F.max("length").alias("max_length")
    )


def get_malformed_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == ntriples.MALFORMED).drop("kind", "length")


def audit_table_quality(
    df: DataFrame, table_name: str, max_length: int = MAX_IRI_LENGTH
) -> DataFrame:
    """Count incomplete, duplicate, overlong, escaped and wide-character IRI rows per edition."""
    fields = [column for column in df.columns if column != "lang"]
    is_complete_row = is_complete(fields)
    row_count = F.col("copies")

    def sum_if(condition: Column, amount: Column = row_count) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    def any_field_matches(check: Callable[[Column], Column]) -> Column:
        return is_complete_row & reduce(
            operator.or_, [check(F.col(field)) for field in fields]
        )

    return (
        df.groupBy("lang", *fields)
        .agg(F.count("*").alias("copies"))
        .groupBy("lang", F.lit(table_name).alias("table_name"))
        .agg(
            F.sum(row_count).alias("n_rows"),
            sum_if(~is_complete_row).alias("n_incomplete"),
            sum_if(is_complete_row, row_count - 1).alias("n_repeats"),
            sum_if(any_field_matches(lambda iri: F.length(iri) > max_length)).alias(
                "n_overlong"
            ),
            sum_if(any_field_matches(iris.has_escape)).alias("n_escaped"),
            sum_if(any_field_matches(iris.has_wide_character)).alias("n_wide"),
        )
    )


def find_case_collisions(endpoints: DataFrame) -> DataFrame:
    """Find resources that collide within an edition when case and accents are ignored."""
    group_key = ["lang", "folded"]
    resources = materialize(endpoints.drop("degree"))
    iri = F.col("resource")
    is_ascii = F.octet_length(iri) == F.length(iri)
    ascii_iris = resources.filter(is_ascii).withColumn("folded", F.lower(iri))
    non_ascii_iris = resources.filter(~is_ascii).withColumn(
        "folded", F.lower(iris.strip_accents(iri))
    )
    normalized = stage(ascii_iris.union(non_ascii_iris))
    group_sizes = normalized.rows.groupBy(group_key).agg(
        F.count("*").alias("group_size")
    )
    duplicate_keys = group_sizes.filter(F.col("group_size") > 1)
    collisions = skew_join(
        normalized.rows, duplicate_keys, group_key, at_most=normalized.n_rows
    )
    return collisions.select("lang", "resource", "folded", "group_size", "is_typed")


def count_external_links(edges: DataFrame, editions: DataFrame) -> DataFrame:
    """Count links that point outside the edition's namespace, per edition and target host."""
    return (
        mark_namespace(filter_complete_edges(edges), editions)
        .filter(~F.col("in_namespace"))
        .groupBy("lang", iris.extract_host(F.col("object")).alias("host"))
        .agg(
            F.count("*").alias("n_edges"),
            F.count_distinct("subject").alias("n_subjects"),
            F.count_distinct("object").alias("n_objects"),
        )
    )
