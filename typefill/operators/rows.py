"""Check row completeness and convert between the two graph representations.

Edges are `(lang, subject, predicate, object)` and assertions `(lang, resource, type)`. Statements
hold both in one table, `(lang, dataset, subject, predicate, object)`, where an assertion has its
resource as subject and its type as object.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.vocabulary import (
    EDGE_KEY,
    RESOURCE_TYPE_KEY,
    PROPERTIES_DATASET,
    STATEMENT_KEY,
    TYPES_DATASET,
)


def is_complete(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all given string columns are non-null and non-empty."""
    return reduce(
        operator.and_, [F.col(c).isNotNull() & (F.col(c) != "") for c in columns]
    )


def filter_complete_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(is_complete(EDGE_KEY))


def filter_complete_assertions(assertions: DataFrame) -> DataFrame:
    return assertions.filter(is_complete(RESOURCE_TYPE_KEY))


def to_statements(
    edges: DataFrame, assertions: DataFrame, type_predicate: str | None = None
) -> DataFrame:
    """Union edges and assertions as statements, using `type_predicate` for the assertions."""
    type_statements = assertions.select(
        "lang",
        F.lit(TYPES_DATASET).alias("dataset"),
        F.col("resource").alias("subject"),
        F.lit(type_predicate).cast("string").alias("predicate"),
        F.col("type").alias("object"),
    )
    return (
        edges.withColumn("dataset", F.lit(PROPERTIES_DATASET))
        .select(STATEMENT_KEY)
        .unionByName(type_statements)
    )


def split_statements(statements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split statements into edges and assertions, preserving any extra columns."""
    edges = statements.filter(F.col("dataset") == PROPERTIES_DATASET).drop("dataset")
    type_statements = statements.filter(F.col("dataset") == TYPES_DATASET).drop(
        "dataset", "predicate"
    )
    return edges, type_statements.withColumnsRenamed(
        {"subject": "resource", "object": "type"}
    )
