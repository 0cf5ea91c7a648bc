"""Parse `(lang, dataset, value)` lines of dumps and CSV files into statements without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.functions import csv_records, iris, ntriples
from typefill.functions.tuning import evaluate_once
from typefill.vocabulary import (
    PROPERTIES_DATASET,
    RDF_TYPE,
    STATEMENT_KEY,
    TYPES_DATASET,
)

TERMS = ("subject", "predicate", "object")


def extract_links(lines: DataFrame) -> DataFrame:
    """Parse lines of three IRIs into subject, predicate and object, without decoding escapes."""
    line = F.col("value")
    terms = {
        name: ntriples.extract_term(line, position)
        for position, name in enumerate(TERMS, 1)
    }
    return lines.filter(ntriples.is_link(line)).withColumns(terms).select(STATEMENT_KEY)


def extract_edges(lines: DataFrame) -> DataFrame:
    """Extract links from the property files as statements."""
    return extract_links(lines.filter(F.col("dataset") == PROPERTIES_DATASET))


def extract_types(lines: DataFrame, type_predicate: str | None = RDF_TYPE) -> DataFrame:
    """Extract type file assertions as statements. `type_predicate=None` accepts any predicate."""
    links = extract_links(lines.filter(F.col("dataset") == TYPES_DATASET))
    if type_predicate is not None:
        links = links.filter(F.col("predicate") == type_predicate)
    return links.withColumn("predicate", F.lit(None).cast("string"))


def unescape_iris(df: DataFrame, columns: Sequence[str] = TERMS) -> DataFrame:
    """Decode escapes in `columns` so that escaped and unescaped forms of an IRI match in joins."""
    decoded = F.struct(
        *[iris.unescape(F.col(column)).alias(column) for column in columns]
    )
    return (
        df.withColumn("decoded", evaluate_once(decoded))
        .withColumns({column: F.col("decoded")[column] for column in columns})
        .drop("decoded")
    )


def mark_namespace(edges: DataFrame, editions: DataFrame) -> DataFrame:
    """Add `in_namespace`: whether the object starts with the `resource_prefix` of its edition.

    `editions` has one row per language, so it is small enough to broadcast.
    """
    joined = edges.join(
        F.broadcast(editions.select("lang", "resource_prefix")), "lang", "left"
    )
    in_namespace = F.coalesce(
        F.col("object").startswith(F.col("resource_prefix")), F.lit(False)
    )
    return joined.select(*edges.columns, in_namespace.alias("in_namespace"))


def filter_object_namespace(edges: DataFrame, editions: DataFrame) -> DataFrame:
    """Keep edges whose object is in their own edition's resource namespace."""
    return mark_namespace(edges, editions).filter("in_namespace").drop("in_namespace")


def extract_decoded_statements(lines: DataFrame) -> DataFrame:
    """Extract and unescape all links, accepting any predicate in type files (default mode)."""
    return unescape_iris(extract_edges(lines).unionByName(extract_types(lines, None)))


def extract_namespace_statements(
    lines: DataFrame, editions: DataFrame, type_predicate: str = RDF_TYPE
) -> DataFrame:
    """Extract in-namespace links and `type_predicate` assertions without decoding (strict mode)."""
    edges = filter_object_namespace(extract_edges(lines), editions)
    return edges.unionByName(extract_types(lines, type_predicate))


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse each CSV record into a statement, or into a `rejected` line if a field is missing.

    Extra fields are ignored.
    """
    first, second, third = (
        csv_records.unquote(F.get("fields", index)) for index in range(3)
    )
    is_edge = F.col("dataset") == PROPERTIES_DATASET
    min_fields = F.when(is_edge, 3).when(F.col("dataset") == TYPES_DATASET, 2)
    is_loadable = F.coalesce(F.size("fields") >= min_fields, F.lit(False))
    return lines.withColumn(
        "fields", evaluate_once(csv_records.extract_leading_fields(F.col("value")))
    ).select(
        "lang",
        "dataset",
        first.alias("subject"),
        F.when(is_edge, second).alias("predicate"),
        F.when(is_edge, third).otherwise(second).alias("object"),
        is_loadable.alias("is_loadable"),
        F.when(~is_loadable, F.col("value")).alias("rejected"),
    )


def split_valid_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `parse_csv` into valid statements and rejected lines."""
    rejected = parsed.filter(~F.col("is_loadable")).withColumnRenamed(
        "rejected", "value"
    )
    return parsed.filter("is_loadable").select(STATEMENT_KEY), rejected.select(
        *STATEMENT_KEY[:2], "value"
    )


def extract_csv_statements(lines: DataFrame) -> DataFrame:
    """Extract statements from the CSV records that have all required fields."""
    return split_valid_and_rejected(parse_csv(lines))[0]


def get_rejected_csv_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that `extract_csv_statements` drops."""
    return split_valid_and_rejected(parse_csv(lines))[1]
