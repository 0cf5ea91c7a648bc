"""Queries that convert dumps and CSV files to edges and assertions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.operators import ingest
from typefill.operators.rows import (
    filter_complete_assertions,
    filter_complete_edges,
    split_statements,
    to_statements,
)
from typefill.plans import conversion
from typefill.queries.definitions import (
    CSV_STATEMENTS_CTES,
    DUMP_STATEMENTS_CTES,
    LINKS_CTE,
    LOADED_CTES,
    SPLIT_CTES,
    TYPE_LINE_EXPR,
    decoded,
)
from typefill.queries.inputs import stage_table_as_files, resolve_output_dir
from typefill.sources import exports, line_files
from typefill.sources.tables import TYPE_PREDICATE, read_graph, read_table


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bzip2 dump files, skipping comment lines."""
    return line_files.read_dump(
        spark, stage_table_as_files(spark, data_dir, "dump_lines", "bzip2")
    )


READ_DUMP_SQL = (
    "SELECT lang, dataset, value FROM dump_lines WHERE NOT starts_with(value, '#')"
)


def extract_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links between IRIs from the property dumps without decoding escapes."""
    return ingest.extract_edges(read_table(spark, data_dir, "dump_lines")).drop(
        "dataset"
    )


EXTRACT_EDGES_SQL = f"""
    WITH {LINKS_CTE}
    SELECT lang, subject, predicate, object FROM links WHERE dataset = 'properties'"""


def extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract statements with the type predicate from the type dumps."""
    statements = ingest.extract_types(
        read_table(spark, data_dir, "dump_lines"), TYPE_PREDICATE
    )
    return split_statements(statements)[1]


EXTRACT_TYPES_SQL = f"""
    WITH {LINKS_CTE}
    SELECT lang, subject AS resource, object AS type FROM links
    WHERE dataset = 'types' AND predicate = '{TYPE_PREDICATE}'"""


def filter_object_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the loaded edges whose object is in their edition's resource namespace."""
    edges = filter_complete_edges(read_table(spark, data_dir, "graph_edges"))
    return ingest.filter_object_namespace(
        edges, read_table(spark, data_dir, "language_editions")
    )


FILTER_OBJECT_NAMESPACE_SQL = f"""
    WITH {LOADED_CTES}
    SELECT edges.* FROM edges JOIN language_editions USING (lang)
    WHERE starts_with(object, resource_prefix)"""


def unescape_iris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the remaining Unicode escapes in the edge table and flag the changed rows."""
    terms = F.struct(*ingest.TERMS)
    edges = read_table(spark, data_dir, "graph_edges").withColumn("original", terms)
    flagged_edges = ingest.unescape_iris(edges).withColumn(
        "was_decoded", terms != F.col("original")
    )
    return flagged_edges.drop("original")


UNESCAPE_IRIS_SQL = f"""
    SELECT lang, s AS subject, p AS predicate, o AS object,
           (s, p, o) IS DISTINCT FROM (e.subject, e.predicate, e.object) AS was_decoded
    FROM (
        SELECT *, {decoded("subject")} AS s, {decoded("predicate")} AS p, {decoded("object")} AS o
        FROM graph_edges) e"""


def prepare_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert dump files directly to edge and type tables, without intermediate CSV files."""
    graph = conversion.prepare_dumps(
        spark, stage_table_as_files(spark, data_dir, "dump_lines")
    )
    return to_statements(
        *conversion.store_graph(*graph, f"{resolve_output_dir(spark, output)}/tables")
    )


PREPARE_DUMPS_SQL = f"WITH {DUMP_STATEMENTS_CTES} SELECT * FROM statements"


def convert_dumps_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each edition's dumps to CSV files, keeping only links and decoding escapes."""
    dump_dir = stage_table_as_files(spark, data_dir, "dump_lines")
    return conversion.convert_dumps(spark, dump_dir, resolve_output_dir(spark, output))


CONVERT_DUMPS_TO_CSV_SQL = PREPARE_DUMPS_SQL


def convert_dumps_in_namespace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert only links into the edition's namespace and statements with the type predicate."""
    return conversion.convert_dumps_in_namespace(
        spark,
        stage_table_as_files(spark, data_dir, "dump_lines"),
        read_table(spark, data_dir, "language_editions"),
        resolve_output_dir(spark, output),
        type_predicate=TYPE_PREDICATE,
    )


CONVERT_DUMPS_IN_NAMESPACE_SQL = f"""
    WITH {LINKS_CTE}
    SELECT links.* FROM links JOIN language_editions USING (lang)
    WHERE dataset = 'properties' AND starts_with(object, resource_prefix)
    UNION ALL
    SELECT lang, dataset, subject, NULL, object FROM links
    WHERE dataset = 'types' AND predicate = '{TYPE_PREDICATE}'"""


def _read_csv_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return conversion.read_csv(
        spark, stage_table_as_files(spark, data_dir, "csv_lines")
    )


def read_edges_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read edges from three-field CSV files in either quoting style."""
    return _read_csv_graph(spark, data_dir)[0]


READ_EDGES_CSV_SQL = f"WITH {CSV_STATEMENTS_CTES}, {SPLIT_CTES} SELECT * FROM edges"


def read_types_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read assertions from two-field CSV files in either quoting style."""
    return _read_csv_graph(spark, data_dir)[1]


READ_TYPES_CSV_SQL = (
    f"WITH {CSV_STATEMENTS_CTES}, {SPLIT_CTES} SELECT * FROM assertions"
)


def load_csv_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV files into edge and type tables, and quarantine malformed lines."""
    csv_dir = stage_table_as_files(spark, data_dir, "csv_lines")
    graph = conversion.load_csv(
        spark, csv_dir, f"{resolve_output_dir(spark, output)}/tables"
    )
    return to_statements(*graph)


LOAD_CSV_TABLES_SQL = f"WITH {CSV_STATEMENTS_CTES} SELECT * FROM statements"


def write_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the loaded tables as CSV files and read them back."""
    edges, assertions = read_graph(spark, data_dir)
    statements = to_statements(
        filter_complete_edges(edges), filter_complete_assertions(assertions)
    )
    return conversion.store_csv(statements, resolve_output_dir(spark, output))


WRITE_CSV_SQL = f"""
    WITH {LOADED_CTES}
    SELECT lang, 'properties' AS dataset, subject, predicate, object FROM edges
    UNION ALL
    SELECT lang, 'types', resource, NULL, type FROM assertions"""


def write_ntriples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the distinct asserted types as N-Triples and read the lines back."""
    path = f"{resolve_output_dir(spark, output)}/ntriples"
    assertions = filter_complete_assertions(
        read_table(spark, data_dir, "type_assertions")
    ).distinct()
    exports.write_ntriples(assertions, path)
    return exports.read_ntriples(spark, path)


WRITE_NTRIPLES_SQL = f"""
    WITH {LOADED_CTES} SELECT lang, {TYPE_LINE_EXPR} AS line FROM (SELECT DISTINCT * FROM assertions)"""
