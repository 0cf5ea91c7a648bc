"""Schemas and readers for a knowledge graph's Parquet tables, stored in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from typefill.execution.task_sizes import configure_task_sizes

# IRI of the type predicate used in these tables.
TYPE_PREDICATE = "http://rdf.example/ns#type"

SCHEMAS = {
    "graph_edges": "lang string, subject string, predicate string, object string",
    "type_assertions": "lang string, resource string, type string",
    "dump_lines": "lang string, dataset string, value string",
    "csv_lines": "lang string, dataset string, value string",
    "triple_changes": (
        "change_id bigint, lang string, change_kind string, subject string, predicate string,"
        " object string, changed_at timestamp, published_at timestamp"
    ),
    "language_links": "lang string, resource string, other_lang string, other_resource string",
    "resource_redirects": "lang string, resource string, redirects_to string",
    "type_reviews": (
        "review_id bigint, lang string, resource string, type string, reviewer_id bigint,"
        " is_correct boolean, reviewed_at timestamp"
    ),
    "ontology_axioms": "term string, axiom string, other_term string",
    "language_editions": "lang string, resource_prefix string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory.

    Reading a large table also configures the session's task sizes; see `configure_task_sizes`.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    path = f"{data_dir}/{name}.parquet"
    configure_task_sizes(spark, path)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the edges and type assertions of the loaded release."""
    return (
        read_table(spark, data_dir, "graph_edges"),
        read_table(spark, data_dir, "type_assertions"),
    )
