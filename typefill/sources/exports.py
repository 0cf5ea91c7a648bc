"""Export (resource, type) pairs as N-Triples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.functions import ntriples
from typefill.sources.editions import (
    Langs,
    read_text_editions,
    store_editions,
    write_editions,
)


def _format_type_statement() -> Column:
    return ntriples.format_type_statement(F.col("resource"), F.col("type")).alias(
        "line"
    )


def write_ntriples(pairs: DataFrame, path: str, langs: Langs = None) -> None:
    """Write one type statement per row, partitioned by edition."""
    write_editions(pairs.select("lang", _format_type_statement()), path, langs, "text")


def write_ntriples_unpartitioned(pairs: DataFrame, path: str) -> None:
    """Write one type statement per row to a single directory."""
    pairs.select(_format_type_statement()).write.mode("overwrite").text(path)


def publish_pairs(pairs: DataFrame, output: str, langs: Langs = None) -> DataFrame:
    """Store pairs as the table `output/accepted`, export them to `output/ntriples`, return them."""
    accepted = store_editions(pairs, f"{output}/accepted", langs)
    write_ntriples(accepted, f"{output}/ntriples", langs)
    return accepted


def read_ntriples(spark: SparkSession, path: str, langs: Langs = None) -> DataFrame:
    """Read an export partitioned by edition as `(lang, line)` rows."""
    return read_text_editions(spark, path, langs).withColumnRenamed("value", "line")
