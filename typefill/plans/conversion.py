"""Convert raw dumps to CSV files and load CSV files into tables."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from typefill.execution import filesystem
from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import ScratchDir, materialize
from typefill.operators import audits, ingest
from typefill.operators.rows import split_statements
from typefill.sources.editions import Langs, store_editions, write_editions
from typefill.sources.line_files import ReleaseFiles, read_dump, read_lines, write_csv
from typefill.vocabulary import RDF_TYPE


def prepare_dumps(
    spark: SparkSession, dumps: ReleaseFiles, langs: Langs = None
) -> tuple[DataFrame, DataFrame]:
    """Read edges and assertions from N-Triples dumps, decoding escape sequences."""
    return split_statements(
        ingest.extract_decoded_statements(read_dump(spark, dumps, langs))
    )


def read_csv(
    spark: SparkSession, files: ReleaseFiles, langs: Langs = None
) -> tuple[DataFrame, DataFrame]:
    """Read edges and assertions from CSV files."""
    return split_statements(
        ingest.extract_csv_statements(read_lines(spark, files, langs))
    )


def store_csv(statements: DataFrame, output: str, langs: Langs = None) -> DataFrame:
    """Write statements as CSV under `output/dataset=<name>/lang=<code>` and read them back."""
    files = write_csv(statements, output, langs)
    lines = read_lines(statements.sparkSession, files, langs)
    return ingest.extract_csv_statements(lines)


def _read_lines_to_convert(
    spark: SparkSession, dumps: ReleaseFiles, output: str, langs: Langs
) -> DataFrame:
    """Read dump lines after checking that the output will not overwrite them.

    Dumps and CSV files use the same layout, so they cannot share a directory.
    """
    sources = dumps.by_dataset().values()
    targets = ReleaseFiles.under(output).by_dataset().values()
    if any(filesystem.is_subpath(spark, *paths) for paths in product(sources, targets)):
        raise ValueError(f"Writing to {output} would replace the dumps")
    return read_dump(spark, dumps, langs)


def convert_dumps(
    spark: SparkSession, dumps: ReleaseFiles, output: str, langs: Langs = None
) -> DataFrame:
    """Convert dumps to CSV, keeping every link and decoding escape sequences."""
    lines = _read_lines_to_convert(spark, dumps, output, langs)
    return store_csv(ingest.extract_decoded_statements(lines), output, langs)


def convert_dumps_in_namespace(
    spark: SparkSession,
    dumps: ReleaseFiles,
    editions: DataFrame,
    output: str,
    langs: Langs = None,
    type_predicate: str = RDF_TYPE,
) -> DataFrame:
    """Convert dumps to CSV, keeping only in-namespace links and `type_predicate` assertions."""
    lines = _read_lines_to_convert(spark, dumps, output, langs)
    return store_csv(
        ingest.extract_namespace_statements(lines, editions, type_predicate),
        output,
        langs,
    )


def store_graph(
    edges: DataFrame, assertions: DataFrame, output: str, langs: Langs = None
) -> tuple[DataFrame, DataFrame]:
    """Write the edge and assertion tables so that `output` can be used as an input directory."""
    stored_edges, stored_assertions = run_concurrently(
        edges.sparkSession,
        lambda: store_editions(edges, f"{output}/graph_edges.parquet", langs),
        lambda: store_editions(assertions, f"{output}/type_assertions.parquet", langs),
    )
    return stored_edges, stored_assertions


def load_csv(
    spark: SparkSession, files: ReleaseFiles, output: str, langs: Langs = None
) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into edge and assertion tables; invalid lines go to `output/rejected_lines`."""
    with ScratchDir(spark) as scratch:
        parsed = scratch.keep(ingest.parse_csv(read_lines(spark, files, langs)))
        statements, rejected = ingest.split_valid_and_rejected(parsed)
        graph, _ = run_concurrently(
            spark,
            lambda: store_graph(*split_statements(statements), output, langs),
            lambda: write_editions(rejected, f"{output}/rejected_lines", langs),
        )
    return graph


def audit_dumps(lines: DataFrame, output: str, langs: Langs = None) -> DataFrame:
    """Count dump lines by kind and set the malformed ones aside in `output/malformed_lines`."""
    classified = materialize(audits.classify_lines(lines))
    write_editions(
        audits.get_malformed_lines(classified), f"{output}/malformed_lines", langs
    )
    return audits.summarize_line_kinds(classified)
