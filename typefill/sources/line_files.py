"""Line-oriented files of a release: N-Triples dumps and converted CSV, plain or compressed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.parallel import run_concurrently
from typefill.functions import csv_records, ntriples
from typefill.sources.editions import Langs, checked, read_text_editions, write_editions
from typefill.vocabulary import PROPERTIES_DATASET, TYPES_DATASET

LANG_PLACEHOLDER = "{lang}"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BOM_LINES_PER_FILE = 100_000


@dataclass(frozen=True)
class ReleaseFiles:
    """Locations of a release's property files and type files.

    Each location is either a directory of `lang=<code>` partitions or a path or glob with a
    `{lang}` placeholder, such as `/dumps/{lang}/properties_{lang}.nt.bz2`.
    """

    properties: str
    types: str

    @classmethod
    def under(cls, base_dir: str) -> ReleaseFiles:
        """Return the locations for this library's output layout: `dataset=<name>/lang=<code>/`."""
        return cls(
            f"{base_dir}/dataset={PROPERTIES_DATASET}",
            f"{base_dir}/dataset={TYPES_DATASET}",
        )

    def by_dataset(self) -> dict[str, str]:
        return {PROPERTIES_DATASET: self.properties, TYPES_DATASET: self.types}


def _read_location(spark: SparkSession, location: str, langs: Langs) -> DataFrame:
    if LANG_PLACEHOLDER not in location:
        return read_text_editions(spark, location, langs)
    if not langs:
        raise ValueError(f"Name the languages to put into {location}")
    editions = [
        spark.read.text(location.replace(LANG_PLACEHOLDER, checked(lang))).select(
            "value", F.lit(lang).alias("lang")
        )
        for lang in sorted(set(langs))
    ]
    return reduce(DataFrame.unionByName, editions)


def read_lines(
    spark: SparkSession, files: ReleaseFiles, langs: Langs = None
) -> DataFrame:
    """Read all lines as `(lang, dataset, value)`. Plain and bzip2 files are split across tasks."""
    datasets = [
        _read_location(spark, location, langs).select(
            "lang", F.lit(dataset).alias("dataset"), "value"
        )
        for dataset, location in files.by_dataset().items()
    ]
    return reduce(DataFrame.unionByName, datasets)


def read_dump(
    spark: SparkSession, files: ReleaseFiles, langs: Langs = None
) -> DataFrame:
    """Read N-Triples dumps, skipping comment lines."""
    return read_lines(spark, files, langs).filter(~ntriples.is_comment(F.col("value")))


def write_lines(
    lines: DataFrame, output_dir: str, langs: Langs = None, compression: str = "none"
) -> ReleaseFiles:
    """Write `(lang, dataset, value)` rows as text files partitioned by dataset and edition."""
    files = ReleaseFiles.under(output_dir)

    def write_dataset(dataset: str, location: str) -> None:
        dataset_lines = lines.filter(F.col("dataset") == dataset).select(
            "lang", "value"
        )
        write_editions(dataset_lines, location, langs, "text", compression=compression)

    run_concurrently(
        lines.sparkSession,
        lambda: write_dataset(PROPERTIES_DATASET, files.properties),
        lambda: write_dataset(TYPES_DATASET, files.types),
    )
    return files


def write_lines_lossless(
    lines: DataFrame, output_dir: str, compression: str = "none"
) -> ReleaseFiles:
    """Write lines like `write_lines`, but guarantee an exact round trip for any line.

    Readers strip a byte order mark (BOM) at the start of a file. Lines that start with a BOM are
    therefore written to separate files, each prefixed with an extra BOM for the reader to strip.
    """
    starts_with_bom = F.col("value").startswith(_BYTE_ORDER_MARK)
    bom_lines = lines.filter(
        starts_with_bom & F.col("dataset").isin(PROPERTIES_DATASET, TYPES_DATASET)
    )
    files, no_bom_lines = run_concurrently(
        lines.sparkSession,
        lambda: write_lines(
            lines.filter(~starts_with_bom), output_dir, compression=compression
        ),
        bom_lines.isEmpty,
    )
    if not no_bom_lines:
        file_id = F.floor(F.monotonically_increasing_id() / _BOM_LINES_PER_FILE)
        content = F.concat(
            F.lit(_BYTE_ORDER_MARK), F.concat_ws("\n", F.collect_list("value"))
        )
        file_contents = (
            bom_lines.withColumn("file", file_id)
            .groupBy("dataset", "lang", "file")
            .agg(content)
        )
        writer = (
            file_contents.drop("file")
            .write.mode("append")
            .option("maxRecordsPerFile", 1)
        )
        writer.partitionBy("dataset", "lang").text(output_dir, compression)
    return files


def write_csv(
    statements: DataFrame, output_dir: str, langs: Langs = None
) -> ReleaseFiles:
    """Write statements as single-quoted CSV: three fields for an edge, two for an assertion."""
    record = csv_records.format_record(
        F.col("subject"), F.col("predicate"), F.col("object")
    )
    return write_lines(
        statements.select("lang", "dataset", record.alias("value")), output_dir, langs
    )
