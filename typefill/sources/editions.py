"""Read and write outputs partitioned by language edition (`lang=<code>`)."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution import filesystem

# Selected language codes, or None for every language in the data.
Langs = Sequence[str] | None

_LANGUAGE_CODE = re.compile(r"[A-Za-z][A-Za-z0-9_-]*")


def checked(lang: str) -> str:
    """Validate that the language code is safe to use in a path and return it."""
    if not _LANGUAGE_CODE.fullmatch(lang):
        raise ValueError(f"Not a language code: {lang!r}")
    return lang


def filter_editions(df: DataFrame, langs: Langs) -> DataFrame:
    return df if langs is None else df.filter(F.col("lang").isin(list(langs)))


def get_languages(df: DataFrame) -> list[str]:
    """Return the sorted distinct language codes. Cardinality is low, so collecting is safe."""
    return sorted(row.lang for row in df.select("lang").distinct().collect())


def write_editions(
    df: DataFrame,
    path: str,
    langs: Langs = None,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions of the selected editions, leaving the others unchanged.

    If `langs` is None, the entire output is overwritten.
    """
    writer = filter_editions(df, langs).write.format(file_format).options(**options)
    writer = writer.mode("overwrite").partitionBy("lang")
    if langs is None:
        writer.option("partitionOverwriteMode", "static").save(path)
        return

    spark = df.sparkSession
    existing_names = set(filesystem.list_names(spark, path))
    partition_dirs = [
        f"{path}/lang={lang}" for lang in langs if f"lang={lang}" in existing_names
    ]
    previous_files = {
        directory: filesystem.list_names(spark, directory)
        for directory in partition_dirs
    }
    writer.option("partitionOverwriteMode", "dynamic").save(path)

    # Dynamic partition overwrite skips editions that no longer have rows, so clear them here.
    for directory, files in previous_files.items():
        if files and files == filesystem.list_names(spark, directory):
            df.drop("lang").limit(0).write.format(file_format).mode("overwrite").save(
                directory
            )


def store_editions(df: DataFrame, path: str, langs: Langs = None) -> DataFrame:
    """Write a Parquet table partitioned by edition and read it back."""
    write_editions(df, path, langs)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return filter_editions(stored, langs).select(*df.columns)


def read_text_editions(
    spark: SparkSession, path: str, langs: Langs = None
) -> DataFrame:
    """Read text files partitioned by edition as `(lang, value)` rows."""
    schema = "value string, lang string"
    names = filesystem.list_names(spark, path)
    # With no partition directories, the text reader cannot discover `lang` as a partition column.
    if filesystem.exists(spark, path) and all(
        name.startswith(("_", ".")) for name in names
    ):
        lines = spark.createDataFrame([], schema).limit(0)
    else:
        lines = spark.read.schema(schema).text(path)
    return filter_editions(lines, langs).select("lang", "value")


class EditionCommitMarkers:
    """Per-edition marker files that record the committed output version.

    A job clears the markers before it modifies an edition and sets them on completion, so an
    interrupted job is never mistaken for a successful one.
    """

    _END_OF_MARK = "\n"

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = f"{output}/_editions"

    def read(self) -> dict[str, str | None]:
        """Map every edition that has a marker to its version, or to None if uncommitted."""
        versions = {}
        for lang in filesystem.list_names(self._spark, self._folder):
            text = filesystem.read_text(self._spark, f"{self._folder}/{lang}")
            versions[lang] = text.strip() if text.endswith(self._END_OF_MARK) else None
        return versions

    def begin(self, langs: Sequence[str]) -> None:
        for lang in langs:
            self._write(lang, "")

    def finish(self, versions: Mapping[str, str]) -> None:
        for lang, version in versions.items():
            self._write(lang, version + self._END_OF_MARK)

    def _write(self, lang: str, text: str) -> None:
        filesystem.write_text(self._spark, f"{self._folder}/{checked(lang)}", text)
