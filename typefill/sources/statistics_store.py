"""Persist fitted statistics so that later runs can score without the raw tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from typefill.execution import filesystem
from typefill.execution.parallel import run_concurrently
from typefill.sources.editions import (
    EditionCommitMarkers,
    Langs,
    filter_editions,
    write_editions,
)

SCHEMAS = {
    "key_dictionaries": "lang string, kind string, iri string, iri_md5 string",
    "type_priors": "lang string, type string, type_count bigint, probability double",
    "predicate_frequencies": "lang string, resource string, predicate string, outin int, tf bigint",
    "type_distributions": (
        "lang string, predicate string, outin int, type string, percentage double"
    ),
    "predicate_weights": "lang string, predicate string, outin int, weight double",
    "untyped_resources": "lang string, resource string, resource_md5 string",
}
_VOCABULARY_SIZED = {"type_priors", "type_distributions", "predicate_weights"}


class Statistics(NamedTuple):
    """The tables in a statistics store. Their schemas are defined in `SCHEMAS`."""

    key_dictionaries: DataFrame
    type_priors: DataFrame
    predicate_frequencies: DataFrame
    type_distributions: DataFrame
    predicate_weights: DataFrame
    untyped_resources: DataFrame


class IncompleteStatistics(RuntimeError):
    """Raised when the requested statistics are missing or their last fit did not complete."""


class StatisticsStore:
    """A directory with one Parquet table per statistic, each partitioned by edition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._marks = EditionCommitMarkers(spark, path)

    def save(
        self,
        statistics: Statistics,
        langs: Sequence[str],
        versions: dict[str, str] | None = None,
    ) -> None:
        """Overwrite the statistics for `langs`, using the given versions or a generated one."""
        self._marks.begin(langs)
        tables = statistics._asdict().items()
        run_concurrently(
            self.spark, *[partial(self._write, *table, langs) for table in tables]
        )
        self._marks.finish(versions or dict.fromkeys(langs, uuid.uuid4().hex))

    def editions(self) -> list[str]:
        """List the editions for which a fit was started, whether or not it completed."""
        return list(self._marks.read())

    def outdated(self, versions: dict[str, str]) -> dict[str, str]:
        """Return the entries of `versions` that have no matching committed fit in the store."""
        stored_versions = {} if self._lost_tables() else self._marks.read()
        return {
            lang: version
            for lang, version in versions.items()
            if stored_versions.get(lang) != version
        }

    def versions(self, langs: Langs = None) -> dict[str, str]:
        """Return the version of each edition's stored fit. Raise if any is missing or incomplete."""
        if missing_tables := self._lost_tables():
            raise IncompleteStatistics(
                f"{self.path} lacks the tables {', '.join(missing_tables)}"
            )
        stored_versions = self._marks.read()
        versions = (
            stored_versions
            if langs is None
            else {lang: stored_versions.get(lang) for lang in langs}
        )
        incomplete_langs = [
            lang for lang, version in versions.items() if version is None
        ]
        if incomplete_langs:
            raise IncompleteStatistics(
                f"{self.path} holds no finished fit for {', '.join(incomplete_langs)}; fit them first"
            )
        return versions

    def load(self, langs: Langs = None) -> Statistics:
        """Load the statistics for the selected editions (all fitted editions by default)."""
        committed_langs = list(self.versions(langs))
        return Statistics(
            **{name: self._read(name, committed_langs) for name in SCHEMAS}
        )

    def _lost_tables(self) -> list[str]:
        return [
            n for n in SCHEMAS if not filesystem.exists(self.spark, f"{self.path}/{n}")
        ]

    def _write(self, name: str, table: DataFrame, langs: Sequence[str]) -> None:
        # Every task has rows for every edition, so rebalance small tables to avoid many tiny files.
        if name in _VOCABULARY_SIZED:
            table = table.hint("rebalance", "lang")
        write_editions(table, f"{self.path}/{name}", langs)

    def _read(self, name: str, langs: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        table = self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        return filter_editions(table, langs).select(*schema.names)
