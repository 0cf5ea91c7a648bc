"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table cuts lineage, outlives any executor, lets later steps prune columns and tells the
optimizer its true size. Every scratch folder has a fresh random name, and only folders made here
are ever removed: at the end of a `with` block, or else when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from typefill.execution import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="typefill-"))
    return sc.getCheckpointDir()


@dataclass(frozen=True)
class StagedTable:
    """A scratch table and the metrics collected while writing it."""

    rows: DataFrame
    n_rows: int
    measures: dict[str, Any]
    name: str


class ScratchDir:
    """A temporary directory for intermediate tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/typefill-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, self.folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = filesystem.resolve_hadoop_path(self._spark, self.folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly write the rows to a scratch table and return a DataFrame that reads it."""
        return self._write(rows, uuid.uuid4().hex)

    def stage(self, rows: DataFrame, **measures: Column) -> StagedTable:
        """Materialize like `keep`, collecting the row count and given aggregates in one pass."""
        name = uuid.uuid4().hex
        observation = Observation()
        aggregates = [measure.alias(alias) for alias, measure in measures.items()]
        observed = rows.observe(observation, F.count("*").alias("n_rows"), *aggregates)
        materialized = self._write(observed, name)
        metrics = observation.get
        return StagedTable(materialized, metrics.pop("n_rows"), metrics, name)

    def together(self, tables: Sequence[StagedTable]) -> DataFrame:
        """Union this directory's same-schema tables in one scan to keep iterative plans small."""
        paths = [f"{self.folder}/{table.name}" for table in tables]
        return self._spark.read.schema(tables[0].rows.schema).parquet(*paths)

    def discard(self, table: StagedTable) -> None:
        """Delete a table from this directory early to keep storage constant across iterations."""
        fs, hadoop_path = filesystem.resolve_hadoop_path(
            self._spark, f"{self.folder}/{table.name}"
        )
        fs.delete(hadoop_path, True)

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows in a scratch table that is kept until the application ends."""
    return ScratchDir(rows.sparkSession).keep(rows)


def stage(rows: DataFrame, **measures: Column) -> StagedTable:
    """Materialize the rows and collect metrics. The table is kept until the application ends."""
    return ScratchDir(rows.sparkSession).stage(rows, **measures)
