"""Streaming jobs over dump lines. Lines are not deduplicated; every occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import ScratchDir
from typefill.operators.ingest import extract_decoded_statements
from typefill.operators.profiles import predicate_frequencies
from typefill.operators.rows import split_statements
from typefill.plans.incremental import RunningStatistics
from typefill.sources import statistics_store, tables
from typefill.sources.batch_table import BatchTable, summed
from typefill.streaming.job import StreamJob
from typefill.vocabulary import PREDICATE_DIRECTION_KEY, RESOURCE_KEY


class DumpIngest(StreamJob):
    """Appends statements to `edges` and `assertions` and updates `predicate_frequencies`."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.edges = BatchTable(spark, f"{output}/edges", tables.SCHEMAS["graph_edges"])
        self.assertions = BatchTable(
            spark, f"{output}/assertions", tables.SCHEMAS["type_assertions"]
        )
        self._frequencies = BatchTable(
            spark,
            f"{output}/predicate_frequencies",
            statistics_store.SCHEMAS["predicate_frequencies"],
            summed([*RESOURCE_KEY, *PREDICATE_DIRECTION_KEY], ["tf"]),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return extract_decoded_statements(source)

    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        edges, assertions = split_statements(batch)
        run_concurrently(
            self.spark,
            lambda: self.edges.add(batch_id, edges),
            lambda: self.assertions.add(batch_id, assertions),
            lambda: self._frequencies.add(batch_id, predicate_frequencies(edges)),
        )

    def result(self) -> DataFrame:
        return self._frequencies.read()


class LiveDistributions(StreamJob):
    """Incrementally updates the full model. Edges and type assertions may arrive in any order."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._statistics = RunningStatistics(spark, output)

    def prepare(self, source: DataFrame) -> DataFrame:
        return extract_decoded_statements(source)

    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        self._statistics.update(batch_id, batch.withColumn("copies", F.lit(1)), scratch)

    def result(self) -> DataFrame:
        return self._statistics.model.read().drop("probability", "weight")
