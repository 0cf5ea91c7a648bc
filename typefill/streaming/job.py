"""Base class and shared configuration for streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from typefill.execution.scratch import ScratchDir

# The change feed has unbounded lateness, so keep its state on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store config without overriding user settings.

    A streaming query copies the session config at startup, so it is safe to unset afterwards.
    """
    with _stream_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that maintains tables under one output directory.

    Spark replays an incomplete micro-batch with its original batch ID from the checkpoint in the
    same directory, and table writes are idempotent per batch ID. This gives exactly-once results
    across restarts.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return source

    @abstractmethod
    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        """Write one prepared micro-batch to the tables. `scratch` is cleared afterwards."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def start(self, source: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the stream; `trigger` takes the arguments of `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        with _use_rocksdb_state_store(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(source, availableNow=True).awaitTermination()
        return self.result()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch once so that several writes can reuse it and run with adaptive
        # query execution, which Spark disables in the session of a stateful stream.
        with ScratchDir(self.spark) as scratch:
            self.apply(batch_id, scratch.keep(batch), scratch)
