"""Streaming file sources and helpers for replaying static tables as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from typefill.operators.changes import with_publication_batch
from typefill.sources.line_files import write_lines_lossless, read_lines
from typefill.sources.tables import SCHEMAS


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one, and downloads
    # often preserve the server's modification time.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def dump_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the dump files that land in `folder/dataset=<name>/lang=<code>/`."""
    reader = _create_stream_reader(
        spark, "value string, dataset string, lang string", files_per_batch
    )
    return reader.text(folder).select("lang", "dataset", "value")


def feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream changes from the Parquet files that land in `folder` or its subdirectories."""
    reader = _create_stream_reader(spark, SCHEMAS["triple_changes"], files_per_batch)
    return reader.option("recursiveFileLookup", "true").parquet(folder)


def _compute_files_per_batch(df: DataFrame, n_batches: int) -> int:
    return max(1, math.ceil(len(df.inputFiles()) / n_batches))


def replay_dumps(lines: DataFrame, folder: str, n_batches: int = 3) -> DataFrame:
    """Write `lines` as dump files and stream them in about `n_batches` micro-batches."""
    spark = lines.sparkSession
    written_lines = read_lines(spark, write_lines_lossless(lines, folder))
    return dump_stream(
        spark, folder, _compute_files_per_batch(written_lines, n_batches)
    )


def replay_feed(feed: DataFrame, folder: str, n_batches: int = 3) -> DataFrame:
    """Write `feed` partitioned by publication period and stream it in about `n_batches` micro-batches."""
    spark = feed.sparkSession
    with_publication_batch(feed, n_batches).write.parquet(
        folder, "append", partitionBy="batch"
    )
    written_feed = spark.read.schema(feed.schema).parquet(folder)
    return feed_stream(spark, folder, _compute_files_per_batch(written_feed, n_batches))
