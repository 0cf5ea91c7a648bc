"""Helpers for running Arrow kernels on size-bounded batches in Spark's Python workers."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution import filesystem
from typefill.execution.scratch import ScratchDir

MIB = 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = __name__.partition(".")[0]
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_prepare_lock = threading.Lock()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def _prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on executors and set a default Arrow batch size.

    The JVM and the worker each hold several copies of a batch. A user-configured size is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "7m")
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            path = filesystem.qualify_path(
                spark, f"{ScratchDir(spark).folder}/{_PACKAGE}-workers.zip"
            )
            filesystem.write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(path)
            _prepared_contexts.add(spark.sparkContext)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield similarly sized slices of whole texts, each at most `max_bytes` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = int(sizes.sum())
    if total_bytes:
        slice_ids = (
            (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
        )
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
        yield from (slice(*pair) for pair in pairwise(bounds))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    batch_bytes: int = 2 * MIB,
) -> Column:
    """Apply a kernel to batches of texts as an Arrow UDF; only the text column leaves the JVM."""
    _prepare_workers(SparkSession.active())

    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in slices(texts, batch_bytes):
                yield kernel(texts[span])
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_to_texts, result_type)(text_or_empty(text))


def map_values(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column | str,
    result_type: str,
    batch_rows: int = 512,
) -> Column:
    """Apply a kernel to a column as an Arrow UDF, in batches of at most `batch_rows` values."""
    _prepare_workers(SparkSession.active())

    def apply_to_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), batch_rows):
                yield kernel(batch[start : start + batch_rows])

    return F.arrow_udf(apply_to_values, result_type)(values)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Prepare the workers, then apply one of this library's kernels with `mapInArrow`."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(kernel, schema)
