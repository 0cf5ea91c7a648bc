"""Counts by 64-bit key, aggregated by Spark and stored as sorted arrays that workers memory-map.

Each task pre-aggregates its batch and emits one compressed block per shard, so hot keys add no
shuffle cost, and hashing keeps the shards balanced. A key's upper 16 bits select its shard, which
stores the remaining 48 bits in sorted order. Most keys share the same few counts, so shards use
dictionary encoding: each distinct row of counts is stored once and each key gets a small code.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from typefill.execution import filesystem
from typefill.llm.arrays import make_list_array, run_start_mask
from typefill.llm.shared_files import create_file, memory_map_file
from typefill.llm.workers import map_batches

# Keys, and one array of counts for each column of the table.
Counts = tuple[np.ndarray, list[np.ndarray]]

MAX_SHARDS = 1 << 16

_STORED_BITS = np.uint64(48)
_STORED_MASK = np.uint64((1 << 48) - 1)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()


def _add_shard_prefix(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Replace the upper 16 bits of each key with its shard id."""
    shards = (keys >> _STORED_BITS) * np.uint64(n_shards) >> np.uint64(16)
    return shards << _STORED_BITS | keys & _STORED_MASK


def _iter_shard_slices(prefixed_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    shards = prefixed_keys >> _STORED_BITS
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(shards)).tolist(), len(prefixed_keys)]
    ):
        yield int(shards[start]), slice(start, end)


def _sum_by_key(keys: np.ndarray, columns: list[np.ndarray]) -> Counts:
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, [np.bincount(inverse, column, len(keys)) for column in columns]


def _compress(arrays: list[np.ndarray]) -> bytes:
    """Compress arrays with zstd, splitting them into byte planes so leading zeros compress well."""
    planes = [array.view(np.uint8).reshape(len(array), -1).T for array in arrays]
    return pa.Codec("zstd", 1).compress(
        b"".join(map(np.ndarray.tobytes, planes)), asbytes=True
    )


def _decompress(
    block: bytes, size: int, dtypes: list[np.dtype]
) -> Iterator[np.ndarray]:
    plane_offsets = np.cumsum([0, *(dtype.itemsize for dtype in dtypes)])
    content = pa.Codec("zstd").decompress(block, size * int(plane_offsets[-1]))
    planes = np.frombuffer(content, np.uint8).reshape(-1, size)
    for dtype, (start, end) in zip(dtypes, pairwise(plane_offsets)):
        yield np.stack(planes[start:end], axis=1).view(dtype).ravel()


def _pack(counts: Counts, n_shards: int, dtype: np.dtype) -> pa.RecordBatch:
    keys, columns = _sum_by_key(_add_shard_prefix(counts[0], n_shards), counts[1])
    blocks = []
    for shard, shard_slice in _iter_shard_slices(keys):
        deltas = np.diff(keys[shard_slice], prepend=np.uint64(0))
        block = _compress(
            [deltas, *(column[shard_slice].astype(dtype) for column in columns)]
        )
        blocks.append({"shard": shard, "size": len(deltas), "block": block})
    return pa.RecordBatch.from_pylist(blocks)


def _unpack(blocks: pa.Table, width: int, dtype: np.dtype) -> Counts:
    dtypes = [np.dtype(np.uint64), *[dtype] * width]
    parts = []
    for size, block in zip(blocks["size"], blocks["block"]):
        deltas, *columns = _decompress(block.as_buffer(), size.as_py(), dtypes)
        parts.append([np.cumsum(deltas), *columns])
    keys, *columns = map(np.concatenate, zip(*parts))
    return keys, columns


@dataclass(frozen=True)
class _Shard:
    """Sorted keys, split into upper and lower bits, with their dictionary-encoded counts."""

    upper: np.ndarray
    lower: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, columns: list[np.ndarray]) -> _Shard:
        codes, n_codes = np.zeros(len(keys), np.int64), 1
        for column in columns:
            column_codes, unique_values = pd.factorize(column)
            codes, unique_pairs = pd.factorize(
                codes * len(unique_values) + column_codes
            )
            n_codes = len(unique_pairs)
        row_by_code = np.empty(n_codes, np.int64)
        row_by_code[codes] = np.arange(len(keys))
        return cls(
            (keys >> np.uint64(16)).astype(np.uint32),
            keys.astype(np.uint16),
            codes.astype(np.min_scalar_type(n_codes - 1)),
            np.concatenate([column[row_by_code] for column in columns]),
        )

    def write(self, path: str) -> None:
        batch = pa.record_batch(
            {
                name: make_list_array(array, [len(array)])
                for name, array in vars(self).items()
            }
        )
        with create_file(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
            writer.write(batch)

    @classmethod
    def map(cls, path: str) -> _Shard:
        batch = pa.ipc.open_file(memory_map_file(path)).get_batch(0)
        return cls(*(column.values.to_numpy() for column in batch.columns))

    def look_up(self, keys: np.ndarray, width: int) -> np.ndarray:
        upper = (keys >> np.uint64(16)).astype(np.uint32)
        lower = keys.astype(np.uint16)
        last_index = len(self.upper) - 1
        indices = np.minimum(np.searchsorted(self.upper, upper), last_index)
        pending = np.flatnonzero(self.lower[indices] < lower)
        while len(pending):
            probes = indices[pending]
            should_advance = (self.upper[probes] == upper[pending]) & (
                self.lower[probes] < lower[pending]
            )
            pending = pending[should_advance & (probes < last_index)]
            indices[pending] += 1
        found = (self.upper[indices] == upper) & (self.lower[indices] == lower)
        return self.counts.reshape(width, -1).take(self.codes[indices], axis=1) * found


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame whose shuffle files are deleted as soon as its job ends.

    Otherwise the files remain until a later garbage collection. Spark reads this setting when a
    DataFrame is created, not when it is executed.
    """
    conf = df.sparkSession.conf
    with _shuffle_cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


@dataclass(frozen=True)
class CountTable:
    """A handle to a stored count table: its location, non-empty shards and summary totals."""

    folder: str
    width: int
    n_shards: int
    filled: list[int]
    summary: list[int]
    _mapped: dict[int, _Shard] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def build(
        cls,
        df: DataFrame,
        count_batch: Callable[[pa.RecordBatch], Iterator[Counts]],
        width: int,
        n_shards: int,
        parent_folder: str,
        summarize: Callable[[list[np.ndarray]], list[int]] = lambda columns: [],
        precision: type = np.float64,
    ) -> CountTable:
        """Sum the output of `count_batch` by key and write it to a new folder in `parent_folder`.

        Keys must be uniformly distributed. Counts may be fractional as long as they sum to
        integers. Per-batch partial sums are shuffled using the `precision` dtype.
        """
        spark = df.sparkSession
        dtype = np.dtype(precision)
        folder = filesystem.qualify_path(spark, f"{parent_folder}/{uuid.uuid4().hex}")
        n_shards = min(max(n_shards, 1), MAX_SHARDS)

        def count_and_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _pack(part, n_shards, dtype)
                    for part in count_batch(batch)
                    if len(part[0])
                )

        def write_shard(blocks: pa.Table) -> pa.Table:
            shard = blocks["shard"][0].as_py()
            keys, sums = _sum_by_key(*_unpack(blocks, width, dtype))
            columns = [np.rint(sums.pop(0)).astype(np.int64) for _ in range(width)]
            _Shard.of(keys, columns).write(f"{folder}/{shard}.arrow")
            summary = pa.array([summarize(columns)], pa.list_(pa.int64()))
            return pa.table({"shard": [shard], "summary": summary})

        blocks = map_batches(df, count_and_pack, "shard long, size long, block binary")
        summary_df = blocks.groupBy("shard").applyInArrow(
            write_shard, "shard long, summary array<long>"
        )
        summaries = dict(_with_shuffle_cleanup(summary_df).collect())
        totals = [sum(values) for values in zip(*summaries.values())]
        return cls(folder, width, n_shards, sorted(summaries), totals)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `(counts, inverse)`, where `counts[:, inverse]` is aligned with `keys`.

        Missing keys get a count of 0. Keys are sorted first, so each shard is read once, in order.
        """
        prefixed_keys, inverse = np.unique(
            _add_shard_prefix(keys, self.n_shards), return_inverse=True
        )
        counts = np.zeros((self.width, len(prefixed_keys)), np.int64)
        non_empty_shards = set(self.filled)
        for shard, shard_slice in _iter_shard_slices(prefixed_keys):
            if shard in non_empty_shards:
                if shard not in self._mapped:
                    self._mapped[shard] = _Shard.map(f"{self.folder}/{shard}.arrow")
                counts[:, shard_slice] = self._mapped[shard].look_up(
                    prefixed_keys[shard_slice], self.width
                )
        return counts, inverse
