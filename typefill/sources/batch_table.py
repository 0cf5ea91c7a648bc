"""A Parquet table with exactly-once writes of numbered batches.

Each batch is written to its own directory and becomes visible only after its job commits, so a
failure leaves no partial batch and a replayed batch is skipped. Batches are periodically compacted
into a snapshot, which is hash-partitioned into buckets by key. A lookup reads only the buckets for
its keys, and a snapshot contains only the buckets that changed; a small manifest maps every other
bucket to the earlier snapshot that stores it. Committed directories are immutable.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from typefill.execution import filesystem
from typefill.execution.joins import fits_broadcast, shuffled
from typefill.execution.key_filter import BloomKeyFilter
from typefill.sources.fingerprints import fingerprint

# ID of the initial snapshot, which precedes the first batch.
SEED = -1

_SNAPSHOT, _BATCH = "snapshot", "batch"

# Every stored row records the ID of the batch that wrote it.
_WRITTEN_BY = "written_by"

_PIECE, _ROWS_PER_PIECE = "_piece", 300_000


class DifferentRelease(RuntimeError):
    """A folder holds state that began from other input than the job was given."""


class UpsertPolicy(NamedTuple):
    """Defines how to merge rows from several batches into one per key, regardless of row order."""

    keys: list[str]
    combine: Callable[[DataFrame], DataFrame]


def upsert_latest(
    keys: list[str], order: Sequence[str] = (_WRITTEN_BY,)
) -> UpsertPolicy:
    """Keep the latest row per key by `order` (write order by default). Nulls sort lowest."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*rows.drop(*keys).columns), F.struct(*order))
        return (
            rows.groupBy(keys).agg(latest_row.alias("winner")).select(*keys, "winner.*")
        )

    return UpsertPolicy(keys, deduplicate)


def summed(keys: list[str], measures: list[str]) -> UpsertPolicy:
    """Sum the measures per key and drop keys whose measures all sum to zero."""

    def sum_measures(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy(keys).agg(
            *[F.sum(measure).alias(measure) for measure in measures]
        )
        return sums.filter(
            reduce(operator.or_, [F.col(measure) != 0 for measure in measures])
        )

    return UpsertPolicy(keys, sum_measures)


class _BatchDirectory(NamedTuple):
    kind: str
    number: int


class _TableVersion(NamedTuple):
    """The snapshot ID for each bucket (None if absent) and the directories of later batches."""

    homes: list[int | None]
    batches: list[str]


class BatchTable:
    """A table that merges batches using `upsert`, or appends them if no policy is given.

    `bucket_by` lists the lookup columns and defaults to the upsert keys. The bucket count is
    fixed by the first snapshot; by default it scales with the cluster's parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        upsert: UpsertPolicy | None = None,
        batches_per_snapshot: int = 32,
        bucket_by: list[str] | None = None,
        n_buckets: int | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema).add(_WRITTEN_BY, LongType())
        self._columns = self._schema.names[:-1]
        self._upsert = upsert
        self._batches_per_snapshot = batches_per_snapshot
        self._bucket_by = bucket_by or (upsert.keys if upsert else [])
        self._n_buckets = n_buckets or max(
            16, 2 * spark.sparkContext.defaultParallelism
        )

    def is_seeded(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._version().homes)

    def next_batch_id(self) -> int:
        return next((part.number for part in self._committed_parts()), SEED) + 1

    def placed(self, rows: DataFrame) -> DataFrame:
        """Repartition rows into even, bucket-aligned partitions and add a partition ID column.

        Rows that retain this column can be grouped and snapshotted without another shuffle.
        """
        n_partitions = self._n_buckets * (
            rows.count() // (self._n_buckets * _ROWS_PER_PIECE) + 1
        )
        with_partition_id = rows.withColumn(
            _PIECE, self._bucket(n_partitions).cast("int")
        )
        return with_partition_id.repartitionById(n_partitions, _PIECE)

    def seed(self, rows: DataFrame, release_id: str | None = None) -> None:
        """Write the initial snapshot, or verify that an existing table was seeded from these rows.

        Pass the fingerprint of the source data as `release_id` if that is cheaper to compute.
        """
        release_id = release_id or fingerprint(rows)
        marker_path = f"{self.path}/_release"
        if not any(self._committed_parts()):
            filesystem.write_text(self._spark, marker_path, release_id)
            self.replace(SEED, rows)
        elif (
            not self._is_committed(_BatchDirectory(_SNAPSHOT, SEED))
            or self._text(marker_path) != release_id
        ):
            raise DifferentRelease(
                f"{self.path} began from other input; use a new folder"
            )

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch with one row per key unless already committed; return the stored batch."""
        part = _BatchDirectory(_BATCH, batch_id)
        if not self._is_committed(part):
            if batch_id < self.next_batch_id():
                raise ValueError(f"{self.path} has moved past batch {batch_id}")
            self._write(part, rows.select(self._columns))
            version = self._version()
            if len(version.batches) >= self._batches_per_snapshot:
                self._compact(batch_id, version)
        return self.batch(batch_id)

    def append(self, rows: DataFrame) -> None:
        """Write a batch with the next available batch ID."""
        self.add(self.next_batch_id(), rows)

    def batch(self, batch_id: int) -> DataFrame:
        return self._scan([self._folder(_BatchDirectory(_BATCH, batch_id))]).select(
            self._columns
        )

    def replace(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a full snapshot at `batch_id` unless already committed; return the stored rows."""
        if not self._is_committed(_BatchDirectory(_SNAPSHOT, batch_id)):
            self._snapshot(
                batch_id, rows, [batch_id] * (self._n_buckets if self._bucket_by else 1)
            )
        return self.read(before=batch_id + 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the batch ID `before`."""
        return self._combined(self._version(before))

    def lookup(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` matching `wanted`, a materialized table of `bucket_by` columns.

        Other buckets are pruned, and unmatched rows are filtered out before batches are merged.
        """
        version = self._version(before)
        buckets = self._buckets_of(wanted, len(version.homes)) if version.homes else []
        paths = self._bucket_folders(version, buckets) + version.batches
        rows = self._scan(paths)
        lookup_keys = shuffled(wanted.distinct())
        if paths and fits_broadcast(wanted):
            lookup_keys = F.broadcast(wanted)
        elif paths:
            rows, _ = BloomKeyFilter.of(wanted).split(rows)
        rows = rows.join(lookup_keys, wanted.columns, "left_semi")
        if self._upsert and len(version.batches) + bool(version.homes) > 1:
            rows = self._upsert.combine(rows)
        return rows.select(self._columns)

    def superseded_folders(self) -> list[str]:
        """List directories that no reader or batch replay needs, for a retention job to delete."""
        retained_version = self._version(before=self.next_batch_id() - 1)
        latest_snapshot = max(
            (snapshot for snapshot in retained_version.homes if snapshot is not None),
            default=SEED,
        )
        paths = []
        for name in filesystem.list_names(self._spark, self.path):
            kind, _, part_id = name.partition("=")
            if kind == _BATCH and int(part_id) <= latest_snapshot:
                paths.append(f"{self.path}/{name}")
            elif kind == _SNAPSHOT and int(part_id) < latest_snapshot:
                paths += self._written_buckets(int(part_id)).values()
        return sorted(set(paths) - set(self._bucket_folders(retained_version)))

    def _compact(self, batch_id: int, version: _TableVersion) -> None:
        if self._bucket_by:
            manifest = version.homes or [None] * self._n_buckets
            affected_buckets = self._buckets_of(
                self._scan(version.batches), len(manifest)
            )
            manifest = [
                batch_id if bucket in affected_buckets else snapshot
                for bucket, snapshot in enumerate(manifest)
            ]
        else:
            # Size-tiered compaction: append-only buckets double in size and merge as in a binary
            # counter, so the bucket count and write amplification grow only logarithmically.
            affected_buckets = range([*version.homes, None].index(None))
            manifest = (
                [None] * len(affected_buckets)
                + [batch_id]
                + version.homes[len(affected_buckets) + 1 :]
            )
        self._snapshot(batch_id, self._combined(version, affected_buckets), manifest)

    def _combined(
        self, version: _TableVersion, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Merge the batches into the given snapshot buckets (all buckets by default).

        Nearly all rows unaffected by the batches pass through without a shuffle.
        """
        snapshot_paths = self._bucket_folders(version, buckets)
        batch_paths = version.batches
        if not self._upsert or len(batch_paths) + bool(snapshot_paths) < 2:
            return self._scan(snapshot_paths + batch_paths).select(self._columns)
        (keys, combine), snapshot_rows, batch_rows = (
            self._upsert,
            self._scan(snapshot_paths),
            self._scan(batch_paths),
        )
        if not snapshot_paths:
            return combine(batch_rows).select(self._columns)
        if fits_broadcast(batch_rows.select(keys)):
            changed_keys = F.broadcast(batch_rows.select(keys))
            affected, unaffected = (
                snapshot_rows.join(changed_keys, keys, how) for how in ("semi", "anti")
            )
        else:
            affected, unaffected = BloomKeyFilter.of(batch_rows.select(keys)).split(
                snapshot_rows
            )
        merged = combine(batch_rows.unionByName(affected))
        return merged.select(self._columns).union(unaffected.select(self._columns))

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(n_buckets))

    def _buckets_of(self, rows: DataFrame, n_buckets: int) -> set[int]:
        return set(rows.agg(F.collect_set(self._bucket(n_buckets))).first()[0])

    def _written_buckets(self, snapshot: int) -> dict[int, str]:
        snapshot_dir = self._folder(_BatchDirectory(_SNAPSHOT, snapshot))
        names = [
            n
            for n in filesystem.list_names(self._spark, snapshot_dir)
            if n.startswith("bucket=")
        ]
        return {int(name.partition("=")[2]): f"{snapshot_dir}/{name}" for name in names}

    def _bucket_folders(
        self, version: _TableVersion, buckets: Collection[int] | None = None
    ) -> list[str]:
        manifest = {
            n: snapshot
            for n, snapshot in enumerate(version.homes)
            if buckets is None or n in buckets
        }
        return [
            path
            for snapshot in set(manifest.values()) - {None}
            for bucket, path in self._written_buckets(snapshot).items()
            if manifest.get(bucket) == snapshot
        ]

    def _committed_parts(self, before: int | None = None) -> Iterator[_BatchDirectory]:
        """Yield committed snapshots and batches, newest first.

        Counting down from the last started ID avoids a full directory listing.
        """
        last_started = self._text(f"{self.path}/_begun")
        if last_started.endswith("\n"):
            latest_id = int(last_started)
        else:
            names = [
                name.partition("=")
                for name in filesystem.list_names(self._spark, self.path)
            ]
            latest_id = max(
                [SEED] + [int(n) for kind, _, n in names if kind in (_BATCH, _SNAPSHOT)]
            )
        for part_id in range(
            latest_id if before is None else min(latest_id, before - 1), SEED - 1, -1
        ):
            yield from filter(
                self._is_committed,
                [_BatchDirectory(_SNAPSHOT, part_id), _BatchDirectory(_BATCH, part_id)],
            )

    def _version(self, before: int | None = None) -> _TableVersion:
        batch_paths = []
        for part in self._committed_parts(before):
            if part.kind == _SNAPSHOT:
                return _TableVersion(
                    json.loads(self._text(self._homes_file(part.number))), batch_paths
                )
            batch_paths.append(self._folder(part))
        return _TableVersion([], batch_paths)

    def _folder(self, part: _BatchDirectory) -> str:
        return f"{self.path}/{part.kind}={part.number}"

    def _homes_file(self, snapshot: int) -> str:
        return f"{self.path}/_buckets/{snapshot}.json"

    def _text(self, path: str) -> str:
        exists = filesystem.exists(self._spark, path)
        return filesystem.read_text(self._spark, path) if exists else ""

    def _is_committed(self, part: _BatchDirectory) -> bool:
        return filesystem.is_committed(self._spark, self._folder(part))

    def _snapshot(
        self, snapshot: int, rows: DataFrame, manifest: list[int | None]
    ) -> None:
        filesystem.write_text(
            self._spark, self._homes_file(snapshot), json.dumps(manifest)
        )
        is_partitioned = _PIECE in rows.columns
        rows = rows.select(self._columns)
        if self._bucket_by:
            rows = rows.withColumn("bucket", self._bucket(len(manifest)))
            rows = rows if is_partitioned else rows.hint("rebalance", "bucket")
        else:
            rows = rows.withColumn("bucket", F.lit(manifest.index(snapshot)))
        self._write(_BatchDirectory(_SNAPSHOT, snapshot), rows)

    def _write(self, part: _BatchDirectory, rows: DataFrame) -> None:
        last_started = max(part.number, self.next_batch_id() - 1)
        filesystem.write_text(self._spark, f"{self.path}/_begun", f"{last_started}\n")
        with_batch_id = rows.withColumn(_WRITTEN_BY, F.lit(part.number).cast("long"))
        partition_cols = ["bucket"] if part.kind == _SNAPSHOT else None
        writer = with_batch_id.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._folder(part), "overwrite", partition_cols)
        if not self._is_committed(part):
            raise RuntimeError(
                f"{self.path} needs an output committer that writes _SUCCESS"
            )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)
