"""Join helpers that handle data skew with key salting and broadcasting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from typefill.execution.scratch import ScratchDir

# Session configs as (key, default) pairs.
BROADCAST_LIMIT = ("spark.typefill.broadcastLimitBytes", 256 * 1024 * 1024)
ROWS_PER_SALT_BUCKET = ("spark.typefill.rowsPerSlice", 200_000)

# Any key beyond this limit has less than 1/MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

SALT_COLUMN = "_slice"

_BYTES_PER_FIELD = 24


def _get_int_config(rows: DataFrame, setting: tuple[str, int]) -> int:
    key, default = setting
    return int(rows.sparkSession.conf.get(key, str(default)))


def shuffled(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates table size from compressed file sizes and ignores rows added by `explode`,
    so it can estimate gigabytes of data at a few megabytes.
    """
    return rows.hint("merge")


@dataclass(frozen=True)
class HotKeys:
    """Join keys that are too frequent for one task, with the number of salt buckets for each.

    `slices` has at most `MAX_HOT_KEYS` rows of two numbers, which bounds its broadcast size. Keys
    are identified by hash; a collision only causes a key to be salted unnecessarily.
    """

    on: list[str]
    slices: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, on: list[str]) -> HotKeys:
        n_buckets = F.ceil(F.count("*") / _get_int_config(rows, ROWS_PER_SALT_BUCKET))
        bucket_counts = (
            rows.groupBy(F.xxhash64(*on).alias("_key"))
            .agg(n_buckets.alias("_n_slices"))
            .filter(F.col("_n_slices") > 1)
            .orderBy(F.desc("_n_slices"), "_key")
            .limit(MAX_HOT_KEYS)
        )
        return cls(on, bucket_counts)

    def split(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt bucket by content hash, so that retries are deterministic."""
        return self._with_slice(rows, lambda n: F.pmod(F.xxhash64(*rows.columns), n))

    def spread(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row across all salt buckets of its key."""
        return self._with_slice(
            lookup, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
        )

    def _with_slice(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        joined = rows.withColumn("_key", F.xxhash64(*self.on)).join(
            F.broadcast(self.slices), "_key", "left"
        )
        return joined.select(
            *rows.columns, salt_fn(F.coalesce("_n_slices", F.lit(1))).alias(SALT_COLUMN)
        )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    at_most: int | None = None,
    keys_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `rows`.

    `lookup` must have few rows per key. Exact duplicates in `rows` should be pre-aggregated,
    because they hash to the same salt bucket. Detecting hot keys takes an extra pass over `rows`,
    or over `keys_from`, an optional cheaper table with the same keys. That pass is skipped if
    `at_most`, a known upper bound on the row count, rules out hot keys. If `may_broadcast` is
    false, both sides are shuffled regardless of Spark's size estimates.
    """
    apply_hint = (lambda df: df) if may_broadcast else shuffled
    if at_most is not None and at_most <= _get_int_config(rows, ROWS_PER_SALT_BUCKET):
        return rows.join(apply_hint(lookup), on, how)
    hot_keys = HotKeys.of(rows if keys_from is None else keys_from, on)
    return (
        hot_keys.split(rows)
        .join(apply_hint(hot_keys.spread(lookup)), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def _field_bytes(field: StructField, parent: Column | None = None) -> Column:
    value = F.col(field.name) if parent is None else parent[field.name]
    if isinstance(field.dataType, StructType):
        payload_bytes = sum(
            (_field_bytes(child, value) for child in field.dataType), F.lit(0)
        )
    elif isinstance(field.dataType, ArrayType):
        payload_bytes = (
            F.octet_length(F.to_json(value)) + F.size(value) * _BYTES_PER_FIELD
        )
    elif isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    else:
        payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + _BYTES_PER_FIELD


def _total_bytes(rows: DataFrame) -> Column:
    return F.coalesce(F.sum(sum(map(_field_bytes, rows.schema), F.lit(0))), F.lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast limit. Scans `df`, so it should be cheap to reread."""
    return df.agg(_total_bytes(df)).first()[0] <= _get_int_config(df, BROADCAST_LIMIT)


@dataclass(frozen=True)
class LookupTable:
    """A lookup table that uses a broadcast join if it is small and a salted join otherwise.

    Intermediate tables are written to `scratch` if given, or kept until the application ends.
    """

    rows: DataFrame
    is_small: bool
    scratch: ScratchDir | None = None

    @classmethod
    def measure(cls, rows: DataFrame, scratch: ScratchDir | None = None) -> LookupTable:
        staged = (scratch or ScratchDir(rows.sparkSession)).stage(
            rows, n_bytes=_total_bytes(rows)
        )
        is_small = staged.measures["n_bytes"] <= _get_int_config(rows, BROADCAST_LIMIT)
        return cls(staged.rows, is_small, scratch)

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Apply a filter, projection or aggregation, which must not increase the table's size."""
        return replace(self, rows=transform(self.rows))

    def join(self, rows: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
        """Join `rows` with this table as the right side."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), on, how)
        # Salting reads its input twice, so materialize it to avoid recomputing upstream joins.
        staged = (self.scratch or ScratchDir(rows.sparkSession)).stage(rows)
        return skew_join(staged.rows, self.rows, on, how, staged.n_rows)
