"""Content fingerprints for checking whether stored state was built from the same input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _aggregate_row_hashes(tables: tuple[DataFrame, ...], *group_cols: str) -> DataFrame:
    hashes = [
        table.select(
            *group_cols, F.xxhash64(F.lit(table_index), *table.columns).alias("hash")
        )
        for table_index, table in enumerate(tables)
    ]
    hash_sum = F.sum(F.col("hash").cast("decimal(20, 0)"))
    return (
        reduce(DataFrame.union, hashes)
        .groupBy(*group_cols)
        .agg(F.concat_ws(":", F.count("*"), hash_sum))
    )


def fingerprint(*tables: DataFrame) -> str:
    """Compute a checksum of all rows, including duplicates, in one scan. Row order is ignored."""
    return _aggregate_row_hashes(tables).first()[0]


def compute_edition_fingerprints(*tables: DataFrame) -> dict[str, str]:
    """Return the `fingerprint` of each non-empty edition."""
    return dict(_aggregate_row_hashes(tables, "lang").collect())
