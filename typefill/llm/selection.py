"""Filter full documents using keys that were selected or rejected on narrow projections."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable, shuffled


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that handles duplicate or null ids and sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def exclude_by_keys(
    docs: DataFrame, key: Column, rejected_keys: DataFrame
) -> DataFrame:
    """Anti-join `docs` with `rejected_keys`, broadcasting small key sets to avoid a shuffle."""
    key_column = f"key_{uuid.uuid4().hex}"
    rejected = LookupTable.measure(rejected_keys.toDF(key_column))
    keys = F.broadcast(rejected.rows) if rejected.is_small else rejected.rows
    return docs.join(keys, key == F.col(key_column), "left_anti")


def select_one_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one document for each key in `selected_keys`."""
    left_key, right_key = (f"key_{uuid.uuid4().hex}" for _ in range(2))
    keyed = docs.withColumn(left_key, key)
    keys = shuffled(selected_keys.toDF(right_key))
    matched = keyed.join(keys, F.col(left_key) == F.col(right_key), "left_semi")
    return matched.dropDuplicates([left_key]).drop(left_key)
