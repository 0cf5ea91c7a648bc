"""Validate the change feed and apply it to a graph.

The state of a statement is `(lang, dataset, subject, predicate, object, changed_at, change_id,
copies)`. The latest change by `changed_at`, then `change_id`, takes precedence: an add sets
`copies` to 1 and a delete sets it to 0. Initially loaded statements have no change metadata, so any
change overrides them. A deleted statement keeps its row as a tombstone, so that an older,
late-arriving add cannot restore it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.operators.rows import (
    filter_complete_assertions,
    filter_complete_edges,
    is_complete,
    to_statements,
)
from typefill.vocabulary import (
    EDGE_KEY,
    PROPERTIES_DATASET,
    RDF_TYPE,
    STATEMENT_KEY,
    TYPES_DATASET,
)

ADD, DELETE = "add", "delete"
PRECEDENCE = ["changed_at", "change_id"]


def _is_valid() -> Column:
    is_known_kind = F.coalesce(F.col("change_kind").isin(ADD, DELETE), F.lit(False))
    return is_known_kind & is_complete(EDGE_KEY) & F.col("changed_at").isNotNull()


def is_add() -> Column:
    return F.col("change_kind") == ADD


def get_valid_changes(feed: DataFrame, type_predicate: str = RDF_TYPE) -> DataFrame:
    """Return the adds and deletes that have all required fields, with their target `dataset`."""
    dataset = F.when(F.col("predicate") == type_predicate, TYPES_DATASET).otherwise(
        PROPERTIES_DATASET
    )
    return feed.filter(_is_valid()).withColumn("dataset", dataset)


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    return feed.filter(~_is_valid())


def build_initial_state(
    edges: DataFrame,
    assertions: DataFrame,
    type_predicate: str = RDF_TYPE,
    partitioner: Callable[[DataFrame], DataFrame] = lambda statements: statements,
) -> DataFrame:
    """Build the state of a release's statements before any changes are applied.

    `partitioner` may repartition the statements before aggregation; any column it adds is kept.
    """
    loaded = to_statements(
        filter_complete_edges(edges),
        filter_complete_assertions(assertions),
        type_predicate,
    )
    statements = partitioner(loaded)
    return (
        statements.groupBy(statements.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("changed_at", F.lit(None).cast("timestamp"))
        .withColumn("change_id", F.lit(None).cast("long"))
    )


def get_latest_state(changes: DataFrame) -> DataFrame:
    """Reduce valid changes to the latest state of each affected statement."""
    state = F.struct(*PRECEDENCE, is_add().cast("long").alias("copies"))
    latest_state = changes.groupBy(STATEMENT_KEY).agg(F.max(state).alias("outcome"))
    return latest_state.select(*STATEMENT_KEY, "outcome.*")


def apply_changes(
    edges: DataFrame,
    assertions: DataFrame,
    feed: DataFrame,
    type_predicate: str = RDF_TYPE,
) -> DataFrame:
    """Apply the whole feed and return the statements still present, with their `copies`."""
    latest_state = get_latest_state(get_valid_changes(feed, type_predicate))
    initial_state = build_initial_state(edges, assertions, type_predicate)
    return (
        initial_state.select(*STATEMENT_KEY, F.col("copies").alias("loaded_copies"))
        .join(latest_state, STATEMENT_KEY, "full")
        .select(*STATEMENT_KEY, F.coalesce("copies", "loaded_copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )


def compute_copy_deltas(updates: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Return the change in `copies` for each updated statement, or 0 if the update is stale."""
    previous = previous_state.select(
        *STATEMENT_KEY,
        F.struct(*PRECEDENCE).alias("old_rank"),
        F.col("copies").alias("old_copies"),
    )
    is_newer = F.col("old_rank").isNull() | (F.struct(*PRECEDENCE) > F.col("old_rank"))
    delta = F.when(
        is_newer, F.col("copies") - F.coalesce("old_copies", F.lit(0))
    ).otherwise(0)
    return updates.join(previous, STATEMENT_KEY, "left").select(
        *STATEMENT_KEY, delta.alias("copies")
    )


def with_publication_batch(feed: DataFrame, n_batches: int) -> DataFrame:
    """Add a `batch` column that buckets `published_at` into equal-length intervals."""
    published = F.unix_seconds("published_at")
    min_ts, max_ts = feed.agg(F.min(published), F.max(published)).first()
    if min_ts is None:
        return feed.withColumn("batch", F.lit(0))
    return feed.withColumn(
        "batch", F.floor((published - min_ts) * n_batches / (max_ts - min_ts + 1))
    )
