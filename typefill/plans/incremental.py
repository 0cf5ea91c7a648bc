"""Incrementally maintain a graph's stored statements, profiles and statistics.

Each class manages tables under one directory and processes numbered batches. Every step reads the
state preceding its batch, so replaying a batch is idempotent regardless of where a run was
interrupted. The batch jobs in this module and the streaming jobs are built on these classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import ScratchDir
from typefill.operators import changes
from typefill.operators.profiles import (
    explode_assertions,
    explode_edge_ends,
    frequencies_of,
    predicate_frequencies,
    build_resource_profiles,
    build_profiles_from_partial_counts,
)
from typefill.operators.rows import filter_complete_assertions, split_statements
from typefill.operators.statistics import ContingencyTable
from typefill.plans.stored_scoring import save_statistics
from typefill.sources.batch_table import SEED, BatchTable, upsert_latest
from typefill.sources.fingerprints import fingerprint
from typefill.sources.statistics_store import StatisticsStore
from typefill.sources.tables import SCHEMAS
from typefill.vocabulary import (
    EDITION_KEY,
    RESOURCE_TYPE_KEY,
    RDF_TYPE,
    RESOURCE_KEY,
    STATEMENT_KEY,
)

_STATES_SCHEMA = (
    "lang string, dataset string, subject string, predicate string, object string,"
    " changed_at timestamp, change_id bigint, copies bigint"
)
_PROFILES_SCHEMA = (
    "lang string, resource string, ends array<struct<predicate string, outin int, tf bigint>>,"
    " types array<struct<type string, copies bigint>>, degree bigint, is_typed boolean"
)
_COUNTS_SCHEMA = "lang string, predicate string, outin int, type string, n bigint"
MODEL_SCHEMA = (
    "lang string, predicate string, outin int, type string, n_matches bigint, percentage double,"
    " probability double, weight double"
)


class StoredStatements:
    """Stores edge and assertion state in `statements` and rejected changes in `invalid_changes`."""

    def __init__(
        self, spark: SparkSession, base_dir: str, type_predicate: str = RDF_TYPE
    ):
        self._spark = spark
        self._type_predicate = type_predicate
        self.states = BatchTable(
            spark,
            f"{base_dir}/statements",
            _STATES_SCHEMA,
            upsert_latest(STATEMENT_KEY, changes.PRECEDENCE),
        )
        self.invalid = BatchTable(
            spark,
            f"{base_dir}/invalid_changes",
            SCHEMAS["triple_changes"],
            upsert_latest(["change_id"]),
        )

    def seed(
        self, edges: DataFrame, assertions: DataFrame, release_fingerprint: str
    ) -> None:
        """Initialize the state from a loaded release, unless already seeded."""
        initial_state = changes.build_initial_state(
            edges, assertions, self._type_predicate, self.states.placed
        )
        self.states.seed(initial_state, release_fingerprint)

    def merge(self, feed: DataFrame, batch_id: int | None = None) -> None:
        """Upsert changes as `batch_id`, or as the next batch. Replayed changes are no-ops."""

        def write_batch(table: BatchTable, df: DataFrame) -> None:
            if batch_id is None:
                table.append(df)
            else:
                table.add(batch_id, df)

        valid_changes = changes.get_valid_changes(feed, self._type_predicate)
        run_concurrently(
            self._spark,
            lambda: write_batch(self.states, changes.get_latest_state(valid_changes)),
            lambda: write_batch(
                self.invalid, changes.get_invalid_changes(feed).distinct()
            ),
        )

    def differences(self, batch_id: int) -> DataFrame:
        """Return the `copies` delta for each statement in a merged batch."""
        batch_state = self.states.batch(batch_id)
        previous_state = self.states.lookup(
            batch_state.select(STATEMENT_KEY), before=batch_id
        )
        return changes.compute_copy_deltas(batch_state, previous_state)

    def present(self) -> DataFrame:
        """Return the current, non-deleted statements with their `copies`."""
        return (
            self.states.read()
            .filter(F.col("copies") > 0)
            .select(*STATEMENT_KEY, "copies")
        )


class StoredProfiles:
    """Stores one profile per resource in the `profiles` table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = BatchTable(
            spark, f"{base_dir}/profiles", _PROFILES_SCHEMA, upsert_latest(RESOURCE_KEY)
        )

    def seed(
        self, edges: DataFrame, assertions: DataFrame, release_fingerprint: str
    ) -> DataFrame:
        """Initialize from a loaded release, unless already seeded, and return its profiles."""
        self._table.seed(
            build_resource_profiles(edges, assertions), release_fingerprint
        )
        return self.read(before=0)

    def update(
        self, batch_id: int, deltas: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, DataFrame]:
        """Apply statement `copies` deltas to the profiles.

        Returns the affected profiles before and after the update. Only their buckets are read and
        only those profiles are written. Even a high-degree resource is a single row.
        """
        edges, assertions = split_statements(deltas)
        affected_keys = (
            explode_edge_ends(edges)
            .select(RESOURCE_KEY)
            .union(assertions.select(RESOURCE_KEY))
        )
        old_profiles = scratch.keep(self._table.lookup(affected_keys, before=batch_id))
        frequencies = frequencies_of(old_profiles).unionByName(
            predicate_frequencies(edges, "copies")
        )
        type_deltas = filter_complete_assertions(assertions).select(
            *RESOURCE_TYPE_KEY, "copies"
        )
        type_counts = explode_assertions(old_profiles).unionByName(type_deltas)
        return old_profiles, self._table.add(
            batch_id, build_profiles_from_partial_counts(frequencies, type_counts)
        )

    def read(self, before: int) -> DataFrame:
        return self._table.read(before)


class RunningStatistics:
    """Incrementally maintains `counts` and `model`, matching a full refit after each batch."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._profiles = StoredProfiles(spark, base_dir)
        self._counts = BatchTable(spark, f"{base_dir}/counts", _COUNTS_SCHEMA)
        self.model = BatchTable(spark, f"{base_dir}/model", MODEL_SCHEMA)

    def seed(
        self, edges: DataFrame, assertions: DataFrame, release_fingerprint: str
    ) -> None:
        """Initialize the statistics from a loaded release, unless already seeded."""
        profiles = self._profiles.seed(edges, assertions, release_fingerprint)
        if not self.model.is_seeded():
            self._publish(SEED, ContingencyTable.of(profiles))

    def update(self, batch_id: int, deltas: DataFrame, scratch: ScratchDir) -> None:
        """Subtract the affected resources' previous counts and add their updated counts."""
        old_profiles, new_profiles = self._profiles.update(batch_id, deltas, scratch)
        signed_profiles = new_profiles.withColumn("sign", F.lit(1)).union(
            old_profiles.withColumn("sign", F.lit(-1))
        )
        counts_by_sign = ContingencyTable.of(
            signed_profiles, [*EDITION_KEY, "sign"]
        ).rows
        count_deltas = counts_by_sign.withColumn("n", F.col("n") * F.col("sign")).drop(
            "sign"
        )
        previous_counts = self._counts.read(before=batch_id)
        self._publish(
            batch_id, ContingencyTable.summed(previous_counts.unionByName(count_deltas))
        )

    def save_to(self, store: StatisticsStore) -> None:
        """Save the statistics of the last completed batch to `store` for use by scoring jobs."""
        next_batch_id = self.model.next_batch_id()
        counts = ContingencyTable(self._counts.read(next_batch_id))
        save_statistics(self._profiles.read(next_batch_id), counts, store)

    def _publish(self, batch_id: int, counts: ContingencyTable) -> None:
        stored_counts = ContingencyTable(self._counts.replace(batch_id, counts.rows))
        self.model.replace(batch_id, stored_counts.weighted_distributions())


def apply_change_feed(
    edges: DataFrame,
    assertions: DataFrame,
    feed: DataFrame,
    output: str,
    type_predicate: str = RDF_TYPE,
) -> DataFrame:
    """Merge a change feed into the state under `output` and return the current statements.

    The first run seeds the state from the input tables. Later runs accept new or replayed changes
    but raise `DifferentRelease` if the input tables differ from the first run.
    """
    statements = StoredStatements(edges.sparkSession, output, type_predicate)
    statements.seed(edges, assertions, fingerprint(edges, assertions))
    statements.merge(feed)
    return statements.present()


def refresh_statistics(
    edges: DataFrame,
    assertions: DataFrame,
    batches: Sequence[DataFrame],
    output: str,
    type_predicate: str = RDF_TYPE,
) -> DataFrame:
    """Apply change feed batches to the model stored under `output` and return the updated model.

    The first run seeds the state from the loaded release. Replayed changes are no-ops, so later
    runs accept new, overlapping or repeated batches, such as on a restart. A different release
    raises `DifferentRelease`.
    """
    spark = edges.sparkSession
    release_fingerprint = fingerprint(edges, assertions)
    statements = StoredStatements(spark, output, type_predicate)
    statistics = RunningStatistics(spark, output)
    run_concurrently(
        spark,
        lambda: statements.seed(edges, assertions, release_fingerprint),
        lambda: statistics.seed(edges, assertions, release_fingerprint),
    )
    for feed in batches:
        statements.merge(feed)
        # After an interrupted run, the model can lag the statements by more than one batch.
        for batch_id in range(
            statistics.model.next_batch_id(), statements.states.next_batch_id()
        ):
            with ScratchDir(spark) as scratch:
                statistics.update(
                    batch_id, scratch.keep(statements.differences(batch_id)), scratch
                )
    return statistics.model.read()
