"""Streaming jobs that track graph state from the change feed. Late data is never dropped."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import ScratchDir
from typefill.operators.profiles import filter_untyped
from typefill.operators.scoring import score
from typefill.operators.statistics import ContingencyTable, Model
from typefill.plans.incremental import MODEL_SCHEMA, StoredProfiles, StoredStatements
from typefill.sources.batch_table import BatchTable, upsert_latest
from typefill.sources.fingerprints import fingerprint
from typefill.sources.statistics_store import IncompleteStatistics
from typefill.streaming.job import StreamJob
from typefill.vocabulary import ACCEPT_THRESHOLD, EDGE_KEY, RDF_TYPE, RESOURCE_KEY

# Store all of a resource's accepted types in one row so that an upsert retracts the previous ones.
_ACCEPTED_SCHEMA = (
    "lang string, resource string, accepted array<struct<type string, score double>>"
)


class StatementState(StreamJob):
    """Tracks whether each changed statement is present and when it last changed."""

    def __init__(
        self, spark: SparkSession, output: str, type_predicate: str = RDF_TYPE
    ):
        super().__init__(spark, output)
        self.statements = StoredStatements(spark, output, type_predicate)

    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        self.statements.merge(batch, batch_id)

    def result(self) -> DataFrame:
        is_present = (F.col("copies") > 0).alias("is_present")
        return self.statements.states.read().select(
            *EDGE_KEY, is_present, "change_id", "changed_at"
        )


class LiveScores(StreamJob):
    """Rescores each resource affected by a change, using the loaded release's model."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        type_predicate: str = RDF_TYPE,
        threshold: float = ACCEPT_THRESHOLD,
    ):
        super().__init__(spark, output)
        self._threshold = threshold
        self._statements = StoredStatements(spark, output, type_predicate)
        self._profiles = StoredProfiles(spark, output)
        self._votes = BatchTable(spark, f"{output}/model", MODEL_SCHEMA)
        self._accepted = BatchTable(
            spark, f"{output}/accepted", _ACCEPTED_SCHEMA, upsert_latest(RESOURCE_KEY)
        )

    def seed(self, edges: DataFrame, assertions: DataFrame) -> None:
        """Store the loaded release and its model once. Raise if seeded from a different release."""
        release_id = fingerprint(edges, assertions)

        def store_model() -> None:
            counts = ContingencyTable.of(
                self._profiles.seed(edges, assertions, release_id)
            )
            self._votes.seed(counts.weighted_distributions(), release_id)

        run_concurrently(
            self.spark,
            lambda: self._statements.seed(edges, assertions, release_id),
            store_model,
        )

    @cached_property
    def _model(self) -> Model:
        return Model.from_votes(self._votes.read())

    def prepare(self, source: DataFrame) -> DataFrame:
        if not (self._votes.is_seeded() and self._statements.states.is_seeded()):
            raise IncompleteStatistics(
                f"{self.output} holds no loaded release; seed it first"
            )
        return source

    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        self._statements.merge(batch, batch_id)
        deltas = scratch.keep(self._statements.differences(batch_id))
        _, updated_profiles = self._profiles.update(batch_id, deltas, scratch)
        accepted = (
            score(
                filter_untyped(updated_profiles),
                self._model.using(scratch),
                self._threshold,
            )
            .groupBy(RESOURCE_KEY)
            .agg(F.collect_list(F.struct("type", "score")).alias("accepted"))
        )
        self._accepted.add(
            batch_id,
            updated_profiles.select(RESOURCE_KEY).join(accepted, RESOURCE_KEY, "left"),
        )

    def result(self) -> DataFrame:
        return self._accepted.read().select(*RESOURCE_KEY, F.inline("accepted"))
