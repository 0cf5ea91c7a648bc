"""Streaming jobs that monitor the change feed: volume, edit sessions and untyped resources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typefill.execution.scratch import ScratchDir
from typefill.functions import times
from typefill.operators.changes import is_add, get_valid_changes
from typefill.operators.rows import filter_complete_assertions
from typefill.sources.batch_table import BatchTable, UpsertPolicy, upsert_latest, summed
from typefill.sources.fingerprints import fingerprint
from typefill.streaming.job import StreamJob
from typefill.vocabulary import (
    PROPERTIES_DATASET,
    RDF_TYPE,
    RESOURCE_KEY,
    TYPES_DATASET,
)

_HOURLY_KEY = ["lang", "dataset", "hour_start"]
_HOURLY_COUNT_COLUMNS = ["n_adds", "n_deletes", "n_late"]
_HOURLY_SCHEMA = (
    "lang string, dataset string, hour_start timestamp, n_adds bigint, n_deletes bigint,"
    " n_late bigint"
)
_SUBJECT_KEY = ["lang", "subject"]
_SESSION_COUNT_COLUMNS = ["n_changes", "n_deletes"]
_SESSION_SCHEMA = (
    "lang string, subject string, started_at timestamp, ended_at timestamp, n_changes bigint,"
    " n_deletes bigint"
)
_RESOURCE_SCHEMA = "lang string, resource string"
_FIRST_ADDS_SCHEMA = f"{_RESOURCE_SCHEMA}, first_link_at timestamp, typed_at timestamp"


def _deduplicate_changes(
    changes: DataFrame, max_lateness: timedelta | None
) -> DataFrame:
    """Deduplicate a change stream, emitting each change in the batch where it first arrives.

    Without `max_lateness`, every change ID stays in state and no change is lost. With it, a
    watermark evicts old state, and changes that exceed the allowed lateness may be dropped.
    """
    if max_lateness is None:
        return changes.dropDuplicates(["change_id"])
    watermarked = changes.withWatermark(
        "changed_at", f"{times.to_microseconds(max_lateness)} microseconds"
    )
    return watermarked.dropDuplicates(["change_id", "changed_at"])


class HourlyChanges(StreamJob):
    """Counts adds, deletes and late changes per edition, dataset and event-time hour (UTC)."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        type_predicate: str = RDF_TYPE,
        late_after: timedelta = timedelta(hours=1),
        max_lateness: timedelta | None = None,
    ):
        super().__init__(spark, output)
        self._type_predicate = type_predicate
        self._late_after = late_after
        self._max_lateness = max_lateness
        self._hours = BatchTable(
            spark,
            f"{output}/hourly_changes",
            _HOURLY_SCHEMA,
            summed(_HOURLY_KEY, _HOURLY_COUNT_COLUMNS),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        is_late = F.col("published_at") > times.add_duration(
            "changed_at", self._late_after
        )
        changes = get_valid_changes(source, self._type_predicate).select(
            "change_id",
            "changed_at",
            "change_kind",
            "lang",
            "dataset",
            is_late.alias("is_late"),
        )
        return _deduplicate_changes(changes, self._max_lateness)

    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        counts = batch.groupBy("lang", "dataset", F.window("changed_at", "1 hour")).agg(
            F.count_if(is_add()).alias("n_adds"),
            F.count_if(~is_add()).alias("n_deletes"),
            F.count_if("is_late").alias("n_late"),
        )
        self._hours.add(
            batch_id, counts.withColumn("hour_start", F.col("window.start"))
        )

    def result(self) -> DataFrame:
        return self._hours.read()


def _build_span_aggregations() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(column).alias(column) for column in _SESSION_COUNT_COLUMNS],
    ]


def _aggregate_edit_spans(changes: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each subject's changes into one span per tumbling window of length `gap`.

    Changes in the same window always belong to the same session, so even a hot key can be
    reduced to at most one row per window.
    """
    window_index = F.floor(
        F.unix_micros("changed_at") / times.to_microseconds(gap)
    ).alias("slot")
    change_spans = changes.select(
        *_SUBJECT_KEY,
        window_index,
        F.col("changed_at").alias("started_at"),
        F.col("changed_at").alias("ended_at"),
        F.lit(1).alias("n_changes"),
        (~is_add()).cast("int").alias("n_deletes"),
    )
    return (
        change_spans.groupBy(*_SUBJECT_KEY, "slot")
        .agg(*_build_span_aggregations())
        .drop("slot")
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each subject's spans that overlap or are at most `gap` apart."""
    subject_window = Window.partitionBy(_SUBJECT_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        subject_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.col("started_at") > times.add_duration(max_previous_end, gap)
        )
        .withColumn("session", F.count_if("opens").over(subject_window))
        .groupBy(*_SUBJECT_KEY, "session")
        .agg(*_build_span_aggregations())
        .drop("session")
    )


class EditSessions(StreamJob):
    """Groups each subject's changes into sessions, which a late change can extend or merge.

    Spark's session windows emit a session only after the watermark has finalized it, so this job
    instead merges each batch with the stored sessions for the same subjects.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: timedelta = timedelta(minutes=30),
        max_lateness: timedelta | None = None,
    ):
        super().__init__(spark, output)
        self._gap = gap
        self._max_lateness = max_lateness
        self._add_up = summed(
            [*_SUBJECT_KEY, "started_at", "ended_at"], _SESSION_COUNT_COLUMNS
        )
        self._sessions = BatchTable(
            spark,
            f"{output}/sessions",
            _SESSION_SCHEMA,
            self._add_up,
            bucket_by=_SUBJECT_KEY,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        changes = get_valid_changes(source).select(
            "change_id", "changed_at", "change_kind", *_SUBJECT_KEY
        )
        return _deduplicate_changes(changes, self._max_lateness)

    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        stored_sessions = scratch.keep(
            self._sessions.lookup(batch.select(_SUBJECT_KEY), before=batch_id)
        )
        merged = _merge_spans(
            stored_sessions.unionByName(_aggregate_edit_spans(batch, self._gap)),
            self._gap,
        )
        retractions = stored_sessions.withColumns(
            {column: -F.col(column) for column in _SESSION_COUNT_COLUMNS}
        )
        self._sessions.add(
            batch_id, self._add_up.combine(merged.unionByName(retractions))
        )

    def result(self) -> DataFrame:
        return self._sessions.read()


def _aggregate_first_adds(adds: DataFrame) -> DataFrame:
    return adds.groupBy(RESOURCE_KEY).agg(
        F.min("first_link_at").alias("first_link_at"),
        F.min("typed_at").alias("typed_at"),
    )


class UntypedAlerts(StreamJob):
    """Alerts on resources still untyped when the grace period after their first link expires.

    The clock is the latest event time of any add seen so far. A late-arriving type assertion
    retracts the alert if its event time is at or before the deadline.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        type_predicate: str = RDF_TYPE,
        grace: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, output)
        self._type_predicate = type_predicate
        self._grace = grace
        self._typed = BatchTable(
            spark, f"{output}/typed_before", _RESOURCE_SCHEMA, bucket_by=RESOURCE_KEY
        )
        self._adds = BatchTable(
            spark,
            f"{output}/first_adds",
            _FIRST_ADDS_SCHEMA,
            UpsertPolicy(RESOURCE_KEY, _aggregate_first_adds),
        )
        # Store times as epoch microseconds so Parquet predicate pushdown can skip other days' deadlines.
        self._deadlines = BatchTable(
            spark, f"{output}/deadlines", f"{_RESOURCE_SCHEMA}, due bigint"
        )
        self._clock = BatchTable(spark, f"{output}/clock", "before bigint, now bigint")
        self._alerts = BatchTable(
            spark,
            f"{output}/alerts",
            f"{_FIRST_ADDS_SCHEMA}, is_raised boolean",
            upsert_latest(RESOURCE_KEY),
        )

    def seed(self, assertions: DataFrame) -> None:
        """Store the resources typed before the feed began. Reseeding with different data is rejected."""
        typed_resources = filter_complete_assertions(assertions).select(RESOURCE_KEY)
        self._typed.seed(typed_resources.distinct(), fingerprint(typed_resources))

    def prepare(self, source: DataFrame) -> DataFrame:
        adds = get_valid_changes(source, self._type_predicate).filter(is_add())
        return adds.select(
            "lang",
            F.col("subject").alias("resource"),
            F.when(F.col("dataset") == PROPERTIES_DATASET, F.col("changed_at")).alias(
                "first_link_at"
            ),
            F.when(F.col("dataset") == TYPES_DATASET, F.col("changed_at")).alias(
                "typed_at"
            ),
            F.unix_micros("changed_at").alias("time"),
        )

    def apply(self, batch_id: int, batch: DataFrame, scratch: ScratchDir) -> None:
        first_adds = self._adds.add(batch_id, _aggregate_first_adds(batch))
        deadline = times.add_duration("first_link_at", self._grace)
        previous_time, current_time = self._advance_clock(batch_id, batch)
        due = F.col("due")
        is_expired = F.unix_micros(deadline) < current_time
        pending = first_adds.filter(~is_expired).withColumn(
            "due", F.unix_micros(deadline)
        )
        self._deadlines.add(batch_id, pending)
        # Alert status can change only for resources in this batch or with a newly expired deadline.
        newly_expired = self._deadlines.read(before=batch_id).filter(
            (due >= previous_time) & (due < current_time)
        )
        affected_keys = scratch.keep(
            first_adds.select(RESOURCE_KEY).union(newly_expired.select(RESOURCE_KEY))
        )
        self._alerts.add(
            batch_id,
            self._adds.lookup(affected_keys)
            .filter(is_expired)
            .join(self._typed.lookup(affected_keys), RESOURCE_KEY, "left_anti")
            .withColumn(
                "is_raised", F.coalesce(F.col("typed_at") > deadline, F.lit(True))
            ),
        )

    def result(self) -> DataFrame:
        return self._alerts.read().filter("is_raised").drop("is_raised")

    def _advance_clock(
        self, batch_id: int, batch: DataFrame
    ) -> tuple[int | None, int | None]:
        """Store and return the latest add time before and after this batch (None if no adds yet)."""
        previous_times = self._clock.read(before=batch_id).select("now")
        clock = previous_times.unionByName(
            batch.select("time"), allowMissingColumns=True
        ).agg(
            F.max("now").alias("before"), F.max(F.coalesce("now", "time")).alias("now")
        )
        return self._clock.replace(batch_id, clock).first()
