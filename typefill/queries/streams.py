"""Queries that run the streaming jobs by replaying an input table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from typefill.queries.definitions import (
    CHANGES_CTE,
    DUMP_STATEMENTS_CTES,
    EDITED_STATEMENTS_CTES,
    ENDS_CTES,
    INFERENCE_CTES,
    LOADED_CTES,
    LOADED_VOTES_CTE,
    SCORES_CTES,
    SPLIT_CTES,
)
from typefill.queries.inputs import resolve_output_dir
from typefill.sources.tables import TYPE_PREDICATE, read_graph, read_table
from typefill.streaming.dumps import DumpIngest, LiveDistributions
from typefill.streaming.graph_state import LiveScores, StatementState
from typefill.streaming.monitors import EditSessions, HourlyChanges, UntypedAlerts
from typefill.streaming.sources import replay_dumps, replay_feed


def _create_dump_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_dumps(
        read_table(spark, data_dir, "dump_lines"), resolve_output_dir(spark)
    )


def _create_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_feed(
        read_table(spark, data_dir, "triple_changes"), resolve_output_dir(spark)
    )


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append edges from new dump files and incrementally update each resource's edge counts."""
    return DumpIngest(spark, resolve_output_dir(spark)).catch_up(
        _create_dump_stream(spark, data_dir)
    )


STREAM_DUMP_INGEST_SQL = (
    f"WITH {DUMP_STATEMENTS_CTES}, {SPLIT_CTES}, {ENDS_CTES} SELECT * FROM frequencies"
)


def stream_type_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the type distributions as edges and assertions arrive in any order."""
    return LiveDistributions(spark, resolve_output_dir(spark)).catch_up(
        _create_dump_stream(spark, data_dir)
    )


STREAM_TYPE_DISTRIBUTIONS_SQL = f"""
    WITH {DUMP_STATEMENTS_CTES}, {SPLIT_CTES}, {INFERENCE_CTES} SELECT * FROM distributions"""


def stream_statement_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of each changed statement, handling late and duplicate events."""
    job = StatementState(spark, resolve_output_dir(spark), TYPE_PREDICATE)
    return job.catch_up(_create_feed_stream(spark, data_dir))


STREAM_STATEMENT_STATE_SQL = f"""
    WITH {CHANGES_CTE}
    SELECT lang, subject, predicate, object, change_kind = 'add' AS is_present, change_id,
           changed_at
    FROM deciding"""


def stream_score_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score affected resources with the stored model as change events arrive."""
    job = LiveScores(spark, resolve_output_dir(spark), TYPE_PREDICATE)
    job.seed(*read_graph(spark, data_dir))
    return job.catch_up(_create_feed_stream(spark, data_dir))


STREAM_SCORE_NEW_LINKS_SQL = f"""
    WITH {LOADED_VOTES_CTE}, {EDITED_STATEMENTS_CTES}, {SPLIT_CTES}, {ENDS_CTES}, {SCORES_CTES},
    touched AS (
        SELECT lang, subject AS resource FROM changes
        UNION
        SELECT lang, object FROM changes WHERE dataset = 'properties')
    SELECT * FROM accepted SEMI JOIN touched USING (lang, resource)"""


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adds, deletes and late events per edition and dataset in hourly tumbling windows."""
    job = HourlyChanges(spark, resolve_output_dir(spark), TYPE_PREDICATE)
    return job.catch_up(_create_feed_stream(spark, data_dir))


STREAM_CHANGE_WINDOWS_SQL = f"""
    WITH {CHANGES_CTE}
    SELECT lang, dataset, to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER (change_kind = 'add') AS n_adds,
           count(*) FILTER (change_kind = 'delete') AS n_deletes,
           count(*) FILTER (published_at > changed_at + INTERVAL 1 HOUR) AS n_late
    FROM changes
    GROUP BY ALL"""


def stream_untyped_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on resources still untyped 24 hours after their first outgoing edge in the feed."""
    job = UntypedAlerts(spark, resolve_output_dir(spark), TYPE_PREDICATE)
    job.seed(read_table(spark, data_dir, "type_assertions"))
    return job.catch_up(_create_feed_stream(spark, data_dir))


STREAM_UNTYPED_ALERTS_SQL = f"""
    WITH {LOADED_CTES}, {CHANGES_CTE},
    adds AS (SELECT * FROM changes WHERE change_kind = 'add'),
    firsts AS (
        SELECT lang, subject AS resource,
               min(changed_at) FILTER (dataset = 'properties') AS first_link_at,
               min(changed_at) FILTER (dataset = 'types') AS typed_at
        FROM adds
        GROUP BY ALL)
    SELECT * FROM firsts ANTI JOIN assertions USING (lang, resource)
    WHERE first_link_at + INTERVAL 24 HOURS < (SELECT max(changed_at) FROM adds)
      AND (typed_at IS NULL OR typed_at > first_link_at + INTERVAL 24 HOURS)"""


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each subject's edits into session windows with gaps of at most 30 minutes."""
    return EditSessions(spark, resolve_output_dir(spark)).catch_up(
        _create_feed_stream(spark, data_dir)
    )


STREAM_EDIT_SESSIONS_SQL = f"""
    WITH {CHANGES_CTE},
    gaps AS (
        SELECT *, changed_at > lag(changed_at) OVER in_order + INTERVAL 30 MINUTES AS opens
        FROM changes WINDOW in_order AS (PARTITION BY lang, subject ORDER BY changed_at)),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY lang, subject ORDER BY changed_at) AS n
        FROM gaps)
    SELECT lang, subject, min(changed_at) AS started_at, max(changed_at) AS ended_at,
           count(*) AS n_changes, count(*) FILTER (change_kind = 'delete') AS n_deletes
    FROM numbered
    GROUP BY lang, subject, n"""
