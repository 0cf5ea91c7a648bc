"""Test streaming jobs with late, duplicate and out-of-order input, and across restarts."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    START,
    make_arrow_table,
    assert_same_rows,
    make_change_row,
    parse_rows,
    rows,
    stop_at,
    make_input_df,
)
from typefill import DifferentRelease, IncompleteStatistics
from typefill.execution.filesystem import list_names
from typefill.execution.scratch import ScratchDir, get_checkpoint_dir
from typefill.sources.batch_table import BatchTable
from typefill.sources.tables import TYPE_PREDICATE
from typefill.streaming.dumps import DumpIngest, LiveDistributions
from typefill.streaming.graph_state import LiveScores, StatementState
from typefill.streaming.monitors import EditSessions, HourlyChanges, UntypedAlerts
from typefill.streaming.sources import dump_stream, feed_stream

MINUTES_PER_DAY = 24 * 60


def timestamp_at(minute):
    return START + timedelta(minutes=minute)


def crash_before_write(table_name):
    return stop_at(
        BatchTable, "_write", lambda table, *_: table.path.endswith(table_name)
    )


def crash_before_commit():
    """Simulate a crash after a batch is written to all tables but before the checkpoint commit."""
    return stop_at(ScratchDir, "__exit__")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes changes to one file and runs a job on all available input."""
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()

    def run(job, *changes):
        if changes:
            file = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table("triple_changes", changes), file)
        return job.catch_up(feed_stream(spark, str(landing_dir)))

    return run


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes one dump file per dataset and runs a job on all available input."""
    landing_dir = tmp_path / "dumps"
    landing_dir.mkdir()

    def run(job, **datasets):
        for dataset, statements in datasets.items():
            partition_dir = landing_dir / f"dataset={dataset}/lang=en"
            partition_dir.mkdir(parents=True, exist_ok=True)
            lines = [
                "<{}> <{}> <{}> .\n".format(*row[1:]) for row in parse_rows(statements)
            ]
            (partition_dir / f"{len(list(partition_dir.iterdir()))}.nt").write_text(
                "".join(lines)
            )
        return job.catch_up(dump_stream(spark, str(landing_dir)))

    return run


def test_ingests_each_line_exactly_once_across_restarts(spark, land, output):
    job = DumpIngest(spark, output)
    assert rows(land(job)) == []
    with crash_before_write("predicate_frequencies"):
        land(job, properties="s p o, s p o", types="s is T")
    with crash_before_commit():
        land(job)

    result_df = land(job, properties="s p s")
    expected = [("s", 0, 3), ("s", 1, 1), ("o", 1, 2)]
    assert_same_rows(result_df.select("resource", "outin", "tf"), expected)
    assert_same_rows(job.edges.read(), parse_rows("s p o, s p o, s p s"))
    assert_same_rows(job.assertions.read(), parse_rows("s T"))


def test_running_stream_discovers_files_in_initially_empty_directory(
    spark, tmp_path, output
):
    (tmp_path / "dumps").mkdir()
    job = DumpIngest(spark, output)
    query = job.start(dump_stream(spark, f"{tmp_path}/dumps"))
    try:
        partition_dir = tmp_path / "dumps/dataset=properties/lang=en"
        partition_dir.mkdir(parents=True)
        (tmp_path / "download").write_text("<s> <p> <o> .\n")
        (tmp_path / "download").rename(partition_dir / "links.nt")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.edges.read(), parse_rows("s p o"))


def test_file_with_old_modification_time_is_not_skipped(spark, land, tmp_path, output):
    job = DumpIngest(spark, output)
    land(job, properties="new p o")
    old_file = tmp_path / "dumps/dataset=properties/lang=en/old.nt"
    old_file.write_text("<old> <p> <o> .\n")
    os.utime(old_file, (1e9, 1e9))
    land(job)
    assert_same_rows(job.edges.read(), parse_rows("new p o, old p o"))


def test_links_join_types_regardless_of_arrival_order(spark, land, output):
    job = LiveDistributions(spark, output)
    assert rows(land(job, properties="early p o", types="late is T")) == []
    with crash_before_write("model"):
        land(job, properties="late p o, late p o, other p o", types="early is T")
    assert rows(land(job)) == [("en", "p", 0, "T", 3, 0.75)]


def test_late_add_does_not_restore_deleted_statement(spark, deliver, output):
    job = StatementState(spark, output, TYPE_PREDICATE)
    with crash_before_commit():
        deliver(
            job,
            make_change_row(2, "delete", "s p o", 10),
            make_change_row(3, "move", "s p o", 20),
        )
    result_df = deliver(
        job,
        make_change_row(9, "add", "s p o", 0, MINUTES_PER_DAY),
        make_change_row(1, "add", "s p o", 10, MINUTES_PER_DAY),
    )
    assert rows(result_df) == [("en", "s", "p", "o", False, 2, timestamp_at(10))]
    assert rows(job.statements.invalid.read().select("change_id")) == [(3,)]


def test_live_scores_are_emitted_and_retracted(spark, deliver, output):
    job = LiveScores(spark, output, TYPE_PREDICATE)
    with pytest.raises(IncompleteStatistics):
        deliver(job)
    job.seed(
        make_input_df(
            spark,
            "graph_edges",
            parse_rows("b p x, c p x, d p x, quiet p x, b q y, z q y"),
        ),
        make_input_df(spark, "type_assertions", parse_rows("b T, c T, d T")),
    )
    initial_changes = [
        make_change_row(1, "add", "m p x", 0),
        make_change_row(2, "add", "n p x", 0),
    ]
    assert_same_rows(
        deliver(job, *initial_changes), [("en", "m", "T", 0.75), ("en", "n", "T", 0.75)]
    )

    later_changes = [
        make_change_row(3, "add", "m a U", 5),
        make_change_row(4, "delete", "n p x", 5),
        make_change_row(5, "add", "n q y", 5),
        make_change_row(6, "delete", "quiet r absent", 5),
    ]
    with crash_before_write("accepted"):
        deliver(job, *later_changes, *initial_changes)
    restarted_job = LiveScores(spark, output, TYPE_PREDICATE)
    assert rows(deliver(restarted_job)) == [("en", "quiet", "T", 0.75)]


def test_batches_clean_up_scratch_tables_with_large_model(
    spark, deliver, output, as_if_huge
):
    job = LiveScores(spark, output, TYPE_PREDICATE)
    edges_df = make_input_df(spark, "graph_edges", parse_rows("b p x"))
    job.seed(edges_df, make_input_df(spark, "type_assertions", parse_rows("b T")))
    checkpoint_listings = []
    for batch_id in range(2):
        assert (
            deliver(
                job, make_change_row(batch_id, "add", f"n{batch_id} p x", 0)
            ).count()
            == batch_id + 1
        )
        checkpoint_listings.append(list_names(spark, get_checkpoint_dir(spark)))
    assert checkpoint_listings[0] == checkpoint_listings[1]
    with pytest.raises(DifferentRelease):
        job.seed(edges_df, make_input_df(spark, "type_assertions", parse_rows("b U")))


def test_deduplication_state_stores_only_change_ids_in_rocksdb(spark, deliver, output):
    deliver(HourlyChanges(spark, output), make_change_row(7, "add", "s p o", 0))
    assert "RocksDB" in Path(output, "checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    state_df = spark.read.format("statestore").load(f"{output}/checkpoint")
    assert rows(state_df.select("key.*")) == [(7,)]


def test_late_change_updates_hourly_window_exactly_once(spark, deliver, output):
    job = HourlyChanges(spark, output, TYPE_PREDICATE)
    duplicate_change = make_change_row(1, "add", "s p o", 59, delay=60)
    deliver(
        job, duplicate_change, make_change_row(2, "add", "s a T", 300 * MINUTES_PER_DAY)
    )
    with crash_before_commit():
        deliver(
            job,
            duplicate_change,
            make_change_row(3, "delete", "s p o", 0, delay=400 * MINUTES_PER_DAY),
        )
    expected = [
        ("en", "properties", timestamp_at(0), 1, 1, 1),
        ("en", "types", timestamp_at(300 * MINUTES_PER_DAY), 1, 0, 0),
    ]
    assert_same_rows(deliver(job), expected)


def test_deduplicates_changes_across_consecutive_batches(spark, tmp_path, output):
    (tmp_path / "feed").mkdir()
    for batch_id in range(3):
        changes = [make_change_row(9, "delete", "s p o", 0)] * 500 + [
            make_change_row(batch_id, "delete", "s p o", 1)
        ]
        pq.write_table(
            make_arrow_table("triple_changes", changes),
            tmp_path / f"feed/{batch_id}.parquet",
        )
    source = feed_stream(spark, f"{tmp_path}/feed", files_per_batch=1)
    result_df = HourlyChanges(spark, output).catch_up(source)
    assert rows(result_df) == [("en", "properties", timestamp_at(0), 0, 4, 0)]


def test_drops_only_changes_exceeding_max_lateness(spark, deliver, output):
    job = HourlyChanges(spark, output, max_lateness=timedelta(days=2))
    deliver(job, make_change_row(1, "add", "s p o", 10 * MINUTES_PER_DAY))
    result_df = deliver(
        job,
        make_change_row(2, "add", "s p o", 9 * MINUTES_PER_DAY),
        make_change_row(3, "add", "s p o", 0),
    )
    assert_same_rows(
        result_df.select("hour_start"),
        [[timestamp_at(9 * MINUTES_PER_DAY)], [timestamp_at(10 * MINUTES_PER_DAY)]],
    )


def test_late_change_merges_two_sessions(spark, deliver, output):
    job = EditSessions(spark, output)
    edits = [
        make_change_row(change_id, "add", "s p o", minute)
        for change_id, minute in enumerate((0, 60, 91))
    ]
    assert deliver(job, *edits).count() == 3
    with crash_before_commit():
        deliver(
            job,
            make_change_row(7, "delete", "s p o", 30, delay=9 * MINUTES_PER_DAY),
            edits[0],
        )
    expected = [
        ("en", "s", timestamp_at(0), timestamp_at(60), 3, 1),
        ("en", "s", timestamp_at(91), timestamp_at(91), 1, 0),
    ]
    assert_same_rows(deliver(job), expected)


def test_alerts_fire_on_event_time_and_are_retracted_by_late_types(
    spark, deliver, output
):
    job = UntypedAlerts(spark, output, TYPE_PREDICATE)
    job.seed(make_input_df(spark, "type_assertions", parse_rows("known T")))
    links = [
        make_change_row(n, "add", f"{name} p o", 0)
        for n, name in enumerate(("known", "ok", "slow"))
    ]
    assert (
        rows(
            deliver(
                job, *links, make_change_row(4, "add", "clock a T", MINUTES_PER_DAY)
            )
        )
        == []
    )

    alerts_df = deliver(
        job, make_change_row(5, "add", "clock a T", MINUTES_PER_DAY + 1)
    )
    assert_same_rows(
        alerts_df,
        [("en", "ok", timestamp_at(0), None), ("en", "slow", timestamp_at(0), None)],
    )

    with crash_before_write("alerts"):
        deliver(
            job,
            make_change_row(6, "add", "ok a T", MINUTES_PER_DAY),
            make_change_row(7, "add", "slow a T", MINUTES_PER_DAY + 1),
        )
    assert rows(deliver(job)) == [
        ("en", "slow", timestamp_at(0), timestamp_at(MINUTES_PER_DAY + 1))
    ]
    with pytest.raises(DifferentRelease):
        job.seed(make_input_df(spark, "type_assertions", parse_rows("slow T")))
