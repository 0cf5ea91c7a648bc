"""End-to-end tests for the stateful CLI commands."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    make_change_row,
    list_data_files,
    parse_rows,
    rows,
    write_tables,
)
from typefill import StatisticsStore
from typefill.cli import main
from typefill.sources.tables import TYPE_PREDICATE
from typefill.streaming.dumps import DumpIngest, LiveDistributions
from typefill.streaming.graph_state import LiveScores, StatementState
from typefill.streaming.monitors import EditSessions, HourlyChanges, UntypedAlerts

TABLES = {
    "graph_edges": parse_rows("a p x, b p x, c p x, u p x"),
    "type_assertions": parse_rows("a T, b T, c T"),
    "triple_changes": [
        make_change_row(1, "add", "n p x", 0),
        make_change_row(2, "add", "u a T", 2000),
    ],
}
TYPE_OPTION = f"--type-predicate={TYPE_PREDICATE}"


@pytest.fixture
def folder(tmp_path):
    write_tables(tmp_path / "tables", **TABLES)
    write_tables(tmp_path / "other", **TABLES | {"type_assertions": parse_rows("a U")})
    (tmp_path / "feed").mkdir()
    feed = make_arrow_table("triple_changes", TABLES["triple_changes"])
    pq.write_table(feed, tmp_path / "feed/0.parquet")
    for dataset, line in (("properties", "<s> <p> <o> ."), ("types", "<s> <is> <T> .")):
        (tmp_path / f"dumps/dataset={dataset}/lang=en").mkdir(parents=True)
        (tmp_path / f"dumps/dataset={dataset}/lang=en/0.nt").write_text(line)
    return tmp_path


def test_refresh_updates_statistics_and_rejects_different_release(spark, folder):
    store = StatisticsStore(spark, f"{folder}/store")
    main(["fit", f"--tables={folder}/tables", f"--store={store.path}"])
    assert rows(store.load().type_distributions) == [("en", "p", 0, "T", 0.75)]

    refresh_args = [
        "refresh",
        f"--store={store.path}",
        f"--output={folder}/state",
        TYPE_OPTION,
    ]
    main([*refresh_args, f"--tables={folder}/tables"])
    files_before = list_data_files(folder)
    with pytest.raises(SystemExit, match="began from other input"):
        main([*refresh_args, f"--tables={folder}/other"])
    assert list_data_files(folder) == files_before
    assert rows(store.load().type_distributions) == [("en", "p", 0, "T", 0.8)]


@pytest.mark.parametrize(
    ("command", "job", "column", "expected"),
    [
        ("stream-ingest --landing={}/dumps", DumpIngest, "resource", ["o", "s"]),
        ("stream-model --landing={}/dumps", LiveDistributions, "type", ["T"]),
        ("stream-sessions --landing={}/feed", EditSessions, "subject", ["n", "u"]),
        ("stream-state --landing={}/feed {}", StatementState, "change_id", [1, 2]),
        (
            "stream-hours --landing={}/feed {}",
            HourlyChanges,
            "dataset",
            ["properties", "types"],
        ),
        (
            "stream-scores --landing={0}/feed --tables={0}/tables {1}",
            LiveScores,
            "resource",
            ["n"],
        ),
        (
            "stream-alerts --landing={0}/feed --tables={0}/tables {1}",
            UntypedAlerts,
            "resource",
            ["n"],
        ),
    ],
)
def test_stream_command_processes_available_input(
    spark, folder, command, job, column, expected
):
    main([*command.format(folder, TYPE_OPTION).split(), f"--output={folder}/output"])
    result = job(spark, f"{folder}/output").result()
    assert sorted(row[column] for row in result.collect()) == expected
