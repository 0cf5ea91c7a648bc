from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, list_data_files
from typefill.sources.batch_table import (
    BatchTable,
    DifferentRelease,
    upsert_latest,
    summed,
)

SCHEMA = "key string, n bigint"


def get_input_files(df):
    return {Path(urlparse(file).path) for file in df.inputFiles()}


@pytest.fixture
def counts(spark):
    def make_counts_df(**values):
        literals = ", ".join(f"('{key}', {n}L)" for key, n in values.items())
        return spark.sql(f"VALUES {literals}").toDF("key", "n")

    return make_counts_df


def test_adding_a_batch_is_idempotent(spark, counts, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, summed(["key"], ["n"]))
    table.seed(counts(a=1, b=1))
    table.add(0, counts(a=2, b=-1))
    table.add(0, counts(a=2, b=-1))
    assert_same_rows(table.read(), [("a", 3)])
    assert_same_rows(table.read(before=0), [("a", 1), ("b", 1)])


def test_upserts_batches_too_large_to_broadcast(spark, counts, tmp_path, as_if_huge):
    table = BatchTable(spark, str(tmp_path), SCHEMA, upsert_latest(["key"]))
    table.seed(counts(a=1, b=1))
    table.add(0, counts(a=0, c=3))
    table.seed(counts(b=1, a=1))
    assert_same_rows(table.read(), [("a", 0), ("b", 1), ("c", 3)])
    assert_same_rows(table.lookup(counts(a=0, z=0).select("key")), [("a", 0)])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, counts, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    (tmp_path / "batch=0").mkdir()
    # Simulate a partial file left by a crashed write.
    (tmp_path / "batch=0/part-0.parquet").write_bytes(b"PAR1")
    assert table.read().count() == 0
    table.add(table.next_batch_id(), counts(a=1))
    assert_same_rows(table.read(), [("a", 1)])


def test_rejects_out_of_order_batch(spark, counts, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.add(3, counts(a=1))
    with pytest.raises(ValueError, match="moved past"):
        table.add(2, counts(a=1))


@pytest.mark.parametrize(
    ("combine", "total"), [(summed(["key"], ["n"]), 21), (upsert_latest(["key"]), 6)]
)
def test_snapshots_preserve_data_and_limit_files_read(
    spark, counts, tmp_path, combine, total
):
    table = BatchTable(spark, str(tmp_path), SCHEMA, combine, batches_per_snapshot=2)
    table.seed(counts(other=9))
    for batch_id in range(6):
        table.add(batch_id, counts(a=batch_id + 1))

    assert_same_rows(table.read(), [("a", total), ("other", 9)])
    assert_same_rows(table.lookup(counts(a=0).select("key")), [("a", total)])
    active_dirs = {
        file.parent
        for file in get_input_files(table.read())
        | get_input_files(table.read(before=5))
    }
    top_level_dirs = {
        directory.relative_to(tmp_path).parts[0] for directory in active_dirs
    }
    assert top_level_dirs == {"snapshot=-1", "snapshot=3", "batch=4", "snapshot=5"}
    superseded_dirs = set(map(Path, table.superseded_folders()))
    assert len(superseded_dirs) == 5 and not superseded_dirs & active_dirs


def test_rejects_conflicting_seed_data(spark, counts, tmp_path):
    seeded, unseeded = (
        BatchTable(spark, f"{tmp_path}/{name}", SCHEMA) for name in "ab"
    )
    seeded.seed(counts(a=1))
    unseeded.add(0, counts(a=1))
    for table, conflicting_df in (
        (seeded, counts(a=1).union(counts(a=1))),
        (unseeded, counts(a=1)),
    ):
        with pytest.raises(DifferentRelease):
            table.seed(conflicting_df)


def test_small_batch_reads_and_rewrites_only_its_bucket(spark, counts, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), SCHEMA, summed(["key"], ["n"]), 1, n_buckets=20
    )
    table.seed(spark.range(2000).selectExpr("concat('k', id) AS key", "1L AS n"))
    matched_df = table.lookup(counts(k7=0).select("key"))
    assert_same_rows(matched_df, [("k7", 1)])
    assert (
        sum(pq.read_metadata(file).num_rows for file in get_input_files(matched_df))
        < 2000 / 10
    )

    seed_files = list_data_files(tmp_path)
    table.add(0, counts(k7=-1))
    assert len(list_data_files(tmp_path / "snapshot=0")) == 1
    assert seed_files - get_input_files(table.read()) == get_input_files(matched_df)
    assert table.read().count() == 1999


def test_compacts_appended_batches(spark, counts, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, batches_per_snapshot=2)
    dir_counts = []
    for batch_id in range(10):
        table.add(batch_id, counts(a=batch_id // 2))
        dir_counts.append(len({file.parent for file in get_input_files(table.read())}))
    assert dir_counts == [1, 1, 2, 1, 2, 2, 3, 1, 2, 2]

    # Simulate a crash while writing the latest batch ID to the marker file.
    (tmp_path / "_begun").write_text("")
    assert_same_rows(table.read(), [("a", n // 2) for n in range(10)])
