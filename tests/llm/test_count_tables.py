from unittest import mock

import numpy as np
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from typefill.llm import shared_files
from typefill.llm.count_tables import CountTable


def test_lookup_returns_counts_aggregated_across_partitions(spark, tmp_path):
    def count_batch(batch):
        keys = batch["key"].to_numpy().view(np.uint64)
        yield keys, [np.ones(len(keys)), np.full(len(keys), 1e12 / 3)]

    # Skewed input: a third of the rows share one key, and many keys differ only in their low bits.
    bucket = F.col("id") % 3000
    key = (
        F.when(bucket < 1000, -1)
        .when(bucket < 2000, 3 * bucket)
        .otherwise(F.xxhash64(bucket))
    )
    keys_df = spark.range(0, 9000, numPartitions=4).select(key.alias("key"))
    expected = dict(keys_df.groupBy("key").count().collect()) | {
        3001: 0,
        0: 0,
        7000: 0,
        -2: 0,
    }
    table = CountTable.build(
        keys_df, count_batch, 2, 7, str(tmp_path), lambda columns: [len(columns[0])]
    )

    counts, indices = table.look_up(np.array(list(expected)).view(np.uint64))
    assert counts[0, indices].tolist() == list(expected.values())
    assert np.allclose(
        counts[1, indices], np.array(list(expected.values())) * 1e12 / 3, rtol=1e-12
    )
    assert table.summary == [2001] and table.filled == list(range(7))


def test_memory_map_file_caches_remote_file(spark, tmp_path):
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    original_locate = shared_files._locate

    def fake_locate(path):
        return (
            (remote_fs, path.removeprefix("store:"))
            if path.startswith("store:")
            else original_locate(path)
        )

    with mock.patch.object(shared_files, "_locate", fake_locate):
        with shared_files.create_file("store:model/part") as file:
            file.write(b"counts")
        assert (
            shared_files.memory_map_file("store:model/part").to_pybytes() == b"counts"
        )
        (tmp_path / "model/part").write_bytes(b"not read again")
        assert (
            shared_files.memory_map_file("store:model/part").to_pybytes() == b"counts"
        )
