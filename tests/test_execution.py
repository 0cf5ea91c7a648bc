"""Tests for salting, size-based broadcast joins, scratch directories and the main physical plans."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from typefill.execution.joins import (
    ROWS_PER_SALT_BUCKET,
    SALT_COLUMN,
    HotKeys,
    LookupTable,
    fits_broadcast,
    skew_join,
)
from typefill.execution.scratch import ScratchDir, get_checkpoint_dir
from typefill.operators import ingest, scoring
from typefill.operators.profiles import build_profiles, build_resource_profiles
from typefill.queries import audits, conversion, evaluation, statistics
from typefill.sources.tables import read_graph, read_table


@pytest.fixture
def skewed(spark):
    """Return skewed facts (a third with key 0, some with null keys) and a lookup of only even keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN id END AS key"
    return spark.range(600).selectExpr("id", key_expr), spark.range(0, 600, 2).toDF(
        "key"
    )


def plan_of(result) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, as_if_huge, how):
    facts, keys = skewed
    lookup = keys.withColumn("label", F.explode(F.lit(["x", "y"])))
    assert_same_rows(
        skew_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_hot_key_is_split_into_small_salt_buckets(spark, skewed, as_if_huge):
    facts, _ = skewed
    bucket_sizes = (
        HotKeys.of(facts, ["key"]).split(facts).groupBy("key", SALT_COLUMN).count()
    )
    assert bucket_sizes.agg(F.max("count")).first()[0] <= 3 * int(
        spark.conf.get(ROWS_PER_SALT_BUCKET[0])
    )


def test_small_lookup_is_broadcast(skewed):
    facts, keys = skewed
    assert "Exchange hashpartitioning" not in plan_of(
        LookupTable.measure(keys).join(facts, ["key"])
    )


def test_strings_in_structs_count_towards_broadcast_limit(spark):
    wide_df = spark.range(300).select(
        F.struct(F.repeat(F.lit("x"), 2**20)).alias("key")
    )
    assert fits_broadcast(wide_df.limit(200)) and not fits_broadcast(wide_df)


def test_large_lookup_uses_salted_sort_merge_join(skewed, as_if_huge):
    facts, keys = skewed
    plan = plan_of(LookupTable.measure(keys).join(facts, ["key"]))
    assert any(
        "SortMergeJoin" in line and SALT_COLUMN in line for line in plan.splitlines()
    )


def test_scratch_dir_is_under_checkpoint_dir_and_removes_only_itself(spark):
    with ScratchDir(spark) as scratch:
        scratch_path = Path(urlparse(scratch.folder).path)
        staged = scratch.stage(spark.range(5), total=F.sum("id"))
        assert (staged.n_rows, staged.measures) == (5, {"total": 10})
        assert scratch_path.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
    assert scratch_path.parent.exists() and not scratch_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_conversion_uses_no_shuffles_or_python_udfs(spark, tables):
    dump_df = ingest.extract_decoded_statements(read_table(spark, tables, "dump_lines"))
    csv_df = ingest.extract_csv_statements(read_table(spark, tables, "csv_lines"))
    for plan in map(plan_of, (dump_df, csv_df)):
        assert "Exchange" not in plan and "Python" not in plan


def test_profiles_scan_each_table_once_and_use_partial_aggregation(spark, tables):
    plan = plan_of(build_resource_profiles(*read_graph(spark, tables)))
    assert plan.count("FileScan") == plan.count("partial_count(1)") == 2
    assert "PushedFilters: []" not in plan and "Join" not in plan


def test_votes_are_never_shuffled(spark, tables):
    plan = plan_of(scoring.infer_types(build_profiles(*read_graph(spark, tables))))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    resource_shuffles = [line for line in shuffles if "resource" in line]
    assert len(resource_shuffles) == 1 and "type" not in resource_shuffles[0]
    assert not any(
        node in plan for node in ("Python", "Cartesian", "NestedLoop", "SortMerge")
    )


def test_scoring_shuffles_only_required_columns(spark, tables, capsys):
    scoring.infer_types(build_profiles(*read_graph(spark, tables))).explain("formatted")
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*resource.*)", capsys.readouterr().out
    )
    assert [re.findall(r"(\w+)#", line) for line in shuffle_inputs] == [
        ["lang", "resource", "ends"]
    ]


@pytest.mark.parametrize("end", ["subject", "object"])
def test_one_sided_distributions_select_end_column_at_scan(spark, tables, end):
    plan = plan_of(getattr(statistics, f"{end}_type_distribution")(spark, tables))
    assert "posexplode" not in plan and re.search(
        rf"hashpartitioning\(lang#\d+, {end}#", plan
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


def test_csv_files_and_dump_lines_are_parsed_once(spark, tables, written_plans):
    conversion.load_csv_tables(spark, tables)
    assert sum("FileScan text" in plan for plan in written_plans) == 1
    audit_plan = plan_of(audits.dump_line_audit(spark, tables))
    assert sum("RLIKE" in plan for plan in [*written_plans, audit_plan]) == 1


def test_only_vocabulary_sized_statistics_are_rebalanced_by_edition(
    spark, tables, written_plans
):
    statistics.fit_and_store_statistics(spark, tables)
    rebalanced_plans = [plan for plan in written_plans if "REBALANCE" in plan]
    assert len(rebalanced_plans) == 3 and not any(
        "resource#" in plan for plan in rebalanced_plans
    )


def test_python_udf_receives_only_non_ascii_iris(spark, tables, written_plans):
    audits.iri_case_collisions(spark, tables)
    (udf_child_node,) = re.findall(r"ArrowEvalPython.*\n(.*)", "\n".join(written_plans))
    assert "Filter" in udf_child_node and "NOT (octet_length" in udf_child_node


def test_review_sample_applies_group_limit_before_shuffle(spark, tables):
    plan = plan_of(evaluation.review_sample(spark, tables))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
