"""Check that near-duplicate detection never broadcasts a table, which collects it on the driver."""

import pytest

from tests.llm.support import make_documents_df, generate_text
from typefill.execution.scratch import ScratchDir
from typefill.graph.components import connected_components
from typefill.llm import simhash


@pytest.fixture
def plans(monkeypatch, capsys):
    """Return a function that lists the physical plans of the scratch tables written so far."""
    original_write = ScratchDir._write

    def explain_and_write(scratch, df, name):
        df.explain()
        return original_write(scratch, df, name)

    monkeypatch.setattr(ScratchDir, "_write", explain_and_write)
    return lambda: capsys.readouterr().out.split("== Physical Plan ==")


def test_deduplication_does_not_broadcast_variants_or_retained_keys(spark, plans):
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, [generate_text(n % 5, 40) for n in range(10)])
    )
    deduplicated_df.explain()
    join_plans = [
        plan for plan in plans() if "Join [bucket" in plan or "LeftSemi" in plan
    ]
    assert len(join_plans) == 3 and not any("Broadcast" in plan for plan in join_plans)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(5))


def test_near_duplicate_grouping_does_not_broadcast_buckets(spark, plans):
    groups_df = simhash.near_duplicate_groups(
        make_documents_df(spark, [generate_text(n % 3, 40) for n in range(6)])
    )
    join_plans = [plan for plan in plans() if "Join [bucket" in plan]
    assert len(join_plans) == 2 and not any("Broadcast" in plan for plan in join_plans)
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        n: n % 3 for n in range(6)
    }


def test_component_id_assignment_does_not_broadcast_documents(spark, plans):
    groups_df = simhash.near_duplicate_groups(
        make_documents_df(spark, [generate_text(n % 2, 40) for n in range(4)])
    )
    groups_df.explain()
    assert not any("Broadcast" in plan for plan in plans())
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
    }


def test_connected_components_does_not_broadcast_fingerprints(spark, plans):
    edges_df = spark.range(5).selectExpr("id AS source", "id + 1 AS target")
    components_df = connected_components(spark.range(8).toDF("node"), edges_df)
    components_df.explain()
    assert not any("Broadcast" in plan for plan in plans())
    sizes = components_df.groupBy("component").count().collect()
    assert sorted(row["count"] for row in sizes) == [1, 1, 6]
