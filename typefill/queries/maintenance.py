"""Queries that keep tables, statistics and published types up to date as the graph changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.scratch import materialize
from typefill.operators import releases
from typefill.operators.changes import with_publication_batch
from typefill.operators.ingest import unescape_iris
from typefill.operators.profiles import build_resource_profiles
from typefill.operators.rows import filter_complete_edges
from typefill.operators.statistics import ContingencyTable, Model
from typefill.plans import incremental, publication, stored_scoring
from typefill.queries.definitions import (
    DUMP_STATEMENTS_CTES,
    EDITED_STATEMENTS_CTES,
    ENDS_CTES,
    GRAPH_CTES,
    INFERENCE_CTES,
    LOADED_CTES,
    LOADED_VOTES_CTE,
    SCORES_CTES,
    SPLIT_CTES,
    decoded,
)
from typefill.queries.inputs import (
    infer_accepted_pairs,
    read_graph_from_dumps,
    compute_graph_counts,
    resolve_output_dir,
)
from typefill.sources.editions import store_editions
from typefill.sources.tables import TYPE_PREDICATE, read_graph, read_table


def merge_inferred_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert inferred types into the published table alongside the asserted types."""
    return publication.merge_types(
        read_table(spark, data_dir, "type_assertions"),
        infer_accepted_pairs(spark, data_dir),
        resolve_output_dir(spark, output),
    )


MERGE_INFERRED_TYPES_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, resource, type, 'inferred' AS origin, score FROM accepted
    UNION ALL
    SELECT *, 'asserted', NULL FROM asserted"""


def apply_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed's adds and deletes into the stored edges and assertions."""
    return incremental.apply_change_feed(
        *read_graph(spark, data_dir),
        read_table(spark, data_dir, "triple_changes"),
        resolve_output_dir(spark, output),
        TYPE_PREDICATE,
    )


APPLY_CHANGE_FEED_SQL = f"""
    WITH {EDITED_STATEMENTS_CTES} SELECT *, count(*) AS copies FROM statements GROUP BY ALL"""


def refresh_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Incrementally update the stored model from change feed batches, without refitting."""
    changes = with_publication_batch(
        read_table(spark, data_dir, "triple_changes"), n_batches
    )
    batches = [
        changes.filter(F.col("batch") == batch_id).drop("batch")
        for batch_id in range(n_batches)
    ]
    model = incremental.refresh_statistics(
        *read_graph(spark, data_dir),
        batches,
        resolve_output_dir(spark, output),
        TYPE_PREDICATE,
    )
    return model.drop("n_matches")


REFRESH_STATISTICS_SQL = f"""
    WITH {EDITED_STATEMENTS_CTES}, {SPLIT_CTES}, {INFERENCE_CTES}
    SELECT lang, predicate, outin, type, percentage, probability, weight
    FROM votes JOIN priors USING (lang, type)"""


def inferred_type_changeset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the inferred types that consumers must add or retract after applying the feed."""
    return publication.export_changeset(
        *read_graph(spark, data_dir),
        read_table(spark, data_dir, "triple_changes"),
        resolve_output_dir(spark, output),
        TYPE_PREDICATE,
    )


INFERRED_TYPE_CHANGESET_SQL = f"""
    WITH old_pairs AS (WITH {GRAPH_CTES} SELECT * FROM accepted),
    new_pairs AS (WITH {EDITED_STATEMENTS_CTES}, {SPLIT_CTES}, {INFERENCE_CTES} SELECT * FROM accepted)
    SELECT lang, resource, type, 'add' AS change_kind, score
    FROM new_pairs ANTI JOIN old_pairs USING (lang, resource, type)
    UNION ALL
    SELECT lang, resource, type, 'delete', score
    FROM old_pairs ANTI JOIN new_pairs USING (lang, resource, type)"""


def diff_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges added or deleted in the new dump, limiting deletes to subjects in that dump."""
    old_edges = unescape_iris(
        filter_complete_edges(read_table(spark, data_dir, "graph_edges"))
    )
    new_edges, _ = read_graph_from_dumps(spark, data_dir)
    return releases.diff_links(old_edges, materialize(new_edges))


DIFF_RELEASES_SQL = f"""
    WITH old_links AS (
        WITH {LOADED_CTES}
        SELECT lang, {decoded("subject")} AS subject, {decoded("predicate")} AS predicate,
               {decoded("object")} AS object
        FROM edges),
    new_links AS (WITH {DUMP_STATEMENTS_CTES}, {SPLIT_CTES} SELECT * FROM edges)
    SELECT *, 'add' AS change_kind FROM (FROM new_links EXCEPT FROM old_links)
    UNION ALL
    SELECT *, 'delete' FROM (FROM old_links EXCEPT FROM new_links)
    SEMI JOIN new_links USING (lang, subject)"""


def score_new_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer types for the new dump's untyped resources using the loaded release's stored model."""
    votes = compute_graph_counts(spark, data_dir).weighted_distributions()
    model = Model.from_votes(
        store_editions(votes, f"{resolve_output_dir(spark, output)}/model")
    )
    edges, new_assertions = read_graph_from_dumps(spark, data_dir)
    all_assertions = read_table(spark, data_dir, "type_assertions").unionByName(
        new_assertions
    )
    return stored_scoring.score_release(model, edges, all_assertions)


SCORE_NEW_RELEASE_SQL = f"""
    WITH {LOADED_VOTES_CTE}, {DUMP_STATEMENTS_CTES}, {SPLIT_CTES}, {ENDS_CTES}, {SCORES_CTES}
    SELECT * FROM accepted
    ANTI JOIN (SELECT * FROM type_assertions WHERE type <> '') USING (lang, resource)"""


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure type distribution drift per predicate and direction from loaded release to dump."""
    new_counts = ContingencyTable.of(
        build_resource_profiles(*read_graph_from_dumps(spark, data_dir))
    )
    return releases.model_drift(compute_graph_counts(spark, data_dir), new_counts)


MODEL_DRIFT_SQL = f"""
    WITH old_votes AS (WITH {GRAPH_CTES} SELECT * FROM votes),
    new_votes AS (WITH {DUMP_STATEMENTS_CTES}, {SPLIT_CTES}, {INFERENCE_CTES} SELECT * FROM votes)
    SELECT lang, predicate, outin, max(o.weight) AS old_weight, max(n.weight) AS new_weight,
           sum(abs(coalesce(o.percentage, 0) - coalesce(n.percentage, 0))) AS shift
    FROM old_votes o FULL JOIN new_votes n USING (lang, predicate, outin, type)
    GROUP BY ALL"""
