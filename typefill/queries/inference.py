"""Type inference queries: the main job, its individual stages and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.operators import scoring
from typefill.operators.profiles import build_profiles, frequencies_of, filter_untyped
from typefill.operators.statistics import Model
from typefill.plans import completion, propagation, stored_scoring
from typefill.queries.definitions import (
    CSV_STATEMENTS_CTES,
    DUMP_STATEMENTS_CTES,
    GRAPH_CTES,
    INFERENCE_CTES,
    LOADED_CTES,
    SCORE_EXPR,
    SPLIT_CTES,
    TYPE_LINE_EXPR,
    decoded,
    resolved_redirects_sql,
)
from typefill.queries.inputs import (
    infer_accepted_pairs,
    stage_table_as_files,
    infer_candidate_pairs,
    fit_statistics_store,
    build_graph_profiles,
    resolve_output_dir,
)
from typefill.sources.editions import get_languages
from typefill.sources.exports import read_ntriples
from typefill.sources.statistics_store import StatisticsStore
from typefill.sources.tables import read_graph, read_table
from typefill.vocabulary import ACCEPT_THRESHOLD, DIRECTION_INCOMING, RESOURCE_TYPE_KEY

_EVIDENCE = ["lang", "resource", "predicate", "type", "tf", "percentage", "weight"]


def complete_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer types for each edition's untyped resources by weighted voting over their edges."""
    return completion.complete_types(
        *read_graph(spark, data_dir), resolve_output_dir(spark, output)
    )


COMPLETE_TYPES_SQL = f"WITH {GRAPH_CTES} SELECT * FROM accepted"


def complete_types_from_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from compressed dumps to exported type statements."""
    dump_files = stage_table_as_files(spark, data_dir, "dump_lines", "bzip2")
    return completion.complete_from_dumps(
        spark, dump_files, resolve_output_dir(spark, output)
    )


COMPLETE_TYPES_FROM_DUMPS_SQL = f"""
    WITH {DUMP_STATEMENTS_CTES}, {SPLIT_CTES}, {INFERENCE_CTES} SELECT * FROM accepted"""


def complete_types_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline from CSV files to exported type statements, writing each stage's output."""
    output = resolve_output_dir(spark, output)
    completion.complete_from_csv(
        spark, stage_table_as_files(spark, data_dir, "csv_lines"), output
    )
    return read_ntriples(spark, f"{output}/ntriples")


COMPLETE_TYPES_FROM_CSV_SQL = f"""
    WITH {CSV_STATEMENTS_CTES}, {SPLIT_CTES}, {INFERENCE_CTES} SELECT lang, {TYPE_LINE_EXPR} AS line FROM accepted"""


def _build_evidence(profiles: DataFrame, model: Model) -> DataFrame:
    frequencies = scoring.repartition_by_votes(frequencies_of(profiles), model)
    return scoring.get_all_evidence(frequencies, model).select(_EVIDENCE)


def untyped_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type votes contributed by the edges of each untyped resource."""
    profiles = build_graph_profiles(spark, data_dir)
    return _build_evidence(filter_untyped(profiles), Model.fit(profiles))


UNTYPED_EVIDENCE_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT {", ".join(_EVIDENCE)} FROM evidence SEMI JOIN untyped USING (lang, resource)"""


def list_all_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type votes contributed by the edges of each resource, typed or untyped."""
    profiles = build_graph_profiles(spark, data_dir)
    return _build_evidence(profiles, Model.fit(profiles))


ALL_EVIDENCE_SQL = f"WITH {GRAPH_CTES} SELECT {', '.join(_EVIDENCE)} FROM evidence"


def score_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate types of untyped resources that score at least `SCORE_FLOOR`."""
    return infer_candidate_pairs(spark, data_dir)


SCORE_TYPES_SQL = f"WITH {GRAPH_CTES} SELECT * FROM candidates"


def accept_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted (resource, type) pairs as assertions, without writing or exporting them."""
    return infer_accepted_pairs(spark, data_dir).select(RESOURCE_TYPE_KEY)


ACCEPT_TYPES_SQL = f"WITH {GRAPH_CTES} SELECT lang, resource, type FROM accepted"


def keyed_type_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write candidates by hash key and resolve the keys to IRIs using the stored dictionaries."""
    output = resolve_output_dir(spark, output)
    return stored_scoring.write_keyed_candidates(*read_graph(spark, data_dir), output)


KEYED_TYPE_CANDIDATES_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, md5(resource) AS resource_md5, md5(type) AS type_md5, resource, type, score
    FROM candidates"""


def score_all_resources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all resources, typed or untyped, using only the stored statistics."""
    output = resolve_output_dir(spark, output)
    return stored_scoring.score_all_resources(
        fit_statistics_store(spark, data_dir, output), output
    )


SCORE_ALL_RESOURCES_SQL = f"WITH {GRAPH_CTES} SELECT * FROM scores WHERE score >= 0.05"


def accept_untyped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all resources and return the accepted pairs for the stored untyped resources."""
    statistics = fit_statistics_store(spark, data_dir, output).load()
    model = stored_scoring.load_model(statistics)
    scores = scoring.score_stored(
        statistics.predicate_frequencies, model, ACCEPT_THRESHOLD
    )
    return scoring.accept_untyped(scores, statistics.untyped_resources).select(
        RESOURCE_TYPE_KEY
    )


ACCEPT_UNTYPED_SQL = ACCEPT_TYPES_SQL


def export_all_editions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a resumable export of each listed edition's accepted types from stored statistics."""
    output = resolve_output_dir(spark, output)
    langs = get_languages(read_table(spark, data_dir, "language_editions"))
    store = StatisticsStore(spark, f"{output}/statistics")
    stored_scoring.fit_changed_editions(*read_graph(spark, data_dir), store, langs)
    stored_scoring.export_editions(store, output, langs)
    return read_ntriples(spark, f"{output}/ntriples", langs)


EXPORT_ALL_EDITIONS_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, {TYPE_LINE_EXPR} AS line FROM accepted SEMI JOIN language_editions USING (lang)"""


def complete_types_across_editions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer types over all editions as one graph, so small editions benefit from pooled data."""
    return completion.complete_one_graph(
        *read_graph(spark, data_dir), resolve_output_dir(spark, output)
    )


COMPLETE_TYPES_ONE_GRAPH_SQL = f"""
    WITH edges AS (WITH {LOADED_CTES} SELECT * REPLACE ('all' AS lang) FROM edges),
    assertions AS (WITH {LOADED_CTES} SELECT * REPLACE ('all' AS lang) FROM assertions),
    {INFERENCE_CTES}
    SELECT resource, type, score FROM accepted"""


def complete_types_fully_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer types with full normalization: predicates never seen with a type lower its score."""
    profiles = build_graph_profiles(spark, data_dir)
    return scoring.score_fully_normalized(
        filter_untyped(profiles), Model.fit(profiles), ACCEPT_THRESHOLD
    )


COMPLETE_TYPES_FULLY_NORMALIZED_SQL = f"""
    WITH {GRAPH_CTES},
    totals AS (
        SELECT lang, resource, sum(tf * weight) AS total
        FROM frequencies
        JOIN weights USING (lang, predicate, outin)
        SEMI JOIN untyped USING (lang, resource)
        GROUP BY ALL)
    SELECT lang, resource, type,
           round(sum(tf * percentage * weight) / nullif(any_value(total), 0), 9) AS score
    FROM evidence JOIN totals USING (lang, resource)
    GROUP BY ALL
    HAVING score >= 0.7"""


def complete_types_incoming_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer types from each resource's incoming edges, ignoring its outgoing edges."""
    profiles = build_graph_profiles(spark, data_dir)
    incoming = frequencies_of(filter_untyped(profiles)).filter(
        F.col("outin") == DIRECTION_INCOMING
    )
    return scoring.score(incoming, Model.fit(profiles), ACCEPT_THRESHOLD)


COMPLETE_TYPES_INCOMING_ONLY_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, resource, type, {SCORE_EXPR} AS score
    FROM evidence SEMI JOIN untyped USING (lang, resource)
    WHERE outin = 1
    GROUP BY ALL
    HAVING score >= 0.7"""


def complete_types_after_cleaning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer types after normalizing IRIs, resolving redirects and deduplicating statements."""
    cleaned_graph = completion.clean_graph(
        *read_graph(spark, data_dir),
        read_table(spark, data_dir, "resource_redirects"),
        f"{resolve_output_dir(spark, output)}/cleaned",
    )
    return scoring.infer_types(build_profiles(*cleaned_graph, are_distinct=True))


COMPLETE_TYPES_AFTER_CLEANING_SQL = f"""
    WITH redirects AS (
        SELECT lang, {decoded("resource")} AS resource, {decoded("redirects_to")} AS redirects_to
        FROM resource_redirects),
    {resolved_redirects_sql("redirects")},
    edges AS (
        SELECT DISTINCT e.lang, coalesce(s.final_target, subject) AS subject, predicate,
                        coalesce(o.final_target, object) AS object
        FROM (
            WITH {LOADED_CTES}
            SELECT lang, {decoded("subject")} AS subject, {decoded("predicate")} AS predicate,
                   {decoded("object")} AS object
            FROM edges) e
        LEFT JOIN resolved s ON s.lang = e.lang AND s.resource = subject
        LEFT JOIN resolved o ON o.lang = e.lang AND o.resource = object),
    assertions AS (
        SELECT DISTINCT lang, coalesce(final_target, resource) AS resource, type
        FROM (
            WITH {LOADED_CTES}
            SELECT lang, {decoded("resource")} AS resource, {decoded("type")} AS type
            FROM assertions)
        LEFT JOIN resolved USING (lang, resource)),
    {INFERENCE_CTES}
    SELECT * FROM accepted"""


def propagate_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run up to five inference iterations, adding accepted types to the assertions after each."""
    return propagation.propagate_types(
        *read_graph(spark, data_dir), resolve_output_dir(spark, output)
    )


_PASSES = ",".join(
    f"""
    after_{round_no} AS MATERIALIZED (
        WITH assertions AS (
            SELECT * FROM given UNION ALL SELECT lang, resource, type FROM after_{round_no - 1}),
        {INFERENCE_CTES}
        SELECT *, {round_no} AS round_no FROM accepted UNION ALL SELECT * FROM after_{round_no - 1})"""
    for round_no in range(1, 6)
)

PROPAGATE_TYPES_SQL = f"""
    WITH {LOADED_CTES},
    given AS (SELECT * FROM assertions),
    after_0 AS (SELECT *, 0::DOUBLE AS score, 0 AS round_no FROM given LIMIT 0),
    {_PASSES}
    SELECT * FROM after_5"""
