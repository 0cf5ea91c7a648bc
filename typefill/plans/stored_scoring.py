"""Jobs that fit and persist statistics once and reuse them across scoring runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import ScratchDir
from typefill.operators import keys, scoring
from typefill.operators.profiles import (
    frequencies_of,
    predicate_frequencies,
    build_resource_profiles,
    filter_untyped,
)
from typefill.operators.rows import filter_complete_assertions
from typefill.operators.statistics import ContingencyTable, Model
from typefill.sources.editions import (
    EditionCommitMarkers,
    Langs,
    get_languages,
    filter_editions,
    store_editions,
)
from typefill.sources.exports import publish_pairs
from typefill.sources.fingerprints import compute_edition_fingerprints
from typefill.sources.statistics_store import Statistics, StatisticsStore
from typefill.vocabulary import ACCEPT_THRESHOLD, RESOURCE_KEY, SCORE_FLOOR

MAX_CONCURRENT_EDITIONS = 8

_RESOURCES_PER_TASK = 50_000

# The column of each stored table that the manifest sums as a control total.
_TOTAL_COLUMNS = {
    "type_priors": "type_count",
    "predicate_frequencies": "tf",
    "type_distributions": "percentage",
    "predicate_weights": "weight",
}


def save_statistics(
    profiles: DataFrame,
    counts: ContingencyTable,
    store: StatisticsStore,
    langs: Langs = None,
    versions: dict[str, str] | None = None,
) -> None:
    """Overwrite the statistics of the given editions, or the whole store if `langs` is None."""
    # Each task writes one file per edition, so coalesce to avoid small files without a shuffle.
    n_partitions = profiles.count() // _RESOURCES_PER_TASK + 1
    statistics = Statistics(
        key_dictionaries=keys.build_dictionaries_from_profiles(
            profiles, counts
        ).coalesce(n_partitions),
        type_priors=counts.priors(),
        predicate_frequencies=frequencies_of(profiles).coalesce(n_partitions),
        type_distributions=counts.distributions().drop("n_matches"),
        predicate_weights=counts.weights(),
        untyped_resources=keys.with_key(filter_untyped(profiles), "resource").coalesce(
            n_partitions
        ),
    )
    if langs is None:
        langs = sorted({*get_languages(counts.rows), *store.editions()})
    store.save(statistics, langs, versions)


def fit_statistics(
    edges: DataFrame,
    assertions: DataFrame,
    store: StatisticsStore,
    langs: Langs = None,
    versions: dict[str, str] | None = None,
) -> None:
    """Fit the given editions (all by default) and save their statistics."""
    graph = filter_editions(edges, langs), filter_editions(assertions, langs)
    with ScratchDir(store.spark) as scratch:
        profiles = scratch.keep(build_resource_profiles(*graph))
        counts = ContingencyTable(scratch.keep(ContingencyTable.of(profiles).rows))
        save_statistics(profiles, counts, store, langs, versions)


def fit_changed_editions(
    edges: DataFrame,
    assertions: DataFrame,
    store: StatisticsStore,
    langs: Sequence[str],
) -> list[str]:
    """Fit and return the editions whose input fingerprint does not match the stored version."""
    fingerprints = compute_edition_fingerprints(
        filter_editions(edges, langs), filter_editions(assertions, langs)
    )
    pending_versions = store.outdated(
        {lang: fingerprints.get(lang, "empty") for lang in langs}
    )
    if pending_versions or not store.editions():
        fit_statistics(
            edges, assertions, store, list(pending_versions), pending_versions
        )
    return list(pending_versions)


def build_manifest(statistics: Statistics) -> DataFrame:
    """Return `(lang, table_name, n_rows, total)` for each stored table and edition with rows."""

    def select_amounts(table_name: str, df: DataFrame) -> DataFrame:
        amount = (
            F.col(_TOTAL_COLUMNS[table_name])
            if table_name in _TOTAL_COLUMNS
            else F.lit(None)
        ).cast("double")
        return df.select(
            "lang", F.lit(table_name).alias("table_name"), amount.alias("amount")
        )

    return (
        reduce(DataFrame.union, map(select_amounts, statistics._fields, statistics))
        .groupBy("lang", "table_name")
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("total"))
    )


def load_model(statistics: Statistics) -> Model:
    return Model.from_tables(
        statistics.type_distributions, statistics.predicate_weights
    )


def score_untyped(statistics: Statistics, min_score: float = SCORE_FLOOR) -> DataFrame:
    """Return scored candidate types for the stored untyped resources."""
    frequencies = statistics.predicate_frequencies.join(
        statistics.untyped_resources, RESOURCE_KEY, "left_semi"
    )
    return scoring.score(frequencies, load_model(statistics), min_score)


def write_keyed_candidates(
    edges: DataFrame, assertions: DataFrame, output: str
) -> DataFrame:
    """Write `keyed_scores` and `key_dictionaries`, and return the dictionary-decoded scores."""
    spark = edges.sparkSession
    with ScratchDir(spark) as scratch:
        profiles = scratch.keep(build_resource_profiles(edges, assertions))
        counts = ContingencyTable(scratch.keep(ContingencyTable.of(profiles).rows))
        scores = scoring.score(filter_untyped(profiles), Model.from_counts(counts))
        dictionaries = keys.build_dictionaries_from_profiles(profiles, counts)
        stored_tables = run_concurrently(
            spark,
            lambda: store_editions(
                keys.encode_scores(scores), f"{output}/keyed_scores"
            ),
            lambda: store_editions(dictionaries, f"{output}/key_dictionaries"),
        )
    return keys.decode_scores(*stored_tables)


def score_all_resources(
    store: StatisticsStore,
    output: str,
    langs: Langs = None,
    min_score: float = SCORE_FLOOR,
) -> DataFrame:
    """Score typed and untyped resources using only stored statistics and write `output/scores`."""
    statistics = store.load(langs)
    model = load_model(statistics)
    scores = scoring.score_stored(statistics.predicate_frequencies, model, min_score)
    return store_editions(scores, f"{output}/scores", langs)


def export_editions(
    store: StatisticsStore,
    output: str,
    langs: Langs = None,
    threshold: float = ACCEPT_THRESHOLD,
    force: bool = False,
    at_once: int = MAX_CONCURRENT_EDITIONS,
) -> list[str]:
    """Score all resources and export the accepted types of untyped resources, per edition.

    Writes `scores`, `accepted` and `ntriples` under `output` and returns the editions written.
    Editions already exported with the same fit version and threshold are skipped unless `force`
    is set, so an interrupted run resumes with the remaining ones. Editions are committed in
    batches of `at_once`, so an interruption loses at most one batch of work.
    """
    markers = EditionCommitMarkers(store.spark, output)
    committed = {} if force else markers.read()
    target_versions = {
        lang: f"{fit_version} at {threshold}"
        for lang, fit_version in store.versions(langs).items()
    }
    pending = sorted(
        lang
        for lang, version in target_versions.items()
        if committed.get(lang) != version
    )
    # The first run writes even if nothing is pending, so that the output directories exist.
    if committed and not pending:
        return []

    statistics = store.load(pending)
    model = load_model(statistics)
    min_score = min(SCORE_FLOOR, threshold)

    def score_batch(batch: list[str]) -> tuple[list[str], DataFrame]:
        markers.begin(batch)
        frequencies = filter_editions(statistics.predicate_frequencies, batch)
        scores = scoring.score_stored(frequencies, model, min_score)
        return batch, store_editions(scores, f"{output}/scores", batch)

    def publish_batch(batch: list[str], scores: DataFrame) -> None:
        accepted = scoring.accept_untyped(
            scores, statistics.untyped_resources, threshold
        )
        publish_pairs(accepted, output, batch)
        markers.finish({lang: target_versions[lang] for lang in batch})

    # Each batch is published while the next one is scored.
    scored_batch = score_batch(pending[:at_once])
    for start in range(at_once, len(pending), at_once):
        score_next = partial(score_batch, pending[start : start + at_once])
        _, scored_batch = run_concurrently(
            store.spark, partial(publish_batch, *scored_batch), score_next
        )
    publish_batch(*scored_batch)
    return pending


def score_release(
    model: Model,
    edges: DataFrame,
    known_assertions: DataFrame,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Infer types for resources with no known assertion, using another release's model."""
    typed_resources = (
        filter_complete_assertions(known_assertions).select(RESOURCE_KEY).distinct()
    )
    frequencies = predicate_frequencies(edges).join(
        typed_resources, RESOURCE_KEY, "left_anti"
    )
    return scoring.score(frequencies, model, threshold)
