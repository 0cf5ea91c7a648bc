"""Type completion jobs: fit a model, score untyped resources and export the accepted types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.scratch import ScratchDir
from typefill.graph.redirects import (
    build_alias_filter,
    build_alias_lookup,
    replace_aliases,
    split_by_aliases,
)
from typefill.operators import scoring
from typefill.operators.ingest import unescape_iris
from typefill.operators.profiles import build_resource_profiles
from typefill.operators.rows import filter_complete_assertions, filter_complete_edges
from typefill.plans import conversion, stored_scoring
from typefill.sources.editions import Langs, filter_editions, store_editions
from typefill.sources.exports import publish_pairs, write_ntriples_unpartitioned
from typefill.sources.line_files import ReleaseFiles
from typefill.sources.statistics_store import StatisticsStore
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    EDGE_KEY,
    RESOURCE_TYPE_KEY,
    SCORE_FLOOR,
)


def complete_types(
    edges: DataFrame,
    assertions: DataFrame,
    output: str,
    langs: Langs = None,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Infer types per edition. Writes `output/accepted` and `output/ntriples`."""
    graph = filter_editions(edges, langs), filter_editions(assertions, langs)
    with ScratchDir(edges.sparkSession) as scratch:
        profiles = scratch.keep(build_resource_profiles(*graph))
        return publish_pairs(scoring.infer_types(profiles, threshold), output, langs)


def complete_one_graph(
    edges: DataFrame,
    assertions: DataFrame,
    output: str,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Infer types over the whole input as a single dataset; no `lang` column is required."""
    graph = [df.withColumn("lang", F.lit("all")) for df in (edges, assertions)]
    with ScratchDir(edges.sparkSession) as scratch:
        profiles = scratch.keep(build_resource_profiles(*graph))
        pairs = scoring.infer_types(profiles, threshold).drop("lang")
        pairs.write.mode("overwrite").parquet(f"{output}/accepted")
    accepted = edges.sparkSession.read.schema(pairs.schema).parquet(
        f"{output}/accepted"
    )
    write_ntriples_unpartitioned(accepted, f"{output}/ntriples")
    return accepted


def complete_from_dumps(
    spark: SparkSession,
    dumps: ReleaseFiles,
    output: str,
    langs: Langs = None,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """`complete_types` straight from N-Triples dumps, each of which is read once."""
    return complete_types(
        *conversion.prepare_dumps(spark, dumps, langs), output, langs, threshold
    )


def complete_from_csv(
    spark: SparkSession,
    files: ReleaseFiles,
    output: str,
    langs: Langs = None,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """`complete_types` from CSV files, keeping every stage for later runs and for inspection.

    Writes `tables`, `statistics`, `candidates`, `accepted` and `ntriples` below `output`.
    """
    edges, assertions = conversion.load_csv(spark, files, f"{output}/tables", langs)
    store = StatisticsStore(spark, f"{output}/statistics")
    stored_scoring.fit_statistics(edges, assertions, store, langs)
    scores = stored_scoring.score_untyped(
        store.load(langs), min(SCORE_FLOOR, threshold)
    )
    candidates = store_editions(scores, f"{output}/candidates", langs)
    return publish_pairs(scoring.accept(candidates, threshold), output, langs)


def clean_graph(
    edges: DataFrame, assertions: DataFrame, redirects: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Unescape IRIs, resolve aliases, deduplicate and write the graph tables to `output`."""
    aliases = build_alias_lookup(unescape_iris(redirects, ["resource", "redirects_to"]))
    alias_filter = None if aliases.is_small else build_alias_filter(aliases)

    def clean_table(df: DataFrame, resource_columns: list[str]) -> DataFrame:
        decoded = unescape_iris(df, df.drop("lang").columns)
        if alias_filter is None:
            return replace_aliases(decoded, resource_columns, aliases).distinct()
        # A lookup too large to broadcast costs a shuffle per column; prefilter so most rows skip it.
        candidates, unmatched = split_by_aliases(
            decoded, resource_columns, alias_filter
        )
        # Deduplicate first to avoid skew: identical rows land in the same shuffle partition.
        resolved = replace_aliases(candidates.distinct(), resource_columns, aliases)
        return resolved.unionByName(unmatched).distinct()

    return conversion.store_graph(
        clean_table(
            filter_complete_edges(edges).select(EDGE_KEY), ["subject", "object"]
        ),
        clean_table(
            filter_complete_assertions(assertions).select(RESOURCE_TYPE_KEY),
            ["resource"],
        ),
        output,
    )
