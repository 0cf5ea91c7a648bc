"""Keep published outputs in sync with the inference results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.key_filter import BloomKeyFilter
from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import ScratchDir
from typefill.operators.changes import ADD, DELETE, apply_changes, get_valid_changes
from typefill.operators.ontology import WITHDRAWN, resolve_conflicts
from typefill.operators.profiles import build_resource_profiles
from typefill.operators.releases import diff_pairs
from typefill.operators.rows import (
    filter_complete_assertions,
    split_statements,
    to_statements,
)
from typefill.operators.scoring import infer_types
from typefill.sources.batch_table import BatchTable, upsert_latest
from typefill.sources.editions import store_editions
from typefill.sources.exports import write_ntriples
from typefill.vocabulary import (
    ACCEPT_THRESHOLD,
    RESOURCE_TYPE_KEY,
    RDF_TYPE,
    STATEMENT_KEY,
)

ASSERTED, INFERRED = "asserted", "inferred"

# A row with a null origin is a tombstone for a withdrawn pair.
_PUBLISHED = "lang string, resource string, type string, origin string, score double"


def with_origin(assertions: DataFrame, inferred: DataFrame) -> DataFrame:
    """Union distinct assertions and inferred pairs as `(lang, resource, type, origin, score)`."""
    asserted = (
        filter_complete_assertions(assertions).select(RESOURCE_TYPE_KEY).distinct()
    )
    return asserted.withColumn("origin", F.lit(ASSERTED)).unionByName(
        inferred.withColumn("origin", F.lit(INFERRED)), allowMissingColumns=True
    )


def merge_types(assertions: DataFrame, inferred: DataFrame, output: str) -> DataFrame:
    """Sync the `output/published_types` table with the given assertions and inferred pairs.

    Only the delta is written: new pairs, changed origins or scores, and tombstones for pairs that
    are no longer asserted or inferred. Unchanged assertions are never rewritten.
    """
    spark = assertions.sparkSession
    table = BatchTable(
        spark, f"{output}/published_types", _PUBLISHED, upsert_latest(RESOURCE_TYPE_KEY)
    )
    published = table.read().toDF(*RESOURCE_TYPE_KEY, "old_origin", "old_score")
    same_origin = F.col("origin").eqNullSafe(F.col("old_origin"))
    same_score = F.col("score").eqNullSafe(F.col("old_score"))
    joined = with_origin(assertions, inferred).join(
        published, RESOURCE_TYPE_KEY, "full"
    )
    table.append(joined.filter(~(same_origin & same_score)))
    return table.read().filter(F.col("origin").isNotNull())


def publish_consistent(
    accepted: DataFrame, axioms: DataFrame, output: str
) -> DataFrame:
    """Publish the accepted pairs that are consistent with the ontology, plus their superclasses.

    Overwrites the `consistent_types` table, its `ntriples` export and the `withdrawn_types`
    quarantine table under `output`. Returns the union of both tables.
    """
    spark = accepted.sparkSession
    is_withdrawn = F.col("status") == WITHDRAWN
    with ScratchDir(spark) as scratch:
        resolved = scratch.keep(resolve_conflicts(accepted, axioms))
        published, withdrawn, _ = run_concurrently(
            spark,
            lambda: store_editions(
                resolved.filter(~is_withdrawn), f"{output}/consistent_types"
            ),
            lambda: store_editions(
                resolved.filter(is_withdrawn), f"{output}/withdrawn_types"
            ),
            lambda: write_ntriples(
                resolved.filter(~is_withdrawn), f"{output}/ntriples"
            ),
        )
    return published.union(withdrawn)


def export_changeset(
    edges: DataFrame,
    assertions: DataFrame,
    feed: DataFrame,
    output: str,
    type_predicate: str = RDF_TYPE,
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Diff the pairs inferred by models fitted before and after applying a change feed.

    Writes the `changeset` table and the `added` and `retracted` N-Triples exports under `output`.
    """
    spark = edges.sparkSession
    with ScratchDir(spark) as scratch:

        def infer_old_pairs() -> DataFrame:
            return infer_types(
                scratch.keep(build_resource_profiles(edges, assertions)), threshold
            )

        def infer_new_pairs() -> DataFrame:
            # Unaffected statements skip the merge and are aggregated only when building profiles.
            change_filter = BloomKeyFilter.of(
                get_valid_changes(feed, type_predicate).select(STATEMENT_KEY)
            )
            candidates, unaffected = change_filter.split(
                to_statements(edges, assertions, type_predicate)
            )
            updated = scratch.keep(
                apply_changes(*split_statements(candidates), feed, type_predicate)
            )
            current_statements = updated.unionByName(
                unaffected.withColumn("copies", F.lit(1))
            )
            profiles = build_resource_profiles(
                *split_statements(current_statements), copies="copies"
            )
            return infer_types(scratch.keep(profiles), threshold)

        differences = diff_pairs(
            *run_concurrently(spark, infer_old_pairs, infer_new_pairs)
        )
        changeset = store_editions(differences, f"{output}/changeset")
    export_tasks = [
        partial(
            write_ntriples,
            changeset.filter(F.col("change_kind") == kind),
            f"{output}/{name}",
        )
        for kind, name in ((ADD, "added"), (DELETE, "retracted"))
    ]
    run_concurrently(spark, *export_tasks)
    return changeset
