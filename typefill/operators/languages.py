"""Transfer and compare types between equivalent resources in different language editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import skew_join
from typefill.execution.scratch import materialize, stage
from typefill.operators.rows import is_complete
from typefill.vocabulary import RESOURCE_TYPE_KEY, RESOURCE_KEY

OTHER_RESOURCE = ["other_lang", "other_resource"]


def filter_complete_links(language_links: DataFrame) -> DataFrame:
    return language_links.filter(is_complete([*RESOURCE_KEY, *OTHER_RESOURCE]))


def get_counterparts(language_links: DataFrame) -> DataFrame:
    """Return the distinct links between different editions, in both directions."""
    links = filter_complete_links(language_links).filter(
        F.col("lang") != F.col("other_lang")
    )
    return (
        links.select(*RESOURCE_KEY, *OTHER_RESOURCE)
        .union(links.select(*OTHER_RESOURCE, *RESOURCE_KEY))
        .distinct()
    )


def _get_typed_counterparts(
    resources: DataFrame, language_links: DataFrame, type_sets: DataFrame
) -> DataFrame:
    """Join distinct resources to their counterparts' `types`. Either join key may be skewed."""
    links = stage(get_counterparts(language_links))
    matched_links = skew_join(
        links.rows,
        resources.select(RESOURCE_KEY),
        RESOURCE_KEY,
        "left_semi",
        links.n_rows,
    )
    other_types = type_sets.withColumnsRenamed(dict(zip(RESOURCE_KEY, OTHER_RESOURCE)))
    return skew_join(
        matched_links,
        other_types,
        OTHER_RESOURCE,
        at_most=links.n_rows,
        keys_from=links.rows,
    )


def transfer_types(
    untyped_resources: DataFrame, language_links: DataFrame, type_sets: DataFrame
) -> DataFrame:
    """Return each resource's counterpart types and how many typed counterparts support each."""
    # Each counterpart has exactly one type at position 0, so those rows give the counterpart count.
    n_counterparts = F.sum("n_first").over(Window.partitionBy(RESOURCE_KEY))
    return (
        _get_typed_counterparts(untyped_resources, language_links, type_sets)
        .select(*RESOURCE_KEY, F.posexplode("types").alias("position", "type"))
        .groupBy(RESOURCE_TYPE_KEY)
        .agg(
            F.count("*").alias("n_support"),
            F.count_if(F.col("position") == 0).alias("n_first"),
        )
        .select(
            *RESOURCE_TYPE_KEY,
            "n_support",
            n_counterparts.alias("n_typed_counterparts"),
        )
    )


def compute_agreement(
    pairs: DataFrame, language_links: DataFrame, type_sets: DataFrame
) -> DataFrame:
    """Compute the fraction of each edition's comparable pairs that each other edition confirms."""
    inferred_types = materialize(
        pairs.groupBy(RESOURCE_KEY).agg(F.collect_set("type").alias("inferred"))
    )
    return (
        _get_typed_counterparts(inferred_types, language_links, type_sets)
        .select(*RESOURCE_KEY, "other_lang", F.explode("types").alias("type"))
        .groupBy(*RESOURCE_KEY, "other_lang")
        .agg(F.collect_set("type").alias("asserted"))
        .join(inferred_types, RESOURCE_KEY)
        .groupBy("lang", "other_lang")
        .agg(
            F.sum(F.size("inferred")).alias("n_checked"),
            F.sum(F.size(F.array_intersect("inferred", "asserted"))).alias(
                "n_confirmed"
            ),
        )
        .withColumn("agreement", F.col("n_confirmed") / F.col("n_checked"))
    )
