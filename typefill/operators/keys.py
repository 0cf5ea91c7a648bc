"""Encode IRIs as fixed-width hash keys and build the dictionaries to decode them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.functions import iris
from typefill.operators.profiles import explode_edge_ends
from typefill.operators.rows import filter_complete_assertions, filter_complete_edges
from typefill.operators.statistics import ContingencyTable
from typefill.vocabulary import DIRECTION_OUTGOING


def encode_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the IRIs in `columns` with their hash keys."""
    return df.withColumns({column: iris.hash_iri(column) for column in columns})


def with_key(df: DataFrame, column: str) -> DataFrame:
    """Select an IRI column and its hash key as `(lang, <column>, <column>_md5)`."""
    return df.select("lang", column, iris.hash_iri(column).alias(f"{column}_md5"))


def _build_dictionary(df: DataFrame, column: str) -> DataFrame:
    return with_key(df.select("lang", column).distinct(), column)


def resource_dictionary(edges: DataFrame) -> DataFrame:
    """Build the dictionary of edge subjects and objects, excluding assertion-only resources."""
    return _build_dictionary(explode_edge_ends(edges), "resource")


def predicate_dictionary(edges: DataFrame) -> DataFrame:
    return _build_dictionary(filter_complete_edges(edges), "predicate")


def type_dictionary(assertions: DataFrame) -> DataFrame:
    return _build_dictionary(filter_complete_assertions(assertions), "type")


def _union_dictionaries(**dictionaries: DataFrame) -> DataFrame:
    entries = [
        dictionary.select("lang", F.lit(kind), kind, f"{kind}_md5")
        for kind, dictionary in dictionaries.items()
    ]
    return reduce(DataFrame.union, entries).toDF("lang", "kind", "iri", "iri_md5")


def key_dictionaries(edges: DataFrame, assertions: DataFrame) -> DataFrame:
    """Build the resource, predicate and type dictionaries as `(lang, kind, iri, iri_md5)`."""
    return _union_dictionaries(
        resource=resource_dictionary(edges),
        predicate=predicate_dictionary(edges),
        type=type_dictionary(assertions),
    )


def build_dictionaries_from_profiles(
    profiles: DataFrame, counts: ContingencyTable
) -> DataFrame:
    """Build the `key_dictionaries` output from deduplicated tables, avoiding a shuffle."""
    has_type = F.col("type").isNotNull()
    is_outgoing = F.col("outin") == DIRECTION_OUTGOING
    return _union_dictionaries(
        resource=with_key(profiles.filter(F.col("degree") > 0), "resource"),
        predicate=with_key(counts.rows.filter(is_outgoing & ~has_type), "predicate"),
        type=with_key(
            counts.rows.filter(F.col("predicate").isNull() & has_type), "type"
        ),
    )


def encode_scores(scores: DataFrame) -> DataFrame:
    """Hash the resource and type IRIs, returning `(lang, resource_md5, type_md5, score)`."""
    encoded_scores = encode_keys(scores, ["resource", "type"])
    return encoded_scores.withColumnsRenamed(
        {"resource": "resource_md5", "type": "type_md5"}
    )


def decode_scores(encoded_scores: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add the `resource` and `type` IRIs to encoded scores without adding or dropping rows."""

    def get_dictionary(kind: str) -> DataFrame:
        return dictionaries.filter(F.col("kind") == kind).select(
            "lang", F.col("iri_md5").alias(f"{kind}_md5"), F.col("iri").alias(kind)
        )

    with_types = LookupTable.measure(get_dictionary("type")).join(
        encoded_scores, ["lang", "type_md5"], "left"
    )
    decoded_scores = with_types.join(
        get_dictionary("resource"), ["lang", "resource_md5"], "left"
    )
    return decoded_scores.select(
        "lang", "resource_md5", "type_md5", "resource", "type", "score"
    )
