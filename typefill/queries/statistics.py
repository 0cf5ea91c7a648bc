"""Queries that build the hash keys, dictionaries and statistics used for type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.operators import keys, profiles, statistics
from typefill.operators.ingest import TERMS
from typefill.operators.rows import (
    filter_complete_assertions,
    filter_complete_edges,
    to_statements,
)
from typefill.plans import conversion, stored_scoring
from typefill.queries.definitions import GRAPH_CTES, LOADED_CTES
from typefill.queries.inputs import (
    fit_statistics_store,
    compute_graph_counts,
    resolve_output_dir,
)
from typefill.sources.tables import read_graph, read_table
from typefill.vocabulary import DIRECTION_INCOMING, DIRECTION_OUTGOING


def encode_graph_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edges and assertions with each IRI replaced by a fixed-width hash key."""
    edges, assertions = read_graph(spark, data_dir)
    encoded_graph = conversion.store_graph(
        keys.encode_keys(filter_complete_edges(edges), TERMS),
        keys.encode_keys(filter_complete_assertions(assertions), ["resource", "type"]),
        f"{resolve_output_dir(spark, output)}/keyed",
    )
    return to_statements(*encoded_graph).withColumnsRenamed(
        {term: f"{term}_md5" for term in TERMS}
    )


ENCODE_GRAPH_KEYS_SQL = f"""
    WITH {LOADED_CTES}
    SELECT lang, 'properties' AS dataset, md5(subject) AS subject_md5,
           md5(predicate) AS predicate_md5, md5(object) AS object_md5
    FROM edges
    UNION ALL
    SELECT lang, 'types', md5(resource), NULL, md5(type) FROM assertions"""


def resource_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects and objects with their hash keys."""
    return keys.resource_dictionary(read_table(spark, data_dir, "graph_edges"))


RESOURCE_DICTIONARY_SQL = f"""
    WITH {GRAPH_CTES} SELECT lang, resource, md5(resource) AS resource_md5 FROM resources"""


def predicate_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct predicates with their hash keys."""
    return keys.predicate_dictionary(read_table(spark, data_dir, "graph_edges"))


PREDICATE_DICTIONARY_SQL = f"""
    WITH {LOADED_CTES} SELECT DISTINCT lang, predicate, md5(predicate) AS predicate_md5 FROM edges"""


def type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct asserted types with their hash keys."""
    return keys.type_dictionary(read_table(spark, data_dir, "type_assertions"))


TYPE_DICTIONARY_SQL = f"""
    WITH {LOADED_CTES} SELECT DISTINCT lang, type, md5(type) AS type_md5 FROM assertions"""


def key_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single lookup table that maps hash keys to resources, predicates and types."""
    return keys.key_dictionaries(*read_graph(spark, data_dir))


KEY_DICTIONARIES_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT *, md5(iri) AS iri_md5 FROM (
        SELECT lang, 'resource' AS kind, resource AS iri FROM resources
        UNION SELECT lang, 'predicate', predicate FROM edges
        UNION SELECT lang, 'type', type FROM assertions)"""


def count_assertions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assertions of each type."""
    counts = statistics.count_types(read_table(spark, data_dir, "type_assertions"))
    return counts.withColumnRenamed("n", "type_count")


TYPE_COUNTS_SQL = f"WITH {GRAPH_CTES} SELECT lang, type, type_count FROM priors"


def type_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type's assertion count and its ratio to the edition's linked resource count."""
    edges, assertions = read_graph(spark, data_dir)
    resources = keys.resource_dictionary(edges)
    return statistics.type_priors(statistics.count_types(assertions), resources)


TYPE_PRIORS_SQL = f"WITH {GRAPH_CTES} SELECT * FROM priors"


def predicate_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each resource's edges per predicate and direction."""
    return profiles.predicate_frequencies(read_table(spark, data_dir, "graph_edges"))


PREDICATE_FREQUENCIES_SQL = f"WITH {GRAPH_CTES} SELECT * FROM frequencies"


def type_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each predicate's edges with a given subject or object type."""
    return compute_graph_counts(spark, data_dir).distributions().drop("n_matches")


TYPE_DISTRIBUTIONS_SQL = (
    f"WITH {GRAPH_CTES} SELECT * EXCLUDE (n_matches) FROM distributions"
)


def _compute_distributions_for_direction(
    spark: SparkSession, data_dir: str, outin: int
) -> DataFrame:
    edges, assertions = read_graph(spark, data_dir)
    direction_profiles = profiles.build_profiles_from_counts(
        profiles.compute_end_frequencies(edges, outin),
        profiles.count_assertions(assertions),
    )
    return (
        statistics.ContingencyTable.of(direction_profiles)
        .distributions()
        .drop("n_matches")
    )


def subject_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type distribution of each predicate's subjects."""
    return _compute_distributions_for_direction(spark, data_dir, DIRECTION_OUTGOING)


SUBJECT_TYPE_DISTRIBUTION_SQL = f"{TYPE_DISTRIBUTIONS_SQL} WHERE outin = 0"


def object_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the type distribution of each predicate's objects."""
    return _compute_distributions_for_direction(spark, data_dir, DIRECTION_INCOMING)


OBJECT_TYPE_DISTRIBUTION_SQL = f"{TYPE_DISTRIBUTIONS_SQL} WHERE outin = 1"


def predicate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the type distribution's deviation from the priors per predicate and direction."""
    return compute_graph_counts(spark, data_dir).weights()


PREDICATE_WEIGHTS_SQL = f"WITH {GRAPH_CTES} SELECT * FROM weights"


def untyped_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked resources that have no asserted type in their edition."""
    resources = profiles.build_endpoints(*read_graph(spark, data_dir))
    return keys.with_key(resources.filter(~F.col("is_typed")), "resource")


UNTYPED_RESOURCES_SQL = (
    f"WITH {GRAPH_CTES} SELECT *, md5(resource) AS resource_md5 FROM untyped"
)


def fit_and_store_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write all statistics for later runs, and return a manifest of the stored tables."""
    return stored_scoring.build_manifest(
        fit_statistics_store(spark, data_dir, output).load()
    )


FIT_AND_STORE_STATISTICS_SQL = f"""
    WITH {GRAPH_CTES}
    SELECT lang, table_name, count(*) AS n_rows, sum(amount) AS total FROM (
        SELECT lang, 'predicate_weights' AS table_name, weight AS amount FROM weights
        UNION ALL SELECT lang, 'type_priors', type_count FROM priors
        UNION ALL SELECT lang, 'predicate_frequencies', tf FROM frequencies
        UNION ALL SELECT lang, 'type_distributions', percentage FROM distributions
        UNION ALL SELECT lang, 'untyped_resources', NULL FROM untyped
        UNION ALL SELECT lang, 'key_dictionaries', NULL FROM ({KEY_DICTIONARIES_SQL}))
    GROUP BY ALL"""
