from itertools import groupby

from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows, make_input_df
from typefill.operators.profiles import build_profiles, frequencies_of
from typefill.operators.scoring import get_all_evidence, repartition_by_votes
from typefill.operators.statistics import Model


def test_evidence_partitions_are_balanced_by_vote_count(spark):
    edges = make_input_df(
        spark, "graph_edges", [("en", f"s{n}", "p", "o") for n in range(200)]
    )
    assertions = make_input_df(
        spark, "type_assertions", [("en", f"s{n}", f"T{n}") for n in range(20)]
    )
    profiles = build_profiles(edges, assertions)
    frequencies = frequencies_of(profiles)
    model = Model.fit(profiles)
    evidence = get_all_evidence(
        repartition_by_votes(frequencies, model, votes_per_task=100), model
    )
    partition_sizes = [
        row["count"]
        for row in evidence.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 300
    assert_same_rows(evidence, get_all_evidence(frequencies, model))


def test_votes_are_clustered_by_predicate_end_within_partitions(spark):
    edges = [("en", f"s{n}", f"p{k}", "o") for n in range(100) for k in range(3)]
    assertions = make_input_df(
        spark, "type_assertions", [("en", f"s{n}", f"T{n}") for n in range(4)]
    )
    profiles = build_profiles(make_input_df(spark, "graph_edges", edges), assertions)
    model = Model.fit(profiles)
    evidence = get_all_evidence(
        repartition_by_votes(frequencies_of(profiles), model), model
    )
    vote_keys = rows(evidence.select(F.spark_partition_id(), "predicate"))
    assert len(vote_keys) == 1200 and len(list(groupby(vote_keys))) == len(
        set(vote_keys)
    )
