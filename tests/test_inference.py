"""Tests for weighted-vote type inference, using hand-computed examples and invariants on random graphs."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, parse_rows, rows, make_input_df
from typefill.operators import scoring
from typefill.operators.profiles import build_profiles, frequencies_of, filter_untyped
from typefill.operators.statistics import ContingencyTable, Model


def make_star_graph(n_subjects, n_typed):
    edges = ", ".join(f"s{n} p o" for n in range(n_subjects))
    return edges, ", ".join(f"s{n} T" for n in range(n_typed))


# Each graph is a separate edition in the same table, so the tests also verify isolation between editions.
GRAPHS = {
    "people": (
        """alice bornIn berlin, bob bornIn berlin, carol bornIn paris, xavier bornIn yerevan,
        alice worksFor acme, xavier worksFor acme, xavier worksFor acme,
        acme locatedIn berlin, zeta locatedIn berlin, xavier seeAlso wiki""",
        """alice Person, bob Person, carol Person, bob Athlete,
        berlin City, paris City, rome City, acme Company""",
    ),
    "weightless": ("a p b, b p a", "a T"),
    "on_threshold": make_star_graph(10, 7),
    "on_floor": make_star_graph(20, 1),
    "below_floor": make_star_graph(21, 1),
    "above_one": ("a p x, b p x", "a T, a T, a T, z T"),
    "loops": ("a p a, b p b, c q d", "a T"),
    "cases": ("Ab p o, ab p o, c p o, d p o", "Ab T, c T, d T"),
}


def make_profiles_df(spark, edges, assertions):
    return build_profiles(
        make_input_df(spark, "graph_edges", edges),
        make_input_df(spark, "type_assertions", assertions),
    )


def filter_by_edition(df, lang):
    return df.filter(F.col("lang") == lang).drop("lang")


@pytest.fixture(scope="module")
def profiles(spark):
    edges = [
        row for lang, (text, _) in GRAPHS.items() for row in parse_rows(text, lang)
    ]
    assertions = [
        row for lang, (_, text) in GRAPHS.items() for row in parse_rows(text, lang)
    ]
    return make_profiles_df(spark, edges, assertions)


@pytest.fixture(scope="module")
def model(profiles):
    return Model.fit(profiles)


@pytest.fixture(scope="module")
def candidates(profiles, model):
    return rows(scoring.score(frequencies_of(filter_untyped(profiles)), model))


def test_priors_count_unlinked_resources_in_numerator_only(profiles):
    expected = [
        ("Person", 3, 0.3),
        ("City", 3, 0.3),
        ("Athlete", 1, 0.1),
        ("Company", 1, 0.1),
    ]
    assert_same_rows(
        filter_by_edition(ContingencyTable.of(profiles).priors(), "people"), expected
    )


def test_distributions_are_normalized_by_predicate_edge_count(profiles):
    expected = [
        ("bornIn", 0, "Person", 3, 3 / 4),
        ("bornIn", 0, "Athlete", 1, 1 / 4),
        ("bornIn", 1, "City", 3, 3 / 4),
        ("worksFor", 0, "Person", 1, 1 / 3),
        ("worksFor", 1, "Company", 3, 1.0),
        ("locatedIn", 0, "Company", 1, 1 / 2),
        ("locatedIn", 1, "City", 2, 1.0),
    ]
    assert_same_rows(
        filter_by_edition(ContingencyTable.of(profiles).distributions(), "people"),
        expected,
    )


def test_weights_sum_only_over_observed_types(profiles):
    expected = [
        ("bornIn", 0, 9 / 40),
        ("bornIn", 1, 81 / 400),
        ("worksFor", 0, 1 / 900),
        ("worksFor", 1, 81 / 100),
        ("locatedIn", 0, 4 / 25),
        ("locatedIn", 1, 49 / 100),
    ]
    assert_same_rows(
        filter_by_edition(ContingencyTable.of(profiles).weights(), "people"), expected
    )


@pytest.mark.parametrize(
    ("lang", "expected"),
    [
        (
            "people",
            [
                ("xavier", "Person", 3661 / 4908),
                ("xavier", "Athlete", 1 / 4),
                ("yerevan", "City", 3 / 4),
                ("zeta", "Company", 1 / 2),
            ],
        ),
        ("weightless", []),
        ("on_floor", [(f"s{n}", "T", 0.05) for n in range(1, 20)]),
        ("below_floor", []),
        ("above_one", [("b", "T", 1.5)]),
        ("loops", [("b", "T", 0.5)]),
        ("cases", [("ab", "T", 0.75)]),
    ],
)
def test_candidate_scores(candidates, lang, expected):
    assert_same_rows([row[1:] for row in candidates if row[0] == lang], expected)


def test_threshold_is_inclusive(profiles):
    accepted_df = filter_by_edition(scoring.infer_types(profiles), "on_threshold")
    assert_same_rows(accepted_df, [(f"s{n}", "T", 0.7) for n in (7, 8, 9)])


def test_self_loop_votes_as_both_subject_and_object(profiles, model):
    evidence = scoring.get_all_evidence(frequencies_of(filter_untyped(profiles)), model)
    votes = filter_by_edition(evidence, "loops").select(
        "resource", "outin", "percentage"
    )
    assert_same_rows(votes, [("b", 0, 0.5), ("b", 1, 0.5)])


@pytest.mark.parametrize("key", ["end_key", "type_key"])
def test_scoring_raises_on_key_collision(profiles, model, key):
    colliding_model = Model(
        model.votes.reduced(lambda votes: votes.withColumn(key, F.col(key) % 2))
    )
    with pytest.raises(Exception, match=f"same {key}"):
        scoring.score(frequencies_of(profiles), colliding_model).collect()


@pytest.fixture(scope="module")
def random_graphs():
    """Generate 40 small random editions that share resource names."""
    rng = random.Random(7)
    edges, assertions = [], []
    for edition in range(40):
        resources = [f"r{n}" for n in range(rng.randint(2, 14))]
        for _ in range(rng.randint(0, 40)):
            subject, object_ = rng.choices(resources, k=2)
            edges.append((f"e{edition}", subject, rng.choice("pqrs"), object_))
        for _ in range(rng.randint(0, 20)):
            assertions.append(
                (f"e{edition}", rng.choice(resources), rng.choice("TUVW"))
            )
    return edges, assertions


@pytest.mark.parametrize("min_score", [0.0, 0.05, 0.5, 0.7, 1.0])
def test_type_pruning_keeps_all_pairs_meeting_min_score(
    spark, random_graphs, min_score
):
    exact_scores = brute_force.compute_scores(
        random_graphs[0], *brute_force.model(*random_graphs)
    )
    profiles_df = make_profiles_df(spark, *random_graphs)
    actual_df = scoring.score(
        frequencies_of(profiles_df), Model.fit(profiles_df), min_score
    )
    assert_same_rows(
        actual_df,
        [(*pair, score) for pair, score in exact_scores.items() if score >= min_score],
    )


def test_pruned_scores_match_unpruned_scores(spark, random_graphs):
    profiles_df = make_profiles_df(spark, *random_graphs)
    frequencies = frequencies_of(profiles_df)
    fitted_model = Model.fit(profiles_df)
    unpruned_df = scoring.accept(
        scoring.score_evidence(scoring.get_all_evidence(frequencies, fitted_model)),
        0.05,
    )
    assert_same_rows(scoring.score(frequencies, fitted_model), unpruned_df)


def test_scores_are_invariant_to_duplicating_and_reordering_all_edges(
    spark, random_graphs
):
    edges, assertions = random_graphs
    expected_df = scoring.infer_types(make_profiles_df(spark, edges, assertions), 0.05)
    actual_df = scoring.infer_types(
        make_profiles_df(spark, edges[::-1] * 2, assertions[::-1]), 0.05
    )
    assert_same_rows(actual_df, expected_df)
