"""Test trained models on held-out data or against a brute-force search."""

import random
from collections import Counter
from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, odd_rows
from tests.support import (
    assert_same_rows,
    parse_rows,
    read_records,
    rows,
    run_sql,
    write_tables,
)
from typefill.learning import kernels
from typefill.learning.classifier import TypeClassifier
from typefill.learning.neighbours import find_similar_typed
from typefill.learning.weights import learn_weights
from typefill.operators.profiles import (
    explode_assertions,
    build_profiles,
    build_resource_profiles,
    filter_typed,
    filter_untyped,
)
from typefill.operators.statistics import Model
from typefill.queries.evaluation import HOLDOUT_THRESHOLD_SWEEP_SQL
from typefill.queries.inference import COMPLETE_TYPES_SQL, SCORE_TYPES_SQL
from typefill.queries.statistics import PREDICATE_WEIGHTS_SQL
from typefill.sources.tables import read_graph


def is_held_out(resource):
    return md5(resource.encode()).hexdigest()[0] in "0123"


@pytest.fixture(scope="module")
def records(test_data):
    table_names = ("graph_edges", "type_assertions", "type_reviews")
    source_dir = str(test_data / "sf0.01")
    return {
        name: read_records(source_dir, name) + odd_rows.TABLES[name]
        for name in table_names
    }


@pytest.fixture(scope="module")
def data_dir(records, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("learning"), **records)


@pytest.fixture(scope="module")
def types(records):
    return brute_force.types(records["type_assertions"])


@pytest.fixture(scope="module")
def vectors(records):
    """Return each linked resource's profile as a dense unit vector."""
    profiles = brute_force.compute_profiles(records["graph_edges"])
    matrix = pd.DataFrame(map(brute_force.unit, profiles.values())).fillna(0).to_numpy()
    return dict(zip(profiles, matrix))


@pytest.mark.parametrize("block_size", [4096, 128, 16])
def test_nearest_neighbours_approximate_brute_force_search(
    spark, data_dir, vectors, types, block_size
):
    profiles_df = build_resource_profiles(*read_graph(spark, data_dir))
    neighbours = rows(find_similar_typed(profiles_df, block_size=block_size))
    assert len({row[:3] for row in neighbours}) == len(neighbours)
    assert max(Counter(row[:2] for row in neighbours).values()) == 5
    for lang, resource, neighbour, similarity in neighbours:
        assert (lang, resource) not in types and (lang, neighbour) in types
        assert (
            0
            < similarity
            == pytest.approx(vectors[lang, resource] @ vectors[lang, neighbour])
        )

    exact_similarity_sum = 0.0
    for lang in {lang for lang, _ in set(types) & set(vectors)}:
        edition_nodes = [node for node in vectors if node[0] == lang]
        untyped_vectors = np.array(
            [vectors[node] for node in edition_nodes if node not in types]
        )
        typed_vectors = np.array(
            [vectors[node] for node in edition_nodes if node in types]
        )
        exact_similarity_sum += np.sort(untyped_vectors @ typed_vectors.T)[:, -5:].sum()
    assert sum(row[3] for row in neighbours) >= 0.95 * exact_similarity_sum


def test_finds_low_similarity_neighbour_among_many_candidates(spark, tmp_path):
    edges = [("en", f"t{n}", f"p{n}", "hub") for n in range(200)] * 9 + parse_rows(
        "t7 q hub, u q hub"
    )
    assertions = [("en", f"t{n}", "T") for n in range(200)]
    data_dir = write_tables(tmp_path, graph_edges=edges, type_assertions=assertions)
    neighbours_df = find_similar_typed(
        build_resource_profiles(*read_graph(spark, data_dir)), block_size=4
    )
    assert_same_rows(neighbours_df, [("en", "u", "t7", 82**-0.5)])


def test_classifier_scores_every_resource_even_with_unseen_predicates(
    spark, tables, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        graph_edges=read_records(tables, "graph_edges")
        + parse_rows("stranger unseen other"),
        type_assertions=read_records(tables, "type_assertions"),
    )
    profiles_df = build_profiles(*read_graph(spark, data_dir))
    untyped_df = filter_untyped(profiles_df)
    predictions_df = TypeClassifier.train(filter_typed(profiles_df)).predict(
        untyped_df, min_probability=0
    )
    n_types = (
        explode_assertions(filter_typed(profiles_df)).select("type").distinct().count()
    )
    expected = [
        (*resource, n_types) for resource in rows(untyped_df.select("lang", "resource"))
    ]
    assert ("en", "stranger", n_types) in expected
    assert_same_rows(predictions_df.groupBy("lang", "resource").count(), expected)


@pytest.mark.parametrize("n_copies", [0, 3000])
def test_learned_weights_reduce_loss(spark, tables, tmp_path, n_copies):
    edges, assertions = (
        read_records(tables, name) for name in ("graph_edges", "type_assertions")
    )
    reference_profiles = brute_force.compute_profiles(edges)
    linked_assertions = [
        row
        for row in brute_force.drop_incomplete_records(assertions)
        if row[:2] in reference_profiles
    ]
    assertions += [
        max(linked_assertions, key=lambda row: len(reference_profiles[row[:2]]))
    ] * n_copies
    data_dir = write_tables(tmp_path, graph_edges=edges, type_assertions=assertions)

    profiles_df = build_profiles(*read_graph(spark, data_dir))
    weight_rows = rows(
        learn_weights(profiles_df, Model.fit(profiles_df), resources_per_shard=100)
    )
    assert_same_rows(
        [row[:4] for row in weight_rows], run_sql(data_dir, PREDICATE_WEIGHTS_SQL)
    )
    assert all(0 <= row[4] < float("inf") for row in weight_rows)

    type_distributions, _ = brute_force.model(edges, assertions)
    ground_truth = set(linked_assertions)
    typed_resources = {row[:2] for row in linked_assertions}

    def compute_loss(weight_index):
        scores = brute_force.compute_scores(
            edges,
            type_distributions,
            {row[:3]: row[weight_index] for row in weight_rows},
        )
        pairs = ground_truth | {pair for pair in scores if pair[:2] in typed_resources}
        return sum(
            (scores.get(pair, 0) - (pair in ground_truth)) ** 2 for pair in pairs
        )

    assert compute_loss(4) < 0.9 * compute_loss(3)


@pytest.mark.parametrize("max_cells", [2, 100])
def test_gradient_matches_finite_difference_for_any_chunk_size(monkeypatch, max_cells):
    monkeypatch.setattr(kernels, "_MAX_CELLS", max_cells)
    resources = pd.DataFrame(
        {
            "axes": [[1, 2], [2], [1, 2]],
            "tfs": [[1, 3], [2], [2, 1]],
            "labels": [[7], [8], [7, 8]],
        }
    )
    votes = pd.DataFrame(
        {
            "lang": "en",
            "axis": [1, 2, 2],
            "label": [7, 7, 8],
            "percentage": [0.9, 0.2, 0.6],
        }
    )

    def evaluate_first_feature(log_weight):
        weighted_votes = votes.assign(weight=[np.exp(log_weight), 0.5, 0.5])
        return kernels.loss_derivatives(resources, weighted_votes).iloc[0]

    residuals = [1.2 / 2.5 - 1, 0.6, 0.2, 0.6 - 1, 1.9 / 2.5 - 1, 0.6 - 1]
    assert evaluate_first_feature(0).loss == pytest.approx(np.square(residuals).sum())
    numerical_gradient = (
        evaluate_first_feature(1e-6).loss - evaluate_first_feature(-1e-6).loss
    ) / 2e-6
    assert evaluate_first_feature(0).slope == pytest.approx(
        numerical_gradient, rel=1e-6
    )


def make_synthetic_families(n_families, n_predicates, n_members, n_links):
    """Generate edges for synthetic resources, sampling predicates from each resource's family."""
    rng = random.Random(5)
    return [
        ("en", f"r{family}-{member}", f"p{family}-{rng.randrange(n_predicates)}", "hub")
        for family in range(n_families)
        for member in range(n_members)
        for _ in range(n_links)
    ]
