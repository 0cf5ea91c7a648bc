import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows
from typefill.llm import queries
from typefill.llm.simhash import (
    find_connecting_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = ascii_lower(text).split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(docs):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in sorted(docs)}
    components = find_components(
        fingerprints.values(), brute_force_near_pairs(fingerprints.values())
    )
    component_ids = {}
    return [
        (doc_id, value, component_ids.setdefault(components[value], doc_id))
        for doc_id, value in fingerprints.items()
    ]


def test_groups_match_brute_force_comparison(spark, as_if_huge):
    base_words = generate_text(1, 400).split()
    edited_texts = [
        " ".join(base_words[:n] + [f"edit{n}"] + base_words[n + 1 :])
        for n in range(0, 400, 10)
    ]
    texts = (
        EDGE_CASE_TEXTS
        + edited_texts
        + [generate_text(2, 50)] * 30
        + [generate_text(n, 80) for n in range(3, 20)]
    )
    texts += [
        generate_text(20, 20_000),
        generate_text(2, 50).upper().replace(" ", " \n"),
    ]
    rows = collect_sorted_by_id(near_duplicate_groups(make_documents_df(spark, texts)))
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert actual == expected_groups(enumerate(texts))


@pytest.mark.parametrize(
    "distance, bucket_sizes", [(3, (8, 2048)), (3, (2, 40)), (1, (2, 2)), (4, (8, 60))]
)
def test_all_bucket_search_strategies_preserve_connectivity(
    spark, distance, bucket_sizes
):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    base_fingerprint = rng.getrandbits(64)
    fingerprints = {rng.getrandbits(64) for _ in range(40)}
    fingerprints |= {
        base_fingerprint ^ rng.getrandbits(32) << shift
        for shift in (0, 32)
        for _ in range(25)
    }
    fingerprints |= {flip_bits(base_fingerprint, 3, range(0, 64, 7)) for _ in range(30)}
    fingerprints |= {
        flip_bits(value, rng.randint(1, distance + 1)) for value in sorted(fingerprints)
    }
    signed_values = [value - 2**63 for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = find_connecting_edges(fingerprints_df, distance, bucket_sizes).collect()
    assert find_components(signed_values, edges) == find_components(
        signed_values, brute_force_near_pairs(signed_values, distance)
    )


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = [
        sum(1 << 6 * bit for bit in range(10) if n >> bit & 1) for n in range(1024)
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_connecting_edges(fingerprints_df).collect()
    assert len(set(find_components(fingerprints, edges).values())) == 1
    assert len(edges) < len(brute_force_near_pairs(fingerprints)) / 10


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(n, 60) for n in range(3))
    expected = [(1, a, "k"), (1, b, "k"), (None, c, "k"), (7, None, None)]
    duplicates = [
        (1, a, "k"),
        (2, a, "k"),
        (None, a, "k"),
        (None, c, "k"),
        (8, "", "k"),
    ]
    docs_df = make_df(spark, "doc_id text fingerprint", expected + duplicates)
    assert_same_rows(drop_near_duplicates(docs_df), expected)
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_query_matches_reference_on_sample_documents(spark, test_data):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_rows(test_data / "sf0.001", "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_groups(docs)
    ]
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(
        queries.simhash_groups(spark, str(test_data / "sf0.001")), expected
    )
