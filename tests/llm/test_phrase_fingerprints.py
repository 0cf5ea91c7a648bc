import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_df,
    generate_text,
)
from typefill.llm.phrase_fingerprints import (
    SIGNATURE_SIZE,
    add_fingerprints,
    likeness,
    extract_phrases,
)


def compare_text_pairs(spark, pairs):
    pairs_df = make_df(
        spark, "doc_id one other", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprinted_df = add_fingerprints(pairs_df, {"one": "left", "other": "right"})
    return collect_sorted_by_id(
        fingerprinted_df.withColumn("likeness", likeness("left", "right"))
    )


def jaccard(left, right):
    left = extract_phrases(left or "")
    right = extract_phrases(right or "")
    return len(left & right) / len(left | right) if left or right else 1.0


def test_extracts_shortest_unseen_phrases():
    assert extract_phrases("aababcabcdab") == {"a", "ab", "abc", "abcd"}
    assert extract_phrases("ééé😀") == {"é", "éé", "😀"}
    assert extract_phrases("") == set()


def test_similarity_equals_jaccard_when_phrases_fit_in_signature(spark):
    short_texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 60]
    pairs = [(left, right) for left in short_texts for right in short_texts]
    assert [row.likeness for row in compare_text_pairs(spark, pairs)] == [
        jaccard(*pair) for pair in pairs
    ]


def test_similarity_approximates_jaccard_for_long_texts(spark):
    pairs = [
        (
            generate_text(n, 600),
            f"{generate_text(n, 40 * n)} {generate_text(99, 600 - 40 * n)}",
        )
        for n in range(16)
    ]
    rows = compare_text_pairs(spark, pairs)
    errors = [row.likeness - jaccard(*pair) for row, pair in zip(rows, pairs)]
    assert max(map(abs, errors)) < 0.15 and sum(errors) / len(errors) == pytest.approx(
        0, abs=0.05
    )
    assert {len(row.left.signature) for row in rows} == {SIGNATURE_SIZE}


def test_fingerprints_match_for_equal_texts_and_cover_full_text(spark):
    long_text = generate_text(1, 30_000)
    pairs = [(text, text or "") for text in EDGE_CASE_TEXTS] + [
        (long_text, long_text + generate_text(2, 9000, "vwxyz"))
    ]
    *equal_rows, extended_row = compare_text_pairs(spark, pairs)
    assert all(row.left == row.right and row.likeness == 1 for row in equal_rows)
    assert (
        extended_row.left.text != extended_row.right.text
        and 0.5 < extended_row.likeness < 1
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = make_df(spark, "doc_id text fingerprint", [(None, "abc", "old")] * 2)
    first, second = add_fingerprints(docs_df).collect()
    assert first == second and len(first.fingerprint.signature) == 3
    assert add_fingerprints(docs_df.limit(0)).collect() == []
