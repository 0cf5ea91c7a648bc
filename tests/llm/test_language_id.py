import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows
from typefill.llm import queries
from typefill.llm.language_id import LanguageIdentifier

# Alphabets for two synthetic languages.
ALPHABETS = {"aa": "abcdefghé", "bb": "aeghklmnoß"}
TRAINING_SAMPLES = [
    (generate_text(n, 150, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(4)
]
TRAINING_SAMPLES += [
    ("ab", "aa"),
    ("ab", "aa"),
    (None, "bb"),
    ("", "cc"),
    ("zzzz", None),
]


def reference_ppm_bits(training_samples, text, order):
    """Return the code length of `text` in bits, using PPM escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for sample in training_samples:
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if counts := context_counts.get(text[pos - length : pos]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.train(make_df(spark, "text lang", TRAINING_SAMPLES))


@pytest.mark.parametrize("order", [0, 3])
def test_code_lengths_match_reference_ppm(spark, order):
    model = LanguageIdentifier.train(
        make_df(spark, "text lang", TRAINING_SAMPLES), order
    )
    assert model.languages == ["aa", "bb"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "a",
        "ab",
        *(generate_text(9, 200, alphabet) for alphabet in ALPHABETS.values()),
    ]
    for lang, lengths in zip(model.languages, model.code_lengths(pa.array(texts))):
        samples = [
            text.encode() for text, label in TRAINING_SAMPLES if text and label == lang
        ]
        expected = [reference_ppm_bits(samples, text.encode(), order) for text in texts]
        assert lengths.tolist() == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "before", [b"", b"a", TRAINING_SAMPLES[0][0].encode()[:20], b"zzz"]
)
def test_next_byte_probabilities_sum_to_one(identifier, before):
    texts = pa.array([before, *(before + bytes([byte]) for byte in range(256))])
    for prefix_bits, *extended_bits in identifier.code_lengths(texts):
        assert sum(
            2 ** (prefix_bits - bits) for bits in extended_bits
        ) == pytest.approx(1)


def test_identify_uses_full_text_and_returns_und_without_letters(spark, identifier):
    mostly_bb = f"{generate_text(1, 3000, ALPHABETS['aa'])} {generate_text(2, 20_000, ALPHABETS['bb'])}"
    *edge_case_rows, mixed_row = collect_sorted_by_id(
        identifier.identify(make_documents_df(spark, [*EDGE_CASE_TEXTS, mostly_bb]))
    )
    assert (mixed_row.lang_pred, mixed_row.score) == ("bb", 1.0)
    for row in edge_case_rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0.0, None)


def test_filter_returns_matching_rows_unchanged(spark, identifier):
    aa_text, bb_text = (
        generate_text(7, 30, alphabet) for alphabet in ALPHABETS.values()
    )
    rows = [
        (None, aa_text, "x"),
        (None, aa_text, "x"),
        (1, bb_text, None),
        (2, "1 2", "x"),
        (3, None, "x"),
    ]
    docs_df = make_df(spark, "doc_id text score", rows)
    assert_same_rows(identifier.keep_identified(docs_df), rows[:3])
    assert_same_rows(identifier.keep_identified(docs_df, wanted=["aa"]), rows[:2])
    assert (
        get_physical_plan(identifier.keep_identified(docs_df)).count("EvalPython") == 1
    )


def test_ties_break_alphabetically_and_empty_training_set_yields_und(spark):
    tied_df = make_df(spark, "text lang", [("same text", "yy"), ("same text", "xx")])
    for training_df, expected in (
        (tied_df, ("xx", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        predictions_df = LanguageIdentifier.train(training_df).identify(tied_df)
        assert_same_rows(predictions_df.select("lang_pred", "score"), [expected] * 2)


def test_classifies_held_out_docs_without_label_leakage(spark, test_data, tmp_path):
    docs = read_rows(test_data / "sf0.01", "documents")
    result_df = queries.document_languages(spark, str(test_data / "sf0.01"))
    predictions = dict(
        result_df.filter("held_out").select("doc_id", "lang_pred").collect()
    )
    assert len(predictions) > 200
    assert sum(
        predictions.get(doc["doc_id"]) == doc["lang"] for doc in docs
    ) > 0.97 * len(predictions)

    relabelled = [
        (d | {"lang": "xx"} if d["doc_id"] in predictions else d).values() for d in docs
    ]
    relabelled_result_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=relabelled)
    )
    comparison_columns = ["doc_id", "lang_pred", F.round("code_bits", 3)]
    assert_same_rows(
        relabelled_result_df.select(comparison_columns),
        result_df.select(comparison_columns),
    )
