import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
    read_rows,
)
from typefill.llm import queries
from typefill.llm.kneser_ney import LanguageModel

START, END = "start", "end"


def tokens_of(text):
    return (START, *ascii_lower(text).split(), END)


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.raw = order, Counter()
        for tokens in map(tokens_of, texts):
            for end in range(2, len(tokens) + 1):
                self.raw.update(
                    tokens[end - n : end] for n in range(1, min(order, end) + 1)
                )
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in self.raw.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        self.discounts = {
            n: self.estimate(counts) for n, counts in counts_of_counts.items()
        }
        self.masses = {
            context: (
                sum(c.values()),
                sum(self.discount(context, n) for n in c.values()),
            )
            for context, c in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, token):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(context[1:], token) if context else uniform_prob
        if context not in self.masses:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(token, 0),
            self.masses[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        tokens = tokens_of(text)
        contexts = (
            tokens[max(0, n - self.order + 1) : n] for n in range(1, len(tokens))
        )
        return sum(map(math.log10, map(self.probability, contexts, tokens[1:])))


TRAINING_TEXTS = (
    [generate_text(n, 10 * n) for n in range(30)]
    + [generate_text(5, 50)] * 3
    + EDGE_CASE_TEXTS
)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    model = LanguageModel.train(
        make_documents_df(spark, TRAINING_TEXTS), order=order, text_bytes_per_shard=9000
    )
    texts = TRAINING_TEXTS + [
        generate_text(100, 5000),
        generate_text(101, 30, "vwxyz"),
        generate_text(5, 60).upper(),
    ]
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, order)
    rows = collect_sorted_by_id(model.score(make_documents_df(spark, texts)))
    assert [row.score for row in rows] == pytest.approx(
        [*map(reference.score, texts)], rel=1e-9
    )
    assert [row.n_tokens for row in rows] == [
        len(tokens_of(text)) - 1 for text in texts
    ]


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    vocabulary = [*reference.followers[()], b"unknown"]
    for context in [
        (START,),
        tokens_of(TRAINING_TEXTS[9])[3:5],
        (b"again", b"again"),
        (b"no", b"such"),
    ]:
        assert sum(
            reference.probability(context, token) for token in vocabulary
        ) == pytest.approx(1)


def test_loaded_model_matches_hand_computed_scores(spark, tmp_path):
    LanguageModel.train(make_documents_df(spark, ["a b", "A"]), str(tmp_path), order=2)
    docs_df = make_df(spark, "doc_id text score", [(None, "a c", "x")] * 2)
    scored_df = LanguageModel.load(spark, str(tmp_path)).score(docs_df)
    # Half of the unigram mass is spread uniformly over four tokens, giving P(a) = 1/4,
    # P(c) = 1/8 (out of vocabulary) and P(END) = 3/8.
    expected = math.log10((1 / 2 + 1 / 2 * 1 / 4) * (1 / 2 * 1 / 8) * 3 / 8)
    first, second = scored_df.collect()
    assert first == second and (first.n_tokens, first.n_known) == (3, 2)
    assert (first.score, first.perplexity) == pytest.approx(
        (expected, 10 ** (-expected / 3))
    )
    assert first.base_score == pytest.approx(math.log10(3 / 9 * 1 / 9 * 3 / 9))
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("EvalPython") == 1
    )


def test_empty_training_set_yields_no_known_tokens_and_zero_scores(spark):
    (row,) = (
        LanguageModel.train(make_documents_df(spark, []))
        .score(make_documents_df(spark, ["a b"]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.score, row.base_score) == (3, 0, 0, 0)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, test_data
):
    docs = read_rows(test_data / "sf0.01", "documents")
    tokens_by_doc = {doc["doc_id"]: tokens_of(doc["text"])[1:] for doc in docs}
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = train_counts.total()
    rows = queries.document_perplexity(spark, str(test_data / "sf0.01")).collect()
    assert len(rows) == len(tokens_by_doc)
    for row in rows:
        token_counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        unigram_score = sum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(unigram_score)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
