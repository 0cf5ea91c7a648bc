import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_text, read_rows
from tests.support import assert_same_rows
from typefill.llm.quality import (
    combine_with_site_priors,
    classify_quality,
    filter_by_quality,
    parse_site,
)
from typefill.llm.queries import document_site
from typefill.llm.tables import read_table
from typefill.llm.text_classifier import TextClassifier

NEUTRAL_LOG_ODDS = {"quality": 0.0, "toxic": 0.0}


def get_combined_scores(spark, rows):
    """Score `(name, host, path, log likelihood ratio)` rows and return the named ones by name."""
    schema = "name string, host string, path string, evidence struct<quality double, toxic double>"
    evidence_df = spark.createDataFrame(
        [(*row[:3], (float(row[3]), -9.0)) for row in rows], schema
    )
    scores_df = combine_with_site_priors(
        evidence_df.coalesce(2), NEUTRAL_LOG_ODDS
    ).filter(F.isnotnull("name"))
    return {row.name: row for row in scores_df.collect()}


def make_site_rows(host, path, n_good, n_bad):
    return [(None, host, path, 30)] * n_good + [(None, host, path, -30)] * n_bad


def test_ambiguous_document_follows_site_prior_weighted_by_sample_size(
    spark, as_if_huge
):
    rows = (
        make_site_rows("tiny", "", 1, 0)
        + make_site_rows("mixed", "blog", 75, 25)
        + make_site_rows("mixed", "spam", 25, 75)
    )
    for host, path in product(range(3), "ab"):
        rows += make_site_rows(f"good{host}", path, 40, 10) + make_site_rows(
            f"bad{host}", path, 10, 40
        )
    ambiguous_docs = {
        "good": ("good0", "a"),
        "bad": ("bad0", "a"),
        "tiny": ("tiny", ""),
        "unknown": ("unknown", ""),
        "new path": ("good1", "new"),
        "blog": ("mixed", "blog"),
        "spam": ("mixed", "spam"),
    }
    rows += [(name, *site, 0) for name, site in ambiguous_docs.items()] + [
        ("gem", "bad1", "a", 8)
    ]
    scores = {
        name: row.quality for name, row in get_combined_scores(spark, rows).items()
    }
    assert scores["unknown"] == pytest.approx(0.5, abs=0.01)
    assert scores["bad"] < 0.25 and 0.5 < scores["tiny"] < 0.7 < 0.75 < scores["good"]
    assert scores["spam"] < 0.35 and scores["blog"] > 0.65 and scores["new path"] > 0.75
    assert scores["gem"] > 0.99


def test_shrinkage_matches_manual_calculation(spark):
    # Rates of 0.7 and 0.3 around 0.5: overdispersion is (0.8 / 0.25 - 1) / (20 - 200 / 20) = 0.22.
    rows = make_site_rows("a", "", 6, 2) + make_site_rows("b", "", 3, 7)
    rows += [("up", "a", "", math.log(3)), ("down", "a", "", -math.log(3))]
    prior_strength = 1 / 0.22 - 1
    up_row = get_combined_scores(spark, rows)["up"]
    rate = (prior_strength * 0.5 + 7 - 0.75) / (prior_strength + 9)
    assert (
        up_row.quality_alone,
        up_row.quality_host,
        up_row.quality_path,
    ) == pytest.approx((0.75, 0.5, rate))
    assert up_row.quality == pytest.approx(3 * rate / (3 * rate + 1 - rate))


def test_random_variation_between_sites_has_little_effect(spark):
    rng = random.Random(1)
    rows = [("doubtful", "host0", "", 0)]
    rows += [(None, f"host{n % 100}", "", rng.choice([30, -30])) for n in range(1000)]
    assert get_combined_scores(spark, rows)["doubtful"].quality == pytest.approx(
        0.5, abs=0.06
    )


def test_parse_site_extracts_host_and_top_level_directory(spark):
    sites_by_url = {
        "https://me@WWW.Example.org:8080/news/2020/x?a=/b/": ("example.org", "news"),
        "http://example.org/page.html#a/b/": ("example.org", ""),
        "archive7": ("archive7", ""),
        None: (None, None),
    }
    result_df = make_df(spark, "url", zip(sites_by_url)).select(
        "url", *parse_site("url")
    )
    assert_same_rows(result_df, [(url, *parts) for url, parts in sites_by_url.items()])


def test_predicts_holdout_labels(spark, test_data):
    docs_df, labels_df = (
        read_table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 3 == 0
    predictions_df = classify_quality(
        docs_df, labels_df.filter(~is_holdout), document_site()
    ).drop("quality", "toxic")
    rows = predictions_df.join(labels_df.filter(is_holdout), "doc_id").collect()
    assert len(rows) > 100
    assert sum(row.is_good == row.quality for row in rows) >= 0.98 * len(rows)
    assert sum(row.is_toxic == row.toxic for row in rows) >= 0.97 * len(rows)
    clean_rows = [row for row in rows if row.quality and not row.toxic]
    assert sum(row.keep for row in clean_rows) >= 0.99 * len(clean_rows)
    toxic_rows = [row for row in rows if row.toxic]
    assert sum(row.is_toxic for row in toxic_rows) >= 0.9 * len(toxic_rows)
    assert sum(row.keep for row in toxic_rows) <= 0.02 * len(toxic_rows)


def make_synthetic_corpus(spark, extra_rows=()):
    """Build synthetic documents and labels: all-caps text is low quality and "nitwit" is toxic."""
    texts = [generate_text(n, 30 + n) + " nitwit" * (n % 5 == 0) for n in range(80)]
    texts += [generate_text(n, 60).upper().replace(" ", "!!! ") for n in range(20)]
    rows = [(n, text, f"site{n % 3}", "en", "x") for n, text in enumerate(texts)]
    labels = [
        (n, int(n < 80), int("nitwit" in text)) for n, text in enumerate(texts) if n % 7
    ]
    labels += [(1, 1, None), (2, None, None), (None, 0, 1), (5000, 0, 1)]
    docs_df = make_df(spark, "doc_id text source lang key", [*rows, *extra_rows])
    return docs_df, make_df(spark, "doc_id quality toxic", labels)


def test_quality_filter_handles_edge_cases_and_keeps_clean_rows(spark):
    clean_rows = [
        (None, generate_text(200, 70), None, None, None),
        (300, generate_text(201, 20_000), "", "en", "x"),
    ]
    clean_rows += [(301, generate_text(202, 70), "site0", "en", "x")] * 2
    edge_case_rows = [
        (400 + n, text, None, "en", "x") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df, labels_df = make_synthetic_corpus(spark, clean_rows + edge_case_rows)
    filtered_df = filter_by_quality(docs_df, labels_df, document_site())
    assert filtered_df.columns == docs_df.columns
    ids = [row.doc_id for row in filtered_df.collect()]
    assert sorted(n for n in ids if n is not None and n < 100) == [
        n for n in range(80) if n % 5
    ]
    assert (ids.count(None), ids.count(301)) == (1, 2)
    assert not {400, 401, 402} & set(ids)


def test_toxicity_uses_case_insensitive_stems_and_accounts_for_text_length(spark):
    # The insult is synthetic. Some long, non-toxic texts contain one word with the same stem.
    def make_insults(seed, count):
        return "".join(f" ñurg{generate_text(seed + k, 1)}{k}" for k in range(count))

    texts = [
        (generate_text(n, 40 + 5 * n) + make_insults(n, 2 + n // 12), 1)
        for n in range(40)
    ]
    texts += [
        (generate_text(100 + n, 40 + 5 * n) + make_insults(n, int(n > 150)), 0)
        for n in range(160)
    ]
    docs_df = make_df(
        spark, "doc_id text toxic", [(n, *row) for n, row in enumerate(texts)]
    )
    classifier = TextClassifier.train(docs_df, docs_df, ["toxic"])
    cases = {
        generate_text(500, 60) + " ñurgzz ñurgyy": True,
        generate_text(501, 60) + " Ñurgzz Ñurgyy": True,
        generate_text(502, 3000) + " ñurgzz ñurgyy" * 30: True,
        generate_text(503, 3000) + " ñurgzz": False,
        generate_text(504, 60): False,
    }
    log_odds = classifier.evidence("text")["toxic"] + classifier.priors["toxic"]
    assert_same_rows(
        make_df(spark, "text", zip(cases)).select("text", log_odds > 0),
        [*cases.items()],
    )


def generate_random_words(seed, count, alphabet="jkqvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=9)) for _ in range(count)]


def test_every_predictive_word_is_selected_for_each_correlated_label(spark):
    # Each of the 300 synthetic insults appears in ten labelled texts.
    insults = generate_random_words(0, 300)
    neutral_words = generate_text(0, 240_000).split()
    suffixes = enumerate(insults * 10 + generate_random_words(0, 9000, "abcdefgh"))
    texts = [
        (" ".join([*neutral_words[20 * n : 20 * n + 20], word]), int(n < 3000))
        for n, word in suffixes
    ]
    docs_df = make_df(
        spark, "doc_id text toxic", [(n, *row) for n, row in enumerate(texts)]
    )
    docs_df = docs_df.withColumn("quality", 1 - F.col("toxic"))
    classifier = TextClassifier.train(docs_df, docs_df, ["quality", "toxic"])
    unseen_df = make_df(
        spark, "text", [(f"{generate_text(20_000, 20)} {word}",) for word in insults]
    )
    log_odds = classifier.evidence("text")["toxic"] + classifier.priors["toxic"]
    assert unseen_df.filter(log_odds > 0).count() == len(insults)
    assert len(classifier.cues) == 2
    for cues in classifier.cues:
        assert all(f"{word} ".encode().startswith(tuple(cues)) for word in insults)


def test_labelled_near_duplicates_count_once_and_preserve_recall_per_language(
    spark, test_data
):
    docs_by_id = {
        doc["doc_id"]: doc for doc in read_rows(test_data / "sf0.1", "documents")
    }
    columns = "doc_id text lang quality toxic"
    labelled_docs = [
        docs_by_id[row["doc_id"]] | row
        for row in read_rows(test_data / "sf0.1", "labels")
    ]
    rows = [[row[name] for name in columns.split()] for row in labelled_docs]
    # Add 300 near-duplicates of a synthetic toxic text, each with one word changed.
    toxic_words = generate_random_words(1, 120)
    for n in range(300):
        text = " ".join(
            [*toxic_words[: n % 120], f"edit{n}", *toxic_words[n % 120 + 1 :]]
        )
        rows.append([3 * (10**6 + n) + 1, text, "en", 1, 1])
    docs_df = make_df(spark, columns, rows)
    is_holdout = F.col("doc_id") % 3 == 0
    classifier = TextClassifier.train(
        docs_df, docs_df.filter(~is_holdout), ["quality", "toxic"]
    )
    log_odds = classifier.evidence("text")["toxic"] + classifier.priors["toxic"]
    toxic_df = docs_df.filter(is_holdout).filter("toxic = 1 AND quality = 1")
    predictions_df = toxic_df.select(
        "lang", (log_odds > 0).cast("int").alias("flagged")
    )
    recalls = dict(predictions_df.groupBy("lang").avg("flagged").collect())
    assert len(recalls) == 4 and min(recalls.values()) >= 0.9, recalls
    toxic_rate = sum(row["toxic"] for row in labelled_docs) / len(labelled_docs)
    assert classifier.priors["toxic"] == pytest.approx(
        math.log(toxic_rate / (1 - toxic_rate)), abs=0.1
    )


def test_max_labelled_limits_training_rows(spark):
    classifier = TextClassifier.train(
        *make_synthetic_corpus(spark), ["quality"], max_labelled=1
    )
    assert abs(classifier.priors["quality"]) == pytest.approx(math.log(3))


def test_keeps_all_texts_with_words_when_labels_are_empty(spark):
    docs_df, labels_df = make_synthetic_corpus(spark, [(400, None, None, None, None)])
    assert (
        filter_by_quality(docs_df, labels_df.limit(0), document_site()).count() == 100
    )
    assert (
        classify_quality(docs_df.limit(0), labels_df, document_site()).collect() == []
    )
