"""All injected documents, including the insults, are synthetic."""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    get_physical_plan,
    read_rows,
    write_corpus,
)
from typefill.llm import queries
from typefill.llm.tables import read_table

INJECTED_DOC_IDS = dict(
    zip("copy near_copy leak junk toxic unlabelled long".split(), range(5000, 5007))
)


@pytest.fixture(scope="module")
def corpus(test_data, tmp_path_factory):
    """Write the sample and injected documents; return the directory and the IDs labelled clean."""
    docs, labels, benchmark_items = (
        read_rows(test_data / "sf0.01", name)
        for name in ("documents", "labels", "benchmark")
    )
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    english_docs = [
        doc for doc in docs if doc["doc_id"] in clean_ids and doc["lang"] == "en"
    ]
    original, *other_docs = sorted(english_docs, key=lambda doc: -doc["n_chars"])
    reversed_texts = [" ".join(reversed(doc["text"].split())) for doc in other_docs]
    injected_texts = {
        "copy": original["text"],
        "near_copy": original["text"] + " Thend.",
        "leak": f"{reversed_texts[20]} {benchmark_items[2]['text']} {reversed_texts[21]}",
        "junk": reversed_texts[22].replace(" ", "### "),
        "toxic": f"{reversed_texts[23]} idiot moron stupid loser.",
        "unlabelled": reversed_texts[24],
        "long": "\n".join(reversed_texts[25:]),
    }
    rows = [tuple(doc.values()) for doc in docs]
    rows += [
        (INJECTED_DOC_IDS[name], text, None, None, None)
        for name, text in injected_texts.items()
    ]
    rows += [(6000 + n, text, "en", "odd", 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [tuple(original.values()), (None, reversed_texts[19], None, None, None)]
    tables = {
        "labels": map(dict.values, labels),
        "benchmark": map(dict.values, benchmark_items),
    }
    return (
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows, **tables),
        clean_ids,
    )


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, corpus, tmp_path
):
    data_dir, clean_ids = corpus
    conflicting_columns = dict.fromkeys(
        ["key", "quality", "score", "fingerprint", "spans", "ids"], F.lit("x")
    )
    docs_df, dropped_ids = (
        read_table(spark, data_dir, "documents").withColumns(conflicting_columns),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert name == "tokens" or docs_df.columns == input_df.columns
        input_ids, output_ids = (
            {row[0] for row in df.select("doc_id").collect()}
            for df in (input_df, docs_df)
        )
        dropped_ids[name] = input_ids - output_ids

    assert {
        INJECTED_DOC_IDS["junk"],
        INJECTED_DOC_IDS["toxic"],
        6000,
        6001,
        6002,
    } <= dropped_ids["quality"]
    assert len(
        clean_ids & (dropped_ids["quality"] | dropped_ids["language"])
    ) <= 0.01 * len(clean_ids)
    assert {INJECTED_DOC_IDS["copy"], INJECTED_DOC_IDS["near_copy"]} <= dropped_ids[
        "near_duplicates"
    ]
    assert INJECTED_DOC_IDS["leak"] in dropped_ids["decontamination"]
    assert (
        not dropped_ids["tokens"]
        and {INJECTED_DOC_IDS["unlabelled"], None} <= output_ids
    )
    assert (
        INJECTED_DOC_IDS["long"]
        not in dropped_ids["quality"]
        | dropped_ids["language"]
        | dropped_ids["near_duplicates"]
    )
    assert (
        docs_df.count() == len(output_ids)
        and docs_df.filter(F.col("n_tokens") == 0).isEmpty()
    )


def test_language_filter_drops_gibberish_and_unseen_languages(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    docs = [
        (doc["doc_id"], doc["text"], doc["lang"])
        for doc in read_rows(data_dir, "documents")
    ]
    clean_ids = {
        row["doc_id"] for row in read_rows(data_dir, "labels") if row["quality"]
    }
    known_lang_docs = [doc for doc in docs if doc[0] in clean_ids and doc[2] != "es"]
    # The single rare-language document and the gibberish are synthetic.
    known_lang_docs += [
        (7000, "Сегодня с утра идёт дождь, и мы остаёмся дома читать книги.", "ru"),
        known_lang_docs[0],
    ]
    unseen_lang_docs = [
        (doc_id, text, None)
        for doc_id, text, lang in docs
        if lang == "es" and len(text) > 1000
    ]
    noise = [
        "".join(random.Random(n).choices("abcdefgjkqvwxyz  ", k=400)) for n in range(2)
    ]
    gibberish_docs = [
        (7001, noise[0], None),
        (7002, noise[1], "en"),
        (7003, noise[1], "en"),
    ]
    docs_df = make_df(
        spark, "doc_id text lang", known_lang_docs + unseen_lang_docs + gibberish_docs
    )
    filtered_df = corpus_pipeline.filter_language(spark, docs_df, data_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        doc[0] for doc in known_lang_docs
    )
    assert filtered_df.columns == docs_df.columns
    assert get_physical_plan(filtered_df.select("doc_id")).count("EvalPython") == 1


def test_run_returns_token_ids_for_most_documents(spark, test_data):
    result_df = corpus_pipeline.run(spark, str(test_data / "sf0.001"))
    assert result_df.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
    assert 120 < result_df.count() < 190


def test_empty_tables_produce_empty_results(spark, tmp_path):
    jobs = [
        member
        for _, member in inspect.getmembers(queries, inspect.isfunction)
        if member.__module__ == queries.__name__
        and "data_dir" in inspect.signature(member).parameters
    ]
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark, data_dir).collect(), [corpus_pipeline.run, *jobs]
        )
    assert list(results) == [[]] * 9
