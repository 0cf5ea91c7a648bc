"""Queries that run the corpus operators, each taking a SparkSession and a directory of tables.

Long outputs are reported as SHA-256 digests, which are enough to compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.scratch import ScratchDir
from typefill.llm.bpe import BpeTokenizer
from typefill.llm.decontamination import find_contamination
from typefill.llm.kneser_ney import LanguageModel
from typefill.llm.language_id import LanguageIdentifier
from typefill.llm.main_text import extract_main_text
from typefill.llm.quality import classify_quality
from typefill.llm.revisits import resolve_revisits, write_archives
from typefill.llm.simhash import near_duplicate_groups
from typefill.llm.tables import read_table
from typefill.llm.warc_files import read_records

TOKENIZER_FILE = "word_bpe_49k.json"


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> BpeTokenizer:
    """Load the corpus tokenizer from `folder`, defaulting to `$TOKENIZER_DIR`."""
    return BpeTokenizer(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def document_site() -> tuple[Column, Column]:
    """Return `source` and `lang` as the host and path columns, since documents have no URL."""
    return F.col("source"), F.col("lang")


def _is_held_out(n_folds: int) -> Column:
    """Flag one holdout fold by hashing `doc_id`. Documents with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split JOIN sizes ON side = 'doc' OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE d.side = 'doc' AND i.side = 'item'
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE side = 'doc'
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's quality from its text and site-level priors."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, document_site())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    tokenizer = load_tokenizer(spark)
    docs = read_table(spark, data_dir, "documents")
    return docs.withColumn("trip", tokenizer.round_trip("text")).select(
        "doc_id",
        (F.length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and return record metadata."""
    archive_dir = f"{output or ScratchDir(spark).folder}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    resolved = resolve_revisits(read_records(spark, archive_dir))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    identifier = LanguageIdentifier.train(docs.filter(~F.col("held_out")))
    return identifier.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six sevenths of the documents and score all of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(7)
    )
    model = LanguageModel.train(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
