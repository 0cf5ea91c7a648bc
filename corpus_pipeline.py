"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last only filter rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution.scratch import ScratchDir
from typefill.llm.decontamination import drop_contaminated
from typefill.llm.language_id import LanguageIdentifier
from typefill.llm.quality import filter_by_quality
from typefill.llm.queries import document_site, load_tokenizer
from typefill.llm.simhash import drop_near_duplicates
from typefill.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are low quality, toxic or contain no words.

    If there are no labels, only documents with no words are dropped.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"), document_site())


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match any known language.

    The identifier is trained on documents with a `lang` label. If there are none, every document
    containing a letter is kept. The filter itself ignores a document's own `lang`, even if null.
    """
    identifier = LanguageIdentifier.train(docs)
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return identifier.keep_fitting(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    The whole document is dropped because the surrounding text may also leak benchmark content.
    Documents with null or empty text never match and are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, lang, source, ids, n_tokens)` per row; null or empty text has no tokens."""
    token_ids = load_tokenizer(spark).encode("text").alias("ids")
    encoded_df = docs.select("doc_id", "lang", "source", token_ids)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table.

    Each stage's output is checkpointed to shared storage, so losing an executor does not recompute
    earlier stages. Each checkpoint is discarded as soon as the next one is written.
    """
    scratch = ScratchDir(spark)
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = scratch.stage(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            scratch.discard(previous_checkpoint)
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
