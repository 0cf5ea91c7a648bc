"""Test data and helpers for the corpus operators. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from typefill.llm.tables import COLUMNS

_INTEGER_COLUMNS = {
    "doc_id",
    "item_id",
    "page_id",
    "conv_id",
    "turn",
    "n_chars",
    "quality",
    "toxic",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "?! -- ...",
    "12 345 6789",
    "Ünïcödé ÉTÉ straße İSTANBUL ΟΔΟΣ",
    "日本語のテキスト 한국어 русский 😀👍🏽",
    "nul\x00byte and no\N{NO-BREAK SPACE}break\x1cseparator",
    "line one\r\nline two\n\nline three\n",
    "again " * 500,
    "x" * 30_000,
]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    """Generate text by sampling words from a fixed vocabulary with a Zipf distribution."""
    vocab_rng = random.Random(alphabet)
    sample_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 9)))
        for _ in range(400)
    ]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(sample_rng.choices(vocabulary, weights, k=n_words))


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def make_arrow_table(columns: Sequence[str], records: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {
            name: pa.int64() if name in _INTEGER_COLUMNS else pa.string()
            for name in columns
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, record)) for record in records], schema
    )


def make_df(
    spark: SparkSession, columns: str, records: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns.split(), records)).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id text", enumerate(texts))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[id_column])


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, columns in COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
