"""Word-level interpolated modified Kneser-Ney language model for perplexity filtering.

N-grams are counted from the highest order down, with one pass over the texts per order. Lower
orders need continuation counts: the number of *distinct* longer n-grams containing each n-gram.
Each occurrence of a longer n-gram with count `c` contributes `1 / c`, so every statistic is a sum
by hash key. This avoids the skew of collecting a frequent word's neighbours in a single task. The
model is not pruned.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from typefill.execution import filesystem
from typefill.execution.scratch import ScratchDir
from typefill.llm.arrays import sizes_to_offsets, concat_ranges, make_struct_array
from typefill.llm.count_tables import Counts, CountTable
from typefill.llm.words import NOT_SPACE, Words
from typefill.llm.workers import MIB, map_texts, slices, text_or_empty

ORDER = 3
TEXT_BYTES_PER_SHARD = 6 * MIB

_BATCH_BYTES = 4 * MIB
# Start and end tokens. Both contain a space, so they cannot collide with a word.
_BOUNDARY_MARKERS = [b"text start", b"text end"]
# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RESULT_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


class _TokenSequence:
    """A batch of texts as one token sequence, with start and end markers around each text."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, NOT_SPACE)
        word_ids, vocabulary = words.numbered()
        vocab_tokens = (
            _BOUNDARY_MARKERS + vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        self.hashes = np.fromiter(
            map(xxh64_intdigest, vocab_tokens), np.uint64, len(vocab_tokens)
        )
        self.offsets = sizes_to_offsets(words.counts + 2)
        self.numbers = np.ones(self.offsets[-1], np.int64)
        self.numbers[self.offsets[:-1]] = 0
        self.numbers[concat_ranges(self.offsets[:-1] + 1, words.counts)] = (
            word_ids + len(_BOUNDARY_MARKERS)
        )
        self.depths = concat_ranges(np.zeros(len(texts), np.int64), words.counts + 2)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of all n-grams of the given order."""
        keys = token_hashes = self.hashes[self.numbers]
        for _ in range(order - 1):
            keys = np.roll(keys, 1) * _HASH_MULTIPLIER
            keys = (keys ^ keys >> np.uint64(29)) + token_hashes
        ends = np.flatnonzero(self.depths >= order - 1)
        return ends, keys[ends]

    def look_up(self, table: CountTable, order: int) -> tuple[np.ndarray, ...]:
        """Look up the n-grams in `table` and return `(ends, counts, indices)`.

        The counts of the n-gram ending at `ends[i]` are `counts[:, indices[i]]`.
        """
        if order == 1:
            counts, indices = table.look_up(self.hashes)
            return np.arange(len(self.numbers)), counts, indices[self.numbers]
        ends, keys = self.ngrams(order)
        return ends, *table.look_up(keys)

    def spread(
        self, positions: np.ndarray, values: np.ndarray, default: float = 0
    ) -> np.ndarray:
        dense = np.full(len(self.numbers), default, values.dtype)
        dense[positions] = values
        return dense

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` per text, excluding start markers because they are not predicted."""
        return np.add.reduceat(np.where(self.depths > 0, values, 0), self.offsets[:-1])


def _get_adjusted_counts(columns: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Return the adjusted counts used to estimate an order's probabilities.

    The highest-order table stores only raw counts. Lower-order tables add the continuation count
    (the number of distinct preceding tokens), followed by the n-gram's statistics as a context:
    the sum of its extensions' adjusted counts, and how many of those are 1, 2 and 3+.
    """
    return columns[min(1, len(columns) - 1)]


def _count_ngrams(
    order: int, longer: CountTable | None, batch: pa.RecordBatch
) -> Iterator[Counts]:
    for row_slice in slices(batch["text"], _BATCH_BYTES):
        tokens = _TokenSequence(batch["text"][row_slice])
        columns = [(tokens.depths > 0).astype(np.float32)]
        if longer is not None:
            ends, counts, indices = tokens.look_up(longer, order + 1)
            if not counts[0].all():
                raise ValueError(
                    "The training texts changed while they were being counted."
                )
            weights = (1 / counts[0]).astype(np.float32)[indices]
            adjusted = _get_adjusted_counts(counts).astype(np.float32)[indices]
            # N-grams at the start of a text have no preceding token, so they use raw counts.
            columns.append(tokens.spread(ends, weights, default=1) * columns[0])
            for factor in (adjusted, adjusted == 1, adjusted == 2, adjusted > 2):
                columns.append(tokens.spread(ends - 1, weights * factor))
        if order == 1:
            yield tokens.hashes, [
                np.bincount(tokens.numbers, column) for column in columns
            ]
        else:
            ends, keys = tokens.ngrams(order)
            yield keys, [column[ends] for column in columns]


def _summarize_counts(columns: list[np.ndarray]) -> list[int]:
    """Return the raw and adjusted totals, then how many adjusted counts are 1, 2, 3, 4 and 5+."""
    adjusted = _get_adjusted_counts(columns)
    count_freqs = np.bincount(np.minimum(adjusted, 5), minlength=6)[1:]
    return [int(columns[0].sum()), int(adjusted.sum()), *count_freqs.tolist()]


def _get_summary(table: CountTable) -> list[int]:
    return table.summary or _summarize_counts([np.zeros(0, np.int64)])


def _estimate_discounts(table: CountTable) -> np.ndarray:
    """Estimate discounts for adjusted counts of 0, 1, 2 and 3+, following Chen and Goodman."""
    _, _, *count_freqs = _get_summary(table)
    if all(count_freqs[:4]):
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            k - (k + 1) * ratio * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_DEFAULT_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A lightweight handle to the stored count tables, one per n-gram order starting at 1."""

    tables: list[CountTable]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        order: int = ORDER,
        text_column: str = "text",
        text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    ) -> LanguageModel:
        """Train on all texts and save the model to `folder` (default: shared scratch storage).

        Texts are split on ASCII whitespace, with only A-Z case-folded, and an end token is
        appended. Nulls are treated as empty text, duplicate rows are counted each time, and other
        columns are ignored. Empty input yields a model with one unknown token of probability 1.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = docs.sparkSession
        folder = folder or ScratchDir(spark).folder
        n_bytes = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
        texts_df = docs.select(text_or_empty(text_column).alias("text"))
        tables: list[CountTable] = []
        for n in range(order, 0, -1):
            higher_order_table = tables[0] if tables else None
            table = CountTable.build(
                texts_df,
                partial(_count_ngrams, n, higher_order_table),
                width=6 if higher_order_table else 1,
                n_shards=n_bytes // text_bytes_per_shard + 1,
                parent_folder=folder,
                summarize=_summarize_counts,
                precision=np.float32 if higher_order_table and n > 1 else np.float64,
            )
            tables.insert(0, table)
        filesystem.write_text(
            spark, f"{folder}/model.json", json.dumps([*map(asdict, tables)])
        )
        return cls(tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model from the last completed training run in `folder`."""
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
        return cls([CountTable(**table) for table in metadata])

    @property
    def n_tokens(self) -> int:
        return _get_summary(self.tables[0])[0]

    @property
    def n_distinct_tokens(self) -> int:
        return sum(_get_summary(self.tables[0])[2:])

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Score documents and add the following columns, replacing any with the same name.

        - `n_tokens`, `n_known`: the token count (end token included) and how many were in training;
        - `score`, `perplexity`: the text's log10 probability and its per-token perplexity;
        - `base_score`: the baseline log10 probability under an add-one smoothed unigram model.

        Rows are scored independently, without truncation or a shuffle. Nulls are treated as empty
        text, which has one token. Out-of-vocabulary words are scored as a single unknown token.
        """
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
        )
        scores = map_texts(self._score_batch, text_column, schema, _BATCH_BYTES)
        scored_df = docs.withColumns({name: scores[name] for name in _RESULT_FIELDS})
        return scored_df.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_batch(self, texts: pa.Array) -> pa.StructArray:
        tokens = _TokenSequence(texts)
        vocab_size = self.n_distinct_tokens + 1
        _, total, n1, n2, *higher_freqs = _get_summary(self.tables[0])
        scale, backoff = _context_weights(
            np.array([[total], [n1], [n2], [sum(higher_freqs)]]),
            _estimate_discounts(self.tables[0]),
        )
        probability = 1 / vocab_size
        for order, table in enumerate(self.tables, 1):
            ends, counts, indices = tokens.look_up(table, order)
            adjusted = _get_adjusted_counts(counts)
            discounted = adjusted - _estimate_discounts(table)[np.minimum(adjusted, 3)]
            probability = (
                scale * tokens.spread(ends, discounted[indices]) + backoff * probability
            )
            if order == 1:
                unigram_counts = counts[0][indices]
            if order < len(self.tables):
                scale, backoff = _context_weights(
                    counts[2:], _estimate_discounts(self.tables[order])
                )
                scale = np.roll(tokens.spread(ends, scale[indices]), 1)
                backoff = np.roll(tokens.spread(ends, backoff[indices], default=1), 1)
        base_probability = (unigram_counts + 1) / (self.n_tokens + vocab_size)
        return make_struct_array(
            n_tokens=np.diff(tokens.offsets) - 1,
            n_known=tokens.sum_by_text(unigram_counts > 0),
            base_score=tokens.sum_by_text(np.log10(base_probability)),
            score=tokens.sum_by_text(np.log10(probability)),
        )


def _context_weights(
    context_stats: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's discounted-count scale and backoff weight, or 0 and 1 if unseen."""
    total, *extension_counts = context_stats
    scale = (total > 0) / np.maximum(total, 1)
    discount_mass = sum(
        discount * count for discount, count in zip(discounts[1:], extension_counts)
    )
    return scale, discount_mass * scale + (total == 0)
