"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts of every length up to the model order. A byte is encoded
in the longest context in which it was observed, after an escape from each longer context (method
C, with exclusion). Counts are frozen after training, and each text is assigned the language that
encodes it in the fewest bits.

Byte n-grams are packed into integers: a sentinel 1 bit followed by the bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.scratch import ScratchDir
from typefill.llm.arrays import get_bytes_and_offsets, make_struct_array
from typefill.llm.count_tables import Counts, CountTable
from typefill.llm.workers import MIB, map_batches, map_texts, slices, text_or_empty

ORDER = 3
UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_LANGUAGES = 10_000

# A language's baseline rate is this quantile of its texts' bits per byte. Near-duplicates compress
# to almost nothing, so the baseline is floored at the rate of ordinary prose.
_USUAL_SHARE, _LEAST_USUAL_RATE = 0.9, 2.0
# Accept texts up to this multiple of the baseline rate, plus a bit allowance for a name or a key.
_MAX_RATE_FACTOR, _SPARE_BITS = 2, 256

_BATCH_BYTES = 2 * MIB
_NGRAMS_PER_SHARD = 500_000
# `count` is the n-gram's frequency. The other columns describe the bytes that follow it: `total`
# occurrences, distinct `symbols`, and `excluded`, their counts in the next shorter context.
_COUNT_COLUMNS = ("count", "total", "symbols", "excluded")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte, with up to `order` bytes of context, and the text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=1).astype(np.int64)
    ngrams = _get_suffix(windows, order + 1)
    for length in range(1, order + 1):
        prefix_ends = offsets[:-1][np.diff(offsets) >= length] + length - 1
        ngrams[prefix_ends] = _get_suffix(ngrams[prefix_ends], length)
    return ngrams, offsets


def _get_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << 8 * length) - 1 | 1 << 8 * length


def _hash_ngrams(
    languages: np.ndarray | int, ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Hash (language, n-gram) pairs. The odd multiplier distributes keys without collisions."""
    return (languages << 8 * order + 9 | ngrams).astype(np.uint64) * _HASH_MULTIPLIER


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in slices(texts, 2 * _BATCH_BYTES):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts[row_slice], order)[0]
                ).flatten()
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _with_suffixes(counts_df: DataFrame, order: int) -> DataFrame:
    """Return `(lang, gram, lead, count)` for n-grams of all lengths; `lead` is the sentinel bit."""
    sentinels = F.lit([1 << 8 * length for length in range(1, order + 2)]).cast(
        "array<long>"
    )
    ngram, sentinel = F.col("gram"), F.col("lead")
    return (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("lead", F.explode(sentinels))
        .filter(sentinel <= ngram)
        .groupBy("lang", (ngram % sentinel + sentinel).alias("gram"), "lead")
        .agg(F.sum("count").alias("count"))
    )


def _build_tree_nodes(ngrams_df: DataFrame) -> DataFrame:
    """Compute `_COUNT_COLUMNS`, returning up to two rows per n-gram.

    Skew is bounded because no join or grouping key has more than 256 rows.
    """
    sentinel = F.shiftright("lead", 8)
    suffixes_df = ngrams_df.select(
        "lang", F.col("gram").alias("suffix"), F.col("count").alias("below")
    )
    contexts_df = (
        ngrams_df.withColumn("suffix", F.col("gram") % sentinel + sentinel)
        .join(suffixes_df, ["lang", "suffix"], "left")
        .groupBy("lang", F.shiftright("gram", 8).alias("gram"))
        .agg(F.sum("count"), F.count("*"), F.sum("below"))
        .toDF("lang", "gram", *_COUNT_COLUMNS[1:])
    )
    return (
        ngrams_df.drop("lead")
        .unionByName(contexts_df, allowMissingColumns=True)
        .fillna(0)
    )


def _iter_node_counts(
    languages: list[str], order: int, nodes: pa.RecordBatch
) -> Iterator[Counts]:
    language_ids = (
        pc.index_in(nodes["lang"], pa.array(languages)).to_numpy().astype(np.int64)
    )
    keys = _hash_ngrams(language_ids, nodes["gram"].to_numpy(), order)
    yield keys, [nodes[name].to_numpy() for name in _COUNT_COLUMNS]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A PPM classifier holding sorted language labels and a handle to their context trees."""

    languages: list[str]
    order: int
    trees: CountTable

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        text_column: str = "text",
        lang_column: str = "lang",
    ) -> LanguageIdentifier:
        """Train on the full text of every labelled, non-empty row, including duplicates.

        The context trees are saved to shared scratch storage without pruning.
        """
        if not 0 <= order <= 3:
            raise ValueError("The order must be from 0 to 3.")
        spark = docs.sparkSession
        labelled_df = docs.select(
            F.col(lang_column).cast("string").alias("lang"),
            text_or_empty(text_column).alias("text"),
        ).filter(F.isnotnull("lang"))
        counts_df = map_batches(
            labelled_df,
            partial(_count_ngrams, order),
            "lang string, gram long, count long",
        )
        with ScratchDir(spark) as scratch:
            ngrams = scratch.stage(_with_suffixes(counts_df, order))
            languages_df = (
                ngrams.rows.select("lang")
                .distinct()
                .orderBy("lang")
                .limit(MAX_LANGUAGES + 1)
            )
            languages = [row.lang for row in languages_df.collect()]
            if len(languages) > MAX_LANGUAGES:
                raise ValueError(
                    f"{lang_column} has more than {MAX_LANGUAGES} different values."
                )
            trees = CountTable.build(
                _build_tree_nodes(ngrams.rows),
                partial(_iter_node_counts, languages, order),
                width=len(_COUNT_COLUMNS),
                n_shards=ngrams.n_rows // _NGRAMS_PER_SHARD + 1,
                parent_folder=ScratchDir(spark).folder,
            )
        return cls(languages, order, trees)

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the following prediction columns, replacing any with the same name.

        - `lang_pred`: the language with the shortest code length, with ties broken by name;
        - `score`: its posterior probability among the trained languages, under a uniform prior;
        - `code_bits`: the code length in bits.

        Rows are classified independently, using only their full text. If the text is null or has
        no letters, or the model has no languages, the result is `und` with score 0 and null
        `code_bits`.
        """
        return docs.withColumns(self._predictions(text_column))

    def keep_identified(
        self,
        docs: DataFrame,
        wanted: list[str] | None = None,
        min_score: float = MIN_SCORE,
        text_column: str = "text",
    ) -> DataFrame:
        """Keep documents predicted as a `wanted` language with a score of at least `min_score`.

        `wanted` defaults to all trained languages. Rows are returned unchanged.
        """
        predictions = self._predictions(text_column)
        is_target_language = predictions["lang_pred"].isin(
            self.languages if wanted is None else wanted
        )
        return docs.filter(is_target_language & (predictions["score"] >= min_score))

    def keep_fitting(
        self, docs: DataFrame, text_column: str = "text", lang_column: str = "lang"
    ) -> DataFrame:
        """Filter like `keep_identified`, also dropping gibberish and texts in unknown languages.

        The score is only relative to the trained languages, so this also drops texts whose bits
        per byte far exceed the baseline of documents labelled with the predicted language. Texts
        of only a few words are too short to assess and pass this check.
        """
        key_col, rate_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "rate"))
        bits, n_bytes = F.col("bits"), F.col("n_bytes")
        with ScratchDir(docs.sparkSession) as scratch:
            held_out_df = scratch.keep(
                self._coded_unseen(docs, text_column, lang_column)
            )
            baseline_rate = F.percentile_approx(bits / n_bytes, _USUAL_SHARE)
            threshold = _MAX_RATE_FACTOR * F.greatest(
                baseline_rate, F.lit(_LEAST_USUAL_RATE)
            )
            thresholds = dict(
                held_out_df.dropna().groupBy("lang").agg(threshold).collect()
            )
            if not thresholds:
                return self.keep_identified(docs, text_column=text_column)
            rates_df = held_out_df.select("key", (bits - _SPARE_BITS) / n_bytes).toDF(
                key_col, rate_col
            )
            high_rate_df = rates_df.filter(F.col(rate_col) > min(thresholds.values()))
            rate_lookup = LookupTable.measure(
                high_rate_df.groupBy(key_col).agg(F.min(rate_col).alias(rate_col))
            )
        predictions = self._predictions(text_column)
        threshold_map = F.map_from_arrays(
            F.lit(list(thresholds)), F.lit(list(thresholds.values()))
        )
        is_outlier = F.col(rate_col) > F.try_element_at(
            threshold_map, predictions["lang_pred"]
        )
        # An undertrained language has a near-uniform model, so it can score best on text in an
        # unknown language without compressing it at all.
        is_outlier |= (predictions["code_bits"] - _SPARE_BITS) / 8 > F.octet_length(
            text_column
        )
        is_valid = F.when(is_outlier, False).otherwise(
            predictions["score"] >= MIN_SCORE
        )
        joined_df = rate_lookup.join(
            docs.withColumn(key_col, F.xxhash64(text_column)), [key_col], "left"
        )
        return joined_df.filter(is_valid).drop(key_col, rate_col)

    def _coded_unseen(
        self, docs: DataFrame, text_column: str, lang_column: str
    ) -> DataFrame:
        """Return `(key, lang, n_bytes, bits)` per distinct text, using two-fold cross-validation.

        Texts are held out because a model memorizes its training data, even gibberish.
        """
        text_hash, fold_dfs = F.xxhash64(text_column), []
        for fold in (0, 1):
            is_held_out = F.pmod(text_hash, F.lit(2)) == fold
            model = self.train(
                docs.filter(~is_held_out), self.order, text_column, lang_column
            )
            bits = model._predictions(text_column)["code_bits"]
            columns = (
                text_hash,
                F.col(lang_column).cast("string"),
                F.octet_length(text_column),
                bits,
            )
            fold_dfs.append(docs.filter(is_held_out).select(*columns))
        return (
            fold_dfs[0]
            .union(fold_dfs[1])
            .toDF("key", "lang", "n_bytes", "bits")
            .distinct()
        )

    def _predictions(self, text_column: str) -> dict[str, Column]:
        schema = "lang string, score double, bits double"
        prediction = map_texts(self._choose, text_column, schema, _BATCH_BYTES)
        is_classifiable = F.col(text_column).rlike(r"\p{L}") & F.lit(
            bool(self.languages)
        )
        return {
            "lang_pred": F.when(is_classifiable, prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_classifiable, prediction["score"]).otherwise(0.0),
            "code_bits": F.when(is_classifiable, prediction["bits"]),
        }

    def _choose(self, texts: pa.Array) -> pa.StructArray:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        return make_struct_array(
            lang=pa.array(self.languages).take(bits.argmin(axis=0)),
            score=1 / np.exp2(min_bits - bits).sum(axis=0),
            bits=min_bits,
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(self.languages), len(texts)))
        for language_id in range(len(self.languages)):
            ngram_bits = -np.log2(self._probabilities(language_id, unique_ngrams))
            bits[language_id, non_empty] = np.add.reduceat(
                ngram_bits[indices], offsets[non_empty]
            )
        return bits

    def _probabilities(self, language_id: int, ngrams: np.ndarray) -> np.ndarray:
        """Compute the probability of each n-gram's last byte, from the shortest context up.

        An escape excludes the bytes observed in the current context. These are a subset of those
        in every shorter context, so exclusion only rescales the next lower-order probability.
        """
        probability = np.full(len(ngrams), 1 / 256)
        lower_order_mass = np.full(len(ngrams), 256)
        for length in range(1, self.order + 2):
            rows = np.flatnonzero(ngrams >> 8 * length)
            suffixes = _get_suffix(ngrams[rows], length)
            keys = _hash_ngrams(
                language_id, np.concatenate([suffixes, suffixes >> 8]), self.order
            )
            nodes, indices = self.trees.look_up(keys)
            ngram_indices, context_indices = np.split(indices, 2)
            is_seen = nodes[1, context_indices] > 0
            rows = rows[is_seen]
            count = nodes[0, ngram_indices[is_seen]]
            total, n_symbols, excluded = nodes[1:, context_indices[is_seen]]
            remaining_mass = (
                1 - (n_symbols if length == 1 else excluded) / lower_order_mass[rows]
            )
            escape_mass = (
                n_symbols * probability[rows] / np.where(count > 0, 1, remaining_mass)
            )
            lower_order_mass[rows] = total + n_symbols
            probability[rows] = (
                np.where(count > 0, count, escape_mass) / lower_order_mass[rows]
            )
        return probability
