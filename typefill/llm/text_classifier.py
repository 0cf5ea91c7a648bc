"""Logistic regression classifiers over text shape features and predictive word stems.

A stem that is associated with a label is called a cue for that label. Cue matches are also
aggregated per label, so that the signal learned from frequent cues generalises to rare ones.
Each text contains few cues, so they are stored sparsely and their number is not capped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.scratch import ScratchDir
from typefill.llm.arrays import distinct, make_list_array, make_struct_array
from typefill.llm.near_copies import N_HASHES, find_group_representatives, sketches
from typefill.llm.words import ALPHANUMERIC, Words, join_lines
from typefill.llm.workers import MIB, map_batches, map_texts, slices, text_or_empty

MAX_LABELLED = 20_000

# Byte classes: uppercase, digits, punctuation, newlines, whitespace, letters, and other symbols.
_BYTE_CLASSES = (
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:?'\"-]",
    rb"\n",
    rb"\s",
    rb"[a-z\x80-\xFF]",
    rb".",
)
_BYTE_TO_CLASS = bytes(
    next(
        i for i, pattern in enumerate(_BYTE_CLASSES) if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_N_SHAPE_FEATURES = 4 + 2 * (len(_BYTE_CLASSES) + 5)

_STEM_LENGTHS = range(3, 10)
_MAX_WORD_LENGTH = 30
# A stem must occur in at least this many labelled texts to be a candidate cue.
_MIN_DOC_FREQUENCY = 3
# The significance threshold is set so that at most about this many candidates pass by chance.
_EXPECTED_FALSE_CUES = 3
# Baselines for normalising cue counts by text length, since long texts match some cues by chance.
_WORDS_PER_CUE = (30, 300)
_L2_PENALTY = 0.1
_TOLERANCE = 1e-6


def _compute_shape_features(
    texts: pa.Array, words: Words, word_ids: np.ndarray
) -> np.ndarray:
    """Compute length, byte class ratio and repetition features for each text."""
    n_texts = len(texts)
    text_ids = words.owners()
    n_words = np.maximum(words.counts, 1)
    content, offsets = join_lines(texts)
    byte_classes = np.frombuffer(content.translate(_BYTE_TO_CLASS), np.uint8)
    ratios = [
        np.add.reduceat(byte_classes == class_id, offsets[:-1], dtype=np.int32)
        / np.diff(offsets)
        for class_id in range(len(_BYTE_CLASSES))
    ]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, n_texts) / n_words

    def duplicate_ratio(keys: np.ndarray) -> np.ndarray:
        n_distinct = np.bincount(
            distinct(text_ids << 40 | keys) >> 40, minlength=n_texts
        )
        return (words.counts - n_distinct) / n_words

    prev_ids = np.roll(word_ids, 1).astype(np.int64) + 1
    prev_ids[words.offsets[:-1][words.counts > 0]] = 0
    _, bigram_ids = np.unique(prev_ids << 32 | word_ids, return_inverse=True)
    lengths = words.ends - words.starts
    ratios += [
        duplicate_ratio(word_ids),
        duplicate_ratio(bigram_ids),
        mean_per_text(prev_ids == word_ids + 1),
    ]
    ratios += [mean_per_text(lengths <= 3), mean_per_text(lengths > 20)]
    size_features = [
        np.log1p(words.counts) / 10,
        n_words**-0.5,
        np.log1p(mean_per_text(lengths)),
    ]
    return np.column_stack(
        [np.ones(n_texts), *size_features, *ratios, *np.sqrt(ratios)]
    )


def _distinct_pairs(
    texts: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(texts << 32 | term_ids)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _iter_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words with a trailing space, then their proper prefixes of each length."""
    lowered = pc.utf8_lower(vocabulary.cast(pa.large_string())).cast(vocabulary.type)
    space, empty = (pa.scalar(value, lowered.type) for value in (b" ", b""))
    whole_words = pc.binary_join_element_wise(lowered, space, empty)
    lengths = pc.binary_length(lowered)
    yield pc.if_else(pc.less_equal(lengths, _MAX_WORD_LENGTH), whole_words, None)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater(lengths, length), pc.binary_slice(lowered, 0, length), None
        )


def _extract_features(cues: list[list[bytes]], texts: pa.Array) -> pa.StructArray:
    """Return each text's `shape` features, `n_words` and `hits` (the cue id of every match).

    Cue ids are sequential across all labels. No cue may be a prefix of another of the same label.
    """
    words = Words.of(texts, ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    stems = pa.chunked_array(list(_iter_stems(vocabulary)))
    cue_ids = np.empty((len(vocabulary), len(cues)), np.int32)
    offset = 0
    for label, label_cues in enumerate(cues):
        matches = pc.add(
            pc.index_in(stems, pa.array(label_cues, stems.type)), offset
        ).fill_null(-1)
        cue_ids[:, label] = (
            matches.to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1).max(axis=0)
        )
        offset += len(label_cues)
    hit_positions, labels = np.nonzero((cue_ids >= 0)[word_ids])
    n_hits = np.diff(np.searchsorted(hit_positions, words.offsets))
    return make_struct_array(
        shape=make_list_array(
            _compute_shape_features(texts, words, word_ids).ravel(),
            [_N_SHAPE_FEATURES] * len(texts),
        ),
        hits=make_list_array(cue_ids[word_ids[hit_positions], labels], n_hits),
        n_words=words.counts,
    )


@dataclass(frozen=True)
class _DesignMatrix:
    """A matrix with one row per text: `dense` columns, then sparse binary columns in COO format."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of(cls, cues: list[list[bytes]], features: pa.StructArray) -> _DesignMatrix:
        """Combine shape features, per-label cue counts and densities, and cue indicators."""
        shapes, hits, n_words = features.flatten()
        n_texts, n_words, label_ends = (
            len(features),
            n_words.to_numpy(),
            np.cumsum([*map(len, cues)]),
        )
        text_ids = np.repeat(np.arange(n_texts), hits.value_lengths().to_numpy())
        cue_ids = hits.flatten().to_numpy()
        labels = np.searchsorted(label_ends, cue_ids, "right")
        dense_columns = [
            shapes.flatten().to_numpy().reshape(n_texts, _N_SHAPE_FEATURES)
        ]
        for label in range(len(cues)):
            n_hits = np.bincount(text_ids[labels == label], minlength=n_texts)
            dense_columns += [n_hits > 0, n_hits > 1, n_hits > 2]
            dense_columns += [
                n_hits / (n_hits + 1 + n_words / spacing) for spacing in _WORDS_PER_CUE
            ]
        dense, (rows, cue_columns) = np.column_stack(dense_columns), _distinct_pairs(
            text_ids, cue_ids
        )
        return cls(
            dense,
            rows,
            dense.shape[1] + cue_columns,
            dense.shape[1] + int(label_ends[-1]),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(self.rows, weights[self.columns], len(self.dense))
        return (
            np.einsum("ij,j->i", self.dense, weights[: self.dense.shape[1]])
            + sparse_product
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(self.columns, values[self.rows], self.width)[
            self.dense.shape[1] :
        ]
        return np.concatenate(
            [np.einsum("ij,i->j", self.dense, values), sparse_product]
        )


def _deduplicate_sample(sample: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep one text per near-duplicate group and label combination.

    Near duplicates with different labels are kept because the words that differ are predictive.
    """
    digest = F.sha2("text", 256).alias("digest")
    sketch = map_texts(sketches, "text", "array<int>").alias("sketch")
    label_hash = F.xxhash64(*(F.coalesce(F.round(name), F.lit(-1)) for name in labels))
    table = (
        sample.select(digest, sketch, label_hash.alias("verdict"))
        .toArrow()
        .sort_by("digest")
    )
    groups = find_group_representatives(
        pc.list_flatten(table["sketch"]).to_numpy().reshape(len(table), N_HASHES)
    )
    dedup_keys = np.column_stack([groups, table["verdict"].to_numpy()])
    duplicate_indices = np.delete(
        np.arange(len(table)), np.unique(dedup_keys, axis=0, return_index=True)[1]
    )
    if not len(duplicate_indices):
        return sample
    duplicates = sample.sparkSession.createDataFrame(
        table.select(["digest"]).take(duplicate_indices)
    )
    return (
        sample.select("*", digest)
        .join(F.broadcast(duplicates), "digest", "anti")
        .drop("digest")
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of labelled texts and label sums for each stem and label column."""
    for chunk in (
        batch[span] for batch in batches for span in slices(batch["text"], 8 * MIB)
    ):
        words = Words.of(chunk["text"], ALPHANUMERIC)
        word_ids, vocabulary = words.numbered()
        pair_text_ids, pair_word_ids = _distinct_pairs(words.owners(), word_ids)
        for stems in _iter_stems(vocabulary):
            encoded = stems.dictionary_encode(null_encoding="encode")
            text_ids, stem_ids = _distinct_pairs(
                pair_text_ids, encoded.indices.to_numpy()[pair_word_ids]
            )
            counts = {"stem": encoded.dictionary.cast(pa.binary())}
            for name in chunk.schema.names[1:]:
                values = chunk[name].to_numpy(zero_copy_only=False)
                counts[f"n_{name}"] = np.bincount(stem_ids, ~np.isnan(values)[text_ids])
                counts[name] = np.bincount(stem_ids, np.nan_to_num(values)[text_ids])
            if len(stem_ids):
                yield pa.record_batch(counts).drop_null()


def _log_likelihood_ratio(
    n_positive: Column, n_texts: Column, base_rate: float
) -> Column:
    """Return the log likelihood ratio of a stem's label counts against the base rate.

    The result is 0 unless the stem is associated with the label's minority class.
    """
    cells = [
        (n_positive, n_texts * base_rate),
        (n_texts - n_positive, n_texts * (1 - base_rate)),
    ]
    terms = [
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    ]
    return F.when(
        (n_positive > n_texts * base_rate) == (base_rate < 0.5), F.round(sum(terms), 6)
    ).otherwise(0)


def _rank_stems(
    sample: DataFrame, labels: Sequence[str], scratch: ScratchDir
) -> list[list[bytes]]:
    """Return all stems significantly associated with each label, by descending score."""
    llr_scores = {
        name: _log_likelihood_ratio(F.col(name), F.col(f"n_{name}"), base_rate)
        for name, base_rate in zip(labels, sample.agg(*map(F.avg, labels)).first())
        if base_rate is not None and 0 < base_rate < 1
    }
    if not llr_scores:
        return [[] for _ in labels]
    schema = ", ".join(
        ["stem binary", *(f"n_{name} double, {name} double" for name in labels)]
    )
    partial_counts = map_batches(sample.select("text", *labels), _count_stems, schema)
    candidates = scratch.stage(
        partial_counts.groupBy("stem")
        .agg(*(F.sum(name).alias(name) for name in partial_counts.columns[1:]))
        .filter(
            F.array_max(F.array(*(f"n_{name}" for name in labels)))
            >= _MIN_DOC_FREQUENCY
        )
        .select(
            "stem", *(llr_scores.get(name, F.lit(0.0)).alias(name) for name in labels)
        )
    )
    threshold = math.log1p(candidates.n_rows / _EXPECTED_FALSE_CUES)
    significant = candidates.rows.filter(
        F.array_max(F.array(*labels)) > threshold
    ).collect()
    rankings = (
        sorted(
            (-row[name], -len(row.stem), bytes(row.stem))
            for row in significant
            if row[name] > threshold
        )
        for name in labels
    )
    return [[stem for *_, stem in ranking] for ranking in rankings]


def _drop_overlapping_stems(stems: Iterable[bytes]) -> list[bytes]:
    """Drop prefixes and extensions of already selected stems, so a word matches at most once."""
    selected, selected_prefixes = set(), set()
    for stem in stems:
        prefixes = [stem[:length] for length in range(1, len(stem) + 1)]
        if stem not in selected_prefixes and selected.isdisjoint(prefixes):
            selected.add(stem)
            selected_prefixes.update(prefixes)
    return sorted(selected)


def _newton_step(
    design: _DesignMatrix, variances: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradient, avoiding the full Hessian."""
    n_dense = design.dense.shape[1]
    inverse = np.linalg.inv(
        (design.dense.T * variances) @ design.dense + _L2_PENALTY * np.eye(n_dense)
    )
    diagonal = design.transposed_times(variances)[n_dense:] + _L2_PENALTY

    def precondition(values: np.ndarray) -> np.ndarray:
        return np.concatenate([inverse @ values[:n_dense], values[n_dense:] / diagonal])

    step = np.zeros(design.width)
    residual = gradient
    direction = precondition(gradient)
    error = initial_error = residual @ direction
    while error > _TOLERANCE * initial_error:
        hessian_product = (
            design.transposed_times(variances * design.times(direction))
            + _L2_PENALTY * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = precondition(residual)
        error, prev_error = residual @ preconditioned, error
        direction = preconditioned + error / prev_error * direction
    return step


def _fit_logistic(design: _DesignMatrix, truth: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (
            np.logaddexp(0, logits) - truth * logits
        ).sum() + _L2_PENALTY * weights @ weights / 2

    weights = np.zeros(design.width)
    while True:
        probabilities = (1 + np.tanh(design.times(weights) / 2)) / 2
        gradient = (
            design.transposed_times(probabilities - truth) + _L2_PENALTY * weights
        )
        step = _newton_step(design, probabilities * (1 - probabilities), gradient)
        if gradient @ step < _TOLERANCE:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def _fit_evidence_weights(
    cues: list[list[bytes]], features: pa.StructArray, truth: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return weights that predict a log likelihood ratio, and the label's prior log odds."""
    is_labelled = ~np.isnan(truth)
    design = _DesignMatrix.of(cues, features.filter(is_labelled))
    truth = truth[is_labelled]
    prior = float(np.log((truth.sum() + 0.5) / (len(truth) - truth.sum() + 0.5)))
    if len(set(truth)) < 2:
        return np.zeros(design.width), prior
    weights = _fit_logistic(design, truth)
    weights[0] -= prior
    return weights, prior


@dataclass(frozen=True)
class TextClassifier:
    """A multi-label text classifier with cues, weights and prior log odds for each label."""

    cues: list[list[bytes]]
    weights: dict[str, np.ndarray]
    priors: dict[str, float]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_columns: Sequence[str],
        max_labelled: int = MAX_LABELLED,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> TextClassifier:
        """Fit on up to `max_labelled` labelled documents, sampled by a hash of the id.

        Labels are 0 or 1. Nulls are ignored and multiple labels for the same id or text are
        averaged, so duplicates count once, as do near duplicates with the same labels. A label
        with fewer than two distinct values yields no evidence.
        """
        label_names = [f"label_{i}" for i in range(len(label_columns))]
        means = [F.avg(name).alias(name) for name in label_names]
        texts = docs.select(
            F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        doc_labels = (
            labels.select(
                id_column, *(F.col(name).cast("double") for name in label_columns)
            )
            .toDF("id", *label_names)
            .groupBy("id")
            .agg(*means)
            .join(texts, "id", "left_semi")
        )
        with ScratchDir(docs.sparkSession) as scratch:
            labelled = scratch.stage(doc_labels)
            # Prefilter to about twice the sample size, so that each task emits only its share.
            sample_key = F.pmod(F.xxhash64("id"), F.lit(labelled.n_rows + 1))
            candidates = labelled.rows.filter(sample_key < 2 * max_labelled + 50)
            sampled_labels = candidates.orderBy(sample_key, "id").limit(max_labelled)
            sample = scratch.keep(
                texts.join(F.broadcast(sampled_labels), "id")
                .groupBy("text")
                .agg(*means)
            )
            sample = _deduplicate_sample(sample, label_names)
            cues = [
                _drop_overlapping_stems(stems)
                for stems in _rank_stems(sample, label_names, scratch)
            ]
            feature_schema = "shape array<double>, hits array<int>, n_words long"
            features = map_texts(
                partial(_extract_features, cues), "text", feature_schema
            )
            training_data = sample.select(
                features.alias("features"), *label_names
            ).toArrow()
        fit = partial(
            _fit_evidence_weights, cues, training_data["features"].combine_chunks()
        )
        weights, priors = zip(
            *(fit(training_data[name].to_numpy()) for name in label_names)
        )
        return cls(
            cues, dict(zip(label_columns, weights)), dict(zip(label_columns, priors))
        )

    def evidence(self, text: Column | str) -> Column:
        """Return a struct of per-label log likelihood ratios, all null if the text has no words."""
        schema = ", ".join(f"`{label}` double" for label in self.weights)
        return map_texts(self._weigh, text, schema)

    def _weigh(self, texts: pa.Array) -> pa.StructArray:
        features = _extract_features(self.cues, texts)
        design = _DesignMatrix.of(self.cues, features)
        is_blank = features.field("n_words").to_numpy() < 1
        ratios = {name: design.times(weights) for name, weights in self.weights.items()}
        return make_struct_array(
            **{name: pa.array(ratio, mask=is_blank) for name, ratio in ratios.items()}
        )
