"""Detect and remove benchmark contamination in a training corpus.

Each task splits its documents into shards and builds an FM-index per shard. The benchmark is
written to shared storage and streamed against the index in blocks, so neither side has a size
limit and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution import filesystem
from typefill.execution.scratch import ScratchDir
from typefill.llm.arrays import make_list_array, concat_ranges, make_struct_array
from typefill.llm.fm_index import FmIndex
from typefill.llm.shared_files import memory_map_file
from typefill.llm.words import ALPHANUMERIC, Words
from typefill.llm.workers import MIB, map_texts, slices, text_or_empty

WINDOW = 10
SHARD_BYTES = 4 * MIB

_BLOCK_BYTES = 1 * MIB
_RESULT_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "spans": "array<struct<start: long, end: long>>",
}


def _write_benchmark_items(benchmark: DataFrame) -> list[str]:
    spark = benchmark.sparkSession
    output_dir = filesystem.qualify_path(spark, f"{ScratchDir(spark).folder}/items")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items_df.hint("rebalance").write.parquet(output_dir)
    file_names = filesystem.list_names(spark, output_dir)
    return [f"{output_dir}/{name}" for name in file_names if name.endswith(".parquet")]


def _iter_item_blocks(files: list[str]) -> Iterator[pa.RecordBatch]:
    for path in files:
        for batch in pq.ParquetFile(
            pa.BufferReader(memory_map_file(path))
        ).iter_batches(4096):
            for row_slice in slices(batch["text"], _BLOCK_BYTES):
                yield batch[row_slice]


def _find_candidate_windows(
    item_words: Words, in_vocab: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the item index, start and length of each window with no out-of-vocabulary words."""
    n_windows = np.maximum(item_words.counts - window + 1, item_words.counts > 0)
    item_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    starts = concat_ranges(item_words.offsets[:-1], n_windows)
    lengths = np.minimum(item_words.counts, window)[item_indices]
    oov_prefix_sum = np.append(0, np.cumsum(~in_vocab))
    is_candidate = oov_prefix_sum[starts + lengths] == oov_prefix_sum[starts]
    return item_indices[is_candidate], starts[is_candidate], lengths[is_candidate]


class _Shard:
    """A shard of documents with its FM-index and accumulated benchmark matches."""

    def __init__(self, texts: pa.Array):
        self._words = Words.of(texts, ALPHANUMERIC)
        word_ids, self._vocabulary = self._words.numbered()
        self._index = FmIndex(word_ids, self._words.counts)
        self._owners = self._words.owners()
        self._reach = np.zeros(len(word_ids), np.int64)
        self._docs = [np.zeros(0, np.int64)]
        self._item_ids = [pa.array([], pa.string())]

    def search(self, items: pa.RecordBatch, window: int) -> None:
        item_words = Words.of(items["text"], ALPHANUMERIC)
        word_ids, vocabulary = item_words.numbered()
        word_ids = (
            pc.index_in(vocabulary, self._vocabulary).fill_null(-1).to_numpy()[word_ids]
        )
        item_indices, starts, lengths = _find_candidate_windows(
            item_words, word_ids >= 0, window
        )
        rows, n_rows = self._index.search(word_ids, starts, lengths)
        matches = pd.DataFrame(
            {"item": item_indices, "row": rows, "n_rows": n_rows, "length": lengths}
        )
        matches = matches[matches.n_rows > 0].drop_duplicates()

        # Identical windows match the same index rows, so deduplicate to locate them only once.
        phrases = matches.drop_duplicates(["row", "length"])
        rows, n_rows, lengths = phrases[["row", "n_rows", "length"]].to_numpy().T
        positions = self._index.locate(concat_ranges(rows, n_rows))
        rows = np.repeat(rows, n_rows)
        lengths = np.repeat(lengths, n_rows)
        np.maximum.at(self._reach, positions, positions + lengths)

        hits = pd.DataFrame(
            {"doc": self._owners[positions], "row": rows, "length": lengths}
        )
        doc_item_pairs = (
            hits.drop_duplicates().merge(matches)[["doc", "item"]].drop_duplicates()
        )
        self._docs.append(doc_item_pairs["doc"].to_numpy())
        self._item_ids.append(items["item_id"].take(doc_item_pairs["item"].to_numpy()))

    def report(self) -> pa.StructArray:
        n_docs = len(self._words.counts)
        doc_indices = np.concatenate(self._docs)
        is_hit = np.maximum.accumulate(self._reach) > np.arange(len(self._reach))
        item_ids = pa.concat_arrays(self._item_ids).take(np.argsort(doc_indices))
        return make_struct_array(
            n_words=self._words.counts,
            n_hit=np.bincount(self._owners[is_hit], minlength=n_docs),
            item_ids=make_list_array(
                item_ids, np.bincount(doc_indices, minlength=n_docs)
            ),
            spans=self._merged_spans(np.flatnonzero(is_hit)),
        )

    def _merged_spans(self, hits: np.ndarray) -> pa.ListArray:
        """Merge consecutive matched words into code point ranges within each document."""
        words = self._words
        gapped_positions = hits + self._owners[hits]
        first = hits[np.diff(gapped_positions, prepend=-2) != 1]
        last = hits[np.diff(gapped_positions, append=-2) != 1]
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        doc_starts = to_char_offsets(words.text_offsets[self._owners[first]])
        spans = make_struct_array(
            start=to_char_offsets(words.starts[first]) - doc_starts,
            end=to_char_offsets(words.ends[last]) - doc_starts,
        )
        return make_list_array(
            spans, np.bincount(self._owners[first], minlength=len(words.counts))
        )


def _search_shard(files: list[str], window: int, texts: pa.Array) -> pa.StructArray:
    shard = _Shard(texts)
    for items in _iter_item_blocks(files):
        shard.search(items, window)
    return shard.report()


def _contamination_column(
    text_column: str, benchmark: DataFrame, window: int, shard_bytes: int
) -> Column:
    if window < 1:
        raise ValueError("A window has at least one word.")
    search_fn = partial(_search_shard, _write_benchmark_items(benchmark), window)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    return map_texts(search_fn, text_column, schema, shard_bytes)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substr(text, start + 1, end - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate documents with their overlap with a benchmark of `(item_id, text)` rows.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with only A-Z
    case-folded. A window is `window` consecutive words of a benchmark item, or the whole item if
    it is shorter. Adds the following columns, replacing any with the same name:

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matched window;
    - `item_ids`: the distinct IDs of items with a matched window, as sorted strings;
    - `spans`: merged ranges of matched words, as 0-based, end-exclusive `(start, end)` code points;
    - `clean_text`: the text with those spans removed.

    Rows are processed independently, including duplicates. Null and empty texts have no words in
    either input. Items with a null ID still match but are omitted from `item_ids`, and an empty
    benchmark matches nothing. Documents are never split, so one larger than `shard_bytes` produces
    an oversized shard.
    """
    result = _contamination_column(text_column, benchmark, window, shard_bytes)
    columns = {name: result[name] for name in _RESULT_FIELDS}
    columns["item_ids"] = F.sort_array(
        F.array_distinct(F.array_compact(result["item_ids"]))
    )
    clean_text = _remove_spans(F.make_valid_utf8(text_column), F.col("spans"))
    return docs.withColumns(columns).withColumn("clean_text", clean_text)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, leaving them unchanged."""
    return docs.where(
        _contamination_column(text_column, benchmark, window, SHARD_BYTES)["n_hit"] == 0
    )
