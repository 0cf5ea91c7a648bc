"""Byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. Each prefix of a word therefore has a unique last token: of the tokens ending at
that position, found by a string-matching automaton, the one compatible with the last token of the
preceding prefix. Backtracking from the end yields the ids in linear time without replaying merges.

Tokenizer files use the JSON format of the `tokenizers` library, but its BPE model is never used.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from typefill.llm.arrays import (
    get_bytes_and_offsets,
    make_list_array,
    make_struct_array,
)
from typefill.llm.pretokenizer import SPECIAL, WordSplitter, build_text_pipeline
from typefill.llm.workers import MIB, map_texts, map_values, slices

MAX_FILE_BYTES = 64 * MIB

_BATCH_BYTES = 8 * MIB
_PAIR_CACHE_SIZE = 1 << 17
# Code point offset added to a word's last character if the vocabulary has an end-of-word suffix.
_WORD_END = 0x10000
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class PrefixEncoder:
    """Encodes individual words. `merges` lists token pairs in rank order, earliest first."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_suffix: str = "",
    ):
        self._marks_ends = bool(end_suffix)
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        token_texts = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        for text in list(token_texts.values()):
            if end_suffix and text + end_suffix in vocabulary:
                token_texts[vocabulary[text + end_suffix]] = self._ended(text)

        # Map each token to the (rank, left, right) of the merge that produces it. Merges whose
        # inputs can never be adjacent are unreachable and are skipped.
        self._made = {token: (-1, token, token) for token in token_texts}
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, rank)
            ):
                token = vocabulary[left_text + right_text]
                self._made[token] = (rank, left, right)
                token_texts[token] = token_texts[left] + token_texts[right]

        # Aho-Corasick-style automaton whose states are token prefixes. Each state lists the tokens
        # that end there, longest first, and falls back to its suffixes when it has no transition.
        tokens = {text: ((token, len(text)),) for token, text in token_texts.items()}
        self._matches: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
        states = {text[:n] for text in tokens for n in range(1, len(text) + 1)}
        for state in sorted(states, key=len):
            fallback = next(state[n:] for n in count(1) if state[n:] in self._matches)
            self._matches[state] = tokens.get(state, ()) + self._matches[fallback]
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(self._stay_apart, until=len(merges))
        )

    def _ended(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _WORD_END) if self._marks_ends else word

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return whether no merge ranked before `until` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse rank order. Each pair exposed at the
        boundary must not rank before the merge that consumed one of its tokens. Ties go to the
        leftmost position.
        """
        while self._ranks.get((left, right), until) >= until:
            left_rank, _, left_tail = self._made[left]
            right_rank, right_head, _ = self._made[right]
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                right, until = right_head, right_rank + 1
            else:
                return True
        return False

    def encode(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's ids, reusing results for the prefix shared with the previous word."""
        matches = self._matches
        is_compatible = self._compatible
        previous_word = ""
        states = [""]
        last_tokens = [(-1, 0)]
        for word in map(self._ended, words):
            prefix_len = 0
            for word_char, previous_word_char in zip(word, previous_word):
                if word_char != previous_word_char:
                    break
                prefix_len += 1
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            for character in word[prefix_len:]:
                state = states[-1] + character
                prefix_len = prefix_len + 1
                while state not in matches:
                    state = state[1:]
                for match in matches[state]:
                    if match[1] == prefix_len or is_compatible(
                        last_tokens[prefix_len - match[1]][0], match[0]
                    ):
                        break
                else:
                    raise ValueError(f"The vocabulary has no token for {character!r}.")
                states.append(state)
                last_tokens.append(match)
            previous_word, tokens = word, []
            while prefix_len:
                token, length = last_tokens[prefix_len]
                tokens.append(token)
                prefix_len -= length
            yield tokens[::-1]


class _TextEncoder:
    """Encodes batches of texts, processing each distinct word once per batch."""

    def __init__(self, definition: dict):
        model = definition["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._words = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._splitter = WordSplitter(definition)

    def encode(self, texts: pa.Array, packed: bool) -> pa.Array:
        segment_indices, text_offsets, segments = self._splitter.split(texts)
        words = segments.flatten().dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = words.dictionary.take(order).to_numpy(zero_copy_only=False)
        n_special = bisect_left(sorted_words, chr(ord(SPECIAL) + 1))
        encoded = [[int(word)] for word in sorted_words[:n_special]]
        encoded += self._words.encode(sorted_words[n_special:])

        ids_by_word = pa.array(encoded, pa.list_(pa.int32())).take(
            np.argsort(order)[words.indices]
        )
        ids_by_text = _concat_lists(
            _concat_lists(ids_by_word, segments.offsets.to_numpy()).take(
                segment_indices
            ),
            text_offsets,
        )
        if not packed:
            return ids_by_text
        buffers = (
            4 * ids_by_text.offsets.to_numpy(),
            ids_by_text.values.to_numpy().astype("<u4"),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
        )


def _concat_lists(rows: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(rows.offsets.take(group_offsets), rows.values)


class _TextDecoder:
    def __init__(self, definition: dict):
        tokens = {token: text for text, token in definition["model"]["vocab"].items()}
        tokens |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        # Append a null sentinel that all out-of-range ids map to.
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.string())
        self._decoder = build_text_pipeline(definition).decoder

    def decode(self, rows: pa.Array) -> pa.Array:
        if pa.types.is_list(rows.type):
            ids = rows.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            sizes = rows.value_lengths().fill_null(0).to_numpy()
        else:
            content, offsets = get_bytes_and_offsets(rows.fill_null(b""))
            ids = content.view("<u4")
            sizes = np.diff(offsets) // 4
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            row_indices = np.repeat(np.arange(len(rows)), sizes)[is_known]
            tokens = tokens.drop_null()
            sizes = np.bincount(row_indices, minlength=len(rows))
        if self._decoder is None:
            return pc.binary_join(make_list_array(tokens, sizes), " ")
        return pa.array(
            map(self._decoder.decode, make_list_array(tokens, sizes).to_pylist()),
            pa.string(),
        )


@lru_cache(4)
def _get_cached_codec(kind: type, definition: str) -> _TextEncoder | _TextDecoder:
    return kind(json.loads(definition))


def _encode(definition: Broadcast, packed: bool, texts: pa.Array) -> pa.Array:
    return _get_cached_codec(_TextEncoder, definition.value).encode(texts, packed)


def _decode(definition: Broadcast, rows: pa.Array) -> pa.Array:
    return _get_cached_codec(_TextDecoder, definition.value).decode(rows)


def _round_trip(definition: Broadcast, texts: pa.Array) -> pa.Array:
    ids = _encode(definition, True, texts)
    decoded = [_decode(definition, ids[chunk]) for chunk in slices(ids, 1 * MIB)]
    return make_struct_array(ids=ids, decoded=pa.concat_arrays(decoded))


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, exposed as column functions.

    The functions operate row by row without a shuffle, so duplicate rows, extra columns and empty
    DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every executor.")
        content = Path(path).read_text("utf-8")
        definition = json.loads(content)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            definition["pre_tokenizer"]
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer.")
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for token in added_tokens
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            if token[name]
        ]
        if unsupported:
            raise ValueError(
                f"{path} uses {', '.join(unsupported)}, which is not supported."
            )
        self._definition = spark.sparkContext.broadcast(content)

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode text as token ids without adding special tokens, truncating or padding.

        Null is treated as an empty string. A special token that appears literally in the text maps
        to its own id. The ids are returned as an array or, if `packed`, as little-endian unsigned
        32-bit integers, the usual layout of training shards.
        """
        kernel = partial(_encode, self._definition, packed)
        return map_texts(
            kernel, text, "binary" if packed else "array<int>", _BATCH_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode array or packed ids, keeping special tokens and skipping nulls and unknown ids.

        If the tokenizer file defines no decoder, the raw tokens are joined with spaces.
        """
        return map_values(partial(_decode, self._definition), ids, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of packed `ids` and their `decoded` text, using one worker per task."""
        kernel = partial(_round_trip, self._definition)
        return map_texts(kernel, text, "ids binary, decoded string", _BATCH_BYTES)
