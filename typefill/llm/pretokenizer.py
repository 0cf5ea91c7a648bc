"""Text normalization and pre-tokenization, as configured by a tokenizer's JSON file."""

from __future__ import annotations

import json

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from typefill.llm.arrays import make_list_array
from typefill.llm.words import NOT_SPACE, Words

# Special tokens are emitted as this prefix plus the token id. No regular word contains it.
SPECIAL = " "

# Printable Latin text, which is already in NFC and is handled the same by all Unicode versions.
_LATIN = r"^[!-~\x{A1}-\x{24F}]*$"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Byte-level vocabularies map these unprintable bytes, in order, to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


def build_text_pipeline(config: dict) -> Tokenizer:
    """Build a tokenizer's normalizer, pre-tokenizer and decoder without loading its model."""
    overrides = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Tokenizer.from_str(json.dumps(config | overrides))


def _get_word_pattern(config: dict) -> regex.Pattern | None:
    """Return the word regex if the tokenizer only lowercases and keeps its matches, else None.

    The returned regex also matches a single space.
    """
    match config:
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if (
            steps == _LOWERCASE_NORMALIZERS
        ):
            return regex.compile(f" |{pattern}")
    return None


class WordSplitter:
    """Splits texts into words encoded for a byte-level vocabulary."""

    def __init__(self, config: dict):
        pipeline = build_text_pipeline(config)
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._split = pipeline.pre_tokenizer.pre_tokenize_str
        self._drops_space = not self._split(self._normalize(" \t\n\v\f\r"))
        self._pattern = _get_word_pattern(config) if self._drops_space else None
        self._special = ahocorasick.Automaton()
        for token in config["added_tokens"]:
            self._special.add_word(
                token["content"], (token["id"], len(token["content"]))
            )
        self._special.make_automaton()

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Pre-tokenize a batch of texts and return `(segment_ids, offsets, segment_words)`.

        Text `t` consists of the segments `segment_ids[offsets[t]:offsets[t+1]]`, each a list of
        words. If the tokenizer drops whitespace, whitespace-delimited segments are independent, so
        each distinct one is split once per batch. Otherwise each segment is a whole text.
        """
        if self._drops_space:
            words = Words.of(texts, NOT_SPACE, lower=False)
            (segment_ids, segments), offsets = words.numbered(), words.offsets
        else:
            segment_ids = np.arange(len(texts))
            segments = texts
            offsets = np.arange(len(texts) + 1)
        segments = segments.cast(pa.string())
        is_latin = pc.and_(
            pc.match_substring_regex(segments, _LATIN), bool(self._pattern)
        )
        for special_token in self._special.keys():
            is_latin = pc.and_not(is_latin, pc.match_substring(segments, special_token))
        other_words = map(
            self._split_any, segments.filter(pc.invert(is_latin)).to_pylist()
        )
        latin_words = self._split_latin(segments.filter(is_latin))
        segment_words = pa.concat_arrays(
            [pa.array(other_words, latin_words.type), latin_words]
        )
        return (
            np.argsort(pc.sort_indices(is_latin))[segment_ids],
            offsets,
            segment_words,
        )

    def _split_any(self, text: str) -> list[str]:
        words, start = [], 0
        for end, (token_id, length) in (
            self._special.iter_long(text) if len(self._special) else ()
        ):
            words += [
                *self._split_plain(text[start : end + 1 - length]),
                f"{SPECIAL}{token_id}",
            ]
            start = end + 1
        return words + self._split_plain(text[start:])

    def _split_plain(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _split_latin(self, segments: pa.Array) -> pa.ListArray:
        """Split all Latin segments in one regex pass, with the same result as `_split_any`."""
        if not len(segments):
            return pa.array([], pa.list_(pa.string()))
        joined = " ".join(segments.to_numpy(zero_copy_only=False)).lower()
        match_bytes = np.frombuffer(
            "\n".join(self._pattern.findall(joined + " ")).encode(), np.uint8
        )
        byte_to_char = np.arange(256, dtype="<u2")
        byte_to_char[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))
        encoded = pa.array([byte_to_char[match_bytes].tobytes().decode("utf-16-le")])
        words = pc.split_pattern(encoded, chr(byte_to_char[ord("\n")])).flatten()
        is_separator = pc.equal(words, chr(byte_to_char[ord(" ")]))
        sizes = (
            np.diff(pc.indices_nonzero(is_separator).cast(pa.int64()), prepend=-1) - 1
        )
        return make_list_array(words.filter(pc.invert(is_separator)), sizes)
