"""Vectorised word tokenisation for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from typefill.llm.arrays import get_bytes_and_offsets


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes: anything but ASCII whitespace, or letters, digits and non-ASCII.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def join_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a newline, and return the bytes and offsets."""
    empty, newline = (pa.scalar(value, texts.type) for value in ("", "\n"))
    content, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, empty, newline)
    )
    return content.tobytes(), offsets


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges of `data`.

    `data` holds the newline-terminated texts, which start at `text_offsets`. Word `i` spans
    `edges[2 * i]` to `edges[2 * i + 1]`, and text `t` contains the words from `offsets[t]` to
    `offsets[t + 1]`.
    """

    data: bytes
    text_offsets: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes, lower: bool = True) -> Words:
        """Tokenise texts, which must be non-null. `lower` only affects ASCII letters."""
        content, text_offsets = join_lines(texts)
        data = content.lower() if lower else content
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(data, text_offsets, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the word ids and the vocabulary."""
        if not len(self.edges):
            return np.zeros(0, np.int32), pa.array([], pa.large_binary())
        # Words and gaps alternate; marking the gaps as null lets Arrow read the words zero-copy.
        validity_bitmap = pa.py_buffer(b"\x55" * (len(self.edges) // 8 + 1))
        buffers = [validity_bitmap, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        encoded = segments.dictionary_encode()
        indices = np.frombuffer(encoded.indices.buffers()[1], np.int32, len(segments))
        return indices[::2].copy(), encoded.dictionary
