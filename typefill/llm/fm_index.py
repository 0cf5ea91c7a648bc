"""Word-level FM-index for a single shard, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from typefill.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence whose last symbol is unique.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the tied suffixes.
    """
    size = len(symbols)
    bit_width = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bit_width
        keys[: size - shift] |= symbols[shift:]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words).astype(np.int64))
        self.n_zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition of zeros before ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletTree:
    """A wavelet tree stored level by level, least significant bit first.

    This layout sorts the leaves by symbol, so a traversal from position `i` for symbol `c` ends at
    the total number of smaller symbols plus the number of occurrences of `c` before `i`.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, symbols & (1 << level) != 0)
        return positions

    def own_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return `rank` for the symbol stored at each position."""
        for bit_vector in self._levels:
            positions = bit_vector.descend(positions, bit_vector.get(positions))
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of a batch of documents, with a sampled suffix array.

    `words` holds the documents' 0-based word IDs and `doc_lengths` their word counts. A terminator
    is appended to each document so that matches cannot cross document boundaries.
    """

    def __init__(
        self, words: np.ndarray, doc_lengths: np.ndarray, sample_every: int = 16
    ):
        n_docs = len(doc_lengths)
        doc_offsets = sizes_to_offsets(doc_lengths)
        # Use distinct terminators so ties between duplicate documents break at the document end.
        suffixes = build_suffix_array(
            np.insert(words + n_docs, doc_offsets[1:], np.arange(n_docs))
        )
        self._size = len(suffixes)
        self._preceding = WaveletTree(
            np.insert(words + 1, doc_offsets[1:], 0)[suffixes - 1]
        )

        # Sample every document start so that backward traversal never reaches a terminator.
        is_sample = (
            concat_ranges(np.zeros(n_docs, np.int64), doc_lengths + 1) % sample_every
            == 0
        )[suffixes]
        self._is_sample = RankBitVector(is_sample)
        self._samples = concat_ranges(doc_offsets[:-1], doc_lengths + 1)[
            suffixes[is_sample]
        ]

    def search(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count per phrase, using backward search.

        Each phrase is a slice of `words` and must contain only words from the indexed documents.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            symbols = words[starts[active] + lengths[active] - step] + 1
            low[active] = self._preceding.rank(low[active], symbols)
            high[active] = self._preceding.rank(high[active], symbols)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the word offset of each row's suffix in the concatenated documents."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sample = self._is_sample.get(rows)
            positions[pending[is_sample]] = (
                self._samples[self._is_sample.rank(rows[is_sample])] + steps
            )
            pending = pending[~is_sample]
            rows = self._preceding.own_rank(rows[~is_sample])
            steps += 1
        return positions
