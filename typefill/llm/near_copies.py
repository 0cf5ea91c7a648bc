"""Near-duplicate clustering of a text sample using MinHash over word bigrams.

A few edits can greatly change the SimHash of a short text, but leave most of its bigrams intact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from typefill.llm.arrays import make_list_array
from typefill.llm.words import ALPHANUMERIC, Words

N_HASHES = 64

_MIN_SIMILARITY = 0.5
_HASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(bytes([n])) | 1 for n in range(N_HASHES + 1)], np.uint64
)


def sketches(texts: pa.Array) -> pa.Array:
    """Compute a MinHash signature of `N_HASHES` integers over each text's word bigrams."""
    words = Words.of(texts, ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary.to_pylist()), np.uint64)[
        word_ids
    ]
    non_empty = np.flatnonzero(words.counts)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[non_empty]] = 0
    bigram_hashes = prev_hashes * _HASH_MULTIPLIERS[-1] ^ hashes
    signatures = np.zeros((len(texts), N_HASHES), np.uint64)
    for i, multiplier in enumerate(_HASH_MULTIPLIERS[:-1]):
        signatures[non_empty, i] = np.minimum.reduceat(
            bigram_hashes * multiplier, words.offsets[non_empty]
        )
    return make_list_array(signatures.astype(np.int32).ravel(), [N_HASHES] * len(texts))


def find_group_representatives(signatures: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each signature's near-duplicate group.

    Uses LSH with two hashes per band. Each row is compared only with the first row in its bucket,
    and merged with it if at least half of their hashes match, so the cost is linear in group size.
    """
    groups = np.arange(len(signatures))
    edge_batches = []
    for band in np.ascontiguousarray(signatures).view(np.int64).T:
        _, first_indices, buckets = np.unique(
            band, return_index=True, return_inverse=True
        )
        candidates = first_indices[buckets]
        rows = np.flatnonzero(candidates != groups)
        rows = rows[
            (signatures[rows] == signatures[candidates[rows]]).mean(axis=1)
            >= _MIN_SIMILARITY
        ]
        edge_batches.append([rows, candidates[rows]])
    edges = np.hstack(edge_batches)
    while (groups[edges[0]] != groups[edges[1]]).any():
        np.minimum.at(groups, groups[edges].max(axis=0), groups[edges].min(axis=0))
        while (groups != groups[groups]).any():
            groups = groups[groups]
    return groups
