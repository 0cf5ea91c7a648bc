"""Lempel-Ziv phrase fingerprints for compression-based text similarity.

A text is parsed into the phrases of its LZ78 dictionary. Its signature is a bottom-k sketch of
that phrase set, and two signatures estimate the Jaccard similarity of the two dictionaries.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from typefill.llm.arrays import distinct, make_list_array, make_struct_array
from typefill.llm.workers import map_values, text_or_empty

SIGNATURE_SIZE = 128


def extract_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary: each phrase is the shortest unseen prefix of the remaining text."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signature(text: str, size: int) -> np.ndarray:
    dictionary = extract_phrases(text)
    hashes = map(xxh32_intdigest, map(str.encode, dictionary))
    return distinct(np.fromiter(hashes, np.uint32, len(dictionary)).view(np.int32))[
        :size
    ]


def _fingerprint_rows(size: int, rows: pa.ListArray) -> pa.ListArray:
    texts = rows.flatten().dictionary_encode()
    signatures = [_compute_signature(text.as_py(), size) for text in texts.dictionary]
    fingerprints = make_struct_array(
        signature=make_list_array(
            np.concatenate(signatures), [len(hashes) for hashes in signatures]
        ),
        text=pa.array(
            ["lz:" + hashes.astype(">i4").tobytes().hex() for hashes in signatures]
        ),
    )
    return make_list_array(
        fingerprints.take(texts.indices), rows.value_lengths().to_numpy()
    )


def add_fingerprints(
    rows: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add a fingerprint column for each text column, mapping `text` to `fingerprint` by default.

    A fingerprint is a struct of `signature` (up to `size` hashes, used by `likeness`) and `text`
    (the same hashes, hex-encoded). Texts are parsed in full, and equal texts have equal
    fingerprints. Each distinct text is parsed once per batch across all columns. Null is treated
    as an empty string, which has an empty signature. Rows are not deduplicated or shuffled, and
    existing columns with an output name are replaced.
    """
    columns = columns or {"text": "fingerprint"}
    fingerprints = map_values(
        partial(_fingerprint_rows, size),
        F.array(*map(text_or_empty, columns)),
        "array<struct<signature: array<int>, text: string>>",
    )
    return rows.withColumns(
        {name: fingerprints[i] for i, name in enumerate(columns.values())}
    )


def likeness(left_column: str, right_column: str, size: int = SIGNATURE_SIZE) -> Column:
    """Estimate the Jaccard similarity of two fingerprinted texts' phrase sets, from 0 to 1.

    The smallest hashes of the union form a random sample whose membership can be checked against
    both signatures. Two empty texts have similarity 1.
    """
    left = F.col(left_column)["signature"]
    right = F.col(right_column)["signature"]
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(sample, F.array_intersect(left, right))
    return F.coalesce(F.try_divide(F.size(intersection), F.size(sample)), F.lit(1.0))
