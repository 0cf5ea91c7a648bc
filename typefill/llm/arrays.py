"""NumPy and Arrow helpers shared by the kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values; several times faster than `unique` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_list_array(
    values: pa.Array | np.ndarray, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
