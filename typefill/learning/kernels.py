"""NumPy kernels for loss derivatives and nearest neighbours, run in tasks on bounded blocks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize this module with the tasks so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of cells in a dense matrix.
_MAX_CELLS = 4_000_000

# Small enough that a block uses few predicate ends and its matrices fit in the CPU cache.
_BLOCK_ROWS = 128


def _flatten(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in an array column."""
    return np.repeat(np.arange(len(lists)), lists.map(len)), np.concatenate(
        lists.to_list()
    )


def _to_dense(
    axes: pd.Series, values: pd.Series | None, columns: pd.Index
) -> np.ndarray:
    """Convert sparse rows to a dense matrix over `columns`, binary if `values` is None."""
    row_indices, keys = _flatten(axes)
    col_indices = columns.get_indexer(keys)
    known = col_indices >= 0
    matrix = np.zeros((len(axes), len(columns)))
    matrix[row_indices[known], col_indices[known]] = (
        1.0 if values is None else _flatten(values)[1][known]
    )
    return matrix


def _iter_chunks(rows: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    """Yield consecutive chunks of roughly equal length, each with at most `size` rows."""
    for indices in np.array_split(np.arange(len(rows)), -(-len(rows) // size) or 1):
        if len(indices):
            yield rows.iloc[indices]


def _iter_dense_blocks(
    axes: pd.Series, values: pd.Series | None, columns: pd.Index, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the active column indices and a dense matrix over them for every `size` rows."""
    if axes.empty:
        return
    row_indices, keys = _flatten(axes)
    col_indices = columns.get_indexer(keys)
    known = col_indices >= 0
    data = np.ones(len(keys)) if values is None else _flatten(values)[1]
    row_indices = row_indices[known]
    col_indices = col_indices[known]
    data = data[known]
    for start in range(0, len(axes), size):
        block = slice(*np.searchsorted(row_indices, [start, start + size]))
        active_cols, local_cols = np.unique(col_indices[block], return_inverse=True)
        matrix = np.zeros((min(size, len(axes) - start), len(active_cols)))
        matrix[row_indices[block] - start, local_cols] = data[block]
        yield active_cols, matrix


def loss_derivatives(resources: pd.DataFrame, votes: pd.DataFrame) -> pd.DataFrame:
    """Compute the squared error of the scores, with its gradient and curvature per log weight.

    `resources` has the arrays `axes`, `tfs` and `labels`; `votes` has `lang`, `axis`, `label`,
    `percentage` and `weight`. The curvature is the diagonal of the Gauss-Newton matrix. All three
    results are sums over types, so a large vocabulary is processed in batches of types.
    """
    # Sort by type set: resources with the same types share most predicate ends, which minimizes
    # the number of active columns per block.
    resources = resources.iloc[
        np.argsort([np.bitwise_xor.reduce(x) for x in resources["labels"]])
    ]
    types_per_batch = max(1, _MAX_CELLS // max(votes["axis"].nunique(), 1))
    groups = votes.groupby(pd.factorize(votes["label"])[0] // types_per_batch)
    parts = [_derivatives_for_types(resources, group) for _, group in groups]
    if not parts:
        return pd.DataFrame()
    sums = pd.concat(parts).groupby(["lang", "axis"], as_index=False).sum()
    return sums.assign(loss=sum(part["loss"].iloc[0] for part in parts))


def _derivatives_for_types(
    resources: pd.DataFrame, votes: pd.DataFrame
) -> pd.DataFrame:
    axis_codes, axes = pd.factorize(votes["axis"])
    label_codes, labels = pd.factorize(votes["label"])
    percentages = np.zeros((len(axes), len(labels)))
    percentages[axis_codes, label_codes] = votes["percentage"]
    weights = np.zeros(len(axes))
    weights[axis_codes] = votes["weight"]

    block_size = max(1, min(_BLOCK_ROWS, _MAX_CELLS // max(percentages.shape)))
    tf_blocks = _iter_dense_blocks(
        resources["axes"], resources["tfs"], axes, block_size
    )
    label_blocks = _iter_dense_blocks(resources["labels"], None, labels, block_size)
    loss = 0.0
    gradient = np.zeros(len(axes))
    curvature = np.zeros(len(axes))
    for (active_axes, tf), (active_labels, targets) in zip(tf_blocks, label_blocks):
        weighted_tf = tf * weights[active_axes]
        percentage = percentages[active_axes]
        has_vote = (percentage > 0).astype(float)
        total = weighted_tf @ has_vote
        inv_total = np.divide(1.0, total, out=np.zeros_like(total), where=total > 0)
        score = (weighted_tf @ percentage) * inv_total
        error = score.copy()
        error[:, active_labels] -= targets
        loss += np.square(error).sum()

        # d(score) / d(log weight) = weighted_tf * (percentage - score) / total.
        scaled_error = error * inv_total
        inv_total_sq = np.square(inv_total)
        weighted_tf_sq = np.square(weighted_tf).T
        gradient[active_axes] += (
            weighted_tf.T @ scaled_error * percentage
            - weighted_tf.T @ (scaled_error * score) * has_vote
        ).sum(axis=1)
        curvature[active_axes] += (
            weighted_tf_sq @ inv_total_sq * np.square(percentage)
            - 2 * (weighted_tf_sq @ (inv_total_sq * score)) * percentage
            + weighted_tf_sq @ (inv_total_sq * np.square(score)) * has_vote
        ).sum(axis=1)
    predicate_ends = votes.drop_duplicates("axis")[["lang", "axis"]]
    return predicate_ends.assign(loss=loss, slope=2 * gradient, curvature=2 * curvature)


def nearest_in_blocks(
    batches: Iterator[pd.DataFrame], k: int, block_size: int
) -> Iterator[pd.DataFrame]:
    """Yield the k most similar examples for each query within its block of consecutive rows.

    Rows have `lang`, `ordering`, `direction`, the unit vector as `axes` and `values`, and
    `neighbour`, which identifies an example and is null for a query.
    """
    for batch in batches:
        for (lang, _), rows in batch.groupby(["lang", "ordering"], sort=False):
            for block in _iter_chunks(rows, block_size):
                is_query = block["neighbour"].isna()
                queries = block[is_query]
                examples = block[~is_query]
                if queries.empty or examples.empty:
                    continue
                shared_axes = pd.Index(
                    np.intersect1d(
                        _flatten(queries["axes"])[1], _flatten(examples["axes"])[1]
                    )
                )
                query_matrix = _to_dense(
                    queries["axes"], queries["values"], shared_axes
                )
                cosines = (
                    query_matrix
                    @ _to_dense(examples["axes"], examples["values"], shared_axes).T
                )
                n_neighbours = min(k, len(examples))
                top_indices = np.argpartition(-cosines, n_neighbours - 1, axis=1)[
                    :, :n_neighbours
                ]
                yield pd.DataFrame(
                    {
                        "lang": lang,
                        "direction": np.repeat(
                            queries["direction"].to_numpy(), n_neighbours
                        ),
                        "neighbour": examples["neighbour"].to_numpy()[
                            top_indices.ravel()
                        ],
                        "similarity": np.take_along_axis(
                            cosines, top_indices, axis=1
                        ).ravel(),
                    }
                )
