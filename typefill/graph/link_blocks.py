"""Block-partitioned links that let PageRank shuffle rank contributions without target node IDs.

A block holds a subset of the nodes and their outgoing links. It sends each destination block an
ordered list of target node IDs once, and after that only arrays of contributions in the same order.
A node may be split into slices in consecutive blocks, each of which receives all contributions to
that node. The functions in this module process a single block inside a task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each block has one row with `nodes`, `links` and `outbox`, plus one `addresses` row per sender.
BLOCK_SCHEMA = pa.schema(
    [("block", pa.int32()), ("sender", pa.int32())]
    + [(name, pa.binary()) for name in ("addresses", "nodes", "links", "outbox")]
)
MESSAGE_SCHEMA = pa.schema(
    [("block", pa.int32()), ("sender", pa.int32()), ("amounts", pa.binary())]
)
RANK_SCHEMA = pa.schema([("node", pa.int64()), ("importance", pa.float64())])

# `pool` and `source` index into the block's nodes. Links with the same target share a `slot`.
_RECORD_DTYPES = {
    "nodes": [("node", "<i8"), ("pool", "<i4"), ("start", "<f8"), ("is_home", "?")],
    "links": [("source", "<i4"), ("slot", "<i4"), ("share", "<f8")],
    "outbox": [("slot", "<i4"), ("block", "<i4")],
}


def _serialize_records(column: str, *fields: np.ndarray) -> bytes:
    return np.rec.fromarrays(fields, dtype=_RECORD_DTYPES[column]).tobytes()


def _deserialize_records(block: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(
        block[column].drop_null()[0].as_buffer(), _RECORD_DTYPES[column]
    )


def _build_outgoing_rows(
    block: pa.Table, receivers: np.ndarray, column: str, items: np.ndarray
) -> list[dict]:
    """Build one row per receiver with its items serialized in `column`. Requires sorted receivers."""
    sender = block["block"][0].as_py()
    offsets = np.flatnonzero(np.diff(receivers, prepend=-1))
    return [
        {"block": int(receiver), "sender": sender, column: chunk.tobytes()}
        for receiver, chunk in zip(receivers[offsets], np.split(items, offsets[1:]))
    ]


def _read_incoming_items(table: pa.Table, column: str, dtype: str) -> np.ndarray:
    ordered = table.select(["sender", column]).drop_null().sort_by("sender")
    return np.frombuffer(b"".join(ordered[column].to_pylist()), dtype)


def pack_block(nodes: pa.Table, links: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize one block into `BLOCK_SCHEMA` rows. Indices are independent of input row order.

    `nodes` has columns `(block, node, pool, start, is_home, per_link, to_pool)` and includes the
    pool nodes. `links` has columns `(source, target, n, target_slices)`.
    """
    nodes = nodes.sort_by("node")
    node, pool, initial_rank, is_home, link_weight, pool_weight = (
        nodes[name].to_numpy()
        for name in ("node", "pool", "start", "is_home", "per_link", "to_pool")
    )
    source = np.flatnonzero(is_home)
    target = pool[source]
    weight = pool_weight[source]
    n_slices = np.full(len(source), n_blocks)
    if links.num_rows:
        link_sources = np.searchsorted(node, links["source"].to_numpy())
        source = np.r_[source, link_sources]
        target = np.r_[target, links["target"].to_numpy()]
        weight = np.r_[weight, link_weight[link_sources] * links["n"].to_numpy()]
        n_slices = np.r_[n_slices, links["target_slices"].to_numpy()]

    order = np.lexsort((source, target))
    targets, first_indices, slot = np.unique(
        target[order], return_index=True, return_inverse=True
    )
    outbox_slots = np.repeat(np.arange(len(targets)), n_slices[order][first_indices])
    slice_index = np.arange(len(outbox_slots)) - np.searchsorted(
        outbox_slots, outbox_slots
    )
    receivers = (targets[outbox_slots] % n_blocks + slice_index) % n_blocks
    receiver_order = np.argsort(receivers, kind="stable")
    outbox_slots = outbox_slots[receiver_order]
    receivers = receivers[receiver_order]
    block_row = {
        "block": nodes["block"][0].as_py(),
        "nodes": _serialize_records(
            "nodes", node, np.searchsorted(node, pool), initial_rank, is_home
        ),
        "links": _serialize_records("links", source[order], slot, weight[order]),
        "outbox": _serialize_records("outbox", outbox_slots, receivers),
    }
    address_rows = _build_outgoing_rows(
        nodes, receivers, "addresses", targets[outbox_slots].astype("<i8")
    )
    return pa.Table.from_pylist([block_row, *address_rows], BLOCK_SCHEMA)


def _compute_node_ranks(block: pa.Table, messages: pa.Table | None) -> np.ndarray:
    """Sum the contributions to each node and its pool, using initial ranks if `messages` is None."""
    nodes = _deserialize_records(block, "nodes")
    partial_ranks = nodes["start"]
    if messages is not None:
        target_indices = np.searchsorted(
            nodes["node"], _read_incoming_items(block, "addresses", "<i8")
        )
        partial_ranks = np.bincount(
            target_indices, _read_incoming_items(messages, "amounts", "<f8"), len(nodes)
        )
    return partial_ranks + partial_ranks[nodes["pool"]]


def send(block: pa.Table, messages: pa.Table | None = None) -> pa.Table:
    """Compute a block's outgoing `MESSAGE_SCHEMA` rows from the previous iteration's messages."""
    links = _deserialize_records(block, "links")
    outbox = _deserialize_records(block, "outbox")
    contributions = np.bincount(
        links["slot"],
        _compute_node_ranks(block, messages)[links["source"]] * links["share"],
    )
    rows = _build_outgoing_rows(
        block, outbox["block"], "amounts", contributions[outbox["slot"]].astype("<f8")
    )
    return pa.Table.from_pylist(rows, MESSAGE_SCHEMA)


def values(block: pa.Table, messages: pa.Table | None = None) -> pa.Table:
    """Return `RANK_SCHEMA` rows for the resources whose first slice is in this block."""
    nodes = _deserialize_records(block, "nodes")
    is_home = nodes["is_home"]
    return pa.table(
        [nodes["node"][is_home], _compute_node_ranks(block, messages)[is_home]],
        schema=RANK_SCHEMA,
    )
