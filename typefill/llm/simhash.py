"""Near-duplicate detection with SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, at least one
segment differs by at most one bit. Each fingerprint is therefore bucketed by every variant of every
segment with one bit masked, and only fingerprints that share a bucket are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from typefill.execution.joins import shuffled, skew_join
from typefill.execution.scratch import ScratchDir, StagedTable, materialize, stage
from typefill.graph.components import connected_components
from typefill.llm.arrays import sizes_to_offsets, concat_ranges
from typefill.llm.selection import document_key, select_one_per_key
from typefill.llm.words import NOT_SPACE, Words
from typefill.llm.workers import MIB, map_batches, map_texts

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Buckets up to the first size use a self-join. Those up to the second are compared within one task,
# which emits only a spanning forest. Larger buckets are split again on their remaining bits.
BUCKET_SIZES = (8, 2048)

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, NOT_SPACE)
    joined = b" ".join(words.data.split())
    byte_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
    shingle_ends = (
        shingle_starts + np.minimum(words.counts, shingle_words)[text_indices]
    )
    bounds = zip(
        byte_offsets[shingle_starts].tolist(), (byte_offsets[shingle_ends] - 1).tolist()
    )
    shingles = [joined[start:end] for start, end in bounds]
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace and only A-Z is case-folded. Text shorter than
    `shingle_words` words forms one shingle. Null text and text with no words have fingerprint 0.
    """
    return map_texts(partial(_simhash_batch, shingle_words), text, "long", 1 * MIB)


def _expand_wildcard_variants(
    members: DataFrame, width: int, n_segments: int
) -> DataFrame:
    """Explode `(bucket, fingerprint, rest)` into one row per one-wildcard variant of each segment.

    Segments are taken from `rest`, which holds the `width` bits not yet used for bucketing. Each
    output row's `rest` has that row's segment removed.
    """
    bounds = [width * segment // n_segments for segment in range(n_segments + 1)]

    def build_mask(start: int, end: int) -> Column:
        return F.lit(np.uint64((1 << end) - (1 << start)).astype(np.int64).item()).cast(
            "long"
        )

    wildcard, rest = F.col("wildcard"), F.col("rest")
    segment = next_rest = F.lit(None)
    for start, end in zip(bounds, bounds[1:]):
        high_bits = F.shiftrightunsigned(
            rest.bitwiseAND(build_mask(end, 64)), end - start
        )
        remainder = rest.bitwiseAND(build_mask(0, start)).bitwiseOR(high_bits)
        segment = F.when(
            wildcard >= start, rest.bitwiseAND(build_mask(start, end))
        ).otherwise(segment)
        next_rest = F.when(wildcard >= start, remainder).otherwise(next_rest)
    variant = segment.bitwiseOR(F.expr("shiftleft(1L, wildcard)"))
    return members.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    ).select(
        F.xxhash64("bucket", wildcard, variant).alias("bucket"),
        "fingerprint",
        next_rest.alias("rest"),
    )


def _find_verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    sources, targets = (
        members.select("bucket", F.col("fingerprint").alias(side))
        for side in ("source", "target")
    )
    source, target = F.col("source"), F.col("target")
    is_match = (source < target) & (
        F.bit_count(source.bitwiseXOR(target)) <= max_distance
    )
    return sources.join(shuffled(targets), "bucket").filter(is_match).drop("bucket")


def _iter_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from the first fingerprint of each connected component to its other members."""
    bits = fingerprints.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        root = int(fingerprints[frontier[0]])
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from zip(repeat(root), fingerprints[frontier].tolist())


def _build_spanning_forests(members: DataFrame, max_distance: int) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in batch["members"]:
                if edges := list(
                    _iter_spanning_edges(bucket.values.to_numpy(), max_distance)
                ):
                    yield pa.record_batch(list(np.array(edges).T), ["source", "target"])

    sorted_members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    buckets = members.groupBy("bucket").agg(sorted_members).select("members")
    return map_batches(buckets, emit_edges, "source long, target long")


def find_connecting_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_sizes: tuple[int, int] = BUCKET_SIZES,
) -> DataFrame:
    """Return `(source, target)` edges that connect distinct near-duplicate fingerprints.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    `bucket_sizes` selects the search strategy for each bucket and does not affect connectivity.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be from 0 to 15 bits.")
    (join_limit, task_limit), n_segments = bucket_sizes, max_distance // 2 + 1
    size = F.col("count")
    fingerprint = F.col("fingerprint")
    pending = fingerprints.select(
        F.lit(0).alias("bucket"), fingerprint, fingerprint.alias("rest")
    )
    width, edges = 64, []
    with ScratchDir(fingerprints.sparkSession) as scratch:
        while pending is not None:
            variants = _expand_wildcard_variants(pending, width, n_segments)
            collisions = variants.groupBy("bucket").count().filter(size > 1)
            members = scratch.stage(
                variants.join(shuffled(collisions), "bucket"), largest=F.max(size)
            )
            max_size = members.measures["largest"] or 0
            width -= width // n_segments
            # With too few bits left to split on, a bucket's members differ in only a few wildcards.
            limit = task_limit if width >= n_segments else max(task_limit, max_size)
            edges.append(
                _find_verified_pairs(
                    members.rows.filter(size <= join_limit), max_distance
                )
            )
            if max_size > join_limit:
                medium_buckets = members.rows.filter(
                    size.between(join_limit + 1, limit)
                )
                edges.append(_build_spanning_forests(medium_buckets, max_distance))
            pending = (
                members.rows.filter(size > limit).drop("count")
                if max_size > limit
                else None
            )
        return materialize(reduce(DataFrame.unionByName, edges).distinct())


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, key: Column, text: str
) -> DataFrame:
    return docs.select(
        key.alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> StagedTable:
    """Return one row per distinct fingerprint with its smallest document key and its component."""
    deduped = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    nodes = deduped.withColumn("node", F.col("fingerprint"))
    return stage(
        connected_components(nodes, find_connecting_edges(deduped, max_distance)).drop(
            "node"
        )
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are
    deduplicated before the search, so any number of copies costs the same as one document. Null
    texts and texts with no words share fingerprint 0. Duplicate rows are preserved, and
    `component_id` is null only if every id in the component is null. Extra columns are ignored.
    """
    key = document_key(id_column, text_column)
    fingerprints = stage(_compute_fingerprints(docs, shingle_words, key, text_column))
    clusters = _cluster_fingerprints(fingerprints.rows, max_distance)
    component_ids = clusters.rows.groupBy("component").agg(
        F.min("key.id").alias("component_id")
    )
    join = partial(skew_join, may_broadcast=False)
    labeled = join(
        clusters.rows.drop("key"), component_ids, ["component"], at_most=clusters.n_rows
    )
    grouped = join(
        fingerprints.rows, labeled, ["fingerprint"], at_most=fingerprints.n_rows
    )
    return grouped.select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, choosing the smallest id."""
    key = document_key(id_column, text_column)
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words, key, text_column), max_distance
    )
    canonical_keys = (
        clusters.rows.groupBy("component").agg(F.min("key")).drop("component")
    )
    return select_one_per_key(docs, key, canonical_keys)
