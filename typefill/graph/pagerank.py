"""PageRank within each edition."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from typefill.execution.joins import ROWS_PER_SALT_BUCKET, LookupTable, shuffled
from typefill.execution.scratch import ScratchDir, materialize
from typefill.graph import link_blocks
from typefill.graph.numbering import NodeIdMapping
from typefill.operators.profiles import build_endpoints

LINKS_PER_BLOCK = 1_000_000

_STEPS_PER_CHECKPOINT = 5


def _pool_node_id() -> Column:
    """Return the ID of the edition's pool node, which is lower than any resource ID.

    The pool is a virtual node holding the uniform rank added to every resource in the edition.
    """
    return F.xxhash64("lang").bitwiseAND(2**62 - 1).bitwiseOR(-(2**63))


def _assign_block(node_col: str, slice_index: Column, n_blocks: int) -> Column:
    return (
        ((F.pmod(node_col, F.lit(n_blocks)) + slice_index) % n_blocks)
        .cast("int")
        .alias("block")
    )


def _partition_nodes(
    nodes: DataFrame, edition_sizes: LookupTable, n_blocks: int, damping: float
) -> DataFrame:
    """Assign each node slice to a block and compute its outgoing rank weights.

    A resource sends the `damping` fraction of its rank along its links. The remainder, or the full
    rank of a dangling node, is distributed uniformly via the pool, which has a slice in every block.
    """
    size = F.col("size")
    slice_index = F.col("nth_slice")
    pools = edition_sizes.rows.withColumns(
        {"node": _pool_node_id(), "n_slices": F.lit(n_blocks)}
    )
    is_pool = F.col("node") == _pool_node_id()
    teleport_probability = F.when(F.col("out_degree").isNull(), 1.0).otherwise(
        1 - damping
    )
    return (
        edition_sizes.join(nodes, ["lang"])
        .unionByName(pools, allowMissingColumns=True)
        .withColumn("nth_slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)))
        .select(
            _assign_block("node", slice_index, n_blocks),
            "node",
            _pool_node_id().alias("pool"),
            F.when(is_pool, 1 / size).otherwise(0.0).alias("start"),
            (~is_pool & (slice_index == 0)).alias("is_home"),
            F.coalesce(damping / F.col("out_degree"), F.lit(0.0)).alias("per_link"),
            (teleport_probability / size).alias("to_pool"),
        )
    )


def _partition_links(links: DataFrame, hubs: LookupTable, n_blocks: int) -> DataFrame:
    """Count links per `(source, target)` and assign each pair to the block of one source slice."""
    link_counts = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    for endpoint in ("source", "target"):
        joined = hubs.join(
            link_counts.withColumn("node", F.col(endpoint)), ["node"], "left"
        )
        link_counts = joined.select(
            *link_counts.columns,
            F.coalesce("n_slices", F.lit(1)).alias(f"{endpoint}_slices"),
        )
    block = _assign_block(
        "source", F.pmod(F.xxhash64("target"), "source_slices"), n_blocks
    )
    return link_counts.select(block, "source", "target", "n", "target_slices")


def _iterate(
    scratch: ScratchDir, packed_blocks: DataFrame, n_blocks: int, steps: int
) -> DataFrame:
    """Return `(node, importance)` after `steps` iterations, each of which shuffles only messages."""
    cached_blocks = (
        packed_blocks.repartitionById(n_blocks, "block")
        .sortWithinPartitions("block")
        .persist()
    )

    def apply_to_blocks(
        messages: DataFrame | None, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        blocks = cached_blocks.groupBy("block")
        spark_schema = from_arrow_schema(schema)
        if messages is None:
            return blocks.applyInArrow(lambda block: func(block), spark_schema)
        grouped_messages = messages.repartitionById(n_blocks, "block").groupBy("block")
        return blocks.cogroup(grouped_messages).applyInArrow(func, spark_schema)

    try:
        cached_blocks.count()
        messages = None
        for step in range(steps):
            if step and step % _STEPS_PER_CHECKPOINT == 0:
                messages = scratch.keep(messages)
            messages = apply_to_blocks(
                messages, link_blocks.send, link_blocks.MESSAGE_SCHEMA
            )
        return materialize(
            apply_to_blocks(messages, link_blocks.values, link_blocks.RANK_SCHEMA)
        )
    finally:
        cached_blocks.unpersist()


def pagerank(
    edges: DataFrame,
    assertions: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Compute PageRank as `(lang, resource, is_typed, importance)`, summing to 1 per edition.

    Duplicate links and self-loops are counted, and dangling nodes distribute their rank uniformly.
    Each rank is stored as a per-resource component plus the edition's shared pool, so an iteration
    needs one shuffle and no global aggregation. Each task holds one block of about
    `links_per_block` links, and a hub's links are split across several blocks.
    """
    spark = edges.sparkSession
    out_degree = F.col("out_degree")
    node_ids = NodeIdMapping.of(build_endpoints(edges, assertions))
    resources = node_ids.nodes.rows
    links = node_ids.links(edges)
    out_degrees = links.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("out_degree")
    )
    with ScratchDir(spark) as scratch:
        edition_sizes = LookupTable.measure(
            resources.groupBy("lang").agg(F.count("*").alias("size")), scratch
        )
        degrees = scratch.stage(
            resources.select("lang", "node").join(
                shuffled(out_degrees), "node", "left"
            ),
            n_links=F.coalesce(F.sum(out_degree), F.lit(0)),
        )
        n_cores = spark.sparkContext.defaultParallelism
        n_blocks = max(degrees.measures["n_links"] // links_per_block + 1, n_cores)
        links_per_slice = int(
            spark.conf.get(ROWS_PER_SALT_BUCKET[0], str(ROWS_PER_SALT_BUCKET[1]))
        )
        n_slices = F.least(
            F.ceil(F.coalesce(out_degree, F.lit(1)) / links_per_slice), F.lit(n_blocks)
        )
        nodes = degrees.rows.withColumn("n_slices", n_slices)
        hubs = LookupTable.measure(
            nodes.where(n_slices > 1).select("node", "n_slices"), scratch
        )
        packed_blocks = (
            _partition_nodes(nodes, edition_sizes, n_blocks, damping)
            .groupBy("block")
            .cogroup(_partition_links(links, hubs, n_blocks).groupBy("block"))
            .applyInArrow(
                lambda block_nodes, block_links: link_blocks.pack_block(
                    block_nodes, block_links, n_blocks
                ),
                from_arrow_schema(link_blocks.BLOCK_SCHEMA),
            )
        )
        ranks = _iterate(scratch, packed_blocks, n_blocks, steps)
    joined = resources.join(shuffled(ranks), "node")
    return joined.select("lang", "resource", "is_typed", "importance")
