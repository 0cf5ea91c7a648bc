"""Shortest-path distance from each untyped resource to the nearest typed resource.

A label is `(node, hops, nearest_typed)`. A node's best label has the fewest `hops`, with ties
broken by the smallest `nearest_typed`.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import skew_join
from typefill.execution.scratch import ScratchDir, StagedTable
from typefill.graph.chains import resolve_chains
from typefill.graph.numbering import NodeIdMapping, symmetrize_links
from typefill.operators.profiles import build_endpoints
from typefill.vocabulary import RESOURCE_KEY

_LABEL_COLUMNS = ["node", "hops", "nearest_typed"]

_STEPS_BEFORE_SHORTCUTS = 3
_MAX_PARTS = 16
# Maximum arcs per node to extend, averaged over nodes with and without shortcuts.
_NARROW_THRESHOLD = 16


def _drop_arcs_to_labelled(arcs: StagedTable, labelled: DataFrame) -> DataFrame:
    """Drop arcs whose target is already labelled."""
    targets = labelled.select(F.col("node").alias("target"))
    return skew_join(arcs.rows, targets, ["target"], "left_anti", arcs.n_rows)


def _propagate_labels(arcs: StagedTable, labels: DataFrame) -> DataFrame:
    """Propagate labels along `(source, target, length)` arcs, adding `length` to `hops`."""
    source_labels = labels.select(_LABEL_COLUMNS).withColumnRenamed("node", "source")
    return skew_join(arcs.rows, source_labels, ["source"], at_most=arcs.n_rows).select(
        F.col("target").alias("node"),
        (F.col("hops") + F.col("length")).alias("hops"),
        "nearest_typed",
    )


def _shortcut_degree_two_paths(arcs: StagedTable) -> DataFrame:
    """Extend each unit-length arc backwards across consecutive degree-two nodes.

    A degree-two node can only forward labels from its other neighbour, so a label can cross a chain
    of any length in one step. Labelled nodes have no incoming arcs, so they are never skipped.
    """
    degree_two_nodes = (
        arcs.rows.groupBy(F.col("target").alias("middle"))
        .agg(
            F.min("source").alias("a"),
            F.max("source").alias("b"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == 2)
    )

    def make_arc(source_col: str, target_col: str) -> Column:
        return F.struct(
            F.col(source_col).alias("source"), F.col(target_col).alias("target")
        )

    arc_pointers = [
        F.struct(
            make_arc("middle", next_col).alias("node"),
            make_arc(prev_col, "middle").alias("target"),
        )
        for prev_col, next_col in (("a", "b"), ("b", "a"))
    ]
    shortcuts = resolve_chains(
        degree_two_nodes.select(F.inline(F.array(*arc_pointers)))
    ).select("node.*", F.col("last.source").alias("origin"), "hops")
    return arcs.rows.join(shortcuts, ["source", "target"], "left").select(
        F.coalesce("origin", "source").alias("source"),
        "target",
        (F.col("length") + F.coalesce("hops", F.lit(0))).alias("length"),
    )


def _extend_shortcuts(shortcuts: DataFrame, level: int) -> DataFrame:
    """Build the next level of shortcuts, doubling path length and halving the sampled sources.

    In narrow regions of the graph, every level has about the same size. Nodes above the fan-out
    threshold get no shortcuts, since they lie in wide regions where paths are already short.
    """
    sample_rate = min(1.0, 2.0 ** (2 - level))
    out_degrees = shortcuts.groupBy("source").count()
    low_fanout_arcs = shortcuts.join(
        out_degrees.filter(F.col("count") * sample_rate <= _NARROW_THRESHOLD),
        "source",
        "left_semi",
    )
    sampled_arcs = low_fanout_arcs.filter(
        F.pmod(F.xxhash64("source"), F.lit(2**40)) < sample_rate * 2**40
    )
    extended_paths = (
        sampled_arcs.toDF("source", "via", "head")
        .join(low_fanout_arcs.toDF("via", "target", "tail"), "via")
        .select("source", "target", F.col("head") + F.col("tail"))
    )
    paths = sampled_arcs.union(extended_paths).filter(
        F.col("source") != F.col("target")
    )
    return paths.groupBy("source", "target").agg(F.min("length").alias("length"))


def _select_best_labels(labels: DataFrame) -> DataFrame:
    best = F.min(F.struct("hops", "nearest_typed")).alias("best")
    return labels.groupBy("node").agg(best).select("node", "best.*")


def _relax(
    scratch: ScratchDir, arcs: StagedTable, initial_labels: DataFrame
) -> DataFrame:
    """Relax arcs until convergence and return the best label for each reachable node.

    Only improved labels are joined and written. Long searches also add progressively longer
    shortcuts. These represent real paths, so they save iterations without changing the result.
    """
    levels = [arcs]
    label_parts = [
        scratch.stage(_select_best_labels(_propagate_labels(arcs, initial_labels)))
    ]
    frontier = label_parts[0]
    rank = F.struct("hops", "nearest_typed")
    for level in count(1 - _STEPS_BEFORE_SHORTCUTS):
        if not frontier.n_rows:
            return _select_best_labels(scratch.together(label_parts))
        if level > 0 and levels[-1].n_rows:
            levels.append(scratch.stage(_extend_shortcuts(levels[-1].rows, level)))
            n_arcs = arcs.n_rows + levels[-1].n_rows
            arcs = replace(arcs, rows=scratch.together(levels), n_rows=n_arcs)
        if len(label_parts) > _MAX_PARTS:
            label_parts = [
                scratch.stage(_select_best_labels(scratch.together(label_parts)))
            ]
        existing_labels = scratch.together(label_parts).select(
            F.col("node").alias("rival"), rank.alias("rank")
        )
        is_dominated = (F.col("node") == F.col("rival")) & (F.col("rank") <= rank)
        candidate_labels = _select_best_labels(_propagate_labels(arcs, frontier.rows))
        frontier = scratch.stage(
            candidate_labels.join(existing_labels, is_dominated, "left_anti")
        )
        label_parts.append(frontier)


def find_nearest_typed(edges: DataFrame, assertions: DataFrame) -> DataFrame:
    """Return `(lang, resource, hops, nearest_typed)` for each untyped resource.

    `hops` and `nearest_typed` are null if no typed resource is reachable. Links are treated as
    undirected. Most untyped resources have a typed neighbour, so those are resolved first and only
    the small remaining subgraph is processed iteratively.
    """
    scratch = ScratchDir(edges.sparkSession)
    node_ids = NodeIdMapping.of(build_endpoints(edges, assertions))
    nodes = node_ids.nodes.rows
    typed_labels = nodes.filter("is_typed").select(
        "node", F.lit(0).alias("hops"), F.col("resource").alias("nearest_typed")
    )
    all_arcs = scratch.stage(symmetrize_links(node_ids.links(edges)).distinct())
    arcs_to_untyped = scratch.stage(
        _drop_arcs_to_labelled(all_arcs, typed_labels).withColumn(
            "length", F.lit(1).cast("long")
        )
    )
    scratch.discard(all_arcs)
    one_hop_labels = scratch.keep(
        _propagate_labels(arcs_to_untyped, typed_labels)
        .groupBy("node", "hops")
        .agg(F.min("nearest_typed").alias("nearest_typed"))
    )
    remaining_arcs = scratch.stage(
        _drop_arcs_to_labelled(arcs_to_untyped, one_hop_labels)
    )
    multi_hop_labels = _relax(
        scratch,
        scratch.stage(_shortcut_degree_two_paths(remaining_arcs)),
        one_hop_labels,
    )
    return (
        nodes.filter(~F.col("is_typed"))
        .join(one_hop_labels.unionByName(multi_hop_labels), "node", "left")
        .select(*RESOURCE_KEY, F.col("hops").cast("int"), "nearest_typed")
    )
