"""Connected components, plus the component summary and identity cluster reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import shuffled, skew_join
from typefill.execution.scratch import ScratchDir, StagedTable, materialize
from typefill.graph.numbering import NodeIdMapping, symmetrize_links
from typefill.operators.languages import OTHER_RESOURCE, filter_complete_links
from typefill.operators.profiles import build_endpoints
from typefill.vocabulary import RESOURCE_KEY

# Disable broadcasts: these tables scale with the graph, and broadcasts accumulate over iterations.
_shuffle_join = partial(skew_join, may_broadcast=False)


def _to_undirected(links: DataFrame) -> DataFrame:
    ordered = links.filter(F.col("source") != F.col("target")).select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return ordered.distinct()


def _remap_groups(groups: StagedTable, parent_groups: DataFrame) -> DataFrame:
    """Return `(node, group)` with each group replaced by its parent group, if it has one."""
    joined = _shuffle_join(
        groups.rows,
        parent_groups.toDF("group", "outer"),
        ["group"],
        "left",
        groups.n_rows,
    )
    return joined.select("node", F.coalesce("outer", "group").alias("group"))


def _assign_groups(scratch: ScratchDir, links: DataFrame, seed: int) -> StagedTable:
    """Return `(node, group)`, where the group ID is a representative node near all its members.

    Each node gets a pseudorandom priority and selects the neighbour with the lowest value. Its
    representative is that neighbour or that neighbour's own selection, whichever has the lower
    value. A star therefore contracts to one group regardless of its hub's priority, and a chain
    shrinks to less than half its length.
    """

    def random_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_neighbours = scratch.stage(
        symmetrize_links(links)
        .groupBy(F.col("source").alias("node"))
        .agg(F.min_by("target", random_priority("target")).alias("pick"))
    )
    joined = _shuffle_join(
        min_neighbours.rows,
        min_neighbours.rows.toDF("pick", "next"),
        ["pick"],
        at_most=min_neighbours.n_rows,
    )
    group = F.when(
        random_priority("next") < random_priority("pick"), F.col("next")
    ).otherwise(F.col("pick"))
    groups = scratch.stage(joined.select("node", group.alias("group")))
    scratch.discard(min_neighbours)
    return groups


def _contract_links(links: StagedTable, groups: DataFrame) -> DataFrame:
    """Map link endpoints to their groups, dropping self-loops and duplicates."""
    df = links.rows
    for endpoint in ("source", "target"):
        lookup = groups.toDF(endpoint, f"{endpoint}_group")
        df = _shuffle_join(
            df, lookup, [endpoint], at_most=links.n_rows, keys_from=links.rows
        )
    return _to_undirected(
        df.select("source_group", "target_group").toDF("source", "target")
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a `component` ID shared by all nodes connected via `(source, target)` links.

    Uses randomised contraction: nearby nodes are merged into groups, which become the nodes of a
    smaller graph, until no links remain. Each iteration shrinks the graph by a constant factor, so
    even a single long chain needs only O(log n) iterations.
    """
    with ScratchDir(nodes.sparkSession) as scratch:
        levels: list[StagedTable] = []
        remaining = scratch.stage(_to_undirected(links))
        while remaining.n_rows:
            levels.append(_assign_groups(scratch, remaining.rows, seed=len(levels)))
            previous, remaining = remaining, scratch.stage(
                _contract_links(remaining, levels[-1].rows)
            )
            scratch.discard(previous)
        if not levels:
            return nodes.withColumn("component", F.col("node"))

        components = levels.pop().rows
        for level in reversed(levels):
            components = _remap_groups(level, components)
        components = materialize(components)
    labelled = nodes.join(shuffled(components), "node", "left")
    return labelled.withColumn("component", F.coalesce("group", "node")).drop("group")


def component_summary(edges: DataFrame, assertions: DataFrame) -> DataFrame:
    """Count the resources, typed resources and edges in each connected component of an edition."""
    node_ids = NodeIdMapping.of(build_endpoints(edges, assertions))
    return (
        connected_components(node_ids.nodes.rows, node_ids.links(edges))
        .groupBy("component", "lang")
        .agg(
            F.min("resource").alias("first_resource"),
            F.count("*").alias("n_resources"),
            F.count_if("is_typed").alias("n_typed"),
            (F.sum("degree") / 2).cast("long").alias("n_edges"),
        )
        .drop("component")
    )


def identity_clusters(language_links: DataFrame) -> DataFrame:
    """Assign each linked resource to the cluster of resources declared to be the same entity.

    A cluster with multiple resources from one edition is flagged as a conflict, since at least one
    of its links must be wrong.
    """
    links = filter_complete_links(language_links)
    node_ids = NodeIdMapping.of(
        links.select(RESOURCE_KEY).union(links.select(OTHER_RESOURCE)).distinct()
    )
    links_with_ids = node_ids.number(
        node_ids.number(links, *RESOURCE_KEY, "source"), *OTHER_RESOURCE, "target"
    )
    members = materialize(connected_components(node_ids.nodes.rows, links_with_ids))
    clusters = (
        members.groupBy("component", "lang")
        .agg(F.min("resource").alias("resource"), F.count("*").alias("n"))
        .groupBy("component")
        .agg(
            F.min("lang").alias("cluster_lang"),
            F.min_by("resource", "lang").alias("cluster_resource"),
            F.sum("n").alias("cluster_size"),
            (F.max("n") > 1).alias("has_conflict"),
        )
    )
    joined = skew_join(members, clusters, ["component"], at_most=node_ids.nodes.n_rows)
    return joined.select(*RESOURCE_KEY, *clusters.drop("component").columns)
