"""Resolve pointer chains to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import skew_join
from typefill.execution.scratch import ScratchDir, StagedTable


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve `(node, target)` pointers to `(node, last, hops)`.

    The input must have one row per node; nodes may be of any data type. `last` is the terminal
    node, which has no outgoing pointer. `last` and `hops` are null if the chain enters a cycle.

    Uses pointer jumping: each iteration replaces an unresolved chain's target with that target's
    own target, so a chain of n hops takes about log2(n) iterations. Every finite chain has a
    shorter one as its suffix, so once an iteration resolves no chain, the rest all lead to cycles.
    """
    scratch = ScratchDir(pointers.sparkSession)

    def stage_chains(chains: DataFrame) -> StagedTable:
        return scratch.stage(chains, n_open=F.count_if("is_open"))

    initial_state = {"hops": F.lit(1).cast("long"), "is_open": F.lit(True)}
    chains = stage_chains(pointers.select("node", "target").withColumns(initial_state))
    is_resolved = ~F.col("is_open")
    while n_open := chains.measures["n_open"]:
        successors = chains.rows.toDF(
            "target", "next_target", "next_hops", "next_is_open"
        )
        advanced = skew_join(
            chains.rows.filter("is_open"), successors, ["target"], "left", n_open
        ).select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_is_open", F.lit(False)).alias("is_open"),
        )
        previous, chains = chains, stage_chains(
            advanced.union(chains.rows.filter(is_resolved))
        )
        scratch.discard(previous)
        if chains.measures["n_open"] == n_open:
            break
    return chains.rows.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("last"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )
