"""Map IRIs to numeric node IDs so that iterations shuffle only eight bytes per resource."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.scratch import StagedTable, stage
from typefill.operators.rows import filter_complete_edges
from typefill.vocabulary import RESOURCE_KEY

HASH_BITS = 63


def _hash_resource(lang: str, resource: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(lang, resource), 64 - HASH_BITS)


@dataclass(frozen=True)
class NodeIdMapping:
    """Mapping from each `(lang, resource)` pair to a unique `node` ID.

    IDs are hashes, so links can be mapped without a shuffle or a join with the resources. About a
    thousand out of a hundred billion resources have a hash collision; those get unique negative
    IDs, which are resolved through a lookup table.
    """

    nodes: StagedTable
    exceptions: LookupTable | None

    @classmethod
    def of(cls, resources: DataFrame) -> NodeIdMapping:
        """Assign node IDs to distinct `(lang, resource)` rows, preserving their other columns."""
        has_collision = F.count("*").over(Window.partitionBy("hash")) > 1
        fallback_id = F.when(F.col("collides"), -1 - F.monotonically_increasing_id())
        has_fallback_id = F.col("node") < 0
        nodes = stage(
            resources.withColumn("hash", _hash_resource(*RESOURCE_KEY))
            .withColumn("collides", has_collision)
            .select(
                *resources.columns, fallback_id.otherwise(F.col("hash")).alias("node")
            ),
            n_exceptions=F.count_if(has_fallback_id),
        )
        if not nodes.measures["n_exceptions"]:
            return cls(nodes, None)
        return cls(
            nodes,
            LookupTable.measure(
                nodes.rows.filter(has_fallback_id).select(*RESOURCE_KEY, "node")
            ),
        )

    def number(self, rows: DataFrame, lang: str, resource: str, name: str) -> DataFrame:
        """Add the column `name` with the node ID for the given `lang` and `resource` columns."""
        if self.exceptions is None:
            return rows.withColumn(name, _hash_resource(lang, resource))
        fallback_ids = self.exceptions.reduced(lambda df: df.toDF(lang, resource, name))
        joined = fallback_ids.join(rows, [lang, resource], "left")
        return joined.withColumn(name, F.coalesce(name, _hash_resource(lang, resource)))

    def links(self, edges: DataFrame) -> DataFrame:
        """Return `(lang, source, target)` for each complete edge, with node IDs as endpoints."""
        with_source_id = self.number(
            filter_complete_edges(edges), "lang", "subject", "source"
        )
        with_both_ids = self.number(with_source_id, "lang", "object", "target")
        return with_both_ids.select("lang", "source", "target")


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each `(source, target)` link in both directions, excluding self-loops."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    without_self_loops = links.filter(F.col("source") != F.col("target"))
    return without_self_loops.select(F.inline(F.array(forward, backward)))
