"""Cluster similar rows without materializing all pairs in a large group.

Exact duplicates are collapsed into one weighted node. Each group of nodes is compared in tiles of bounded size,
and a tile emits only a link count and one connected node for each node.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.connectivity import find_connected_components, union_pairs
from wardflow.session import shuffle_tasks
from wardflow.storage.scratch import stage_to_parquet

LINK_STATS_SCHEMA = "node long, links long, root long"


class DuplicateGroups(NamedTuple):
    """Exact-duplicate groups: ``members`` maps each distinct ``id`` to its ``digest``.

    ``nodes`` has one row per digest, where ``node`` is the group's minimum id and ``copies`` is its size.
    """

    members: DataFrame
    nodes: DataFrame

    def classes(self, link_stats: DataFrame) -> DataFrame:
        """Return ``n_links`` (including exact duplicates) and ``class_id`` (the component's minimum id) per ``id``."""
        link_stats = stage_to_parquet(link_stats)
        counts = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
        linked = self.nodes.join(counts, "node", "left").join(
            find_connected_components(link_stats), "node", "left"
        )
        n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
        by_digest = linked.select(
            "digest", n_links, coalesce("root", "node").alias("root")
        ).filter("n_links > 0")
        return self.members.join(by_digest, "digest", "left").select(
            "id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("root", "id").alias("class_id"),
        )


def group_exact_duplicates(df: DataFrame) -> DuplicateGroups:
    """Group rows by ``digest``, which must determine every other column except ``id``.

    Null digests never match, and null ids are dropped. A duplicated id keeps its smallest digest.
    """
    valid_df = df.filter(col("id").isNotNull())
    content = struct(
        "digest", *(name for name in df.columns if name not in ("id", "digest"))
    )
    deduplicated = (
        valid_df.filter(col("digest").isNotNull())
        .groupBy("id")
        .agg(F.min(content).alias("content"))
    )
    nodes = deduplicated.groupBy("content.digest").agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("content").alias("content"),
    )
    members = valid_df.groupBy("id").agg(F.min("digest").alias("digest"))
    return DuplicateGroups(
        members, stage_to_parquet(nodes.select("node", "copies", "content.*"))
    )


def assign_node_slice(n_slices: Column | str) -> Column:
    return pmod(xxhash64("node"), n_slices)


def group_into_tiles(df: DataFrame, group_keys: Sequence[str]) -> GroupedData:
    """Group rows into tiles, each pairing a ``low`` and a ``high`` ``slice`` of the same group.

    A group has ``inner`` slices for its ``is_core`` rows and ``outer`` slices for the rest. Core rows need no
    comparison with each other. Every other pair in a group maps to exactly one tile, identified by its two slices.
    """
    is_core = col("is_core")
    n_outer = col("outer")
    slice_id = when(is_core, n_outer + assign_node_slice("inner")).otherwise(
        assign_node_slice(n_outer)
    )
    n_tiles = when(is_core, n_outer).otherwise(n_outer + col("inner"))
    sliced = df.filter(n_tiles > 0).withColumn("slice", slice_id)
    replicated = sliced.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
    tiled = replicated.withColumns(
        {"low": least("slice", "other"), "high": greatest("slice", "other")}
    )
    tile_keys = *group_keys, "low", "high"
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    return (
        tiled.drop("other")
        .repartition(shuffle_tasks(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


class LinkAccumulator:
    """Accumulate the links found in one task as per-node counts and a spanning forest."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        """``nodes`` must be sorted in ascending order so that each tree's first node has its minimum id."""
        self.nodes, self.copies = nodes, copies
        self.links = np.zeros(len(nodes), np.int64)
        self.roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between node indices. Each unordered pair must be passed at most once."""
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        self.roots = union_pairs(self.roots, left, right)

    def columns(self) -> dict[str, np.ndarray]:
        linked = self.links > 0
        return {
            "node": self.nodes[linked],
            "links": self.links[linked],
            "root": self.nodes[self.roots[linked]],
        }

    def table(self) -> pa.Table:
        return pa.table(self.columns())
