"""Connected components using partition-aware star operations (Kiveris et al., 2014; Park et al., 2016).

Nodes are hash-partitioned, and every edge points from a higher ``node`` id to a lower ``root`` id. Within a
partition, a component's nodes point to one local leader, and only the leader points outside the partition. This
avoids skew even when one component holds a third of all nodes. Each step is one shuffle and never increases the
edge count.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    pmod,
    xxhash64,
)

from wardflow.llm.batches import min_by_group, numbered
from wardflow.session import shuffle_tasks
from wardflow.storage.scratch import stage_with_metrics

# Approximate maximum number of edges per partition, used to choose the partition count.
PART_EDGES = 1_000_000
# ``is_open`` marks a change that has not yet propagated to other partitions.
_EDGE_SCHEMA = "node long, root long, is_open boolean"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component. Roots themselves are omitted.

    Edges are undirected (``node``, ``root``) pairs and may be duplicated. Self-loops and null endpoints are ignored.
    """
    edges, metrics = stage_with_metrics(
        edges.select("node", "root").filter("node != root"), edges=count("*")
    )
    if not metrics["edges"]:
        return edges
    n_tasks = shuffle_tasks(edges.sparkSession)
    n_partitions = n_tasks * (1 + metrics["edges"] // (n_tasks * PART_EDGES))
    partition_cols = {
        f"{endpoint}_part": pmod(xxhash64(endpoint), n_partitions).cast("int")
        for endpoint in ("node", "root")
    }

    def apply_by_partition(
        df: DataFrame,
        partition_id: Column,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        keyed_df = df.withColumns(partition_cols).withColumn("part", partition_id)
        return (
            keyed_df.repartitionById(n_tasks, "part")
            .groupBy("part")
            .applyInArrow(func, schema)
        )

    def run_small_star(df: DataFrame) -> DataFrame:
        return apply_by_partition(
            df, col("node_part"), _small_star, f"{_EDGE_SCHEMA}, least long"
        )

    def run_large_star(df: DataFrame) -> DataFrame:
        return apply_by_partition(
            df,
            explode(array_distinct(array(*partition_cols))),
            _large_star,
            _EDGE_SCHEMA,
        )

    stars_df = run_small_star(edges.mapInArrow(_build_stars_per_batch, _EDGE_SCHEMA))
    while True:
        stars_df = run_small_star(run_large_star(stars_df.select("node", "root")))
        stars_df, metrics = stage_with_metrics(stars_df, open=count_if("is_open"))
        if not metrics["open"]:
            return stars_df.select("node", col("least").alias("root"))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the index pairs and return an updated copy of ``roots``, which maps each index to its set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = _compress_paths(roots)
    return roots


def _compress_paths(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _index_endpoints(
    edges: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids, and the indices of each edge's node and root in that array."""
    ids, indices = np.unique(
        np.concatenate((edges["node"].to_numpy(), edges["root"].to_numpy())),
        return_inverse=True,
    )
    return ids, *np.split(indices, 2)


def _build_stars_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each node to at most one outgoing edge per batch, so high-degree nodes do not skew a partition."""
    for batch in batches:
        ids, nodes, roots = _index_endpoints(batch)
        root_ids = ids[union_pairs(np.arange(len(ids)), nodes, roots)]
        yield pa.record_batch(
            {"node": ids, "root": root_ids, "is_open": np.ones(len(ids), bool)}
        ).filter(ids != root_ids)


def _small_star(edges: pa.Table) -> pa.Table:
    """Union one partition's outgoing edges, linking nodes to their leader and leaders to the minimum id (``least``).

    A node that had only incoming edges and gains an outgoing one is marked open, since other partitions may still
    point to it.
    """
    ids, nodes, roots = _index_endpoints(edges)
    indices = np.arange(len(ids))
    partition_ids = np.zeros(len(ids), np.int64)
    partition_ids[nodes], partition_ids[roots] = (
        edges["node_part"].to_numpy(),
        edges["root_part"].to_numpy(),
    )
    component_roots = union_pairs(indices, nodes, roots)
    group_ids, _ = numbered(partition_ids * len(ids) + component_roots)
    leaders = min_by_group(group_ids, indices)[group_ids]

    is_open = np.bincount(nodes, minlength=len(ids)) == 0
    is_open[nodes[edges["is_open"].to_numpy()]] = True
    targets = np.where(leaders == indices, component_roots, leaders)
    return pa.table(
        {
            "node": ids,
            "root": ids[targets],
            "is_open": is_open,
            "least": ids[component_roots],
        }
    ).filter(component_roots < indices)


def _large_star(edges: pa.Table) -> pa.Table:
    """Return one partition's incoming edges, redirecting cross-partition edges to their lowest locally known ancestor."""
    ids, nodes, roots = _index_endpoints(edges)
    is_local_node, is_local_root = (
        edges[name].to_numpy() == edges["part"][0].as_py()
        for name in ("node_part", "root_part")
    )
    parents = np.arange(len(ids))
    np.minimum.at(parents, nodes[is_local_node], roots[is_local_node])
    targets = np.where(is_local_node, roots, _compress_paths(parents)[roots])
    return pa.table(
        {"node": ids[nodes], "root": ids[targets], "is_open": targets != roots}
    ).filter(is_local_root)
