"""Near-duplicate vector detection using an exact similarity join based on the subspace pigeonhole principle.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. A rotation preserves
distances and spreads the variance evenly. If the rotated coordinates are split into m blocks, a matching pair is
within 1/m of that budget in at least one block. Each block is range-joined on a grid and the candidates are verified.

Each vector is close to a large fraction of the grid cells, so grids are built only inside tasks. Vectors are stored
once, in slices of bounded size, and each task reads the two slices it joins (a tile). A pair is counted only in the
first block within budget. Integer quantization makes that check exact, and the budget allows for the rounding error.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    forall,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.columns import uniform
from wardflow.llm.graph import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    group_exact_duplicates,
    assign_node_slice,
)
from wardflow.operators.skew import lookup_join
from wardflow.storage.scratch import checkpoint_with_metrics, stage_to_parquet

BLOCK_WIDTH = 8
# Rotated unit vectors are scaled by this factor and rounded, which makes their squared distances exact in float32.
QUANTIZATION_SCALE = 1024
# Approximate sample size for detecting dense clusters, and the minimum number of sampled vectors per cluster.
CROWD_SAMPLE, MIN_CROWD_SAMPLE = 2000, 10
# Per-task memory limits: number of distances, and number of vector components per slice or candidate pair batch.
_DISTANCES, _COMPONENTS = 2**18, 2**21
# Grid axes are added while the average cell holds at least this many of a slice's vectors.
_HOME_CELL_ROWS = 128


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, cell_rows: int = 8192
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the connected component's minimum id) and ``kept`` for each ``vec_id``.

    Two vectors of the same dimension are linked if and only if their double-precision cosine similarity is at least
    ``threshold``. Null, empty and zero vectors, and those with a null or non-finite component, are never linked.
    Rows are deduplicated by id, keeping the smallest digest. Null ids are dropped, extra columns are ignored, and
    empty input yields empty output. ``cell_rows`` controls task size and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1")
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    digest = when(is_valid, struct(xxhash64(vector), xxhash64(size(vector), vector)))
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"), digest.alias("digest"), vector
    )
    valid_df = vectors.dropna(subset=["id", "digest"])
    (n_distinct,) = valid_df.agg(approx_count_distinct(xxhash64("digest"))).first()
    sample = valid_df.filter(
        uniform(col("digest")) * n_distinct < CROWD_SAMPLE
    ).dropDuplicates(["digest"])
    centres = _find_dense_centres(sample, threshold) if n_distinct >= cell_rows else []

    annotated = vectors.withColumns(
        {
            "length": size(vector),
            "core": _assign_core(vector, digest, centres, threshold),
        }
    )
    duplicates = group_exact_duplicates(annotated.drop("embedding"))
    link_stats = _compute_tile_link_stats(
        _build_slices(duplicates.nodes, valid_df, slice_rows=4 * cell_rows), threshold
    )
    clusters = duplicates.classes(
        link_stats.union(_compute_core_link_stats(duplicates.nodes))
        if centres
        else link_stats
    )
    clusters = clusters.toDF("vec_id", "n_links", "component_id")
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def _build_slices(nodes: DataFrame, vectors: DataFrame, slice_rows: int) -> DataFrame:
    """Stage one row per slice with its ``members``, which all have the same dimension and ``is_core`` flag."""
    group_keys = ["length", "is_core"]
    slice_keys = ["length", "is_core", "slice"]
    nodes = nodes.withColumn("is_core", col("core") >= 0)
    max_rows = least(lit(slice_rows), ceil(_COMPONENTS / col("length")))
    counts = nodes.groupBy(*group_keys).agg(
        ceil(count("*") / max_rows).alias("n_slices")
    )
    counts, metrics = checkpoint_with_metrics(counts, slices=F.sum("n_slices"))
    assigned = lookup_join(nodes, counts, group_keys).withColumn(
        "slice", assign_node_slice("n_slices")
    )
    deduplicated = vectors.withColumnRenamed("id", "node").dropDuplicates(
        ["node", "digest"]
    )
    members = deduplicated.join(assigned, ["node", "digest"]).repartition(
        2 * (metrics["slices"] or 1), *slice_keys
    )
    return stage_to_parquet(
        members.groupBy(*slice_keys).agg(
            collect_list(struct("node", "copies", "embedding")).alias("members")
        )
    )


def _compute_tile_link_stats(slices: DataFrame, threshold: float) -> DataFrame:
    """Compute link stats for same-dimension slice pairs, except core-core pairs, using a shuffle-free cross join."""
    low, high = (struct(f"{side}.is_core", f"{side}.slice") for side in ("low", "high"))
    both_core = least("low.is_core", "high.is_core")
    join_condition = (
        (col("low.length") == col("high.length")) & (low <= high) & ~both_core
    )
    tiles = slices.alias("low").join(
        slices.hint("shuffle_replicate_nl").alias("high"), join_condition
    )
    pairs = tiles.select(
        col("low.members").alias("own"),
        when(low < high, col("high.members")).alias("other"),
    )
    return pairs.mapInArrow(
        partial(_compare_tile_vectors, threshold=threshold), LINK_STATS_SCHEMA
    )


def _assign_core(
    vector: Column, digest: Column, centres: list[np.ndarray], threshold: float
) -> Column:
    """Return the index of the centre whose core contains the vector, or -1 if there is none."""
    if not centres:
        return lit(-1)
    # Cosine of half the threshold angle, plus a margin for rounding error.
    core_threshold = math.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("int")
    def find_core_index(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        cores = np.full(len(vectors), -1, np.int32)
        for length in np.intersect1d(lengths, [len(centre) for centre in centres]):
            rows = np.flatnonzero(lengths == length)
            unit_vectors = _l2_normalise(_to_scaled_matrix(vectors.take(rows)))
            for index, centre in enumerate(centres):
                if len(centre) == length:
                    cores[rows[unit_vectors @ centre >= core_threshold]] = index
        return pa.array(cores)

    return find_core_index(when(digest.isNotNull(), vector))


def _compute_core_link_stats(nodes: DataFrame) -> DataFrame:
    members = nodes.filter("core >= 0").select("core", "node", "copies")
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    # Safe to broadcast: there are fewer cores than sampled vectors.
    return members.join(broadcast(cores), "core").select(
        "node", col("total") - col("copies"), "root"
    )


def _find_dense_centres(sample: DataFrame, threshold: float) -> list[np.ndarray]:
    """Find the centres of dense near-duplicate clusters. The sample affects performance only, never results.

    A cluster's *core* is the set of vectors within half the threshold angle of its centre. They are all linked to
    each other and never to another core, because centres are more than twice the threshold angle apart.
    """
    centres: list[np.ndarray] = []
    max_cosine = math.cos(2 * math.acos(threshold))
    for batch in sample.select("embedding").toArrow().combine_chunks().to_batches():
        for _, group in _group_by_dimension(batch):
            unit_vectors = _l2_normalise(_to_scaled_matrix(group["embedding"]))
            is_similar = unit_vectors @ unit_vectors.T >= threshold
            for neighbours in is_similar[is_similar.sum(axis=1) >= MIN_CROWD_SAMPLE]:
                (centre,) = _l2_normalise(
                    unit_vectors[neighbours].sum(axis=0, keepdims=True)
                )
                if all(
                    len(other) != len(centre) or other @ centre < max_cosine
                    for other in centres
                ):
                    centres.append(centre)
    return centres


def _compute_block_budget(threshold: float, n_blocks: int) -> int:
    """Return the squared-distance budget per block, allowing each vector a rounding error of 0.5 per coordinate."""
    return math.ceil(
        (
            QUANTIZATION_SCALE * math.sqrt(2 - 2 * threshold)
            + math.sqrt(n_blocks * BLOCK_WIDTH)
        )
        ** 2
        / n_blocks
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaled by powers of two so squaring cannot overflow or underflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])


def _l2_normalise(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = pc.list_value_length(batch["embedding"]).to_numpy()
    return (
        (length, batch.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


@lru_cache(maxsize=1)
def _build_rotation_matrix(length: int) -> np.ndarray:
    padded_length = BLOCK_WIDTH * math.ceil(length / BLOCK_WIDTH)
    return np.linalg.qr(
        np.random.RandomState(0).standard_normal((padded_length, padded_length))
    )[0][:length]


def _range_join(
    points: np.ndarray, n_left: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range-join the first ``n_left`` points with the rest, or self-join them if there are no other points.

    The signs of a point's leading coordinates determine its grid cell. It also probes every cell within ``budget``.
    """
    n_axes = min(BLOCK_WIDTH, (n_left // _HOME_CELL_ROWS).bit_length())
    is_self_join = n_left == len(points)
    bits = 1 << np.arange(n_axes)
    coords = points[:, :n_axes]
    cell_ids = (coords >= 0) @ bits
    probes = np.arange(0 if is_self_join else n_left, len(points))
    # Squared distance to the all-negative cell, and the change from flipping each axis to positive.
    base_dist = (np.maximum(coords[probes], 0) ** 2).sum(axis=1)
    deltas = (-coords * np.abs(coords))[probes].T.copy()
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    ones = np.ones((len(points), 1), np.float32)
    left = np.hstack((-2 * points, sq_norms, ones))
    right = np.hstack((points, ones, sq_norms))
    for cell in np.unique(cell_ids[:n_left]):
        in_range = base_dist + (cell & bits > 0).astype(np.float32) @ deltas <= budget
        candidates = probes[in_range & (cell_ids <= cell) if is_self_join else in_range]
        members = np.flatnonzero(cell_ids[:n_left] == cell)
        cell_matrix, chunk_size = left[members].T.copy(), max(
            1, _DISTANCES // len(members)
        )
        for chunk in (
            candidates[start : start + chunk_size]
            for start in range(0, len(candidates), chunk_size)
        ):
            row, column = np.divmod(
                np.flatnonzero(right.take(chunk, 0) @ cell_matrix <= budget),
                len(members),
            )
            left_idx, right_idx = members[column], chunk[row]
            is_canonical_pair = (cell_ids[right_idx] != cell) | (left_idx < right_idx)
            yield left_idx[is_canonical_pair], right_idx[is_canonical_pair]


def _compare_tile_vectors(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for left, right in (
        tile
        for batch in batches
        for tile in zip(batch["own"], batch["other"], strict=True)
    ):
        members = (
            pa.concat_arrays([left.values, right.values])
            if right.is_valid
            else left.values
        )
        yield from _tile_links(members, len(left), threshold).to_batches()


def _tile_links(members: pa.StructArray, n_left: int, threshold: float) -> pa.Table:
    values = _to_scaled_matrix(members.field("embedding"))
    norms = np.linalg.norm(values, axis=1)
    codes = np.rint(
        _l2_normalise(values)
        @ (QUANTIZATION_SCALE * _build_rotation_matrix(values.shape[1]))
    ).astype(np.int16)
    codes = codes.reshape(len(members), -1, BLOCK_WIDTH)
    budget = _compute_block_budget(threshold, codes.shape[1])
    chunk_size = max(1, _COMPONENTS // values.shape[1])

    nodes, sort_order, node_idx = np.unique(
        members.field("node").to_numpy(), return_index=True, return_inverse=True
    )
    accumulator = LinkAccumulator(nodes, members.field("copies").to_numpy()[sort_order])
    for block in range(codes.shape[1]):
        for left_idx, right_idx in _range_join(
            codes[:, block].astype(np.float32), n_left, budget
        ):
            for start in range(0, len(left_idx), chunk_size):
                left = left_idx[start : start + chunk_size]
                right = right_idx[start : start + chunk_size]
                dot_products = np.einsum(
                    "ij,ij->i", values.take(left, 0), values.take(right, 0)
                )
                is_similar = dot_products / (norms[left] * norms[right]) >= threshold
                left, right = left[is_similar], right[is_similar]
                prior_sq_diffs = (
                    codes[left, :block].astype(np.int32) - codes[right, :block]
                ) ** 2
                is_first_match = (prior_sq_diffs.sum(axis=2) > budget).all(axis=1)
                if is_first_match.any():
                    accumulator.link(
                        node_idx[left[is_first_match]], node_idx[right[is_first_match]]
                    )
    return accumulator.table()
