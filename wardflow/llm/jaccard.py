"""Near-duplicate text detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set of word shingles is embedded as a fixed number of MinHash tokens. A run buckets all sets by a sampled
token and recursively splits large buckets on further tokens. Small buckets are compared by brute force using
compact sketches. Enough runs are made to reach the target recall for pairs at the threshold. Matching pairs
connect documents into candidate groups, which are then verified with exact Jaccard similarity.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from wardflow.llm.batches import (
    hash_ngrams,
    to_list_array,
    mix64,
    numbered,
    lengths_to_offsets,
    is_run_start,
    get_parent_indices,
    concat_ranges,
    split_batch,
    word_symbols,
)
from wardflow.llm.columns import WORD_PATTERN, uniform, unique_column_name, to_utf8
from wardflow.llm.connectivity import find_connected_components
from wardflow.llm.graph import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    group_exact_duplicates,
    assign_node_slice,
    group_into_tiles,
)
from wardflow.storage.scratch import stage_to_parquet, stage_with_metrics

NUM_MINHASH_TOKENS = 128
# A sketch stores four bits per token. Its similarity estimate has a standard deviation of about 0.04.
SKETCH_BITS = 4 * NUM_MINHASH_TOKENS
SKETCH_MARGIN = 0.15
# A bucket that is still large after this many splits is treated as a single candidate group.
MAX_DEPTH = 6
# Approximate limits on documents and shingles per slice of a candidate group; whichever is reached first applies.
SLICE_DOCUMENTS, SLICE_SHINGLES = 1000, 1_000_000
# Approximate number of members sampled from a large group to choose its consensus shingles by majority vote.
CONSENSUS_SAMPLE_SIZE = 25
_SLICE_BYTES, _SHINGLE_BLOCK = 2**18, 4096


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    small_bucket: int = 1000,
) -> DataFrame:
    """Return ``n_links``, ``class_id`` (the connected component's minimum id) and ``kept`` for each ``doc_id``.

    Two documents are linked if their full-text shingle sets have a Jaccard similarity of at least ``threshold``.
    There are no false positives, and exact duplicates are always linked. A text shorter than a shingle counts as
    one shingle; null and empty texts are never linked. Rows are deduplicated by id, keeping the text with the
    smallest SHA-256. Null ids are dropped, extra columns are ignored, and empty input yields empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0):
        raise ValueError(
            "The threshold and the recall must lie between 0 and 1, and a shingle needs a word"
        )
    texts = documents.select(
        col("doc_id").cast("long"), _text_digest(), to_utf8("text")
    ).toDF("id", "digest", "text")
    sketch_fn = partial(
        _compute_sketches,
        width=shingle_words,
        first_tokens=_count_first_split_tokens(threshold, recall),
    )
    schema = (
        "id long, digest binary, n_shingles long, paths array<long>, sketch array<long>"
    )
    duplicates = group_exact_duplicates(
        stage_to_parquet(texts.mapInArrow(sketch_fn, schema))
    )

    components = find_connected_components(
        _find_candidate_edges(duplicates.nodes, threshold, small_bucket)
    )
    groups = components.union(components.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    candidates = stage_to_parquet(
        duplicates.nodes.drop("paths", "sketch").join(groups, "node")
    )
    clusters = duplicates.classes(
        _compute_exact_links(candidates, texts, threshold, shingle_words)
    )
    clusters = clusters.withColumnRenamed("id", "doc_id")
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per ``cluster_by_jaccard`` cluster and all rows with a null id, preserving the input columns."""
    kept_id_col = unique_column_name(documents, "kept")
    rank_col = unique_column_name(documents, "place")
    kept_ids = (
        cluster_by_jaccard(documents, threshold, shingle_words)
        .filter("kept")
        .select(col("doc_id").alias(kept_id_col))
    )
    representatives = documents.join(
        kept_ids, col("doc_id") == col(kept_id_col), "left_semi"
    )
    id_window = Window.partitionBy("doc_id").orderBy(_text_digest().asc_nulls_last())
    ranked = representatives.withColumn(rank_col, row_number().over(id_window))
    return (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .union(documents.filter(col("doc_id").isNull()))
    )


def count_runs_for_recall(threshold: float, recall: float) -> int:
    """Count the runs needed for a pair at the threshold to collide at ``MAX_DEPTH`` with probability ``recall``."""
    n_draws, p_extra_draw = divmod(1 / threshold, 1)
    p_collision = 1.0
    for _ in range(MAX_DEPTH):
        p_miss = 1 - threshold * p_collision
        p_collision = 1 - p_miss**n_draws * (1 - p_extra_draw + p_extra_draw * p_miss)
    return (
        1
        if p_collision >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - p_collision))
    )


def _text_digest() -> Column:
    return when(col("text").rlike(WORD_PATTERN), unhex(sha2("text", 256)))


def _count_first_split_tokens(threshold: float, recall: float) -> int:
    """Count the tokens sampled for the first split across all runs. Tokens are independent, so any subset works."""
    return min(
        NUM_MINHASH_TOKENS,
        math.ceil(count_runs_for_recall(threshold, recall) / threshold),
    )


def _find_candidate_edges(
    nodes: DataFrame, threshold: float, small_bucket: int
) -> DataFrame:
    """Return edges connecting nodes with similar sketches, processing all runs together one level at a time.

    No token can split a dense cluster of near-duplicates, so nodes near a large bucket's centre exit the recursion.
    By the triangle inequality, any node within ``reach`` of one is close enough to the centre to be connected too.
    """
    radius = 1 - threshold
    reach = 1 - threshold + SKETCH_MARGIN
    distance = col("distance")
    random_pivots = (
        F.min(struct(xxhash64("path", "node", lit(seed)), "node", "sketch"))
        for seed in range(3)
    )
    pivots = when(count("*") > small_bucket, array(*random_pivots)).alias("pivots")
    centre_cols = col("pivots")[0]["node"].alias("root"), _distance_from_centre().alias(
        "distance"
    )
    children = explode_outer(when(distance > radius, _extend_paths(threshold)))

    members = nodes.select("node", "sketch", explode("paths").alias("path"))
    small_dfs = []
    edges = []
    for depth in range(1, MAX_DEPTH + 1):
        buckets = (
            members.groupBy("path")
            .agg(count("*").alias("size"), pivots)
            .filter("size > 1")
        )
        buckets, metrics = stage_with_metrics(buckets, large=count("pivots"))
        members = members.join(buckets, "path").select(
            "path", "node", "sketch", *centre_cols
        )
        members = stage_to_parquet(members.withColumn("child", children))
        small_dfs.append(members.filter(distance.isNull()))
        if not metrics["large"]:
            break
        edges.append(
            members.filter(
                distance <= (radius + reach if depth < MAX_DEPTH else math.inf)
            )
        )
        members = members.select("node", "sketch", col("child").alias("path")).dropna(
            subset="path"
        )

    sorted_members = sort_array(collect_list(struct("node", "sketch"))).alias("members")
    small_buckets = (
        reduce(DataFrame.union, small_dfs)
        .groupBy("path")
        .agg(sorted_members)
        .select("members")
    )
    edges.append(
        small_buckets.mapInArrow(
            partial(_compare_sketches_brute_force, reach=reach), "node long, root long"
        )
    )
    return reduce(DataFrame.union, [df.select("node", "root") for df in edges])


def _extend_paths(threshold: float) -> Column:
    """Extend the path with ``1 / threshold`` sampled tokens on average, so a pair at the threshold shares about one.

    Within a bucket, tokens are represented by their sketch bits. Equal tokens have equal bits, so no pair is missed.
    """

    def hash_child_path(draw: Column) -> Column:
        token_idx = pmod(xxhash64("path", draw), NUM_MINHASH_TOKENS).cast("int")
        bits = call_function(
            "shiftright", col("sketch")[shiftright(token_idx, 4)], 4 * (token_idx % 16)
        )
        return xxhash64("path", draw, bits.bitwiseAND(15))

    return transform(
        sequence(lit(1), floor(uniform(col("path")) + 1 / threshold)), hash_child_path
    )


def _distance_from_centre() -> Column:
    """Estimate Jaccard distance to the three pivots' bitwise majority, given unequal tokens share half their bits."""

    def count_bit_diffs(word: Column, word_idx: Column) -> Column:
        first, second, third = (col("pivots")[i]["sketch"][word_idx] for i in range(3))
        majority = first.bitwiseAND(second).bitwiseOR(
            third.bitwiseAND(first.bitwiseOR(second))
        )
        return bit_count(word.bitwiseXOR(majority))

    return (
        2
        * aggregate(
            transform("sketch", count_bit_diffs), lit(0), lambda acc, x: acc + x
        )
        / SKETCH_BITS
    )


def _compute_exact_links(
    candidates: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compute exact link stats within each candidate group.

    A large group's *core* is the set of members within half the distance threshold of its consensus. Jaccard distance
    is a metric, so core members are all linked and only need counting. Tiles compare just the remaining pairs.
    """
    is_core = col("is_core")
    n_slices = col("n_slices")
    sizes = candidates.groupBy("group").agg(
        count("*").alias("size"), _count_slices(lit(True)).alias("n_slices")
    )
    large_groups, metrics = stage_with_metrics(
        sizes.filter(n_slices > 1), groups=count("*")
    )
    members = candidates.join(large_groups, "group", "left").join(
        texts.withColumnRenamed("id", "node"), ["node", "digest"]
    )
    members = members.dropDuplicates(["node", "digest"]).drop("digest")
    columns = "group", "node", "copies", "text", "is_core", "outer", "inner"

    def compare_tiles(df: DataFrame) -> DataFrame:
        return group_into_tiles(df, ["group"]).applyInArrow(
            lambda tile: _tile_links(tile, threshold, width), LINK_STATS_SCHEMA
        )

    def assign_single_slice(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"is_core": lit(False), "outer": lit(1), "inner": lit(0)}
        ).select(*columns)

    if not metrics["groups"]:
        return compare_tiles(assign_single_slice(members))
    members = stage_to_parquet(members)
    large_df = stage_to_parquet(
        _with_core_flag(members.filter(n_slices > 1), (1 - threshold) / 2, width)
    )
    group_stats = large_df.groupBy("group").agg(
        _count_slices(~is_core).alias("outer"),
        _count_slices(is_core).alias("inner"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("root"),
    )
    large_df = large_df.join(stage_to_parquet(group_stats), "group")
    core_links = large_df.filter(is_core).select(
        "node", col("core_copies") - col("copies"), "root"
    )
    return compare_tiles(
        assign_single_slice(members.filter(n_slices.isNull())).union(
            large_df.select(*columns)
        )
    ).union(core_links)


def _count_slices(condition: Column) -> Column:
    """Return an aggregate expression for the number of slices needed for the members matching ``condition``."""
    n_docs = count_if(condition)
    n_shingles = F.sum(when(condition, col("n_shingles")))
    return least(
        ceil(greatest(n_docs / SLICE_DOCUMENTS, n_shingles / SLICE_SHINGLES)), n_docs
    )


def _with_core_flag(df: DataFrame, radius: float, width: int) -> DataFrame:
    """Add ``is_core``. A small sample is replicated to every slice of a group so all compute the same consensus."""
    n_slices = col("n_slices")
    slice_id = assign_node_slice("n_slices")
    is_sampled = uniform(col("group"), col("node")) < least(
        CONSENSUS_SAMPLE_SIZE / col("size"), 1 / n_slices
    )
    target_slices = when(is_sampled, sequence(lit(0), n_slices - 1)).otherwise(
        array(slice_id)
    )
    columns = ["group", "node", "copies", "n_shingles", "text"]
    replicated = df.select(
        "*", is_sampled.alias("is_witness"), explode(target_slices).alias("slice")
    )

    def flag_core_members(members: pa.Table) -> pa.Table:
        is_core = _distances_from_consensus(members, width) <= radius
        return (
            members.select(columns)
            .append_column("is_core", pa.array(is_core))
            .filter(members["is_own"])
        )

    by_slice = replicated.withColumn("is_own", col("slice") == slice_id).groupBy(
        "group", "slice"
    )
    return by_slice.applyInArrow(
        flag_core_members, f"{df.select(columns).schema.toDDL()}, is_core boolean"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all 64-bit shingle hashes and the shingle count per text. Short texts are padded to one shingle."""
    words = word_symbols(texts)
    n_words = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = words.hashes
    counts = np.diff(offsets) - width + 1
    return (
        mix64(hash_ngrams(padded, width)[concat_ranges(offsets[:-1], counts)]),
        counts,
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int, first_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's MinHash sketch and the tokens used as its ``paths`` for the first split."""
    permutations = mix64(
        np.arange(1, NUM_MINHASH_TOKENS + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for batch in filter(len, batches):
        sizes, minhashes = [], []
        for chunk in split_batch(batch, _SLICE_BYTES):
            shingles, counts = _hash_shingles(chunk["text"], width)
            starts = lengths_to_offsets(counts)[:-1]
            sizes.append(counts)
            minhashes.append(
                np.stack(
                    [
                        np.minimum.reduceat(shingles * factor, starts)
                        for factor in permutations
                    ],
                    axis=1,
                )
            )
        tokens = mix64(np.concatenate(minhashes))
        rows = np.arange(len(batch) + 1)
        nibbles = (tokens.ravel() >> np.uint64(60)).astype(np.uint8)
        columns = {
            "n_shingles": np.concatenate(sizes),
            "paths": to_list_array(
                tokens[:, :first_tokens].ravel().view(np.int64), rows * first_tokens
            ),
            "sketch": to_list_array(
                (nibbles[::2] << 4 | nibbles[1::2]).view(np.int64),
                rows * (SKETCH_BITS // 64),
            ),
        }
        yield pa.record_batch({"id": batch["id"], "digest": batch["digest"]} | columns)


def _compare_sketches_brute_force(
    batches: Iterable[pa.RecordBatch], reach: float
) -> Iterator[pa.RecordBatch]:
    """Compare all sketches in each small bucket and yield a spanning forest of the pairs within distance ``reach``."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        sketches = (
            members.field("sketch")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SKETCH_BITS // 64)
        )
        roots = nodes.copy()
        for start, end in pairwise(
            lengths_to_offsets(pc.list_value_length(batch["members"]).to_numpy())
        ):
            bucket = sketches[start:end]
            accumulator = LinkAccumulator(
                nodes[start:end], np.ones(end - start, np.int64)
            )
            hamming_distances = np.bitwise_count(bucket[:, None] ^ bucket).sum(axis=2)
            accumulator.link(
                *np.nonzero(np.tril(2 * hamming_distances <= reach * SKETCH_BITS, -1))
            )
            roots[start:end] = accumulator.nodes[accumulator.roots]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _build_shingle_incidence(
    members: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, row index) pairs as two arrays. Shingle ids are local to ``members``."""
    parts = (
        _hash_shingles(chunk["text"], width)
        for batch in members.to_batches()
        for chunk in split_batch(batch, _SLICE_BYTES)
    )
    hashes, counts = map(np.concatenate, zip(*parts, strict=True))
    pairs = np.sort(numbered(hashes)[0] * len(members) + get_parent_indices(counts))
    return np.divmod(pairs[is_run_start(pairs)], len(members))


def _distances_from_consensus(members: pa.Table, width: int) -> np.ndarray:
    shingles, rows = _build_shingle_incidence(members, width)
    is_sampled = members["is_witness"].to_numpy()
    in_consensus = 2 * np.bincount(shingles, is_sampled[rows]) > is_sampled.sum()
    intersections = np.bincount(rows, in_consensus[shingles])
    return 1 - intersections / (np.bincount(rows) + in_consensus.sum() - intersections)


def _tile_links(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    """Link a tile's two slices by exact Jaccard similarity, multiplying incidence matrices to count intersections."""
    tile = tile.sort_by("node")
    slice_ids = tile["slice"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(slice_ids == low)
    right = np.flatnonzero(slice_ids == high)

    shingles, rows = _build_shingle_incidence(tile, width)
    sizes = np.bincount(rows)
    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersections = np.zeros((len(left), len(right)))
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _SHINGLE_BLOCK):
        incidence = np.zeros(
            (len(tile), min(_SHINGLE_BLOCK, n_shared - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _SHINGLE_BLOCK)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += incidence[left] @ incidence[right].T

    is_similar = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    left_idx, right_idx = np.nonzero(
        np.tril(is_similar, -1) if low == high else is_similar
    )
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    accumulator.link(left[left_idx], right[right_idx])
    return accumulator.table()
