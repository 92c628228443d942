"""Find and remove duplicate text spans, generating candidates by winnowing (Schleimer et al., 2003).

A window's anchor is the minimum hash of its n-grams, so identical windows have identical anchors. A seed is a
run of adjacent windows with the same anchor, and its fragment is the text they cover. There are two joins:

1. Join on anchors only, shuffling a few bytes per seed. A seed with a unique anchor cannot contain a duplicate.
2. Shard the remaining seeds' fragments by anchor and run a matcher that compares the actual text.

Hashes only select candidates and never determine equality. Duplicates within a batch send a single record to
their key's bucket, which prevents skew. Windows of a hot anchor (one shared by very many documents) are
partitioned individually by their own hash.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    flatten,
    length,
    lit,
    size,
    struct,
    when,
)

from wardflow.llm.batches import (
    SymbolSequence,
    to_binary_array,
    get_bytes_and_offsets,
    hash_ngrams,
    min_by_group,
    to_list_array,
    mix64,
    numbered,
    lengths_to_offsets,
    is_run_start,
    get_parent_indices,
    concat_ranges,
    split_batch,
)
from wardflow.llm.columns import unique_column_name, to_utf8
from wardflow.session import shuffle_tasks
from wardflow.storage.scratch import stage_to_parquet

# Session config: the minimum document count for an anchor to be considered hot.
MIN_HOT_DOCUMENTS = "spark.wardflow.minHotDocuments"
DEFAULT_MIN_HOT_DOCUMENTS = 1000
# Maximum number of hot anchors to broadcast. Any anchor past this limit has under 1 / MAX_HOT_ANCHORS of all seeds.
MAX_HOT_ANCHORS = 100_000
# Target partition sizes: bytes of source text per anchor bucket, and fragments per shard.
BUCKET_BYTES, SHARD_SEEDS = 8 * 2**20, 200_000
# Batches are pre-aggregated in slices, and hashed and matched in chunks that fit the CPU cache.
_SLICE_BYTES, _PIECE_BYTES = 4 * 2**20, 2**17
_PACKED_SCHEMA = "bucket int, records binary"

# A seed is identified by ``doc_id`` and ``number``. ``documents`` is its contribution to the anchor's document count.
_SEED_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("doc_id", "i8"),
        ("number", "i4"),
        ("documents", "i4"),
        ("is_shared", "?"),
    ]
)
# ``checksum`` distinguishes texts that share an id. Known duplicate fragments are shuffled without their bytes.
_FRAGMENT_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("doc_id", "i8"),
        ("checksum", "u4"),
        ("start", "i4"),
        ("length", "i4"),
        ("n_bytes", "i4"),
    ]
)
_SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("checksum", "u4"), ("start", "i4"), ("length", "i4")]
)


class SpanDedupConfig(NamedTuple):
    """Settings that define a duplicate span and how to detect it.

    ``matcher`` takes distinct fragments and the minimum document id of each. It returns the fragment index and
    offset of every window that also occurs in a fragment with a lower document id.
    """

    symbols: Callable[[pa.Array], SymbolSequence]
    window: int
    anchor: int
    matcher: Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]


def remove_duplicate_spans(
    documents: DataFrame, repeats: SpanDedupConfig, output_col: str
) -> DataFrame:
    """Add each text's deduplicated bytes as ``output_col``, and its maximal ``removed_spans`` as symbol offsets.

    ``documents`` is scanned several times and must have a deterministic row order, as a stored table does.
    """
    if not 0 < repeats.anchor <= repeats.window:
        raise ValueError(
            "An anchor must be at least 1 long and no longer than the window"
        )
    doc_id_col = unique_column_name(documents, "doc_id")
    matches_col = unique_column_name(documents, "found")
    spans_df = _find_duplicate_spans(documents, repeats).groupBy(
        col("doc_id").alias(doc_id_col)
    )
    spans_df = spans_df.agg(
        collect_list(struct("checksum", "spans")).alias(matches_col)
    )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = split_batch(
            pa.record_batch({"text": texts, "spans": spans}), 8 * _PIECE_BYTES
        )
        return pa.concat_arrays(
            [
                _remove_spans(repeats.symbols(chunk["text"]), chunk["spans"])
                for chunk in chunks
            ]
        )

    text_spans = flatten(
        F.filter(
            matches_col, lambda entry: entry["checksum"] == crc32(to_utf8("text"))
        )["spans"]
    )
    joined_df = documents.join(spans_df, col("doc_id") == col(doc_id_col), "left")
    joined_df = joined_df.withColumn(
        "removed_spans", coalesce(text_spans, array())
    ).drop(doc_id_col, matches_col)
    has_duplicates = size("removed_spans") > 0
    deduplicated = remove_spans_udf.asNondeterministic()(
        when(has_duplicates, to_utf8("text")), "removed_spans"
    )
    return joined_df.withColumn(
        output_col, when(has_duplicates, deduplicated).otherwise(to_utf8("text"))
    )


def total_span_length(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _find_duplicate_spans(documents: DataFrame, repeats: SpanDedupConfig) -> DataFrame:
    """Return one row of ``doc_id``, ``checksum`` and maximal ``spans`` for each text with duplicate spans."""
    spark = documents.sparkSession
    n_tasks = shuffle_tasks(spark)
    min_hot = int(spark.conf.get(MIN_HOT_DOCUMENTS, str(DEFAULT_MIN_HOT_DOCUMENTS)))

    def apply_by_bucket(
        df: DataFrame,
        func: Callable[[pa.Table], pa.RecordBatch],
        schema: str = _PACKED_SCHEMA,
    ) -> DataFrame:
        grouped = df.repartitionById(n_tasks, "bucket").groupBy("bucket")
        return grouped.applyInArrow(lambda bucket: pa.table(func(bucket)), schema)

    texts_df = documents.select(
        col("doc_id").cast("long"), to_utf8("text").alias("text")
    ).dropna(subset="doc_id")
    n_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    buckets = n_tasks * (1 + n_bytes // (n_tasks * BUCKET_BYTES))
    seeds_df = texts_df.mapInArrow(
        partial(_partition_seeds, repeats=repeats, buckets=buckets), _PACKED_SCHEMA
    )
    shared_df = apply_by_bucket(
        seeds_df, partial(_find_shared_seeds, min_hot=min_hot, buckets=buckets)
    )
    shared_df = stage_to_parquet(
        apply_by_bucket(
            shared_df,
            _group_seeds_by_document,
            "id long, numbers array<int>, key long, documents int",
        )
    )

    seed_numbers_df = shared_df.filter(col("documents") == 0).select("id", "numbers")
    n_seeds = seed_numbers_df.agg(F.sum(size("numbers"))).first()[0] or 0
    shards = n_tasks * (1 + n_seeds // (n_tasks * SHARD_SEEDS))
    hot_keys = shared_df.filter(col("documents") > n_seeds / shards / 4).orderBy(
        desc("documents"), "key"
    )
    hot_keys = (
        hot_keys.limit(MAX_HOT_ANCHORS)
        .select("key")
        .toArrow()["key"]
        .to_numpy()
        .astype(np.uint32)
    )

    # Use the same join as ``remove_duplicate_spans`` so Spark can reuse the shuffle of the texts.
    joined_df = documents.select("doc_id", "text").join(
        seed_numbers_df, col("doc_id") == col("id"), "left"
    )
    # A record's partition depends on the other rows in its batch, so row order must be deterministic across retries.
    joined_df = joined_df.sortWithinPartitions("doc_id")
    text = when(col("id").isNotNull(), to_utf8("text"))
    joined_df = joined_df.select(
        "id", crc32(text).alias("checksum"), text.alias("text"), "numbers"
    )
    partition_func = partial(
        _partition_fragments, repeats=repeats, shards=shards, hot=hot_keys
    )
    fragments_df = joined_df.mapInArrow(
        partition_func, f"{_PACKED_SCHEMA}, texts binary"
    )
    spans_df = apply_by_bucket(
        fragments_df, partial(_match_fragments, repeats=repeats, buckets=buckets)
    )
    return apply_by_bucket(
        spans_df,
        _merge_spans_by_text,
        "doc_id long, checksum long, spans array<struct<start: int, end: int>>",
    )


def _winnow(
    symbols: SymbolSequence, repeats: SpanDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's text index, first window position, window count and anchor hash, in text order."""
    ngrams_per_window = repeats.window - repeats.anchor + 1
    min_hashes = hash_ngrams(symbols.hashes, repeats.anchor)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    text_starts = symbols.bounds[:-1]
    window_stops = symbols.bounds[1:] - repeats.window + 1
    is_boundary = np.append(is_run_start(min_hashes), True)
    is_boundary[text_starts[text_starts < window_stops]] = is_boundary[
        window_stops[text_starts < window_stops]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = get_parent_indices(
        np.diff(np.searchsorted(boundaries[:-1], symbols.bounds))
    )
    # Drop windows that span two texts. Periodic text produces long runs of one anchor, which split into several seeds.
    seeds_per_run = np.where(
        boundaries[:-1] < window_stops[text_idx],
        -(-np.diff(boundaries) // ngrams_per_window),
        0,
    )
    run_idx = get_parent_indices(seeds_per_run)
    starts = boundaries[run_idx] + ngrams_per_window * concat_ranges(
        np.zeros_like(seeds_per_run), seeds_per_run
    )
    return (
        text_idx[run_idx],
        starts,
        np.minimum(boundaries[run_idx + 1] - starts, ngrams_per_window),
        mix64(min_hashes[starts]),
    )


def _partition_seeds(
    batches: Iterable[pa.RecordBatch], repeats: SpanDedupConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    def extract_seeds(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_idx, _, _, keys = _winnow(repeats.symbols(chunk["text"]), repeats)
        counts = np.bincount(text_idx)
        return (
            keys,
            chunk["doc_id"].to_numpy()[text_idx],
            concat_ranges(np.zeros_like(counts), counts),
        )

    for batch_slice in (
        batch_slice
        for batch in batches
        for batch_slice in split_batch(batch, _SLICE_BYTES)
    ):
        keys, doc_ids, seed_numbers = map(
            np.concatenate,
            zip(
                *map(extract_seeds, split_batch(batch_slice, _PIECE_BYTES)), strict=True
            ),
        )
        anchor_idx, _ = numbered(keys)
        is_shared = np.bincount(anchor_idx)[anchor_idx] > 1
        shared_order = np.flatnonzero(is_shared)[
            np.argsort(anchor_idx[is_shared], kind="stable")
        ]
        first_per_doc = shared_order[
            is_run_start(anchor_idx[shared_order], doc_ids[shared_order])
        ]
        first_per_anchor = min_by_group(anchor_idx, np.arange(len(anchor_idx)))
        doc_counts = np.zeros(len(anchor_idx), np.int32)
        doc_counts[first_per_anchor] = np.maximum(
            np.bincount(anchor_idx[first_per_doc], minlength=len(first_per_anchor)), 1
        )
        # Partition only each anchor's first seed by anchor. The rest are known to be shared, so partition by document.
        records = np.rec.fromarrays(
            [keys * (doc_counts > 0), doc_ids, seed_numbers, doc_counts, is_shared],
            _SEED_DTYPE,
        )
        yield _pack_into_buckets(
            records, np.where(doc_counts > 0, keys, _hash_doc_ids(records)), buckets
        )


def _find_shared_seeds(bucket: pa.Table, min_hot: int, buckets: int) -> pa.RecordBatch:
    """Partition shared seeds by document with ``documents`` set to 0, and add a count record per frequent anchor."""
    seeds = _unpack_records(bucket["records"], _SEED_DTYPE)
    anchor_idx, _ = numbered(np.ascontiguousarray(seeds["key"]))
    doc_counts = np.bincount(anchor_idx, seeds["documents"])
    shared = seeds[seeds["is_shared"] | (doc_counts[anchor_idx] > 1)]
    shared["key"] = shared["documents"] = shared["is_shared"] = 0
    frequent = seeds[
        min_by_group(anchor_idx, np.arange(len(seeds)))[doc_counts >= min_hot]
    ]
    frequent["documents"] = np.minimum(
        doc_counts[doc_counts >= min_hot], np.iinfo(np.int32).max
    )
    records = np.concatenate((shared, frequent))
    return _pack_into_buckets(records, _hash_doc_ids(records), buckets)


def _group_seeds_by_document(bucket: pa.Table) -> pa.RecordBatch:
    """Return one row per document with its seed ``numbers``, plus one row per frequent anchor."""
    seeds = _unpack_records(bucket["records"], _SEED_DTYPE)
    seeds = seeds.take(np.lexsort((seeds["doc_id"], seeds["documents"])))
    starts = np.flatnonzero(is_run_start(seeds["doc_id"]) | (seeds["documents"] > 0))
    seed_numbers = to_list_array(
        np.ascontiguousarray(seeds["number"]), np.append(starts, len(seeds))
    )
    columns = [
        seeds["doc_id"][starts],
        seed_numbers,
        seeds["key"][starts].astype(np.int64),
        seeds["documents"][starts],
    ]
    return pa.record_batch(columns, ["id", "numbers", "key", "documents"])


def _partition_fragments(
    batches: Iterable[pa.RecordBatch],
    repeats: SpanDedupConfig,
    shards: int,
    hot: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    def extract_fragments(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        symbols = repeats.symbols(chunk["text"])
        text_idx, starts, n_windows, keys = _select_seeds(
            _winnow(symbols, repeats), chunk["numbers"]
        )
        if (is_hot := np.isin(keys.astype(np.uint32), hot)).any():
            n_fragments = np.where(is_hot, n_windows, 1)
            seed_idx = get_parent_indices(n_fragments)
            starts = concat_ranges(starts, n_fragments)
            text_idx, n_windows = (
                text_idx[seed_idx],
                (n_windows // n_fragments)[seed_idx],
            )
            keys = np.where(
                is_hot[seed_idx],
                mix64(hash_ngrams(symbols.hashes, repeats.window)[starts]),
                keys[seed_idx],
            )
        lengths = n_windows + repeats.window - 1
        n_bytes = symbols.ends[starts + lengths - 1] - symbols.starts[starts]
        text_keys = [chunk[name].to_numpy()[text_idx] for name in ("id", "checksum")]
        records = np.rec.fromarrays(
            [keys, *text_keys, starts - symbols.bounds[text_idx], lengths, n_bytes],
            _FRAGMENT_DTYPE,
        )
        return (
            keys,
            records,
            to_binary_array(
                symbols.data[concat_ranges(symbols.starts[starts], n_bytes)], n_bytes
            ),
        )

    for batch_slice in (
        batch_slice
        for batch in batches
        for batch_slice in split_batch(batch.drop_null(), _SLICE_BYTES)
    ):
        keys, records, texts = zip(
            *map(extract_fragments, split_batch(batch_slice, _PIECE_BYTES)), strict=True
        )
        keys, records, texts = (
            np.concatenate(keys),
            np.concatenate(records),
            pa.concat_arrays(texts),
        )
        fragment_idx, _ = numbered(texts)
        is_duplicate = (
            records["doc_id"]
            > min_by_group(fragment_idx, records["doc_id"])[fragment_idx]
        )
        records["key"][is_duplicate] = records["n_bytes"][is_duplicate] = 0
        partition_keys = np.where(is_duplicate, _hash_doc_ids(records), keys)
        yield _pack_into_buckets(
            records, partition_keys, shards, pc.if_else(is_duplicate, None, texts)
        )


def _select_seeds(
    seeds: tuple[np.ndarray, ...], seed_numbers: pa.Array
) -> tuple[np.ndarray, ...]:
    """Filter each text's seeds to those listed in ``seed_numbers``."""
    counts = np.bincount(seeds[0], minlength=len(seed_numbers))
    text_idx = pc.list_parent_indices(seed_numbers).to_numpy()
    flat_numbers = seed_numbers.flatten().to_numpy()
    is_selected = np.zeros(len(seeds[0]), bool)
    is_selected[
        (lengths_to_offsets(counts)[text_idx] + flat_numbers)[
            flat_numbers < counts[text_idx]
        ]
    ] = True
    return tuple(column[is_selected] for column in seeds)


def _match_fragments(
    shard: pa.Table, repeats: SpanDedupConfig, buckets: int
) -> pa.RecordBatch:
    """Find each fragment's duplicate span. Its windows overlap, so the first and last matches define the span."""
    records = _unpack_records(shard["records"], _FRAGMENT_DTYPE)
    data = np.frombuffer(
        b"".join(map(zstandard.decompress, shard["texts"].to_pylist())), np.uint8
    )
    fragment_idx, fragments = numbered(to_binary_array(data, records["n_bytes"]))
    min_doc_ids = min_by_group(fragment_idx, records["doc_id"])
    keys = min_by_group(fragment_idx, records["key"].astype(np.int64))

    first_match = np.full(len(fragments), np.iinfo(np.int32).max)
    last_match = np.full(len(fragments), -1)
    for candidates in _batch_candidate_fragments(
        keys, pc.binary_length(fragments).to_numpy()
    ):
        match_idx, offsets = repeats.matcher(
            fragments.take(candidates), min_doc_ids[candidates]
        )
        np.minimum.at(first_match, candidates[match_idx], offsets)
        np.maximum.at(last_match, candidates[match_idx], offsets)

    is_duplicate = (records["n_bytes"] == 0) | (
        records["doc_id"] > min_doc_ids[fragment_idx]
    )
    starts = records["start"] + np.where(is_duplicate, 0, first_match[fragment_idx])
    ends = records["start"] + np.where(
        is_duplicate, records["length"], last_match[fragment_idx] + repeats.window
    )
    spans = np.rec.fromarrays(
        [records["doc_id"], records["checksum"], starts, ends - starts], _SPAN_DTYPE
    )[starts < ends]
    return _pack_into_buckets(spans, _hash_doc_ids(spans), buckets)


def _batch_candidate_fragments(
    keys: np.ndarray, n_bytes: np.ndarray
) -> list[np.ndarray]:
    """Return the indices of fragments that share a key with another, in chunks that keep each key together."""
    order = np.argsort(keys)
    order = order[n_bytes[order] > 0]
    is_key_start = is_run_start(keys[order])
    order = order[~(is_key_start & np.append(is_key_start[1:], True))]
    starts = np.flatnonzero(is_run_start(keys[order]))
    return np.split(
        order,
        starts[
            is_run_start(lengths_to_offsets(n_bytes[order])[starts] // _PIECE_BYTES)
        ],
    )[1:]


def _merge_spans_by_text(bucket: pa.Table) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each text."""
    spans = _unpack_records(bucket["records"], _SPAN_DTYPE)
    spans = spans.take(np.lexsort((spans["start"], spans["checksum"], spans["doc_id"])))
    is_text_start = is_run_start(spans["doc_id"], spans["checksum"])
    # Offset each text into a disjoint range so that one running maximum works for all texts.
    base_offsets = np.cumsum(is_text_start) << 32
    max_ends = np.maximum.accumulate(base_offsets + spans["start"] + spans["length"])
    is_span_start = np.append(True, (base_offsets + spans["start"])[1:] > max_ends[:-1])
    ends = (max_ends - base_offsets)[np.roll(is_span_start, -1)].astype(np.int32)
    merged = pa.StructArray.from_arrays(
        [spans["start"][is_span_start], ends], ["start", "end"]
    )
    spans_by_text = to_list_array(
        merged, np.append(np.flatnonzero(is_text_start[is_span_start]), len(merged))
    )
    text_keys = {
        name: spans[name][is_text_start].astype(np.int64)
        for name in ("doc_id", "checksum")
    }
    return pa.record_batch(text_keys | {"spans": spans_by_text})


def _remove_spans(symbols: SymbolSequence, spans: pa.Array) -> pa.Array:
    """Remove each span along with any trailing separator bytes before the next symbol."""
    text_idx = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        spans.flatten().field(name).to_numpy() + symbols.bounds[text_idx]
        for name in ("start", "end")
    )
    byte_starts = symbols.starts[starts]
    n_bytes = (
        np.minimum(
            np.append(symbols.starts, len(symbols.data))[ends],
            symbols.offsets[text_idx + 1],
        )
        - byte_starts
    )
    lengths = np.diff(symbols.offsets) - np.bincount(
        text_idx, n_bytes, len(spans)
    ).astype(np.int64)
    return to_binary_array(
        np.delete(symbols.data, concat_ranges(byte_starts, n_bytes)), lengths
    ).cast(pa.binary())


def _hash_doc_ids(records: np.ndarray) -> np.ndarray:
    return mix64(records["doc_id"].astype(np.uint64))


def _pack_into_buckets(
    records: np.ndarray,
    partition_keys: np.ndarray,
    buckets: int,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    """Serialize records into one row per bucket, transposed into byte planes for better compression."""
    bucket_ids = ((partition_keys >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    groups = [order[start:end] for start, end in pairwise([*starts, len(order)])]
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    compress = zstandard.ZstdCompressor(1).compress
    columns = {
        "bucket": bucket_ids[order[starts]].astype(np.int32),
        "records": pa.array(
            [
                compress(record_bytes.take(group, axis=0).T.tobytes())
                for group in groups
            ],
            pa.binary(),
        ),
    }
    if texts is not None:
        columns["texts"] = pa.array(
            [
                compress(get_bytes_and_offsets(texts.take(group))[0].tobytes())
                for group in groups
            ],
            pa.binary(),
        )
    return pa.record_batch(columns)


def _unpack_records(payloads: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    decompressed = map(zstandard.decompress, payloads.to_pylist())
    planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in decompressed
    ]
    return np.frombuffer(np.hstack(planes).T.tobytes(), dtype)
