"""Byte-level substring deduplication using a suffix array built column by column.

The Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a collection grow by one symbol per
string in each pass (Bauer, Cox and Rosone, 2013; Cox et al., 2016), and each pass rewrites the arrays sequentially.
Indexing whole documents as one collection would take one corpus pass per byte of the longest text. Instead, the
corpus is sharded into short fragments so that equal strings share a shard, and each task builds its own index.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.anchors import SpanDedupConfig, remove_duplicate_spans
from wardflow.llm.batches import (
    byte_symbols,
    get_bytes_and_offsets,
    min_by_group,
    get_parent_indices,
    concat_ranges,
)


class SuffixIndex(NamedTuple):
    """The sorted suffixes of a collection, one per row. Empty suffixes sort first; string index breaks ties."""

    strings: np.ndarray
    offsets: np.ndarray
    # The byte preceding the suffix plus 1, or 0 if the suffix is the whole string.
    bwt: np.ndarray
    # Length in bytes of the longest common prefix with the previous row's suffix.
    lcp: np.ndarray


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 50, anchor_bytes: int = 24
) -> DataFrame:
    """Add ``kept``: UTF-8 ``text`` without the ``min_bytes``-byte spans that also occur under a lower ``doc_id``.

    ``kept`` is binary because a span boundary may split a character. ``removed_spans`` holds the maximal removed
    spans as zero-based, end-exclusive byte offsets. Matching is exact, uses the full input texts and never crosses
    document boundaries. Null text is treated as empty. Rows with the same ID are not deduplicated against each
    other, and rows with a null ID are excluded from matching. Other columns pass through, existing columns with the
    output names are overwritten, and empty input produces empty output. ``anchor_bytes`` controls sharding and does
    not affect the result.
    """
    matcher = partial(_find_repeated_suffixes, window=min_bytes)
    return remove_duplicate_spans(
        documents,
        SpanDedupConfig(byte_symbols, min_bytes, min(anchor_bytes, min_bytes), matcher),
        "kept",
    )


def build_suffix_index(collection: pa.Array) -> SuffixIndex:
    """Build a suffix index over byte strings. Pass j inserts the length-j suffix of every string that has one."""
    data, offsets = get_bytes_and_offsets(collection)
    lengths = np.diff(offsets)
    # Prefix each string with a 0 sentinel so that every suffix has a preceding symbol.
    starts = offsets[:-1] + np.arange(1, len(collection) + 1)
    symbols = np.zeros(
        len(data) + len(collection), np.min_scalar_type(int(data.max(initial=0)) + 1)
    )
    symbols[concat_ranges(starts, lengths)] = data.astype(symbols.dtype) + 1

    positions = (starts + lengths).astype(np.int32)
    bwt, lcp = symbols[positions - 1], np.zeros(
        len(collection), np.min_scalar_type(lengths.max(initial=0))
    )
    is_new = np.ones(len(collection), bool)
    for length in range(lengths.max(initial=0)):
        # Last-to-first (LF) mapping: a stable sort by BWT symbol gives the order of the extended suffixes.
        symbol_order = np.argsort(bwt, kind="stable")[
            np.count_nonzero(lengths <= length) :
        ]
        ranks = np.flatnonzero(is_new[symbol_order])
        prev_lcp, next_lcp = (
            _compute_extended_lcp(bwt, lcp, symbol_order, start_ranks)
            for start_ranks in (ranks - 1, ranks)
        )
        new_rows = len(collection) + ranks
        new_positions = positions[symbol_order[ranks]] - 1

        is_new = np.zeros(len(bwt) + len(new_rows), bool)
        is_new[new_rows] = True
        is_existing = ~is_new
        positions = _insert_values(positions, is_existing, new_rows, new_positions)
        bwt = _insert_values(bwt, is_existing, new_rows, symbols[new_positions - 1])
        lcp = _insert_values(lcp, is_existing, new_rows, prev_lcp)
        has_next = new_rows + 1 < len(lcp)
        lcp[new_rows[has_next] + 1] = next_lcp[has_next]
    string_ids = get_parent_indices(lengths + 1)[positions - 1]
    return SuffixIndex(string_ids, positions - starts[string_ids], bwt, lcp)


def _compute_extended_lcp(
    bwt: np.ndarray, lcp: np.ndarray, symbol_order: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the LCP length between the extended suffix at each given rank and the one at the next rank.

    If both are extended by the same symbol, this is 1 plus the minimum LCP between their current rows.
    """
    rows = symbol_order.take(ranks, mode="clip")
    next_rows = symbol_order.take(ranks + 1, mode="clip")
    matching_pairs = np.flatnonzero((rows < next_rows) & (bwt[rows] == bwt[next_rows]))
    # Sort ranges in descending order so that reduceat does not scan the gaps between them.
    matching_pairs = matching_pairs[np.argsort(-rows[matching_pairs])]
    range_bounds = (
        np.column_stack((rows[matching_pairs], next_rows[matching_pairs])).ravel() + 1
    )
    extended_lcp = np.zeros(len(ranks), lcp.dtype)
    extended_lcp[matching_pairs] = (
        np.minimum.reduceat(np.concatenate((lcp, lcp[:1])), range_bounds)[::2] + 1
    )
    return extended_lcp


def _insert_values(
    column: np.ndarray,
    is_existing: np.ndarray,
    new_rows: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    result = np.empty(len(is_existing), column.dtype)
    result[is_existing], result[new_rows] = column, values
    return result


def _find_repeated_suffixes(
    fragments: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fragment index and offset of each suffix whose first ``window`` bytes occur under a lower ID."""
    index = build_suffix_index(fragments)
    group_ids = np.cumsum(index.lcp.astype(np.int64) < window) - 1
    doc_ids = doc_ids[index.strings]
    is_duplicate = doc_ids > min_by_group(group_ids, doc_ids)[group_ids]
    return index.strings[is_duplicate], index.offsets[is_duplicate]
