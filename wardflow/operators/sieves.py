"""Bounded-size pre-filters that let a scan skip rows a downstream join would drop.

These filters allow false positives but no false negatives, so they must be followed by an exact join.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    get,
    lit,
    shiftright,
    xxhash64,
)

from wardflow.functions.literals import typed_literal

# A Bloom filter uses at least one 64-bit word per key, capped at 8 MB.
MAX_BLOOM_WORDS = 2**20
# Limits on the distinct values collected to build ranges, and on the ranges pushed down to Parquet.
MAX_RANGE_VALUES, MAX_RANGES = 20_000, 64


def build_bloom_filter(
    build_df: DataFrame, keys: Sequence[Column | str], as_literal: bool = False
) -> Column:
    """Build a predicate matching every row whose ``keys`` appear in ``build_df``, with few false positives.

    Each key sets two bits in one word. The bit array is passed as a scalar subquery because a literal would be
    printed in full in every plan description, which the session retains. File pruning requires ``as_literal``.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 38)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    by_word = build_df.groupBy(key_hash.bitwiseAND(MAX_BLOOM_WORDS - 1).alias("word"))
    word_masks = by_word.agg(bit_or(mask).alias("bits")).toArrow()
    words = np.zeros(min(MAX_BLOOM_WORDS, 2 ** len(word_masks).bit_length()), np.int64)
    np.bitwise_or.at(
        words, word_masks["word"].to_numpy() % len(words), word_masks["bits"].to_numpy()
    )

    if as_literal:
        words_expr = typed_literal(words.tolist(), "array<bigint>")
    else:
        words_table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(words)], words)}
        )
        words_expr = build_df.sparkSession.createDataFrame(words_table).scalar()
    word = get(words_expr, key_hash.bitwiseAND(len(words) - 1).cast("int"))
    return bitwise_not(word).bitwiseAND(mask) == 0


def covering_ranges(rows: DataFrame, column: Column) -> list[tuple[int, int]]:
    """Return up to ``MAX_RANGES`` sorted, inclusive ranges covering every value of an integer column."""
    for shift in range(0, 64, 8):
        bucketed = rows.filter(column.isNotNull()).select(
            shiftright(column.cast("bigint"), shift)
        )
        buckets = bucketed.distinct().take(MAX_RANGE_VALUES)
        if len(buckets) < MAX_RANGE_VALUES:
            break
    intervals = sorted(
        (bucket << shift, (bucket + 1 << shift) - 1) for (bucket,) in buckets
    )
    gaps = [
        (prev[1], curr[0])
        for prev, curr in pairwise(intervals)
        if curr[0] > prev[1] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = (
        [
            intervals[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            intervals[-1][1],
        ]
        if intervals
        else []
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def build_range_filter(name: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate matching any of the ranges. Parquet skips other pages if files are sorted by the column."""
    if len(ranges) < 2:
        return col(name).between(*ranges[0]) if ranges else lit(False)
    mid = len(ranges) // 2
    return build_range_filter(name, ranges[:mid]) | build_range_filter(
        name, ranges[mid:]
    )
