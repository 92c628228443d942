"""Data skew detection and skew-aware joins.

All unidentified patients share one subject id, so a single key may account for much of a table. Hot keys
are detected from a fixed-size sample. The sample only affects partitioning: every row is processed,
and results do not depend on it.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    dense_rank,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from wardflow.functions.literals import LOSSLESS_JSON_OPTIONS, create_literal_df
from wardflow.operators.sieves import build_bloom_filter
from wardflow.session import shuffle_tasks, sort_tasks
from wardflow.storage.scratch import checkpoint_with_metrics

# Session config: lower and upper bounds on the skew threshold, and the broadcast size limit.
MIN_HOT_ROWS = "spark.wardflow.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000
MAX_GROUP_ROWS = "spark.wardflow.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000_000
MAX_BROADCAST_BYTES = "spark.wardflow.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# A group is skewed above half the average rows per task, and is split into slices an eighth of that threshold.
# The sample therefore has about 1,024 keys per task and yields at most 16 split points per task. There are more
# only if the maximum group size caps the threshold: one for every eighth of that size in a skewed group.
SAMPLES_PER_SLICE = 64
SAMPLES_PER_SKEWED_GROUP = 8 * SAMPLES_PER_SLICE
MAX_PLANNED_TASKS = 4096


@dataclass(frozen=True)
class SkewedGroup:
    """Split plan for a skewed group. Values are in JSON form, and rows contain only grouping and sort columns."""

    key: tuple[Any, ...]
    # Estimated group size in slices, including duplicates.
    weight: int
    # The first row of each slice after the first, and a lookback row early enough to fill that slice's first window.
    cuts: list[dict[str, Any]]
    lead_ins: list[dict[str, Any]]
    # Whether duplicates of a few rows dominate the group, so that range splitting cannot balance it.
    has_hot_rows: bool


def repartition_for_sort(df: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Repartition ahead of a window or aggregation to bound task size. Small inputs are returned unchanged.

    Spark sizes partitions by a fixed count or by compressed bytes, but readings are ten times larger in a sort.
    """
    spark = df.sparkSession
    num_partitions = sort_tasks(spark, total)
    is_small = num_partitions <= min(
        shuffle_tasks(spark), spark.sparkContext.defaultParallelism
    )
    return df if is_small else df.repartition(num_partitions, *keys)


def find_skewed_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str] = (),
    lookback: int = 0,
    total: int | None = None,
) -> list[SkewedGroup]:
    """Return the groups large enough to skew a shuffle, sorted by key. ``total`` is the row count, if known.

    The sample is a subset of the input, so going back ``lookback`` sampled rows from a split point is
    guaranteed to cover at least that many distinct input rows.
    """
    spark = df.sparkSession
    total = df.count() if total is None else total
    rows_per_task = total / min(
        max(shuffle_tasks(spark), sort_tasks(spark, total)), MAX_PLANNED_TASKS
    )
    threshold = max(
        int(spark.conf.get(MIN_HOT_ROWS, str(DEFAULT_MIN_HOT_ROWS))), rows_per_task / 2
    )
    threshold = min(
        threshold, int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))
    )
    if total <= threshold:
        return []

    sample = df.select(*group_by, *order_by).sample(
        fraction=min(1.0, SAMPLES_PER_SKEWED_GROUP / threshold), seed=0
    )
    window = Window.partitionBy(*group_by).orderBy(*(order_by or group_by))
    sample = sample.dropna(subset=list(group_by)).withColumn(
        "_place", dense_rank().over(window)
    )
    stride = max(SAMPLES_PER_SLICE, 4 * lookback)

    def collect_rows_before_splits(offset: int) -> Column:
        boundary_row = when(
            (col("_place") + offset) % stride == 0, struct(*group_by, *order_by)
        )
        return to_json(sort_array(collect_set(boundary_row)), LOSSLESS_JSON_OPTIONS)

    stats = sample.groupBy(*group_by).agg(
        to_json(struct(*group_by), LOSSLESS_JSON_OPTIONS).alias("_key"),
        F.count("*").alias("_probes"),
        (F.count("*") - F.max("_place")).alias("_copies"),
        collect_rows_before_splits(0).alias("_cuts"),
        collect_rows_before_splits(lookback).alias("_lead_ins"),
    )
    skewed = []
    for key, count, duplicates, *bounds in (
        stats.drop(*group_by)
        .filter(col("_probes") > SAMPLES_PER_SKEWED_GROUP)
        .collect()
    ):
        splits, lookbacks = map(json.loads, bounds)
        weight = count // SAMPLES_PER_SLICE
        has_hot_rows = duplicates > SAMPLES_PER_SKEWED_GROUP / 2
        skewed.append(
            SkewedGroup(
                tuple(json.loads(key).values()),
                weight,
                splits,
                lookbacks[: len(splits)],
                has_hot_rows,
            )
        )
    return sorted(skewed, key=lambda group: group.key)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table; ``how`` is ``left``, ``left_semi``, ``left_anti`` or ``inner``.

    The lookup table is materialised once and, if small enough, broadcast to avoid a shuffle. Otherwise both sides
    are shuffled with hot keys salted, and inner and semi joins first drop most unmatched rows with a Bloom filter.
    """
    lookup, can_broadcast = _materialise_and_check_broadcast(lookup)
    if can_broadcast:
        return df.join(broadcast(lookup), list(keys), how)
    needs_match = how in ("left_semi", "inner")
    return _salted_join(
        df.filter(build_bloom_filter(lookup, keys)) if needs_match else df,
        lookup,
        list(keys),
        how,
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is among the distinct keys in ``keys_df``."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi").select(df.columns)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not among the distinct keys in ``keys_df``."""
    return lookup_join(df, keys_df, keys_df.columns, "left_anti").select(df.columns)


def _materialise_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it can be broadcast."""
    conf = df.sparkSession.conf
    broadcast_enabled = not conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    max_bytes = int(conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)))
    df, metrics = checkpoint_with_metrics(
        df, bytes=F.sum(octet_length(to_json(struct(*df.columns))))
    )
    return df, broadcast_enabled and (metrics["bytes"] or 0) <= max_bytes


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    hot_keys = [(*group.key, group.weight) for group in find_skewed_groups(df, keys)]
    if not hot_keys:
        return df.join(lookup, keys, how)
    # There are at most two hot keys per task, which bounds the size of this broadcast.
    salts = broadcast(
        create_literal_df(
            df.sparkSession, hot_keys, df.select(*keys, lit(0).alias("_salts")).schema
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Salting by input partition also spreads identical rows, and keeps salts deterministic across task retries.
    salted = df.join(salts, keys, "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated = lookup.join(salts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
