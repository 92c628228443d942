"""Hash partitioning of tables, so that an update reads and rewrites only the affected partitions.

A layout maps key columns to hash bucket counts. A table partition holds one bucket per layout column and is named
by those bucket IDs. Each is a directory with as many files as its size requires, so a hot key does not skew one task.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import IntegralType

from wardflow.functions.literals import typed_literal
from wardflow.session import sort_tasks

# Session config: target number of rows per bucket when a table is first written.
BUCKET_ROWS = "spark.wardflow.bucketRows"
DEFAULT_BUCKET_ROWS = 5_000_000
# Capped because the manifest lists every partition.
MAX_BUCKETS = 16_384
PART, TASK = "part", "_task"
# Minimum rows per task when spreading a write across idle cores, to avoid small files.
MIN_TASK_ROWS = 50_000
# Integer keys that differ only in this many low bits go to the same task, because adjacent rows compress well.
RUN_BITS = 10

Layout = Mapping[str, int]


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    num_buckets = math.ceil(
        row_count / int(spark.conf.get(BUCKET_ROWS, str(DEFAULT_BUCKET_ROWS)))
    )
    return min(max(num_buckets, 1), MAX_BUCKETS)


def with_partition_key(df: DataFrame, layout: Layout) -> DataFrame:
    return df.withColumn(PART, concat_ws("-", *_buckets(layout)))


def repartition_by_layout(
    df: DataFrame,
    layout: Layout,
    keys: Sequence[str],
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Repartition into balanced tasks small enough to sort in memory, and add the ``PART`` and ``TASK`` columns.

    The cumulative row count across table partitions is split into equal ranges, so small partitions share a task
    and large ones span several. Rows with equal keys are colocated. ``sizing_df`` is an optional DataFrame with
    the same keys that is cheaper to count.
    """
    spark, partition_id = df.sparkSession, lit(0)
    for name, num_buckets in layout.items():
        partition_id = partition_id * num_buckets + _bucket(name, num_buckets)
    row_counts = dict(
        (df if sizing_df is None else sizing_df).groupBy(partition_id).count().collect()
    )
    sizes = [
        row_counts.get(partition, 1) for partition in range(math.prod(layout.values()))
    ]
    *offsets, total_rows = accumulate(sizes, initial=0)
    num_tasks = max(
        sort_tasks(spark, total_rows),
        min(spark.sparkContext.defaultParallelism, total_rows // MIN_TASK_ROWS),
    )

    hash_keys = (
        (
            shiftright(key, RUN_BITS)
            if isinstance(df.schema[key].dataType, IntegralType)
            else key
        )
        for key in keys
    )
    offset, size = (
        get(typed_literal(values, "array<bigint>"), partition_id)
        for values in (offsets, sizes)
    )
    position = offset + pmod(xxhash64(*hash_keys), size)
    assigned_df = df.withColumn(TASK, (position * num_tasks / total_rows).cast("int"))
    return with_partition_key(assigned_df.repartitionById(num_tasks, col(TASK)), layout)


def prune_partitions(
    keys_df: DataFrame, layout: Layout, partitions: Iterable[str]
) -> list[str]:
    """Return the partitions that may contain rows matching ``keys_df`` on whichever layout columns it has."""
    pruning_layout = {
        name: count
        for name, count in layout.items()
        if name in keys_df.columns and count > 1
    }
    if not pruning_layout:
        return list(partitions)
    matching_buckets = set(
        map(tuple, keys_df.select(_buckets(pruning_layout)).distinct().collect())
    )
    indices = [i for i, name in enumerate(layout) if name in pruning_layout]
    return [
        partition
        for partition in partitions
        if tuple(partition.split("-")[i] for i in indices) in matching_buckets
    ]


def _buckets(layout: Layout) -> list[Column]:
    return [
        _bucket(name, num_buckets).cast("string")
        for name, num_buckets in layout.items()
    ]


def _bucket(name: str, num_buckets: int) -> Column:
    return pmod(xxhash64(name), num_buckets).cast("int")
