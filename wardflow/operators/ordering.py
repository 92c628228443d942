"""Global row numbers, ranks and exact quantiles without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from wardflow.functions.literals import typed_literal
from wardflow.operators.skew import lookup_join
from wardflow.storage.scratch import checkpointed


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The sort key should be unique, as ties can skew a partition.

    Rows are numbered within each range partition, then offset using the per-partition row counts.
    The checkpoint fixes the partition boundaries, which would be resampled if the sort were recomputed.
    """
    id_cols = {
        "_partition": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sorted_df = checkpointed(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition, first_id, row_count in partition_stats:
        offsets[partition] = next_row_number - first_id
        next_row_number += row_count
    offset = get(typed_literal(offsets, "array<bigint>"), col("_partition"))
    return sorted_df.withColumn(output_col, col(output_col) + offset).drop("_partition")


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``count_col`` over preceding rows by a unique sort key, using offsets like ``with_row_number``."""
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn("_partition", spark_partition_id())
    )
    totals = dict(sorted_df.groupBy("_partition").agg(F.sum(count_col)).collect())
    offsets = list(
        accumulate(
            (totals.get(partition, 0) for partition in range(max(totals, default=0))),
            initial=0,
        )
    )
    offset = get(typed_literal(offsets, "array<bigint>"), col("_partition"))
    running_total = F.sum(count_col).over(
        Window.partitionBy("_partition").orderBy(*order_by)
    )
    return sorted_df.withColumn(
        output_col, offset + running_total - col(count_col)
    ).drop("_partition")


def top_n_with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. The unpartitioned window is safe because it runs after the limit."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_descending_rank(
    df: DataFrame, value_col: str, key_col: str, output_col: str
) -> DataFrame:
    """Rank rows by a non-null column in descending order. Ties share a rank and leave a gap."""
    numbered = with_row_number(df, [desc(value_col), key_col], output_col)
    ranks = numbered.groupBy(value_col).agg(F.min(output_col).alias(output_col))
    return lookup_join(numbered.drop(output_col), ranks, [value_col]).select(
        *df.columns, output_col
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    key_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the non-null ``count`` and each named quantile per group, using linear interpolation.

    The built-in ``percentile`` collects a group's values in one task. This uses a single distributed sort
    and aggregates only the two values adjacent to each quantile. Groups can be any size, but their number
    must be small and fixed because one row per group is broadcast.
    """
    values = df.filter(col(value_col).isNotNull()).select(*group_by, value_col, key_col)
    numbered = with_row_number(values, [*group_by, value_col, key_col], "_position")
    if group_by:
        group_stats = numbered.groupBy(*group_by).agg(
            F.min("_position").alias("_first"), count("*").alias("count")
        )
        numbered = numbered.join(broadcast(group_stats), list(group_by))
    else:
        numbered = numbered.withColumns(
            {"_first": lit(1), "count": numbered.agg(count("*")).scalar()}
        )
    index = col("_position") - col("_first")

    def quantile_expr(q: float) -> Column:
        target_index = (col("count") - 1) * float(q)
        lower = F.max(when(index == floor(target_index), col(value_col)))
        upper = F.max(when(index == ceil(target_index), col(value_col)))
        return lower + (upper - lower) * (target_index - floor(target_index))

    return numbered.groupBy(*group_by, "count").agg(
        *(quantile_expr(q).alias(name) for name, q in quantiles.items())
    )
