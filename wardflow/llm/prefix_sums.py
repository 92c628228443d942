"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardflow.llm.columns import unique_column_name


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group: Column,
    bucket: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``bucket`` and then ``order_by``.

    Each bucket of a group is sorted independently and offset by the total of the preceding buckets.
    ``group`` and ``bucket`` must not be null.
    """
    keys = [unique_column_name(df, "group"), unique_column_name(df, "band")]
    offset_col = unique_column_name(df, "start")
    bucketed = df.withColumns(dict(zip(keys, (group, bucket), strict=True)))
    totals = bucketed.groupBy(*keys).agg(F.sum(value).alias(offset_col))
    offsets = totals.withColumn(
        offset_col,
        _exclusive_prefix_sum(
            col(offset_col), Window.partitionBy(keys[0]).orderBy(keys[1])
        ),
    )
    local_sum = _exclusive_prefix_sum(
        value, Window.partitionBy(*keys).orderBy(*order_by)
    )
    return (
        bucketed.join(offsets, keys)
        .withColumn(output_col, col(offset_col) + local_sum)
        .drop(*keys, offset_col)
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
