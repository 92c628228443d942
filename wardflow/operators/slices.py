"""Skew-aware ordered window operations.

A standard window sorts each group in one task. ``OrderedGroups`` splits skewed groups into contiguous
ranges (slices) that are sorted in parallel, and gives each slice the state it needs from preceding ones:
their row count or their last few rows. Results match the standard window, and the rows are still
shuffled only once. If no group is skewed, the plan is a standard window.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from wardflow.functions.literals import typed_literal
from wardflow.operators.skew import repartition_for_sort, find_skewed_groups
from wardflow.session import shuffle_tasks

KEY = "_key"
SLICE = "_slice"
BORROWED = "_borrowed"
COPIES = "_copies"
COPY_NO = "_copy_no"
DUPLICATES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with the grouping and ordering columns for window operations.

    Group and order columns must not be null, and rows that match on all of them must be exact duplicates.
    ``per_group`` has one row per group and is joined to the results, reusing the window's shuffle.
    ``probe`` is an optional DataFrame for skew detection that has the same keys as ``rows`` but is cheaper
    to scan. Pass ``row_count`` if its row count is already known.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    per_group: DataFrame | None = None
    probe: DataFrame | None = None
    row_count: int | None = None

    def distinct(self) -> DataFrame:
        """Deduplicate rows. Unlike ``dropDuplicates``, this keeps each group's rows clustered and sorted.

        Clustered rows compress better on disk and make downstream partial aggregation more effective.
        """
        boundaries = _SliceBoundaries(self)
        df = boundaries.each_row_once()
        if boundaries.has_hot_rows:
            df = df.repartition(*boundaries.partition)
            df = repartition_for_sort(
                df, boundaries.partition, boundaries.total
            ).sortWithinPartitions(*boundaries.partition, *self.order)
        return boundaries.with_group_columns(df).drop(SLICE, COPIES)

    def numbered(self, output_col: str, start: int = 0) -> DataFrame:
        """Add a row number within each group. Duplicates get consecutive numbers."""
        boundaries = _SliceBoundaries(self)
        if boundaries.has_hot_rows:
            df = boundaries.each_row_once()
            preceding_count = boundaries.earlier_copies()
        else:
            df = boundaries.dealt(self.rows)
            preceding_count = row_number().over(boundaries.window).cast("bigint") - 1
        df = boundaries.with_group_columns(
            boundaries.continued(
                df.withColumn(output_col, preceding_count + start), output_col
            )
        )
        if boundaries.has_hot_rows:
            df = boundaries.with_copies(df).withColumn(
                output_col, col(output_col) + col(COPY_NO)
            )
        return df.drop(SLICE, COPIES, COPY_NO)

    def trailing(
        self,
        output_col: str,
        aggregate: Column,
        size: int,
        keep_copies: bool = False,
        row_number_col: str | None = None,
    ) -> DataFrame:
        """Deduplicate and add a rolling aggregate over the group's last ``size`` rows, including the current row.

        With ``keep_copies``, duplicates are restored and share the same aggregate value. ``row_number_col``
        names an optional extra column for the row number, as computed by ``numbered``.
        """
        boundaries = _SliceBoundaries(self, lead_in=size - 1)
        df = boundaries.each_row_once().withColumn(
            output_col, aggregate.over(boundaries.window.rowsBetween(1 - size, 0))
        )
        df = boundaries.without_lead_ins(df)
        if row_number_col:
            df = boundaries.continued(
                df.withColumn(row_number_col, boundaries.earlier_copies()),
                row_number_col,
            )
        df = boundaries.with_group_columns(df)
        if keep_copies:
            df = boundaries.with_copies(df)
            df = (
                df.withColumn(row_number_col, col(row_number_col) + col(COPY_NO))
                if row_number_col
                else df
            )
        return df.drop(SLICE, COPIES, COPY_NO)


class _SliceBoundaries:
    """Slice boundaries for the skewed groups of an ``OrderedGroups``, and the transformations that use them.

    A row's slice ID is the number of boundaries at or before it across all skewed groups, or 0 in other groups.
    """

    def __init__(self, slices: OrderedGroups, lead_in: int = 0):
        self._rows = slices.rows
        self._per_group = slices.per_group
        self._group = list(slices.group)
        self._order = list(slices.order)
        probe = self._rows if slices.probe is None else slices.probe
        self.total = probe.count() if slices.row_count is None else slices.row_count
        self._hot = find_skewed_groups(
            probe, self._group, self._order, lead_in, self.total
        )
        self._cuts = [boundary for group in self._hot for boundary in group.cuts]
        self._lead_ins = (
            [row for group in self._hot for row in group.lead_ins] if lead_in else []
        )
        self.partition = [*self._group, SLICE] if self._cuts else self._group
        self.window = Window.partitionBy(*self.partition).orderBy(*self._order)
        self.has_hot_rows = any(group.has_hot_rows for group in self._hot)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add slice IDs. Lookback rows before a boundary are replicated to the next slice and flagged ``BORROWED``."""
        if not self._cuts:
            return df
        keyed_df, keys_type = self._with_hot_key(df, [*self._group, *self._order])
        keyed_df = self._count_cuts(keyed_df, keys_type, SLICE, operator.le)
        if self._lead_ins:
            is_lookback = get(typed_literal(self._lead_ins, keys_type), SLICE) <= col(
                KEY
            )
            keyed_df = keyed_df.withColumn(
                BORROWED, explode(when(is_lookback, lit([0, 1])).otherwise(lit([0])))
            )
            keyed_df = keyed_df.withColumn(SLICE, col(SLICE) + col(BORROWED))
        return keyed_df.drop(KEY)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add slice IDs and repartition for the window sort."""
        return repartition_for_sort(self.labelled(df), self.partition, self.total)

    def without_lead_ins(self, df: DataFrame) -> DataFrame:
        return df.filter(col(BORROWED) == 0).drop(BORROWED) if self._lead_ins else df

    def each_row_once(self) -> DataFrame:
        """Return distinct rows with their slice IDs and occurrence counts (``COPIES``).

        Sorting makes duplicates adjacent, so dropping them in the window is nearly free. Pre-aggregation
        costs an extra shuffle and is only used when there are too many duplicates for one task.
        """
        if self.has_hot_rows:
            return self.dealt(
                self._rows.groupBy(*self._rows.columns).agg(F.count("*").alias(COPIES))
            )
        equals_next = _all(
            lead(name).over(self.window).eqNullSafe(col(name)) for name in self._order
        )
        helper_cols = {
            "_is_last": ~equals_next,
            "_place": row_number().over(self.window),
        }
        df = self.dealt(self._rows).withColumns(helper_cols).filter("_is_last")
        return df.withColumn(
            COPIES, col("_place") - lag("_place", default=0).over(self.window)
        ).drop(*helper_cols)

    def earlier_copies(self) -> Column:
        """Count the rows, including duplicates, that precede each distinct row in its slice."""
        return F.sum(COPIES).over(
            self.window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(COPIES)

    def with_copies(self, df: DataFrame) -> DataFrame:
        """Restore duplicates. Heavily duplicated rows are first split into blocks to spread the work across tasks."""
        start, end = lit(0), col(COPIES)
        if self.has_hot_rows:
            df = df.withColumn(
                "_block", explode(sequence(start, end - 1, lit(DUPLICATES_PER_BLOCK)))
            )
            df = df.repartition(
                shuffle_tasks(df.sparkSession), *self.partition, "_block"
            )
            start = col("_block")
            end = least(end, col("_block") + DUPLICATES_PER_BLOCK)
        return df.withColumn(COPY_NO, explode(sequence(start, end - 1))).drop("_block")

    def continued(self, df: DataFrame, row_number_col: str) -> DataFrame:
        """Convert per-slice row numbers to per-group row numbers, broadcasting one offset per boundary."""
        if not self._cuts:
            return df
        sliced_df = self.without_lead_ins(
            self.labelled(self._rows.filter(self._may_be_hot))
        )
        slice_counts = sliced_df.groupBy(*self.partition).count()
        preceding_window = (
            Window.partitionBy(*self._group)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = slice_counts.select(
            *self.partition, F.sum("count").over(preceding_window).alias("_offset")
        ).filter("_offset > 0")
        df = df.join(broadcast(offsets), self.partition, "left")
        return df.withColumn(
            row_number_col, col(row_number_col) + coalesce("_offset", lit(0))
        ).drop("_offset")

    def with_group_columns(self, df: DataFrame) -> DataFrame:
        """Join the per-group table, replicating a skewed group's row for each of its slices."""
        group_df = self._per_group
        if group_df is None:
            return df
        if self._cuts:
            group_df, keys_type = self._with_hot_key(group_df, self._group)
            group_df = self._count_cuts(group_df, keys_type, "_first", operator.lt)
            group_df = self._count_cuts(group_df, keys_type, "_last", operator.le)
            group_df = group_df.withColumn(
                SLICE, explode(sequence("_first", "_last"))
            ).drop(KEY, "_first", "_last")
        return df.join(group_df, self.partition, "left")

    @cached_property
    def _may_be_hot(self) -> Column:
        """A filter that matches every skewed group and is simple enough for Parquet predicate pushdown."""
        return _all(
            col(field.name).isin(
                [
                    lit(value).cast(field.dataType)
                    for value in {group.key[i] for group in self._hot}
                ]
            )
            for i, field in enumerate(self._rows.select(*self._group).schema)
        )

    def _with_hot_key(
        self, df: DataFrame, columns: list[str]
    ) -> tuple[DataFrame, ArrayType]:
        """Add the comparison ``KEY`` (null outside skewed groups) and also return the boundary array type."""
        keyed_df = df.withColumn(KEY, when(self._may_be_hot, struct(*columns)))
        return keyed_df, ArrayType(df.select(*columns).schema)

    def _count_cuts(
        self,
        df: DataFrame,
        keys_type: ArrayType,
        output_col: str,
        precedes: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add the number of boundaries that precede each row's key.

        Uses a binary search with one projection per step to stay within codegen. Each step only reads
        the boundaries at odd multiples of its stride, so its array literal contains only those.
        """
        df = df.withColumn(output_col, lit(0))
        count = col(output_col)
        for level in reversed(range(len(self._cuts).bit_length())):
            stride = 2**level
            boundary = get(
                typed_literal(self._cuts[stride - 1 :: 2 * stride], keys_type), count
            )
            df = df.withColumn(
                output_col,
                2 * count + when(precedes(boundary, col(KEY)), 1).otherwise(0),
            )
        return df


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
