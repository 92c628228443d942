"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, such as parsed text, ensuring that each is evaluated only once per row.

    Predicate pushdown through a plain projection inlines the projected expression wherever the filter
    references it. Spark never pushes a filter on a generator's output below it, so a single-row generator is used.
    """
    return input_df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
