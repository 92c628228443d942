"""Numeric expressions that return null for undefined results instead of NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    count,
    format_string,
    lit,
    nanvl,
    nullif,
    pmod,
    rint,
    shiftright,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Matches a decimal number in ASCII digits. Possessive quantifiers keep matching linear on long malformed input.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null. Sources use this because NaN sorts above all numbers and propagates through aggregates."""
    return nanvl(value, lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, ignoring surrounding spaces. Return null if it is invalid or not finite."""
    parsed = when(text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), text).cast("double")
    return nullif(nullif(parsed, lit(math.inf)), lit(-math.inf))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The result is exact over the full bigint range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def percent(numerator: Column, denominator: Column) -> Column:
    return try_divide(100 * numerator, denominator)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of counts as a percentage, e.g. ``94.2%``. Using tenths keeps half-even rounding exact."""
    tenths = rint(try_divide(1000 * numerator, denominator)).cast("bigint")
    return format_string("%d.%d%%", floor_div(tenths, 10), tenths % 10)


def has_multiple_values(name: str) -> Column:
    """Aggregate: return whether the column has multiple distinct values, or null if it has no non-null values."""
    return F.min(name) < F.max(name)


def sample_std(name: str) -> Column:
    """Aggregate: return the sample standard deviation, exactly 0 for constant values regardless of merge order."""
    return when(has_multiple_values(name), stddev_samp(name)).when(count(name) > 1, 0.0)


def population_std(name: str) -> Column:
    """Aggregate: return the population standard deviation, exactly 0 for constant values."""
    return when(has_multiple_values(name), stddev_pop(name)).when(count(name) > 0, 0.0)


def bitmap_bucket(name: str) -> Column:
    """Return the grouping key for ``bitmap_distinct_count``. Each bucket covers 64 consecutive integers."""
    return shiftright(name, 6)


def bitmap_distinct_count(value: Column) -> Column:
    """Aggregate: count the distinct non-null integers in one ``bitmap_bucket``.

    Summing over all buckets gives an exact distinct count. For dense values such as sample
    positions, this shuffles one row where ``count_distinct`` shuffles 64.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return coalesce(bit_count(bit_or(bit_mask)), lit(0))
