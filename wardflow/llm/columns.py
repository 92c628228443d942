"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes. Null is treated as empty."""
    return null_to_empty(text).cast("binary")


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return the words of a text in order. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def map_sliding_windows(
    items: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func`` to each window of ``width`` items. ``items`` should be a plain column or bound by ``let``."""
    starts = when(
        size(items) >= width, sequence(lit(0), size(items) - width)
    ).otherwise(array())
    return transform(
        starts, lambda start: func(*(items[start + offset] for offset in range(width)))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside a lambda."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
