"""Merge adjacent points or intervals on an integer time axis into episodes (gaps and islands)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    sequence,
    when,
)

from wardflow.functions import clinical
from wardflow.functions.numeric import floor_div
from wardflow.settings import Settings
from wardflow.sources.tables import RECORD_KEY

GAPS_PER_BLOCK = 4096

Aggregators = Mapping[str, Callable[[str], Column]]


def merge_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    max_gap: int,
    aggregators: Aggregators,
    gaps_per_block: int = GAPS_PER_BLOCK,
) -> DataFrame:
    """Merge intervals (``start``, ``end``) within each group that are at most ``max_gap`` apart.

    ``aggregators`` maps each value column to a function that supports partial aggregation, such as ``sum`` or
    ``min``. Time is partitioned into blocks that are merged independently. Only intervals within ``max_gap`` of a
    block boundary can merge further, so a long recording sends at most two intervals per block to the same task.
    """
    block_size = max_gap * gaps_per_block
    start = col("start")
    end = col("end")
    block_start = col("_block") * block_size
    segments = intervals.withColumn(
        "_block",
        explode(sequence(floor_div(start, block_size), floor_div(end, block_size))),
    )
    # Split intervals at block boundaries. Only the first segment keeps the values, to avoid double counting.
    segments = segments.withColumns(
        {
            "start": greatest(start, block_start),
            "end": least(end, block_start + block_size - 1),
        }
        | {name: when(start >= block_start, col(name)) for name in aggregators}
    )
    merged = _merge_within_partition(
        segments, [*group_cols, "_block"], max_gap, aggregators
    )

    is_interior = (start - block_start >= max_gap) & (
        end + max_gap < block_start + block_size
    )
    merged = merged.withColumn("_apart", when(is_interior, start))
    return _merge_within_partition(
        merged, [*group_cols, "_apart"], max_gap, aggregators
    ).drop("_apart")


def hypoxemia_episodes(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per run of consecutive hypoxemic minutes in a record."""
    return _merge_consecutive_minutes(
        readings.filter(clinical.is_hypoxemic(settings)), RECORD_KEY, "spo2"
    ).drop("spo2_max")


def find_breathing_rate_episodes(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per sustained tachypnea or bradypnea episode. Zero rates mean a loose probe and are excluded."""
    kind = when(clinical.is_tachypneic(settings), "tachypnea").when(
        clinical.is_bradypneic(settings), "bradypnea"
    )
    abnormal = readings.withColumn("kind", kind).filter(
        "respiratory_rate > 0 AND kind IS NOT NULL"
    )
    episodes = _merge_consecutive_minutes(
        abnormal, [*RECORD_KEY, "kind"], "respiratory_rate"
    )
    return episodes.filter(col("duration_minutes") >= settings.sustained_minutes)


def _merge_consecutive_minutes(
    readings: DataFrame, group_cols: Sequence[str], vital: str
) -> DataFrame:
    minute, value = col("minutes"), col(vital)
    points = readings.select(*group_cols, minute, value).distinct()
    points = points.withColumns(
        {
            "start": minute,
            "end": minute,
            "least": value,
            "greatest": value,
            "total": value,
        }
    )
    duration = col("end") - col("start") + 1
    return merge_intervals(
        points, group_cols, 1, {"least": F.min, "greatest": F.max, "total": F.sum}
    ).select(
        *group_cols,
        col("start").alias("start_minute"),
        col("end").alias("end_minute"),
        duration.alias("duration_minutes"),
        col("least").alias(f"{vital}_min"),
        col("greatest").alias(f"{vital}_max"),
        (col("total") / duration).alias(f"{vital}_mean"),
    )


def _merge_within_partition(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    max_gap: int,
    aggregators: Aggregators,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = intervals.withColumn(
        "_is_break", col("start") - previous_max_end > max_gap
    )
    islands = islands.withColumn("_chain", count_if("_is_break").over(window))
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in aggregators.items())
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return (
        islands.groupBy(*partition_cols, "_chain")
        .agg(*bounds, *agg_exprs)
        .drop("_chain")
    )
