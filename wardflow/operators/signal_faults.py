"""Detect signal faults that row-level checks miss: monitoring gaps and stuck sensors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    get,
    inline,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wardflow.functions.numeric import floor_div
from wardflow.functions.projection import with_columns_evaluated_once
from wardflow.operators.episodes import merge_intervals
from wardflow.operators.skew import repartition_for_sort, find_skewed_groups
from wardflow.operators.slices import OrderedGroups
from wardflow.settings import KEY_VITALS, Settings
from wardflow.sources.tables import READING_KEY, RECORD_KEY
from wardflow.storage.scratch import checkpointed

MINUTES_PER_BLOCK = 4096


def find_monitoring_gaps(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per long gap in a record's SpO2 measurements, caused by missing rows, nulls or zeros.

    A record spans its first row to its last. ``kind`` classifies each gap as ``opening``, ``inner``,
    ``closing`` or ``whole_record``. Readings are bucketed into blocks of the minimum gap length. No gap fits
    between two measurements in the same block, so only each block's endpoints are shuffled.
    """
    min_gap = settings.reported_gap_minutes
    minute = col("minutes")
    measured_minute = when(col("spo2") > 0, minute)
    blocks = readings.groupBy(
        *RECORD_KEY, floor_div(minute, min_gap).alias("block")
    ).agg(
        F.min(measured_minute).alias("start"),
        F.max(measured_minute).alias("end"),
        F.min(minute).alias("first"),
        F.max(minute).alias("last"),
    )
    blocks = checkpointed(blocks)
    # Add sentinel measurements just before and after each record to bound its leading and trailing gaps.
    sentinels = blocks.groupBy(*RECORD_KEY).agg(
        array(F.min("first") - 1, F.max("last") + 1).alias("edges")
    )
    sentinels = sentinels.select(
        *RECORD_KEY, explode("edges").alias("start")
    ).withColumn("end", col("start"))
    measured_blocks = blocks.dropna(subset="start").withColumns(
        {"first": col("start"), "last": col("end")}
    )
    intervals = measured_blocks.unionByName(sentinels, allowMissingColumns=True)
    merged = checkpointed(
        merge_intervals(intervals, RECORD_KEY, min_gap, {"first": F.min, "last": F.max})
    )
    merged = OrderedGroups(merged, RECORD_KEY, ["start"]).trailing(
        "earlier", F.min(struct("end", "last")), size=2
    )

    start = col("start")
    prev_end = col("earlier.end")
    at_start = col("earlier.last").isNull()
    at_end = col("first").isNull()
    kind = (
        when(at_start & at_end, "whole_record")
        .when(at_start, "opening")
        .when(at_end, "closing")
        .otherwise("inner")
    )
    return merged.filter(prev_end < start).select(
        *RECORD_KEY,
        (prev_end + 1).alias("start_minute"),
        (start - 1).alias("end_minute"),
        (start - prev_end - 1).alias("duration_minutes"),
        kind.alias("kind"),
    )


def find_stuck_sensor_periods(
    readings: DataFrame, settings: Settings, minutes_per_block: int = MINUTES_PER_BLOCK
) -> DataFrame:
    """Return one row per run of at least ``stuck_minutes`` measurements in which a key vital is constant.

    A run ends at a value change or a reportable gap; a few missing or zero readings do not end it. Runs are
    detected per block, so for a long record only each block's first and last runs are shuffled to a single task.
    """
    blocks = _group_into_blocks(readings, minutes_per_block)

    def to_series(vital: str) -> Column:
        points = transform(
            "readings",
            lambda row: struct(row.minutes.alias("minute"), row[vital].alias("value")),
        )
        return struct(
            lit(vital).alias("vital"),
            F.filter(points, lambda point: point["value"] > 0).alias("points"),
        )

    runs = _find_runs_in_blocks(
        blocks.select(*RECORD_KEY, inline(array(*map(to_series, KEY_VITALS)))), settings
    )
    periods = _merge_constant_runs(runs, [*RECORD_KEY, "vital", "apart"], settings)
    return periods.filter(col("measured_minutes") >= settings.stuck_minutes).drop(
        "apart"
    )


def _group_into_blocks(readings: DataFrame, minutes_per_block: int) -> DataFrame:
    """Return one row per record and time block, with its ``readings`` deduplicated and sorted by time."""
    block_key = [*RECORD_KEY, "block"]
    total = readings.count()
    df = readings.select(
        *READING_KEY,
        *KEY_VITALS,
        floor_div(col("minutes"), minutes_per_block).alias("block"),
    )
    # Only duplicates can skew a block, so pay for the extra deduplication shuffle only if skew is detected.
    if find_skewed_groups(df, block_key, total=total):
        df = df.distinct()
    sorted_readings = sort_array(collect_list(struct("minutes", *KEY_VITALS)))
    blocks = (
        repartition_for_sort(df, block_key, total)
        .groupBy(*block_key)
        .agg(sorted_readings.alias("all_rows"))
    )
    deduplicated = F.filter(
        "all_rows", lambda row, idx: ~row.eqNullSafe(get("all_rows", idx - 1))
    )
    return with_columns_evaluated_once(blocks, readings=deduplicated).drop("all_rows")


def _find_runs_in_blocks(series_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the first, last and long runs in each ``points`` array. ``apart`` keeps interior runs from merging."""
    points = col("points")
    boundaries = col("edges")
    last_run_idx = size(boundaries) - 2

    def is_boundary(idx: Column) -> Column:
        prev_point = get(points, idx - 1)
        point = get(points, idx)
        gap = point["minute"] - prev_point["minute"] - 1
        is_break = (point["value"] != prev_point["value"]) | (
            gap >= settings.reported_gap_minutes
        )
        return (idx == 0) | (idx == size(points)) | is_break

    def is_candidate(run_idx: Column) -> Column:
        is_long = (
            get(boundaries, run_idx + 1) - boundaries[run_idx] >= settings.stuck_minutes
        )
        return (run_idx <= last_run_idx) & (
            (run_idx == 0) | (run_idx == last_run_idx) | is_long
        )

    def build_run_struct(run_idx: Column) -> Column:
        start = points[boundaries[run_idx]]
        end = points[boundaries[run_idx + 1] - 1]
        return struct(
            start["value"].alias("value"),
            start["minute"].alias("start_minute"),
            end["minute"].alias("end_minute"),
            (boundaries[run_idx + 1] - boundaries[run_idx]).alias("measured_minutes"),
            (run_idx == 0).alias("may_continue"),
            when((run_idx > 0) & (run_idx < last_run_idx), start["minute"]).alias(
                "apart"
            ),
        )

    segmented = with_columns_evaluated_once(
        series_df, edges=F.filter(sequence(lit(0), size(points)), is_boundary)
    )
    runs = transform(
        F.filter(sequence(lit(0), last_run_idx + 1), is_candidate), build_run_struct
    )
    return segmented.select(*RECORD_KEY, "vital", inline(runs))


def _merge_constant_runs(
    runs: DataFrame, partition_by: Sequence[str], settings: Settings
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy("start_minute")
    gap = col("start_minute") - lag("end_minute").over(window) - 1
    is_break = (col("value") != lag("value").over(window)) | (
        gap >= settings.reported_gap_minutes
    )
    flagged = runs.withColumn("is_break", is_break | ~col("may_continue"))
    numbered = flagged.withColumn("run", count_if("is_break").over(window))
    agg_funcs = {"start_minute": F.min, "end_minute": F.max, "measured_minutes": F.sum}
    grouped = numbered.groupBy(*partition_by, "run", "value")
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    ).drop("run")
