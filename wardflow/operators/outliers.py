"""Z-score outlier detection against the cohort mean. Zeros indicate a loose sensor and are excluded."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wardflow.functions.clinical import measured_value
from wardflow.functions.literals import typed_literal, create_literal_df
from wardflow.functions.numeric import percent, population_std
from wardflow.operators.slices import OrderedGroups
from wardflow.settings import KEY_VITALS, Settings
from wardflow.sources.tables import READING_KEY, RECORD_KEY
from wardflow.storage.scratch import checkpointed

TRIMMING_SCHEMA = (
    "vital string, rounds int, kept bigint, removed bigint, "
    "kept_mean double, kept_std double, kept_min double, kept_max double"
)
# Keep values exactly on the threshold regardless of floating-point rounding.
THRESHOLD_TOLERANCE_FACTOR = 1 + 1e-12


def score_spo2_outliers(readings: DataFrame, settings: Settings) -> DataFrame:
    """Return each measured SpO2 value with its row number within the record, z-score and outlier flag."""
    values = readings.select(*READING_KEY, "spo2").filter("spo2 > 0")
    stats = values.agg(
        struct(avg("spo2").alias("mean"), population_std("spo2").alias("std"))
    ).scalar()
    z_score = try_divide(F.abs(col("spo2") - col("cohort.mean")), "cohort.std")
    exceeds_threshold = coalesce(z_score > settings.outlier_deviations, lit(False))
    points = (
        OrderedGroups(values, RECORD_KEY, ["minutes"], probe=readings)
        .numbered("point_no")
        .withColumn("cohort", stats)
    )
    score_cols = z_score.alias("z_score"), exceeds_threshold.alias("is_outlier")
    return points.select(*RECORD_KEY, "point_no", "minutes", "spo2", *score_cols)


def is_outlier(totals: Row, settings: Settings) -> Column:
    """Return whether a measured SpO2 value exceeds the z-score threshold, given the cohort totals."""
    mean, std = (
        lit(totals[f"measured_spo2_{name}"]).cast("double") for name in ("mean", "std")
    )
    return (
        try_divide(F.abs(measured_value("spo2") - mean), std)
        > settings.outlier_deviations
    )


def outlier_summary(flagged: DataFrame, totals: Row) -> DataFrame:
    """Summarise measured SpO2 in one row. Each ``flagged`` row has a reading ``count`` and an ``is_outlier`` flag."""
    reading_count = lit(totals.measured_spo2).cast("bigint")
    outlier_count = coalesce(F.sum(when(col("is_outlier"), col("count"))), lit(0))
    return flagged.agg(
        reading_count.alias("readings"),
        lit(totals.measured_spo2_mean).cast("double").alias("spo2_mean"),
        lit(totals.measured_spo2_std).cast("double").alias("spo2_std"),
        outlier_count.alias("outliers"),
        percent(outlier_count, reading_count).alias("outlier_pct"),
    )


@dataclass(frozen=True)
class _InlierRange:
    """Inlier bounds for one vital, with a centre near the mean from which deviations are computed."""

    low: float = 0.0
    high: float = math.inf
    centre: float = 0.0


def trim_outliers(readings: DataFrame, settings: Settings) -> DataFrame:
    """Sigma-clip each key vital until convergence and return summary statistics for the inliers.

    The readings are scanned once to count each distinct value. Inliers always form a single range, so each
    iteration is a filter on those counts and the query plan does not grow between iterations.
    """
    values = readings.unpivot([], list(KEY_VITALS), "vital", "value").filter(
        "value > 0"
    )
    value_counts = checkpointed(values.groupBy("vital", "value").count())

    ranges = {vital: _InlierRange() for vital in KEY_VITALS}
    totals = {}
    results = []
    iteration = 0
    while ranges:
        next_ranges = {}
        for stats in _compute_range_stats(value_counts, ranges):
            bounds = ranges[stats.vital]
            total = totals.setdefault(stats.vital, stats.n)
            mean = bounds.centre + stats.offset
            std = math.sqrt(max(0.0, stats.square - stats.offset**2))
            if stats.least == stats.greatest:
                mean, std = stats.least, 0.0
            margin = settings.outlier_deviations * std * THRESHOLD_TOLERANCE_FACTOR
            if std > 0 and (
                stats.least < mean - margin or stats.greatest > mean + margin
            ):
                next_ranges[stats.vital] = _InlierRange(
                    max(bounds.low, mean - margin),
                    min(bounds.high, mean + margin),
                    mean,
                )
            else:
                results.append(
                    (
                        stats.vital,
                        iteration,
                        stats.n,
                        total - stats.n,
                        mean,
                        std,
                        stats.least,
                        stats.greatest,
                    )
                )
        ranges, iteration = next_ranges, iteration + 1
    return create_literal_df(readings.sparkSession, results, TRIMMING_SCHEMA)


def _compute_range_stats(
    value_counts: DataFrame, ranges: dict[str, _InlierRange]
) -> list[Row]:
    """Return the count, min, max and first two moments about the range centre for each vital's inliers."""
    range_type = "map<string, struct<low double, high double, centre double>>"
    ranges_by_vital = typed_literal(
        {vital: vars(bounds) for vital, bounds in ranges.items()}, range_type
    )
    value, count = col("value"), col("count")
    deviation = value - col("range.centre")
    n = F.sum(count)
    return (
        value_counts.withColumn("range", try_element_at(ranges_by_vital, "vital"))
        .filter(value.between(col("range.low"), col("range.high")))
        .groupBy("vital")
        .agg(
            n.alias("n"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (F.sum(count * deviation) / n).alias("offset"),
            (F.sum(count * deviation * deviation) / n).alias("square"),
        )
        .collect()
    )
