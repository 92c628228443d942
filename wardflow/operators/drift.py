"""Detect data drift between incoming and stored readings using the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    floor,
    least,
    lit,
    log,
    when,
    zip_with,
)

from wardflow.settings import DEFAULTS, KEY_VITALS

# Equal-width bins over a vital's default range, plus three for underflow, overflow and null values.
RANGE_BINS = 10
BELOW, ABOVE, MISSING = range(RANGE_BINS, RANGE_BINS + 3)
BINS = RANGE_BINS + 3
# Added to every bin count to avoid log(0) for empty bins.
SMOOTHING = 0.5
# Conventional PSI thresholds for a moderate and a major shift.
MODERATE_SHIFT, MAJOR_SHIFT = 0.1, 0.25


def compute_drift(
    baseline: DataFrame, incoming: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the PSI and shift severity of ``incoming`` against ``baseline`` for each group and key vital."""
    baseline_bins = _bin_proportions(baseline, []).select(
        "vital", col("shares").alias("expected")
    )
    psi_terms = zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = col("stability_index")
    severity = (
        when(psi < MODERATE_SHIFT, "none")
        .when(psi < MAJOR_SHIFT, "moderate")
        .otherwise("major")
    )
    # Safe to broadcast: there is only one row per key vital.
    joined = _bin_proportions(incoming, group_cols).join(
        broadcast(baseline_bins), "vital"
    )
    joined = joined.withColumn(
        "stability_index", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    )
    return joined.select(*group_cols, "vital", "readings", psi, severity.alias("shift"))


def _bin_proportions(readings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    binned = readings.select(
        *group_cols, *(_bin_index(vital).alias(vital) for vital in KEY_VITALS)
    )
    counts = (
        binned.groupBy(*group_cols, *KEY_VITALS)
        .count()
        .unpivot([*group_cols, "count"], list(KEY_VITALS), "vital", "bin")
    )
    total = F.sum("count")
    bin_counts = (
        F.sum(when(col("bin") == index, col("count")).otherwise(0))
        for index in range(BINS)
    )
    proportions = array(
        *((count + SMOOTHING) / (total + SMOOTHING * BINS) for count in bin_counts)
    )
    return counts.groupBy(*group_cols, "vital").agg(
        total.alias("readings"), proportions.alias("shares")
    )


def _bin_index(name: str) -> Column:
    """Bin a vital by its default range, ignoring study overrides so that PSI values stay comparable over time."""
    value = col(name)
    low = DEFAULTS.vital(name).min_valid
    high = DEFAULTS.vital(name).max_valid
    range_bin = least(
        floor((value - low) * RANGE_BINS / (high - low)), lit(RANGE_BINS - 1)
    )
    return (
        when(value.isNull(), MISSING)
        .when(value < low, BELOW)
        .when(value > high, ABOVE)
        .otherwise(range_bin)
    )
