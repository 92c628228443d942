"""Summary statistics for every vital configured in the settings, broken down by each slicer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wardflow.functions import clinical, clock
from wardflow.operators.skew import lookup_join
from wardflow.settings import Vital
from wardflow.storage.scratch import stage_to_parquet

SLICE_KEY = ("standard_name", "slicer", "slice_value")
PARTIAL_STATS_SCHEMA = "standard_name string, n bigint, bad bigint, mean double, variance double, low double, high double"


def build_vital_report(
    frames: DataFrame, vitals: Sequence[Vital], columns: Sequence[str]
) -> DataFrame:
    """Summarize each vital overall, per patient and over the stay. ``vitals`` and ``columns`` match by position.

    Frames are scanned once into partial aggregates per patient and hour, which are then rolled up for each slice.
    """

    def build_partial_stats(vital: Vital, column: str) -> Column:
        implausible_count = count_if(clinical.is_implausible(vital, col(column)))
        stats = (aggregate(column) for aggregate in (avg, var_pop, F.min, F.max))
        return struct(lit(vital.name), count(column), implausible_count, *stats)

    partial_stats = array(*map(build_partial_stats, vitals, columns)).cast(
        f"array<struct<{PARTIAL_STATS_SCHEMA}>>"
    )
    hourly = frames.groupBy("subject_id", clock.hour_of_stay().alias("hour"))
    hourly = stage_to_parquet(
        hourly.agg(count("*").alias("frames"), partial_stats.alias("tallies"))
    )

    hour = col("hour")
    slicers = {
        "all": lit("All"),
        "patient": col("subject_id"),
        "hour": hour,
        **clock.stay_attributes(hour),
    }
    slices = create_map(
        *(
            part
            for name, value in slicers.items()
            for part in (lit(name), value.cast("string"))
        )
    )
    sliced_df = hourly.select(
        "*", explode(slices).alias("slicer", "slice_value")
    ).select("*", inline("tallies"))

    n = col("n")
    mean = col("mean")
    slice_mean = col("value_mean")
    means = sliced_df.groupBy(*SLICE_KEY).agg(
        try_divide(F.sum(n * mean), F.sum(n)).alias("value_mean")
    )
    # Center the sum of squares on the slice mean for numerical stability when the variance is small.
    stddev = sqrt(
        F.sum(n * (col("variance") + (mean - slice_mean) ** 2)) / (F.sum(n) - 1)
    )
    by_slice = lookup_join(sliced_df.drop("tallies"), means, SLICE_KEY).groupBy(
        *SLICE_KEY
    )
    return by_slice.agg(
        F.sum("frames").alias("fact_rows"),
        F.sum(n).alias("readings"),
        count_distinct(when(n > 0, col("subject_id"))).alias("patients"),
        F.sum("bad").alias("out_of_range"),
        F.max(slice_mean).alias("value_mean"),
        when(F.min("low") < F.max("high"), stddev)
        .when(F.sum(n) > 1, 0.0)
        .alias("value_std"),
        F.min("low").alias("value_min"),
        F.max("high").alias("value_max"),
    )
