"""The star schema: minute-level facts with patient, time and quality dimensions, and an hourly pre-aggregate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, lit, when

from wardflow.functions import clinical, clock
from wardflow.functions.literals import create_literal_df
from wardflow.operators.indicators import (
    PRESENCE_COLUMNS,
    build_patient_timelines,
    with_event_flags,
    with_variability,
)
from wardflow.operators.ordering import with_row_number
from wardflow.operators.skew import lookup_join
from wardflow.operators.summaries import hourly_vitals, compute_patient_metrics
from wardflow.settings import KEY_VITALS, Settings
from wardflow.sources.tables import READING_KEY

# Maps each dimension to its foreign key in the fact table.
RELATIONSHIPS = {
    "dim_patient": "patient_key",
    "dim_time": "hour_key",
    "dim_quality": "quality_key",
}

FACT_VALUES = (
    "heart_rate",
    "respiratory_rate",
    "spo2",
    "hypoxemia",
    "tachypnea",
    "spo2_variability",
)
PATIENT_ATTRIBUTES = (
    "ventilation_type",
    "monitoring_hours",
    "risk_category",
    "spo2_mean",
    "hypoxemia_rate",
)
HOURS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class StarSchema:
    fact_vitals: DataFrame
    dim_patient: DataFrame
    dim_time: DataFrame
    dim_quality: DataFrame
    agg_hourly_vitals: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(vars(self))


def build_star_from_readings(
    readings: DataFrame, settings: Settings, tie_breakers: Sequence[str] = ()
) -> StarSchema:
    """Build the star schema from readings. Rows with the same key and ``tie_breakers`` must be exact duplicates."""
    patients = build_patient_dimension(
        compute_patient_metrics(readings, settings), settings, *PRESENCE_COLUMNS
    )
    enriched_df = with_indicators(readings, patients, settings, tie_breakers)
    return _build_star(
        readings, enriched_df, patients.drop(*PRESENCE_COLUMNS), settings
    )


def with_indicators(
    readings: DataFrame,
    patients: DataFrame,
    settings: Settings,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Select the fact table's input columns and add indicators and patient keys in a single shuffle."""
    optional_cols = (
        name
        for name in ("hours", "quality_flag", *settings.added_vitals)
        if name in readings.columns
    )
    timelines = build_patient_timelines(
        readings.select(*READING_KEY, *tie_breakers, *KEY_VITALS, *optional_cols),
        patients.select("subject_id", "patient_key", *PRESENCE_COLUMNS),
        tie_breakers,
    )
    return with_event_flags(
        with_variability(timelines, settings, keep_copies=True), settings
    )


def build_fact_table(
    enriched_df: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Build facts from readings with indicators and patient keys. An existing ``quality_flag`` takes precedence."""
    flag = (
        col("quality_flag")
        if "quality_flag" in enriched_df.columns
        else clinical.range_flag(settings)
    )
    keys = (
        "patient_key",
        clock.stored_hour(enriched_df).alias("hour_key"),
        clinical.quality_key(flag).alias("quality_key"),
    )
    return enriched_df.select(
        *extra_cols,
        *keys,
        *FACT_VALUES,
        *(name for name in settings.added_vitals if name in enriched_df.columns),
    )


def build_star_from_extraction(
    vitals: DataFrame, summary: DataFrame, settings: Settings
) -> StarSchema:
    """Build the star schema from extracted vitals that already include indicators."""
    patients = build_patient_dimension(summary, settings)
    # An imported summary may list a subject twice, so deduplicate the keys to avoid join fan-out.
    keys = patients.groupBy("subject_id").agg(F.max("patient_key").alias("patient_key"))
    return _build_star(
        vitals, lookup_join(vitals, keys, ["subject_id"]), patients, settings
    )


def patient_attributes(
    summary: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Return the patient dimension's attributes without surrogate keys."""
    risk = clinical.risk_category(col("hypoxemia_rate"), settings)
    return summary.withColumn("risk_category", risk).select(
        "subject_id", *PATIENT_ATTRIBUTES, *extra_cols
    )


def build_patient_dimension(
    summary: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Build one row per patient, with surrogate keys starting at 1 in ``subject_id`` order."""
    keyed_df = with_row_number(
        patient_attributes(summary, settings, *extra_cols),
        ["subject_id"],
        "patient_key",
    )
    return keyed_df.select(
        "subject_id", "patient_key", *PATIENT_ATTRIBUTES, *extra_cols
    )


def build_time_dimension(spark: SparkSession, max_hours: float | None) -> DataFrame:
    """Build one row per hour of stay through the end of the longest record, so every fact has a matching hour."""
    hour = col("id").cast("int")
    count = 0 if max_hours is None else round(max_hours) + 1
    hours = spark.range(count, numPartitions=1 + count // HOURS_PER_FILE)
    return hours.withColumns(
        {"hour_key": hour, "hour_of_stay": hour, **clock.stay_attributes(hour)}
    ).drop("id")


def build_time_dimension_from_readings(readings: DataFrame) -> DataFrame:
    return build_time_dimension(
        readings.sparkSession, readings.agg(F.max("minutes") / 60).first()[0]
    )


def build_quality_dimension(spark: SparkSession) -> DataFrame:
    rows = [
        (key, flag, flag == clinical.VALID)
        for key, flag in enumerate(clinical.QUALITY_FLAGS, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "quality_key int, quality_flag string, is_valid_for_analysis boolean",
    )


def build_orphan_report(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orphan rows and distinct orphan keys for each dimension. Null keys count as orphans.

    Each dimension must contain only its key column, named as in ``df``. Rows are pre-aggregated to a
    count per key before the join to avoid skew.
    """

    def count_orphans(name: str, dimension: DataFrame) -> DataFrame:
        key = dimension.columns[0]
        is_orphan = col("is_known").isNull()
        key_counts = (
            df.groupBy(key)
            .count()
            .join(dimension.withColumn("is_known", lit(True)), key, "left")
        )
        return key_counts.agg(
            lit(name).alias("dimension"),
            F.sum("count").alias("checked_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )

    return reduce(
        DataFrame.union,
        (count_orphans(name, dimension) for name, dimension in dimensions.items()),
    ).fillna(0)


def compute_shift_trend(hourly: DataFrame) -> DataFrame:
    """Roll up the hourly pre-aggregate by day of stay and shift, weighting each patient hour equally."""
    return (
        hourly.withColumns(clock.stay_attributes(col("hour")))
        .groupBy("day_of_stay", "shift")
        .agg(
            F.count("*").alias("patient_hours"),
            count_distinct("subject_id").alias("patients"),
            avg("spo2_mean").alias("spo2_mean"),
            avg("rr_mean").alias("rr_mean"),
            F.min("spo2_min").alias("spo2_min"),
            F.sum("hypoxemia_minutes").alias("hypoxemia_minutes"),
            count_if(col("hypoxemia_minutes") > 0).alias("hypoxemic_hours"),
        )
    )


def _build_star(
    vitals: DataFrame, enriched_df: DataFrame, patients: DataFrame, settings: Settings
) -> StarSchema:
    spark = vitals.sparkSession
    max_hours_df = (
        vitals.agg(F.max("hours"))
        if "hours" in vitals.columns
        else patients.agg(F.max("monitoring_hours"))
    )
    return StarSchema(
        fact_vitals=build_fact_table(enriched_df, settings),
        dim_patient=patients,
        dim_time=build_time_dimension(spark, max_hours_df.first()[0]),
        dim_quality=build_quality_dimension(spark),
        agg_hourly_vitals=hourly_vitals(vitals, settings),
    )
