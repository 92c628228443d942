"""Summaries per patient and per patient hour. All aggregates combine map-side, so skewed subjects add no overhead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, count, count_if, lit

from wardflow.functions import clinical
from wardflow.functions.clock import stored_hour
from wardflow.functions.numeric import population_std, sample_std
from wardflow.settings import KEY_VITALS, Settings

MEAN_COLUMNS = tuple(f"{vital}_mean" for vital in KEY_VITALS)


def compute_patient_metrics(readings: DataFrame, settings: Settings) -> DataFrame:
    """Compute all patient-level metrics, one row per subject. Column pruning skips any the caller does not select.

    A subject's records overlap in time, so ``monitoring_hours`` is the longest record's duration, not the sum.
    """
    metrics = readings.groupBy("subject_id").agg(
        count("*").alias("measurements"),
        F.max("minutes").alias("last_minute"),
        *(count(vital).alias(f"{vital}_count") for vital in KEY_VITALS),
        *(avg(vital).alias(f"{vital}_mean") for vital in KEY_VITALS),
        *(sample_std(vital).alias(f"{vital}_std") for vital in KEY_VITALS),
        F.min("spo2").alias("spo2_min"),
        F.max("respiratory_rate").alias("respiratory_rate_max"),
        count_if(clinical.is_hypoxemic(settings)).alias("hypoxemia_sum"),
        count_if(clinical.is_tachypneic(settings)).alias("tachypnea_sum"),
        count_if(clinical.is_below_target(settings)).alias("below_target_minutes"),
        count_if(clinical.is_ventilated()).alias("ventilator_rows"),
        bool_or(clinical.is_invasive(readings)).alias("invasive"),
        stored_ventilation_type(readings).alias("ventilation_type"),
    )
    hours = col("last_minute") / 60
    return metrics.withColumns(
        {
            "hours_max": hours,
            "monitoring_hours": hours,
            "hypoxemia_rate": clinical.hypoxemia_rate(
                col("hypoxemia_sum"), col("last_minute")
            ),
            "ventilation_type": clinical.ventilation_type(
                col("invasive"), col("ventilation_type")
            ),
            "has_spo2": col("spo2_count") > 0,
            "has_respiratory_rate": col("respiratory_rate_count") > 0,
        }
    )


def stored_ventilation_type(readings: DataFrame) -> Column:
    """Return an aggregate expression for the minimum ``ventilation_type``, or null if the column is missing."""
    return (
        F.min("ventilation_type")
        if "ventilation_type" in readings.columns
        else lit(None).cast("string")
    )


def compute_cohort_metrics(readings: DataFrame, settings: Settings) -> DataFrame:
    """Compute all cohort-level metrics as a single row. Column pruning skips any the caller does not select."""
    measured_df = readings.withColumns(
        {f"measured_{vital}": clinical.measured_value(vital) for vital in KEY_VITALS}
    )
    flag = clinical.quality_flag(settings)
    return measured_df.agg(
        count("*").alias("total"),
        count_if(clinical.is_hypoxemic(settings)).alias("hypoxemic"),
        *(count(vital).alias(vital) for vital in KEY_VITALS),
        *(avg(vital).alias(f"{vital}_mean") for vital in KEY_VITALS),
        *(
            count_if(flag == flag_value).alias(flag_value)
            for flag_value in clinical.QUALITY_FLAGS
        ),
        *(
            array(F.min(f"measured_{v}"), F.max(f"measured_{v}")).alias(f"{v}_range")
            for v in KEY_VITALS
        ),
        count("measured_spo2").alias("measured_spo2"),
        avg("measured_spo2").alias("measured_spo2_mean"),
        population_std("measured_spo2").alias("measured_spo2_std"),
    )


def compute_patient_means(readings: DataFrame) -> DataFrame:
    """Compute mean key vitals per subject as model features, excluding zeros from disconnected sensors."""
    means = (
        avg(clinical.measured_value(vital)).alias(name)
        for vital, name in zip(KEY_VITALS, MEAN_COLUMNS, strict=True)
    )
    return readings.groupBy("subject_id").agg(*means)


def hourly_vitals(readings: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate vitals by subject and hour of stay, across all of the subject's records."""
    return readings.groupBy("subject_id", stored_hour(readings).alias("hour")).agg(
        avg("spo2").alias("spo2_mean"),
        sample_std("spo2").alias("spo2_std"),
        F.min("spo2").alias("spo2_min"),
        F.max("spo2").alias("spo2_max"),
        avg("respiratory_rate").alias("rr_mean"),
        F.max("respiratory_rate").alias("rr_max"),
        avg("heart_rate").alias("hr_mean"),
        F.max("heart_rate").alias("hr_max"),
        count_if(clinical.is_hypoxemic(settings)).alias("hypoxemia_minutes"),
    )
