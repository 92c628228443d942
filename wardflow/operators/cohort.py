"""Summary metrics and rankings for the monitored cohort. ``patients`` always has one row per subject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from wardflow.functions import clinical
from wardflow.functions.clock import hour_of_stay
from wardflow.functions.numeric import percent, sample_std
from wardflow.operators.ordering import (
    exact_quantiles,
    with_descending_rank,
    with_row_number,
)
from wardflow.operators.summaries import MEAN_COLUMNS, compute_patient_metrics
from wardflow.settings import SHORT_NAMES, Settings
from wardflow.storage.scratch import checkpointed

# Mean hypoxemia rates above which the burden gauge turns orange and dark red.
RAISED_BURDEN, SEVERE_BURDEN = 20, 50
# Round to this many decimals before ranking, so that floating-point noise cannot reorder tied patients.
RANKING_DECIMALS = 8


def summarise_monitored_patients(
    readings: DataFrame, register: DataFrame, settings: Settings
) -> DataFrame:
    """Return each monitored subject's metrics and length of stay, plus age, gender and outcome where registered."""
    metrics = compute_patient_metrics(readings, settings).withColumn(
        "icu_los", col("monitoring_hours") / 24
    )
    return metrics.join(register, "subject_id", "left")


def headline_figures(patients: DataFrame) -> DataFrame:
    rate = avg("hypoxemia_rate")
    band = (
        when(rate > SEVERE_BURDEN, "darkred")
        .when(rate > RAISED_BURDEN, "orange")
        .when(rate.isNotNull(), "green")
    )
    return patients.agg(
        count("*").alias("patients"),
        coalesce(F.sum("measurements"), lit(0)).alias("measurements"),
        avg("measurements").alias("measurements_per_patient"),
        avg("monitoring_hours").alias("avg_monitoring_hours"),
        coalesce(F.sum("monitoring_hours"), lit(0.0)).alias("total_monitoring_hours"),
        rate.alias("avg_hypoxemia_rate"),
        band.alias("burden_band"),
    )


def characteristics(patients: DataFrame) -> DataFrame:
    """Summarise age, length of stay, gender and mortality. Denominators include unknown genders and outcomes."""
    patient_count = count("*")
    return patients.agg(
        patient_count.alias("patients"),
        avg("age").alias("age_mean"),
        sample_std("age").alias("age_std"),
        avg("icu_los").alias("los_mean"),
        sample_std("icu_los").alias("los_std"),
        percent(count_if(col("gender") == "M"), patient_count).alias("male_pct"),
        percent(count_if(col("outcome") == clinical.DIED), patient_count).alias(
            "mortality_pct"
        ),
    )


def respiratory_figures(totals: DataFrame, settings: Settings) -> DataFrame:
    """Compute the respiratory module's summary metrics from the cohort totals."""
    spo2_mean = col("spo2_mean")
    return totals.select(
        *MEAN_COLUMNS,
        (spo2_mean - settings.spo2_target).alias("spo2_vs_target"),
        (spo2_mean >= settings.spo2_target).alias("target_met"),
        percent(col("hypoxemic"), col("total")).alias("hypoxemia_pct"),
    )


def trend_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the mean and standard deviation of each key vital."""
    return {
        f"{short_name}_{stat}": agg_func(vital)
        for vital, short_name in SHORT_NAMES.items()
        for stat, agg_func in (("mean", avg), ("std", sample_std))
    }


def compute_hourly_trend(readings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of the key vitals per hour of stay, weighting all readings equally."""
    agg_exprs = (expr.alias(name) for name, expr in trend_aggregates().items())
    return readings.groupBy(hour_of_stay().alias("hour")).agg(*agg_exprs)


def rankings(patients: DataFrame) -> DataFrame:
    """Rank patients by ascending mean SpO2 and, separately, by descending hypoxemia rate, with nulls last."""
    # Checkpoint because sorting reads its input twice, and a recomputed mean may differ in its last digit.
    metrics = checkpointed(patients.select("subject_id", "spo2_mean", "hypoxemia_rate"))
    spo2_mean, hypoxemia_rate = (
        F.round(name, RANKING_DECIMALS) for name in ("spo2_mean", "hypoxemia_rate")
    )
    ranked = with_row_number(
        metrics, [spo2_mean.asc_nulls_last(), "subject_id"], "spo2_place"
    )
    return with_row_number(
        ranked, [hypoxemia_rate.desc_nulls_last(), "subject_id"], "burden_place"
    )


def rank_by_time_below_target(patients: DataFrame) -> DataFrame:
    """Rank patients with at least one SpO2 reading by their minutes below the target."""
    measured = col("spo2_count")
    below_target = col("below_target_minutes")
    burden = patients.filter(measured > 0).select(
        "subject_id",
        measured.alias("measured_minutes"),
        below_target,
        percent(below_target, measured).alias("below_target_pct"),
    )
    return with_descending_rank(
        burden, "below_target_minutes", "subject_id", "burden_rank"
    )


def split_by_median(patients: DataFrame) -> DataFrame:
    """Flag patients whose hypoxemia rate is strictly above the cohort's exact median."""
    rates = checkpointed(patients.select("subject_id", "hypoxemia_rate"))
    median = (
        exact_quantiles(rates, [], "hypoxemia_rate", "subject_id", {"median": 0.5})
        .select("median")
        .scalar()
    )
    is_above_median = coalesce(col("hypoxemia_rate") > col("cohort_median"), lit(False))
    return rates.withColumn("cohort_median", median).withColumn(
        "high_risk", is_above_median
    )
