"""Compute the eight reporting measures for any combination of slicers.

Filters propagate one way, from dimensions to facts. A time or quality slicer therefore filters the six
fact measures, while the two patient dimension measures are affected only by patient slicers.

Facts are first pre-aggregated into additive totals per patient and slicer combination. This takes one
scan, and all later steps, including exact patient counts, process only a few rows per patient.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)

from wardflow.functions import clinical, clock
from wardflow.functions.numeric import percent
from wardflow.operators.skew import lookup_join
from wardflow.operators.star import RELATIONSHIPS, StarSchema
from wardflow.operators.summaries import stored_ventilation_type
from wardflow.settings import Settings
from wardflow.storage.scratch import checkpointed

PATIENT_SLICERS = ("risk_category", "ventilation_type", "invasive")
# Slicer label for patients with a null risk category.
UNRATED = "Unrated"

MEASURE_COLUMNS = (
    "fact_rows",
    "average_spo2",
    "mean_heart_rate",
    "hypoxemia_rate_pct",
    "tachypnea_rate_pct",
    "spo2_below_target",
    "patient_count",
    "total_monitoring_hours",
    "high_risk_patient_count",
)

GroupingSets = Sequence[Sequence[str]]


def build_measure_catalogue(settings: Settings) -> dict[str, str]:
    """Return the measures as DAX formulas over the exported star schema, for use in a reporting tool."""
    rate_template = "DIVIDE(COUNTROWS(FILTER(fact_vitals, fact_vitals[{flag}] = 1)), COUNTROWS(fact_vitals)) * 100"
    below_target = (
        f"fact_vitals[spo2] < {settings.spo2_target:g}, NOT ISBLANK(fact_vitals[spo2])"
    )
    high_risk = f'dim_patient[risk_category] = "{clinical.HIGH_RISK}"'
    return {
        "Average SpO2": "AVERAGE(fact_vitals[spo2])",
        "Hypoxemia Rate %": rate_template.format(flag="hypoxemia"),
        "Patient Count": "DISTINCTCOUNT(fact_vitals[patient_key])",
        "Total Monitoring Hours": "SUM(dim_patient[monitoring_hours])",
        "SpO2 Below Target": f"CALCULATE(COUNTROWS(fact_vitals), {below_target})",
        "Tachypnea Rate %": rate_template.format(flag="tachypnea"),
        "Mean Heart Rate": "AVERAGE(fact_vitals[heart_rate])",
        "High Risk Patient Count": f"CALCULATE(DISTINCTCOUNT(dim_patient[patient_key]), {high_risk})",
    }


def build_mean_measures(table: str, vitals: Iterable[str]) -> dict[str, str]:
    """Return a DAX average measure for each of the given vital columns."""
    return {f"Mean {vital}": f"AVERAGE({table}[{vital}])" for vital in vitals}


def all_grouping_sets(slicers: Sequence[str]) -> GroupingSets:
    return [
        subset
        for size in range(len(slicers) + 1)
        for subset in combinations(slicers, size)
    ]


def compute_measures_from_readings(
    readings: DataFrame,
    grouping_sets: GroupingSets,
    settings: Settings,
    members: DataFrame | None = None,
) -> DataFrame:
    """Compute the measures directly from readings, without building surrogate keys first.

    Each grouping set lists its active slicers; the other slicers are null in its rows. ``members`` lists
    slicer values to include in the output even if no reading matches them.
    """
    hour = clock.hour_of_stay()
    flag = clinical.range_flag(settings)
    quality_cols = {
        "quality_flag": flag,
        "is_valid_for_analysis": flag == clinical.VALID,
    }
    partials = (
        readings.withColumns(
            {"hour_of_stay": hour, **clock.stay_attributes(hour), **quality_cols}
        )
        .groupBy("subject_id", *_fact_slicers(grouping_sets))
        .agg(
            *_partial_aggregates(
                clinical.is_hypoxemic(settings),
                clinical.is_tachypneic(settings),
                settings,
            ),
            F.max("minutes").alias("last_minute"),
            bool_or(clinical.is_invasive(readings)).alias("invasive"),
            stored_ventilation_type(readings).alias("stated"),
        )
    )
    patient_window = Window.partitionBy("subject_id")
    last_minute = F.max("last_minute").over(patient_window)
    invasive = bool_or("invasive").over(patient_window)
    rate = clinical.hypoxemia_rate(F.sum("hypoxemic").over(patient_window), last_minute)
    partials = partials.withColumns(
        {"monitoring_hours": last_minute / 60, "invasive": invasive, "rate": rate}
    ).withColumns(
        {
            "risk_category": clinical.risk_category(col("rate"), settings),
            "ventilation_type": clinical.ventilation_type(
                col("invasive"), F.min("stated").over(patient_window)
            ),
        }
    )
    return _evaluate_measures(partials, grouping_sets, members)


def compute_measures_from_star(
    star: StarSchema, grouping_sets: GroupingSets, settings: Settings
) -> DataFrame:
    """Compute the measures from a built or published star schema, grouped by dimension attributes."""
    keys = list(RELATIONSHIPS.values())
    agg_exprs = _partial_aggregates(
        col("hypoxemia") == 1, col("tachypnea") == 1, settings
    )
    fact_totals = checkpointed(star.fact_vitals.groupBy(keys).agg(*agg_exprs))
    # The quality dimension always has three rows, so it is safe to broadcast.
    joined = lookup_join(fact_totals, star.dim_time, ["hour_key"]).join(
        broadcast(star.dim_quality), "quality_key"
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in fact_totals.columns if name not in keys
    )
    partials = joined.groupBy("patient_key", *_fact_slicers(grouping_sets)).agg(
        *sum_exprs
    )
    patients = star.dim_patient.withColumn(
        "invasive", col("ventilation_type") == clinical.INVASIVE
    )
    return _evaluate_measures(
        partials.join(patients, "patient_key"), grouping_sets, None
    )


def _distinct_slicers(grouping_sets: GroupingSets) -> list[str]:
    return list(
        dict.fromkeys(
            slicer for grouping_set in grouping_sets for slicer in grouping_set
        )
    )


def _fact_slicers(grouping_sets: GroupingSets) -> list[str]:
    return [
        slicer
        for slicer in _distinct_slicers(grouping_sets)
        if slicer not in PATIENT_SLICERS
    ]


def _partial_aggregates(
    is_hypoxemic: Column, is_tachypneic: Column, settings: Settings
) -> list[Column]:
    return [
        count("*").alias("rows"),
        F.sum("spo2").alias("spo2_sum"),
        count("spo2").alias("spo2_count"),
        F.sum("heart_rate").alias("heart_rate_sum"),
        count("heart_rate").alias("heart_rate_count"),
        count_if(is_hypoxemic).alias("hypoxemic"),
        count_if(is_tachypneic).alias("tachypneic"),
        count_if(clinical.is_below_target(settings)).alias("below_target"),
    ]


def _evaluate_measures(
    partials: DataFrame, grouping_sets: GroupingSets, members: DataFrame | None
) -> DataFrame:
    """Roll up partial aggregates. Patient measures use one row per patient and are summed across fact slicers."""
    slicers = _distinct_slicers(grouping_sets)
    row_num = row_number().over(
        Window.partitionBy("subject_id").orderBy(
            "subject_id", *_fact_slicers(grouping_sets)
        )
    )
    partials = partials.withColumn("is_carrier", row_num == 1).fillna(
        {"risk_category": UNRATED}
    )
    if members is not None:
        partials = partials.unionByName(
            members.select(slicers), allowMissingColumns=True
        )

    row_count = coalesce(F.sum("rows"), lit(0))
    is_first_row = col("is_carrier")
    measures = [
        row_count.alias("fact_rows"),
        try_divide(F.sum("spo2_sum"), F.sum("spo2_count")).alias("average_spo2"),
        try_divide(F.sum("heart_rate_sum"), F.sum("heart_rate_count")).alias(
            "mean_heart_rate"
        ),
        percent(F.sum("hypoxemic"), row_count).alias("hypoxemia_rate_pct"),
        percent(F.sum("tachypneic"), row_count).alias("tachypnea_rate_pct"),
        coalesce(F.sum("below_target"), lit(0)).alias("spo2_below_target"),
        count_distinct("subject_id").alias("patient_count"),
        coalesce(F.sum(when(is_first_row, col("monitoring_hours"))), lit(0.0)).alias(
            "total_monitoring_hours"
        ),
        count_if(is_first_row & col("is_high_risk")).alias("high_risk_patient_count"),
    ]
    partials = partials.withColumn(
        "is_high_risk", col("risk_category") == clinical.HIGH_RISK
    )
    if not slicers:
        return partials.agg(*measures)

    aggregated = partials.groupingSets(grouping_sets, *slicers).agg(
        grouping_id().alias("slicing"), *measures
    )
    cohort_window = Window.partitionBy(
        "slicing", *(slicer for slicer in slicers if slicer in PATIENT_SLICERS)
    )
    patient_measures = "total_monitoring_hours", "high_risk_patient_count"
    return aggregated.withColumns(
        {name: F.sum(name).over(cohort_window) for name in patient_measures}
    ).drop("slicing")
