"""Routine refresh without raw records: validate stored vitals CSV files and export the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    rint,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardflow.functions import clinical
from wardflow.functions.literals import create_literal_df
from wardflow.functions.verdicts import ETL_GATE, EXPORT_GATE, FAIL, QUALITY_GATE, SKIP
from wardflow.operators.star import build_star_from_readings
from wardflow.plans.refresh.gates import check_quality, export
from wardflow.plans.refresh.report import Outcome, RunReport, reported_run
from wardflow.plans.star.export import read_star
from wardflow.settings import KEY_VITALS, VENTILATOR_VITALS, Settings
from wardflow.sources import csv_lines
from wardflow.sources.tables import RECORD_KEY
from wardflow.storage.scratch import observe_metrics, stage_to_parquet
from wardflow.storage.store import Store

# Name of the separate store for rejected lines, so they are available even if the run publishes nothing.
REJECTED = "set_aside"
MALFORMED = "malformed"
# Maximum hour of stay that fits in the time dimension key.
MAX_HOUR = 2**31 - 2
SUBJECTS_SCHEMA = (
    "subject_id string, patient_key bigint, monitoring_hours double, risk_category string, spo2_mean double, "
    "fact_rows bigint, valid_rows bigint, hourly_rows bigint, "
    "quality_status string, quality_details string, quarantined_rows bigint, overall string"
)


def refresh_from_csv(store: Store, csv_dir: str, settings: Settings) -> RunReport:
    """Validate and export all rows with IDs and a valid time, including duplicates. The run fails if there are none."""
    parsed = csv_lines.parse_lines(
        csv_lines.read_lines(store.spark, csv_dir), settings
    ).withColumn("reason", _rejection_reason())
    reason = col("reason")
    lines, observation = observe_metrics(
        parsed.withColumn("line_text", when(reason.isNotNull(), col("line_text"))),
        kept_rows=count_if(reason.isNull()),
        quarantined_rows=count_if(reason != MALFORMED),
        malformed_lines=count_if(reason == MALFORMED),
    )
    lines = stage_to_parquet(lines)
    readings = _as_readings(lines.filter(reason.isNull()), settings)

    def quarantine_rejected_lines() -> Outcome:
        rejected_df = lines.filter(reason.isNotNull()).select(
            "file_name", "line_no", "reason", "line_text"
        )
        Store(store.spark, f"{store.root}/{REJECTED}").publish(
            "lines", rejected_df.hint("rebalance")
        )
        return Outcome(SKIP, "Using stored CSV files", figures=observation.get)

    def validate_readings() -> Outcome:
        return (
            check_quality(readings, settings)
            if observation.get["kept_rows"]
            else Outcome(FAIL, "No usable rows", 0)
        )

    def export_star_schema() -> Outcome:
        return export(
            build_star_from_readings(readings, settings, tie_breakers=["variant"]),
            store,
            settings,
        )

    with reported_run(store, source=csv_dir) as report:
        for gate, step in {
            ETL_GATE: quarantine_rejected_lines,
            QUALITY_GATE: validate_readings,
            EXPORT_GATE: export_star_schema,
        }.items():
            if not report.passes(gate, step):
                break
    return report


def summarise_exported_subjects(report: RunReport) -> DataFrame:
    """Return one summary row per exported subject with the run status, or no rows if the run failed."""
    if report.failures:
        return create_literal_df(report.store.spark, [], SUBJECTS_SCHEMA)
    star = read_star(report.store.current())
    quality_step = report.steps[QUALITY_GATE]
    fact_counts = star.fact_vitals.groupBy("patient_key").agg(
        count("*").alias("fact_rows"),
        count_if(col("quality_key") == 1).alias("valid_rows"),
        count_distinct("hour_key").alias("hourly_rows"),
    )
    status_columns = {
        "quality_status": lit(quality_step.status),
        "quality_details": lit(quality_step.details),
        "quarantined_rows": lit(
            report.steps[ETL_GATE].figures["quarantined_rows"]
        ).cast("bigint"),
        "overall": lit(report.overall),
    }
    subjects = star.dim_patient.join(fact_counts, "patient_key").withColumns(
        status_columns
    )
    return subjects.select(*(field.split()[0] for field in SUBJECTS_SCHEMA.split(", ")))


def _rejection_reason() -> Column:
    """Return the reason a line is excluded from the fact table, or null if it is accepted."""
    hours, minutes = col("hours"), col("minutes")
    return (
        when(col("is_malformed"), MALFORMED)
        .when(col("subject_id").isNull(), "no_subject_id")
        .when(col("record_name").isNull(), "no_record_name")
        .when(hours.isNull() | ~hours.between(0, MAX_HOUR), "bad_hours")
        .when(
            minutes.isNull()
            | ~minutes.between(0, 60 * MAX_HOUR)
            | (minutes != rint(minutes)),
            "bad_minutes",
        )
    )


def _as_readings(valid_df: DataFrame, settings: Settings) -> DataFrame:
    """Convert accepted lines to the readings schema.

    Files may have conflicting values for the same minute. The ``variant`` hash distinguishes those rows,
    while exact duplicates share the same hash.
    """
    quality_flag = when(col("has_own_flags"), col("quality_flag")).otherwise(
        clinical.range_flag(settings)
    )
    value_columns = "hours", *KEY_VITALS, quality_flag.alias("quality_flag")
    return valid_df.select(
        *RECORD_KEY,
        col("minutes").cast("bigint"),
        *value_columns,
        xxhash64(to_json(struct(*value_columns))).alias("variant"),
        "ventilation_type",
        *(lit(None).cast("double").alias(name) for name in VENTILATOR_VITALS),
    )
