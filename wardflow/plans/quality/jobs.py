"""Jobs that run data quality checks on stored vitals, nightly drops and CSV files."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import drift, file_checks, outliers, quality, signal_faults
from wardflow.operators.summaries import compute_cohort_metrics
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources import csv_lines
from wardflow.sources.tables import read_readings, read_table
from wardflow.storage.scratch import checkpointed, stage_to_parquet
from wardflow.storage.store import Store


def quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the quality gate on the stored vitals, checking completeness, SpO2 range and duplicates."""
    return quality.evaluate_quality_gate(read_readings(spark, data_dir), settings)


def drop_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the quality gate on each raw nightly drop to detect drift on arrival."""
    return quality.evaluate_quality_gate(
        read_table(spark, data_dir, "vital_drops"), settings, by=["drop_date"]
    )


def drop_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each nightly drop's distribution drift from the stored vitals, which range checks can miss."""
    return drift.compute_drift(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "vital_drops"),
        ["drop_date"],
    )


def completeness_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the completeness of each key vital, with its traffic-light status."""
    return quality.completeness(
        compute_cohort_metrics(read_readings(spark, data_dir), settings), settings
    )


def quality_flag_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the valid, out-of-range and suspicious readings."""
    return quality.flag_counts(
        compute_cohort_metrics(read_readings(spark, data_dir), settings)
    )


def duplicate_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient minutes, distinguishing overlapping records from repeated rows."""
    return quality.find_duplicate_minutes(read_readings(spark, data_dir))


def monitoring_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps in each record's SpO2 readings, during which hypoxemia would go undetected."""
    return signal_faults.find_monitoring_gaps(read_readings(spark, data_dir), settings)


def stuck_sensor_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods when a sensor reported a constant value, which completeness and range checks miss."""
    return signal_faults.find_stuck_sensor_periods(
        read_readings(spark, data_dir), settings
    )


def spo2_outlier_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the SpO2 readings that are outliers relative to the cohort mean."""
    readings = read_readings(spark, data_dir)
    stat_columns = "measured_spo2", "measured_spo2_mean", "measured_spo2_std"
    cohort_stats = (
        compute_cohort_metrics(readings, settings).select(*stat_columns).first()
    )
    outlier_counts = readings.groupBy(
        outliers.is_outlier(cohort_stats, settings).alias("is_outlier")
    ).count()
    return outliers.outlier_summary(outlier_counts, cohort_stats)


def spo2_outlier_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every SpO2 reading against the cohort and flag the outliers."""
    return outliers.score_spo2_outliers(read_readings(spark, data_dir), settings)


def iterative_outlier_trimming(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trim outliers iteratively until convergence to find each vital's artefact-free range."""
    return outliers.trim_outliers(read_readings(spark, data_dir), settings)


def stored_vitals_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the schema, IDs, number format and ranges of each vitals CSV file, and publish the report."""
    lines = csv_lines.read_lines(spark, data_dir)
    headers = checkpointed(csv_lines.parse_file_headers(lines))
    report = file_checks.build_file_report(
        csv_lines.parse_lines(lines, settings, headers), headers, settings
    )
    return Store(spark, out_dir).publish("validation_report", report)


def validation_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the six validation checks over all vitals CSV files together."""
    parsed = csv_lines.parse_lines(csv_lines.read_lines(spark, data_dir), settings)
    unused_columns = "line_text", "quality_flag", "has_own_flags", "ventilation_type"
    return file_checks.validation_summary(
        stage_to_parquet(parsed.drop(*unused_columns)), settings
    )


def time_order_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find records with out-of-order time values within a vitals CSV file."""
    return file_checks.check_time_order(
        csv_lines.parse_lines(csv_lines.read_lines(spark, data_dir), settings)
    )
