"""Jobs for hypothesis tests, survival analysis, correlations and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import statistics
from wardflow.operators.cohort import summarise_monitored_patients
from wardflow.operators.summaries import compute_patient_metrics
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.tables import read_readings, read_table


def outcome_ttest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test whether mean SpO2 differs between survivors and non-survivors, and report the effect size."""
    patients = summarise_monitored_patients(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "patients"),
        settings,
    )
    return statistics.saturation_by_outcome(patients, settings)


def outcome_tests_by_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test for differences between survivors and non-survivors, by period of stay and vital."""
    readings = read_readings(spark, data_dir)
    patients = read_table(spark, data_dir, "patients")
    return statistics.compare_outcomes_by_period(readings, patients, settings)


def time_to_hypoxemia(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate time to first hypoxemia by ventilation status, accounting for censoring from short stays."""
    return statistics.estimate_time_to_hypoxemia(
        read_readings(spark, data_dir), settings
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlation matrix of six patient-level respiratory metrics for the heat map."""
    patients = compute_patient_metrics(read_readings(spark, data_dir), settings)
    return statistics.correlation_matrix(statistics.compute_correlations(patients))


def top_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five strongest correlations among the patient-level respiratory metrics."""
    patients = compute_patient_metrics(read_readings(spark, data_dir), settings)
    return statistics.strongest_correlations(statistics.compute_correlations(patients))


def patient_vital_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-patient correlations between SpO2, respiratory rate and heart rate."""
    return statistics.compute_vital_correlations(read_readings(spark, data_dir))


def approx_patient_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how many patients are monitored, and how many are hypoxemic, at each hour of stay."""
    return statistics.estimate_patient_counts(read_readings(spark, data_dir), settings)


def approx_vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and percentile bands of the key vitals for each period of the stay."""
    return statistics.estimate_quantiles(read_readings(spark, data_dir))
