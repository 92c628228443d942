"""Jobs that derive respiratory indicators from stored readings."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.clinical import is_bradypneic, is_hypoxemic, is_tachypneic
from wardflow.operators import cohort, episodes, indicators
from wardflow.operators.summaries import compute_patient_metrics
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.tables import READING_KEY, SUMMARY_COLUMNS, read_readings


def respiratory_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag hypoxemia, tachypnea and bradypnea for every monitored minute."""
    readings = read_readings(spark, data_dir)
    signal_presence = compute_patient_metrics(readings, settings).select(
        "subject_id", *indicators.PRESENCE_COLUMNS
    )
    timelines = indicators.build_patient_timelines(
        readings.select(*READING_KEY, "spo2", "respiratory_rate"), signal_presence
    )
    flagged = indicators.with_event_flags(timelines.distinct(), settings)
    return flagged.select(*READING_KEY, "hypoxemia", "tachypnea", "bradypnea")


def rolling_spo2_variability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute SpO2 variability over a rolling window of each patient's last ten readings."""
    readings = read_readings(spark, data_dir).select(*READING_KEY, "spo2")
    return indicators.with_variability(
        indicators.build_patient_timelines(readings), settings
    )


def hypoxemia_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group consecutive hypoxemic minutes into episodes, with their duration and severity."""
    return episodes.hypoxemia_episodes(
        read_readings(spark, data_dir, prefilter=is_hypoxemic(settings)), settings
    )


def breathing_rate_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sustained tachypnea and bradypnea episodes, with their duration and respiratory rates."""
    abnormal_readings = read_readings(
        spark, data_dir, prefilter=is_tachypneic(settings) | is_bradypneic(settings)
    )
    return episodes.find_breathing_rate_episodes(abnormal_readings, settings)


def ventilation_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each patient's respiratory support by the presence of ventilator signals."""
    patients = compute_patient_metrics(read_readings(spark, data_dir), settings)
    return patients.select(
        "subject_id", "ventilator_rows", "invasive", "ventilation_type"
    )


def patient_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each patient's vitals, respiratory events and hypoxemia rate."""
    return compute_patient_metrics(read_readings(spark, data_dir), settings).select(
        *SUMMARY_COLUMNS
    )


def time_below_target_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank patients by the time they spent below the SpO2 target."""
    return cohort.rank_by_time_below_target(
        compute_patient_metrics(read_readings(spark, data_dir), settings)
    )
