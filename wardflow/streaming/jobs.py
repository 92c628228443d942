"""Backfill jobs. Each replays an archived table through a stream and returns the resulting table.

Rerunning a job with the same ``out_dir`` resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.tables import read_configured_vitals
from wardflow.storage.store import Store
from wardflow.streaming import run_alerts, saturation, vitals
from wardflow.streaming.streams import STREAMS


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the monitor feed exactly once with standard names, quarantining messages with no timestamp or channel."""
    settings = Settings(vitals=read_configured_vitals(spark, data_dir))
    return vitals.landed_messages(
        STREAMS["feed_ingest"].backfill(data_dir, Store(spark, out_dir), settings)
    )


def stream_hourly_vitals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each patient's hourly vitals, including late and corrected readings."""
    return (
        STREAMS["hourly_vitals"]
        .backfill(data_dir, Store(spark, out_dir), settings)
        .read(vitals.HOURLY_VITALS)
    )


def stream_patient_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the summary and risk category of each patient in the live feed."""
    return (
        STREAMS["patient_risk"]
        .backfill(data_dir, Store(spark, out_dir), settings)
        .read(vitals.PATIENT_RISK)
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute hourly completeness and plausibility metrics for the feed."""
    return (
        STREAMS["feed_quality"]
        .backfill(data_dir, Store(spark, out_dir), settings)
        .read(vitals.FEED_QUALITY)
    )


def stream_spo2_variability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the rolling variability of SpO2 for each live recording."""
    return (
        STREAMS["spo2_variability"]
        .backfill(data_dir, Store(spark, out_dir), settings)
        .read(saturation.VARIABILITY)
    )


def stream_hypoxemia_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise one alert per hypoxemia episode and update it while the episode is ongoing."""
    store = STREAMS["hypoxemia_episodes"].backfill(
        data_dir, Store(spark, out_dir), settings
    )
    return saturation.read_current_alerts(store.current())


def stream_failed_run_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on failed gates as run logs arrive, and mark alerts as recovered after a successful retry."""
    return (
        STREAMS["failed_run_alerts"]
        .backfill(data_dir, Store(spark, out_dir))
        .read(run_alerts.GATE_ALERTS)
    )
