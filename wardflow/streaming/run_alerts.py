"""On-call alerts derived from the stream of gate log entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from wardflow.functions.verdicts import is_failure
from wardflow.storage.store import Store
from wardflow.streaming.sinks import build_upsert_writer

GATE_ALERTS = "gate_alerts"
GATE_KEY = ("run_id", "step")
NUM_SALTS = 256


def build_gate_alert_writer(log_df: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that upserts one alert per run and failed gate, marked ``recovered`` once a later entry passes.

    There is no watermark, because entries must be counted however late they arrive. State is limited to a few
    timestamps per logged gate and one key per distinct failure; it never includes the log's free text.
    """
    is_failed = is_failure(col("status"))
    failures_df = _deduplicate_with_salt(
        log_df.filter(is_failed).select(*GATE_KEY, col("ts").alias("failed_at"))
    )
    successes_df = log_df.filter(~is_failed).select(
        *GATE_KEY, col("ts").alias("passed_at")
    )
    alerts_df = (
        failures_df.unionByName(successes_df, allowMissingColumns=True)
        .groupBy(*GATE_KEY)
        .agg(
            F.min("failed_at").alias("first_failed_at"),
            count("failed_at").alias("failures"),
            coalesce(F.max("passed_at") > F.max("failed_at"), lit(False)).alias(
                "recovered"
            ),
        )
        .filter("failures > 0")
    )
    return build_upsert_writer(alerts_df, store, GATE_ALERTS, GATE_KEY)


def _deduplicate_with_salt(stream_df: DataFrame) -> DataFrame:
    """Deduplicate with a salt first to avoid hot-key skew, since streams drop duplicates only after the shuffle."""
    return (
        stream_df.withColumn("salt", spark_partition_id() % NUM_SALTS)
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
