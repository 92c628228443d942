"""Streaming SpO2 variability and hypoxemia alerts. Late messages are logged but excluded from the results.

Lateness is the delay between ``measured_at`` and ``received_at``. Unlike a watermark, this prevents a monitor
with a fast clock from causing other monitors' messages to be dropped, and is independent of batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from wardflow.functions.clock import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_hour
from wardflow.functions.numeric import floor_div
from wardflow.operators.channels import TICK_KEY, harmonise_messages
from wardflow.operators.episodes import merge_intervals
from wardflow.operators.indicators import with_variability
from wardflow.operators.skew import semi_join
from wardflow.operators.slices import OrderedGroups
from wardflow.settings import Settings
from wardflow.sources.tables import RECORD_KEY
from wardflow.storage.scratch import checkpointed
from wardflow.storage.store import Draft, Release, Store
from wardflow.streaming.message_log import (
    ACCEPTED,
    NO_TIME,
    TOO_LATE,
    MessageLog,
    is_accepted,
    near_subjects,
    with_bucket,
    with_hour,
)
from wardflow.streaming.sinks import build_store_writer

VARIABILITY = "spo2_variability"
ALERTS = "hypoxemia_alerts"
ACTIVE_HOURS = "active_hours"

HOUR_KEY = (*RECORD_KEY, "hour_start")
ALERT_KEY = (*RECORD_KEY, "started_at")
INTERVAL_COLUMNS = (*RECORD_KEY, "start", "end", "low_ticks", "spo2_min")


def variability(
    messages: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Build a writer that maintains the rolling standard deviation of SpO2 per record and tick.

    Each batch recomputes a record from its earliest new tick onward. An index of the record's active hours
    determines how far back to read the log for the preceding ticks, even across a long gap.
    """
    message_log = MessageLog(store)

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        message_log.append(batch_df, draft.batch_id)
        draft.upsert(
            ACTIVE_HOURS, with_bucket(_affected_hours(batch_df)), ["bucket", *HOUR_KEY]
        )
        changed_records = _earliest_ticks(batch_df)
        history = _read_with_lookback(
            message_log,
            near_subjects(draft.read(ACTIVE_HOURS), batch_df),
            changed_records,
            settings,
        )
        ticks = harmonise_messages(history, [settings.vital("spo2")])
        ordered_ticks = OrderedGroups(
            ticks, RECORD_KEY, ["measured_at"], per_group=changed_records, probe=history
        )
        updates = with_variability(ordered_ticks, settings).filter(
            col("measured_at") >= col("since")
        )
        draft.upsert(VARIABILITY, updates.drop("since"), TICK_KEY)

    return build_store_writer(
        _saturation_messages(messages, settings), store, apply_batch
    )


def hypoxemia_alerts(
    messages: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Build a writer that maintains one alert per hypoxemia episode; see ``read_current_alerts``.

    An alert is raised on the first low reading, and new low ticks are merged with nearby stored episodes. When a
    late tick moves an episode's start or merges two episodes, the superseded alerts are marked ``is_absorbed``.
    """
    message_log = MessageLog(store)
    gap_micros = settings.episode_gap_seconds * MICROS_PER_SECOND

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        message_log.append(batch_df, draft.batch_id)
        intervals = _hypoxemic_intervals(
            message_log.accepted(_affected_hours(batch_df)), draft.batch_id, gap_micros
        )
        existing = (
            _find_mergeable_episodes(draft.read(ALERTS), batch_df, gap_micros)
            if ALERTS in draft
            else intervals.limit(0)
        )
        merged = merge_intervals(
            intervals.unionByName(existing),
            RECORD_KEY,
            gap_micros,
            {"low_ticks": F.sum, "spo2_min": F.min},
        )
        draft.upsert(
            ALERTS,
            with_bucket(_alert_changes(merged, existing)),
            ["bucket", *ALERT_KEY],
        )

    is_low_or_rejected = (col("reading") < settings.hypoxemia_below) | (
        col("disposition") != ACCEPTED
    )
    return build_store_writer(
        _saturation_messages(messages, settings).filter(is_low_or_rejected),
        store,
        apply_batch,
    )


def read_current_alerts(release: Release) -> DataFrame:
    return release.read(ALERTS).filter("NOT is_absorbed").drop("is_absorbed", "bucket")


def _saturation_messages(messages: DataFrame, settings: Settings) -> DataFrame:
    delay_micros = unix_micros("received_at") - unix_micros("measured_at")
    reject_reason = when(delay_micros.isNull(), NO_TIME).when(
        delay_micros > settings.lateness_minutes * MICROS_PER_MINUTE, TOO_LATE
    )
    spo2_messages = messages.filter(
        col("channel").isin(*settings.vital("spo2").channels)
    )
    return spo2_messages.withColumn("disposition", reject_reason.otherwise(ACCEPTED))


def _affected_hours(batch_df: DataFrame) -> DataFrame:
    return with_hour(batch_df.filter(is_accepted())).select(*HOUR_KEY).distinct()


def _earliest_ticks(batch_df: DataFrame) -> DataFrame:
    """Return each record's earliest accepted measurement time in the batch as ``since``."""
    return (
        batch_df.filter(is_accepted())
        .groupBy(*RECORD_KEY)
        .agg(F.min("measured_at").alias("since"))
    )


def _read_with_lookback(
    message_log: MessageLog,
    active_hours: DataFrame,
    changed_records: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Read each record's messages from ``since`` onward, plus enough lookback to fill a window at one tick per hour."""
    latest_first_window = Window.partitionBy(*RECORD_KEY).orderBy(desc("hour_start"))
    hours_back = count_if(col("hour_start") < utc_hour("since")).over(
        latest_first_window
    )
    ranked_hours = active_hours.join(changed_records, list(RECORD_KEY)).withColumn(
        "hours_back", hours_back
    )
    required_hours = checkpointed(
        ranked_hours.filter(col("hours_back") < settings.variability_window).select(
            *HOUR_KEY
        )
    )
    return semi_join(message_log.accepted(required_hours), required_hours)


def _hypoxemic_intervals(
    messages: DataFrame, batch_id: int, gap_micros: int
) -> DataFrame:
    """Aggregate the batch's low ticks into intervals, without recounting ticks seen in earlier batches.

    Ticks in the same time bucket of width ``gap_micros`` belong to the same episode, so bucketing bounds the
    number of intervals regardless of the monitor's sampling rate.
    """
    ticks = messages.groupBy(*RECORD_KEY, unix_micros("measured_at").alias("tick")).agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("reading").alias("spo2"),
    )
    time_buckets = ticks.filter(col("last_batch") == batch_id).groupBy(
        *RECORD_KEY, floor_div(col("tick"), gap_micros)
    )
    return time_buckets.agg(
        F.min("tick").alias("start"),
        F.max("tick").alias("end"),
        count_if(col("first_batch") == batch_id).alias("low_ticks"),
        F.min("spo2").alias("spo2_min"),
    ).select(*INTERVAL_COLUMNS)


def _find_mergeable_episodes(
    alerts: DataFrame, batch_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Return stored episode intervals ending no more than ``gap_micros`` before the record's earliest batch tick."""
    current_alerts = near_subjects(alerts, batch_df).filter("NOT is_absorbed")
    episodes = current_alerts.withColumns(
        {"start": unix_micros("started_at"), "end": unix_micros("ended_at")}
    )
    mergeable = episodes.join(_earliest_ticks(batch_df), list(RECORD_KEY)).filter(
        col("end") + gap_micros >= unix_micros("since")
    )
    return checkpointed(mergeable.select(*INTERVAL_COLUMNS))


def _alert_changes(merged: DataFrame, existing: DataFrame) -> DataFrame:
    """Return alerts for the merged episodes, and mark existing ones as absorbed if no merged episode has their start."""
    current = merged.withColumn("is_absorbed", lit(False))
    absorbed = existing.withColumn("is_absorbed", lit(True))
    alert = struct(
        "is_absorbed",
        timestamp_micros("end").alias("ended_at"),
        "low_ticks",
        "spo2_min",
    )
    grouped_by_start = current.unionByName(absorbed).groupBy(
        *RECORD_KEY, timestamp_micros("start").alias("started_at")
    )
    return grouped_by_start.agg(F.min(alert).alias("alert")).select(
        *ALERT_KEY, "alert.*"
    )
