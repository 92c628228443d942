"""Streaming tables derived from the monitor feed, with no cutoff for late-arriving messages.

Each writer factory takes the message stream and returns a writer that maintains one table in the store.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from wardflow.functions import clinical, verdicts
from wardflow.functions.clock import utc_hour
from wardflow.functions.numeric import percent
from wardflow.operators.channels import harmonise_messages, standard_name
from wardflow.operators.skew import semi_join
from wardflow.settings import KEY_VITALS, VENTILATOR_VITALS, Settings
from wardflow.sources.tables import RECORD_KEY
from wardflow.storage.store import Draft, Store
from wardflow.streaming.message_log import (
    ACCEPTED,
    NO_CHANNEL,
    NO_TIME,
    MessageLog,
    partition_time,
    near_subjects,
    with_bucket,
    with_hour,
)
from wardflow.streaming.sinks import build_store_writer, build_upsert_writer

HOURLY_VITALS = "hourly_vitals"
PATIENT_RISK = "patient_risk"
FEED_QUALITY = "feed_quality"
RECORD_HOURS = "record_hours"


def ingest(messages: DataFrame, store: Store, settings: Settings) -> DataStreamWriter:
    """Build a writer that logs each message exactly once with its standard name; see ``landed_messages``.

    Only ids missing from the log are appended, which also makes batch replays idempotent. Duplicates land in
    the same partition as the original, so deduplication reads only the ids in the batch's partitions.
    """
    message_log = MessageLog(store)

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        partition_messages = message_log.read(
            batch_df.withColumn("hour_start", utc_hour(partition_time()))
        )
        existing = partition_messages.filter(
            col("message_id") >= batch_df.agg(F.min("message_id")).first()[0]
        )
        message_log.append(
            batch_df.distinct().join(existing, "message_id", "left_anti"),
            draft.batch_id,
        )

    reject_reason = when(col("measured_at").isNull(), NO_TIME).when(
        col("channel").isNull(), NO_CHANNEL
    )
    standardised = messages.withColumn(
        "standard_name", standard_name(col("channel"), settings.vitals)
    )
    return build_store_writer(
        standardised.withColumn("disposition", reject_reason.otherwise(ACCEPTED)),
        store,
        apply_batch,
    )


def landed_messages(store: Store) -> DataFrame:
    accepted = MessageLog(store).accepted()
    return accepted.select(
        "message_id", *RECORD_KEY, "measured_at", "channel", "standard_name", "reading"
    )


def hourly_vitals(
    messages: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Build a writer that aggregates vitals per patient and UTC hour, recomputing only each batch's affected hours."""
    key = "subject_id", "hour_start"

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        hourly_stats = _log_and_group_affected_hours(
            batch_df, draft, MessageLog(store), key, settings
        ).agg(
            count("*").alias("ticks"),
            avg("spo2").alias("spo2_mean"),
            F.min("spo2").alias("spo2_min"),
            avg("respiratory_rate").alias("rr_mean"),
            F.max("respiratory_rate").alias("rr_max"),
            avg("heart_rate").alias("hr_mean"),
            F.max("heart_rate").alias("hr_max"),
            count_if(clinical.is_hypoxemic(settings)).alias("hypoxemia_minutes"),
        )
        draft.upsert(HOURLY_VITALS, hourly_stats, key)

    return build_store_writer(
        _accept_timestamped_messages(messages), store, apply_batch
    )


def patient_risk(
    messages: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Build a writer that maintains each patient's summary and risk category.

    Messages are pre-aggregated per record and hour, so a batch never rescans the messages of an entire stay.
    """
    key = *RECORD_KEY, "hour_start"
    agg_exprs = {
        "ticks": count("*"),
        "spo2_sum": F.sum("spo2"),
        "spo2_count": count("spo2"),
        "hypoxemia_sum": count_if(clinical.is_hypoxemic(settings)),
        "ventilated": count_if(clinical.is_ventilated()),
    }

    def apply_batch(batch_df: DataFrame, draft: Draft) -> None:
        grouped_ticks = _log_and_group_affected_hours(
            batch_df, draft, MessageLog(store), key, settings
        )
        updates = grouped_ticks.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        draft.upsert(RECORD_HOURS, with_bucket(updates), ["bucket", *key])
        affected_subjects = batch_df.select("subject_id").distinct()
        hourly_totals = near_subjects(draft.read(RECORD_HOURS), batch_df).join(
            affected_subjects, "subject_id", "left_semi"
        )
        record_totals = hourly_totals.groupBy(*RECORD_KEY).agg(
            *(F.sum(name).alias(name) for name in agg_exprs)
        )
        draft.upsert(
            PATIENT_RISK, _summarise_records(record_totals, settings), ["subject_id"]
        )

    return build_store_writer(
        _accept_timestamped_messages(messages), store, apply_batch
    )


def feed_quality(
    messages: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Build a writer that maintains a data quality status per key vital and UTC arrival hour.

    The metrics measure deliveries, so duplicates are counted. Aggregation state grows by three rows per hour
    regardless of message volume, so no watermark is needed.
    """
    vitals = [settings.vital(name) for name in KEY_VITALS]
    is_implausible = coalesce(
        *(
            when(
                col("vital") == vital.name,
                clinical.is_implausible(vital, col("reading")),
            )
            for vital in vitals
        )
    )
    message_count = count("*")
    non_null_count = count("reading")
    out_of_range_count = count_if(is_implausible)
    hourly_quality = (
        messages.withColumn("vital", standard_name(col("channel"), vitals))
        .filter(col("vital").isNotNull())
        .groupBy(
            window("received_at", "1 hour").getField("start").alias("hour_start"),
            "vital",
        )
        .agg(
            message_count.alias("messages"),
            non_null_count.alias("filled"),
            percent(non_null_count, message_count).alias("completeness_pct"),
            out_of_range_count.alias("out_of_range"),
            verdicts.channel_status(
                message_count, non_null_count, out_of_range_count, settings
            ).alias("status"),
        )
    )
    return build_upsert_writer(
        hourly_quality, store, FEED_QUALITY, ["hour_start", "vital"]
    )


def _accept_timestamped_messages(messages: DataFrame) -> DataFrame:
    return messages.filter(col("measured_at").isNotNull()).withColumn(
        "disposition", lit(ACCEPTED)
    )


def _log_and_group_affected_hours(
    batch_df: DataFrame,
    draft: Draft,
    message_log: MessageLog,
    key: Sequence[str],
    settings: Settings,
) -> GroupedData:
    """Append the batch to the message log, then group all ticks in the affected subject-hours by ``key``."""
    message_log.append(batch_df, draft.batch_id)
    affected_hours = with_hour(batch_df).select(*key)
    history = semi_join(message_log.accepted(affected_hours), affected_hours.distinct())
    vitals = [settings.vital(name) for name in (*KEY_VITALS, *VENTILATOR_VITALS)]
    return with_hour(harmonise_messages(history, vitals)).groupBy(*key)


def _summarise_records(records: DataFrame, settings: Settings) -> DataFrame:
    last_minute = F.max("ticks") - 1
    hypoxemia_rate = clinical.hypoxemia_rate(F.sum("hypoxemia_sum"), last_minute)
    return records.groupBy("subject_id").agg(
        F.sum("ticks").alias("ticks"),
        (last_minute / 60).alias("monitoring_hours"),
        try_divide(F.sum("spo2_sum"), F.sum("spo2_count")).alias("spo2_mean"),
        F.sum("hypoxemia_sum").alias("hypoxemia_sum"),
        hypoxemia_rate.alias("hypoxemia_rate"),
        clinical.risk_category(hypoxemia_rate, settings).alias("risk_category"),
        (F.sum("ventilated") > 0).alias("invasive"),
    )
