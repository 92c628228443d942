"""Jobs that process raw monitor data: decoded records, downloaded record files and the archived feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, posexplode

from wardflow.operators import channels, extraction, quality, waveforms
from wardflow.operators.ordering import with_row_number
from wardflow.operators.skew import semi_join
from wardflow.operators.slices import OrderedGroups
from wardflow.operators.summaries import MEAN_COLUMNS, compute_patient_metrics
from wardflow.plans.extraction.publish import (
    QUARANTINE,
    publish_extraction,
    report_skipped,
)
from wardflow.session import run_concurrently
from wardflow.settings import DEFAULTS, VENTILATOR_VITALS, Settings, Vital
from wardflow.sources.record_files import RecordFiles
from wardflow.sources.records import DecodedRecords, filter_readable
from wardflow.sources.tables import (
    READING_KEY,
    RECORD_KEY,
    read_configured_vitals,
    read_table,
)
from wardflow.storage.scratch import checkpointed
from wardflow.storage.store import Store


def etl_vitals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract minute-level vitals from decoded records and publish them as Parquet and CSV."""
    extracted = extraction.extract(DecodedRecords.read(spark, data_dir), settings)
    return publish_extraction(extracted, Store(spark, out_dir), with_csv=True).drop(
        *VENTILATOR_VITALS
    )


def etl_patient_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract and publish as in ``etl_vitals``, and return the per-patient summary."""
    extracted = extraction.extract(DecodedRecords.read(spark, data_dir), settings)
    publish_extraction(extracted, Store(spark, out_dir), with_csv=True)
    return extracted.summary


def etl_from_record_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract and publish vitals from header and signal files, and return per-patient metrics."""
    extracted = extraction.extract(RecordFiles.read(spark, data_dir), settings)
    publish_extraction(extracted, Store(spark, out_dir))
    volume_columns = "records", "measurements", "monitoring_hours"
    event_columns = "hypoxemia_sum", "tachypnea_sum", "hypoxemia_rate"
    return extracted.patients.select(
        "subject_id", *volume_columns, *MEAN_COLUMNS, *event_columns, "invasive"
    )


def first_subjects_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Smoke-test a new source on its first few subjects. Subjects without usable data are still included."""
    source = DecodedRecords.read(spark, data_dir)
    sampled_subjects = extraction.select_first_subjects(source, settings)
    sample = source.of_subjects(sampled_subjects)
    metrics = compute_patient_metrics(
        extraction.get_study_window_readings(
            sample, filter_readable(sample.numerics()), settings
        ),
        settings,
    )
    return (
        sampled_subjects.join(metrics, "subject_id", "left")
        .select(
            "subject_id",
            "subject_no",
            "measurements",
            "hypoxemia_sum",
            "monitoring_hours",
            "spo2_mean",
        )
        .fillna({"measurements": 0, "hypoxemia_sum": 0})
    )


def subject_directory_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects in the raw source in processing order, with their record counts."""
    count_exprs = count("*").alias("header_files"), count_if("is_numerics").alias(
        "numerics_records"
    )
    subjects = (
        DecodedRecords.read(spark, data_dir)
        .headers.groupBy("subject_id")
        .agg(*count_exprs)
    )
    numbered = with_row_number(subjects, ["subject_id"], "subject_no")
    return numbered.select(
        "subject_id", "subject_no", "header_files", "numerics_records"
    )


def unreadable_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the decoded records that extraction must skip, with a rejection reason for each."""
    source = DecodedRecords.read(spark, data_dir)
    return Store(spark, out_dir).publish(
        QUARANTINE, source.quarantine(source.numerics())
    )


def harmonise_channels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge all readable records into one table of standard vitals.

    The published table also retains unmapped channels in the ``other_channels`` map, keyed by channel name.
    """
    source = DecodedRecords.read(spark, data_dir)
    harmonised = channels.harmonise_records(
        source, filter_readable(source.numerics()), settings.vitals
    )
    return (
        Store(spark, out_dir)
        .publish("harmonised_vitals", harmonised)
        .drop("other_channels")
    )


def channel_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw channels emitted by the monitors, with their completeness and mapping status."""
    return channels.build_channel_inventory(
        DecodedRecords.read(spark, data_dir), read_configured_vitals(spark, data_dir)
    )


def alias_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure agreement between a vital's alias channels (e.g. HR and PULSE) to check they are safe to coalesce."""
    return channels.compute_alias_agreement(
        DecodedRecords.read(spark, data_dir), settings.vitals
    )


def configured_channel_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract and validate every vital in the ``channel_config`` table, so adding one needs no code change."""
    source = DecodedRecords.read(spark, data_dir)
    configured_vitals = read_configured_vitals(spark, data_dir)
    labels = channels.make_unique_labels(
        (vital.name for vital in configured_vitals),
        taken=(*READING_KEY, "other_channels"),
    )
    labelled_vitals = [
        Vital(label, vital.channels)
        for label, vital in zip(labels, configured_vitals, strict=True)
    ]
    harmonised = channels.harmonise_records(
        source,
        filter_readable(source.numerics()),
        labelled_vitals,
        settings.last_minute,
    )
    stored_df = Store(spark, out_dir).publish(
        "configured_vitals", harmonised.drop("other_channels")
    )
    return quality.evaluate_channel_quality(
        stored_df.drop(*READING_KEY), configured_vitals, settings
    )


def record_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue a directory tree of downloaded records, with each record's header metadata and read status."""
    status = coalesce("reason", lit("ok")).alias("status")
    header_columns = "n_signals", "frequency", "n_samples", "sig_names"
    return (
        RecordFiles.read(spark, data_dir)
        .catalog()
        .select("path", "subject_id", "is_numerics", status, *header_columns)
    )


def record_files_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode downloaded numerics records into one row per sample and channel, in physical units."""
    source = RecordFiles.read(spark, data_dir)
    numerics = checkpointed(source.numerics())
    frames = source.frames(filter_readable(numerics), *RECORD_KEY, "sig_names")
    decoded = frames.select(
        "*", posexplode("samples").alias("channel_no", "reading")
    ).select(
        *RECORD_KEY,
        "sample_no",
        "channel_no",
        get("sig_names", "channel_no").alias("channel"),
        "reading"
    )
    with Store(spark, out_dir).release() as draft:
        write_tasks = partial(draft.write, "decoded", decoded), partial(
            report_skipped, draft, source.quarantine(numerics)
        )
        return run_concurrently(spark, write_tasks)[0]


def respiratory_waveform_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the breaths detected in respiration waveforms and return each recording's breathing pattern."""
    source = RecordFiles.read(spark, data_dir, waveforms.WAVEFORM_TABLES)
    records = waveforms.find_respiration_records(source)
    cycles = checkpointed(
        waveforms.detect_breathing_cycles(
            waveforms.read_respiration_signal(source, records)
        )
    )
    patterns = checkpointed(
        waveforms.classify_breathing_patterns(records, cycles, settings)
    )
    records_with_breaths = patterns.filter("breaths > 0").select(*RECORD_KEY)
    Store(spark, out_dir).publish(
        "breaths", semi_join(waveforms.breaths(cycles), records_with_breaths)
    )
    return patterns


def feed_to_wide(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot archived per-channel monitor messages to wide vitals rows, using the tick index as ``minutes``."""
    messages = read_table(spark, data_dir, "monitor_feed").filter(
        col("measured_at").isNotNull()
    )
    vital_names = "heart_rate", "spo2", "respiratory_rate", *VENTILATOR_VITALS
    ticks = channels.harmonise_messages(
        messages, [settings.vital(name) for name in vital_names]
    )
    numbered = OrderedGroups(
        ticks, RECORD_KEY, ["measured_at"], probe=messages
    ).numbered("minutes")
    return numbered.select(
        *channels.TICK_KEY,
        "minutes",
        (col("minutes") / 60).alias("hours"),
        *vital_names
    )
