"""Extract the minute-level vitals table and the patient summary from raw records."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, count_if

from wardflow.functions.literals import typed_literal
from wardflow.operators.channels import make_unique_labels, harmonise_records
from wardflow.operators.indicators import (
    PRESENCE_COLUMNS,
    build_patient_timelines,
    with_event_flags,
    with_variability,
)
from wardflow.operators.ordering import top_n_with_row_number
from wardflow.operators.star import RELATIONSHIPS
from wardflow.operators.summaries import compute_patient_metrics
from wardflow.settings import STANDARD_VITALS, VENTILATOR_VITALS, Settings, Vital
from wardflow.sources.records import RecordSource, filter_readable
from wardflow.sources.tables import READING_VITALS, SUMMARY_COLUMNS, VITALS_COLUMNS
from wardflow.storage.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    stage_to_parquet,
)

# Column names already used between the vitals table and the fact tables, which custom vitals must not reuse.
RESERVED_COLUMNS = (
    *VITALS_COLUMNS,
    *PRESENCE_COLUMNS,
    *RELATIONSHIPS.values(),
    "bradypnea",
    "other_channels",
    "quality_flag",
)


@dataclass(frozen=True)
class Extraction:
    """The result of extracting a source. ``patients`` holds all patient metrics and each subject's ``records`` count.

    ``records`` contains the readable records and ``quarantine`` the unreadable ones.
    """

    vitals: DataFrame
    patients: DataFrame
    records: DataFrame
    quarantine: DataFrame
    measurement_count: int
    patient_count: int
    quarantined_count: int

    @property
    def summary(self) -> DataFrame:
        return self.patients.select(*SUMMARY_COLUMNS)


def extract(source: RecordSource, settings: Settings) -> Extraction:
    """Harmonise the readable records within the study window and derive indicators and summaries.

    Custom vitals from the settings become additional columns of the vitals table.
    Ventilator signals are kept as its last columns, so the table can be used as readings for any analysis.
    """
    numerics, quarantine_metrics = checkpoint_with_metrics(
        source.numerics(), records=count("reason")
    )
    readings = stage_to_parquet(
        get_study_window_readings(source, filter_readable(numerics), settings)
    )
    coverage = _channel_coverage(filter_readable(numerics), settings)
    patients = (
        compute_patient_metrics(readings, settings)
        .drop(*PRESENCE_COLUMNS)
        .join(coverage, "subject_id")
    )
    patients, totals = checkpoint_with_metrics(
        patients, measurements=F.sum("measurements"), patients=count("*")
    )

    per_subject = patients.select("subject_id", "ventilation_type", *PRESENCE_COLUMNS)
    vitals = with_event_flags(
        with_variability(build_patient_timelines(readings, per_subject), settings),
        settings,
    )
    columns = *VITALS_COLUMNS, *settings.added_vitals, *VENTILATOR_VITALS
    vitals = vitals.withColumn("hours", col("minutes") / 60).select(*columns)
    counts = (
        totals["measurements"] or 0,
        totals["patients"],
        quarantine_metrics["records"],
    )
    return Extraction(
        vitals,
        patients,
        filter_readable(numerics),
        source.quarantine(numerics),
        *counts
    )


def get_study_window_readings(
    source: RecordSource, records: DataFrame, settings: Settings
) -> DataFrame:
    """Return the records' minute-level readings within the study window, in the stored readings schema."""
    vitals = [
        settings.vital(name) for name in (*READING_VITALS, *settings.added_vitals)
    ]
    return harmonise_records(source, records, vitals, settings.last_minute).drop(
        "other_channels"
    )


def select_first_subjects(source: RecordSource, settings: Settings) -> DataFrame:
    """Select the first subjects by ID for a trial run, numbered by ``subject_no``, before reading any records."""
    return checkpointed(
        top_n_with_row_number(
            source.subjects(), ["subject_id"], settings.sample_size, "subject_no"
        )
    )


def with_configured_vitals(
    settings: Settings, configured_vitals: Sequence[Vital]
) -> Settings:
    """Return settings that extract the given vitals, assigning sanitised, unique column names to custom vitals."""
    standard_names = [vital.name for vital in STANDARD_VITALS]
    custom_names = [
        vital.name for vital in configured_vitals if vital.name not in standard_names
    ]
    sanitised = (re.sub(r"\W|^$", "_", name) for name in custom_names)
    labels = dict(
        zip(
            custom_names,
            make_unique_labels(sanitised, taken=(*standard_names, *RESERVED_COLUMNS)),
            strict=True,
        )
    )
    vitals = tuple(
        replace(vital, name=labels.get(vital.name, vital.name))
        for vital in configured_vitals
    )
    return replace(settings, vitals=vitals)


def _channel_coverage(records: DataFrame, settings: Settings) -> DataFrame:
    """Return per-subject record counts and presence flags. A channel listed in a header counts even if always null."""

    def is_listed(vital: str) -> Column:
        channels = typed_literal(settings.vital(vital).channels, "array<string>")
        return count_if(arrays_overlap("sig_names", channels)) > 0

    return records.groupBy("subject_id").agg(
        count("*").alias("records"),
        is_listed("spo2").alias("has_spo2"),
        is_listed("respiratory_rate").alias("has_respiratory_rate"),
    )
