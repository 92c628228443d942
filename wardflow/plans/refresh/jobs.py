"""Jobs that run each refresh scenario and return the gate log as a table, plus reports on past runs.

The missing-source and restart jobs are simulations that show operators how those scenarios behave
on real data. A scheduler should call ``Refresh.run`` or the ``refresh`` command, which signal failure.
"""

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.literals import create_literal_df
from wardflow.functions.verdicts import ETL_GATE, EXPORT_GATE
from wardflow.operators import run_log
from wardflow.operators.extraction import with_configured_vitals
from wardflow.plans.refresh import stored_csv
from wardflow.plans.refresh.gates import Mode, Refresh
from wardflow.plans.refresh.report import STEP_COLUMNS, gate_log, read_run_steps
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.record_files import RecordFiles
from wardflow.sources.records import DecodedRecords
from wardflow.sources.tables import read_configured_vitals, read_readings
from wardflow.storage.scratch import checkpointed, new_scratch_dir
from wardflow.storage.store import Store


def gated_run_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a refresh with all four gates: source check, extraction, quality check and star schema export."""
    refresh = Refresh(
        Store(spark, out_dir),
        partial(DecodedRecords.read, spark, data_dir),
        settings=settings,
    )
    return gate_log(spark, [refresh.attempt(Mode.FULL)]).select(*STEP_COLUMNS)


def gated_run_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a refresh with all four gates from a directory tree of downloaded header and signal files.

    Extraction is limited to the study window (by default, a record's first 72 hours). The report counts excluded data.
    """
    refresh = Refresh(
        Store(spark, out_dir),
        partial(RecordFiles.read, spark, data_dir),
        settings=settings,
    )
    return gate_log(spark, [refresh.attempt(Mode.FULL)]).select(
        *STEP_COLUMNS, "row_count"
    )


def gated_run_configured(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a refresh using ``channel_config``, so newly configured vitals are extracted, validated and exported.

    Extraction is limited to the study window (by default, a record's first 72 hours). The report counts excluded data.
    """
    run_settings = with_configured_vitals(
        settings, read_configured_vitals(spark, data_dir)
    )
    return gated_run_full(spark, data_dir, out_dir, run_settings)


def gated_run_skip_etl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate and export previously stored vitals without reading raw records."""
    refresh = Refresh(
        Store(spark, out_dir),
        readings=read_readings(spark, data_dir),
        settings=settings,
    )
    return gate_log(spark, [refresh.attempt(Mode.SKIP_ETL)]).select(*STEP_COLUMNS)


def gated_run_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate stored vitals CSV files, export the star schema and return a per-subject export summary."""
    return stored_csv.summarise_exported_subjects(
        stored_csv.refresh_from_csv(Store(spark, out_dir), data_dir, settings)
    )


def gated_run_export_only(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export twice to the same store to show that the second export replaces the first."""
    refresh = Refresh(
        Store(spark, out_dir),
        readings=read_readings(spark, data_dir),
        settings=settings,
    )
    tables_by_label = {
        "fact": "fact_vitals",
        "patient": "dim_patient",
        "time": "dim_time",
        "hourly": "agg_hourly_vitals",
    }
    rows = []
    for run_no in (1, 2):
        report = refresh.run(Mode.EXPORT_ONLY)
        table_metadata = refresh.store.current().read_document("data_model")["tables"]
        row_counts = (
            table_metadata[table]["rows"] for table in tables_by_label.values()
        )
        rows.append(
            (
                run_no,
                EXPORT_GATE,
                report.steps[EXPORT_GATE].status,
                report.overall,
                *row_counts,
            )
        )
    count_fields = ", ".join(f"{label}_rows bigint" for label in tables_by_label)
    return create_literal_df(
        spark,
        rows,
        f"run_no int, step string, status string, overall string, {count_fields}",
    )


def gated_run_source_fallback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate a missing raw source. The run falls back to exporting stored vitals but still reports failure."""
    missing_source = partial(
        DecodedRecords.read, spark, new_scratch_dir(spark, "missing")
    )
    refresh = Refresh(
        Store(spark, out_dir), missing_source, read_readings(spark, data_dir), settings
    )
    return gate_log(spark, [refresh.attempt(Mode.FULL)]).select(*STEP_COLUMNS)


def gated_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate a restart: stop a full run after extraction, then resume in a new run from the stored output only."""
    store = Store(spark, out_dir)
    full_run = Refresh(
        store, partial(DecodedRecords.read, spark, data_dir), settings=settings
    )
    with closing(full_run.gate_by_gate(Mode.FULL)) as progress:
        interrupted_report = next(
            report for report in progress if ETL_GATE in report.steps
        )
    resumed_report = Refresh(Store(spark, store.root), settings=settings).attempt(
        Mode.SKIP_ETL
    )
    return gate_log(spark, [interrupted_report, resumed_report]).select(
        "attempt", "step", "status", "row_count"
    )


def run_status_overall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each run's overall status from the gate log and publish one JSON report per run."""
    reports = checkpointed(run_log.run_reports(read_run_steps(spark, data_dir)))
    Store(spark, out_dir).publish("run_reports", reports, "json")
    return reports.drop("steps")


def run_warning_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quality gate warnings by month and reason."""
    return run_log.compute_warning_trend(read_run_steps(spark, data_dir))
