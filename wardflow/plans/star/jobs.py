"""Jobs that build, validate and export the star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from wardflow.functions import clinical, verdicts
from wardflow.functions.literals import create_literal_df
from wardflow.operators import drops, star
from wardflow.operators.ordering import with_row_number
from wardflow.operators.summaries import hourly_vitals, compute_patient_metrics
from wardflow.plans.star import export
from wardflow.settings import DEFAULTS, KEY_VITALS, Settings
from wardflow.sources.tables import read_readings, read_table
from wardflow.storage.scratch import checkpointed, checkpoint_with_metrics
from wardflow.storage.store import Store

log = logging.getLogger(__name__)


def dim_patient(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the patient dimension, with dense surrogate keys and risk categories."""
    patients = compute_patient_metrics(read_readings(spark, data_dir), settings)
    return Store(spark, out_dir).publish(
        "dim_patient", star.build_patient_dimension(patients, settings)
    )


def dim_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the time dimension: every hour of stay with its shift, day and period."""
    return Store(spark, out_dir).publish(
        "dim_time",
        star.build_time_dimension_from_readings(read_readings(spark, data_dir)),
    )


def fact_vitals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the minute-level fact table if it passes the referential integrity checks."""
    star_schema = star.build_star_from_readings(
        read_readings(spark, data_dir), settings
    )
    with Store(spark, out_dir).release() as draft:
        return export.write_facts(star_schema, draft)


def agg_hourly_vitals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish vitals aggregated by patient and hour, so trend reports avoid scanning minute-level rows."""
    return Store(spark, out_dir).publish(
        "agg_hourly_vitals", hourly_vitals(read_readings(spark, data_dir), settings)
    )


def star_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the star schema as CSV with its measure catalogue and model document; return a per-table summary."""
    store = Store(spark, out_dir)
    export.export_star(
        star.build_star_from_readings(read_readings(spark, data_dir), settings),
        store,
        settings,
    )
    tables = store.current().read_document("data_model")["tables"]
    rows = [
        (name, table["type"], table["rows"], len(table["relationships"]))
        for name, table in tables.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "table_name string, table_type string, row_count bigint, relationships int",
    )


def shift_trend_from_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trends by day and shift from the hourly pre-aggregate, reconciled against the minute-level rows.

    Reads the pre-aggregate if ``data_dir`` is a store that contains it; otherwise builds it from the input tables.
    """
    release = Store(spark, data_dir).current()
    table_name = "agg_hourly_vitals"
    hourly = (
        release.read(table_name)
        if table_name in release
        else hourly_vitals(read_readings(spark, data_dir), settings)
    )
    trend, metrics = checkpoint_with_metrics(
        star.compute_shift_trend(hourly), minutes=F.sum("hypoxemia_minutes")
    )
    aggregated_minutes = metrics["minutes"] or 0
    source_minutes = read_readings(
        spark, data_dir, prefilter=clinical.is_hypoxemic(settings)
    ).count()
    if aggregated_minutes != source_minutes:
        raise export.InconsistentStarError(
            f"{aggregated_minutes} hypoxemic minutes by the hour, but {source_minutes} by the minute"
        )
    return trend


def drop_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve dimension keys for incoming ``vital_drops`` rows, and log how many quality flags defaulted to Valid."""
    patients = _patient_keys(read_readings(spark, data_dir))
    keys = drops.resolve_keys(read_table(spark, data_dir, "vital_drops"), patients)
    keys, metrics = checkpoint_with_metrics(keys, defaulted=count_if("defaulted"))
    log.warning(
        "%d dropped rows have no known quality mark and fell back to Valid",
        metrics["defaulted"],
    )
    return keys


def star_orphan_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check ``vital_drops`` rows for referential integrity, and publish them as facts only if no check fails."""
    readings = read_readings(spark, data_dir)
    vital_drops = read_table(spark, data_dir, "vital_drops")
    subjects = readings.select("subject_id").distinct()
    report = checkpointed(
        drops.orphan_verdicts(
            vital_drops, subjects, star.build_time_dimension_from_readings(readings)
        )
    )
    failed_dimensions = sorted(
        row.dimension for row in report.collect() if row.status == verdicts.FAIL
    )
    if failed_dimensions:
        log.error(
            "Dropped rows were not published: some have no row in %s",
            " or ".join(failed_dimensions),
        )
    else:
        Store(spark, out_dir).publish(
            "drop_facts",
            drops.resolve_keys(vital_drops, _patient_keys(readings), *KEY_VITALS),
        )
    return report


def _patient_keys(readings: DataFrame) -> DataFrame:
    return with_row_number(
        readings.select("subject_id").distinct(), ["subject_id"], "patient_key"
    )
