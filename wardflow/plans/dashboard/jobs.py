"""Jobs that build the datasets for the dashboard's five modules, individually or in a full refresh."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit

from wardflow.functions.clock import hour_of_stay
from wardflow.functions.literals import create_literal_df
from wardflow.operators import charts, cohort, outliers, quality, statistics
from wardflow.operators.channels import harmonise_records
from wardflow.operators.extraction import with_configured_vitals
from wardflow.operators.measures import build_mean_measures, build_measure_catalogue
from wardflow.operators.summaries import compute_cohort_metrics, compute_patient_metrics
from wardflow.operators.vital_report import build_vital_report
from wardflow.session import run_concurrently
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources import csv_lines
from wardflow.sources.records import DecodedRecords, filter_readable
from wardflow.sources.tables import read_configured_vitals, read_readings, read_table
from wardflow.storage.scratch import checkpointed
from wardflow.storage.store import Store

# Row limits for the readings download and its on-screen preview.
DOWNLOAD_ROWS, PREVIEW_ROWS = 10_000, 100


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the datasets for all five modules in one release and return their row counts.

    Input files are listed once, so all datasets use the same snapshot. Except for the patient drilldown,
    every dataset is derived from three aggregates: per patient, cohort-wide, and per hour and bin.
    """
    readings = read_readings(spark, data_dir)
    patient_registry = read_table(spark, data_dir, "patients")
    summaries = cohort.summarise_monitored_patients(
        readings, patient_registry, settings
    ), compute_cohort_metrics(readings, settings)
    patients, cohort_metrics = run_concurrently(
        spark, [partial(checkpointed, summary) for summary in summaries]
    )
    cohort_stats = cohort_metrics.first()
    trend_and_histogram = checkpointed(
        _hourly_trend_and_histogram(readings, cohort_stats, settings)
    )
    by_hour = trend_and_histogram.filter("is_hourly")
    by_bin = trend_and_histogram.filter("NOT is_hourly")
    correlations = statistics.compute_correlations(patients)
    builders_by_module = {
        "temporal": {
            "patient_drilldown": partial(
                charts.patient_series, readings, patients, settings, cohort_stats.total
            ),
            "cohort_hourly_trend": partial(
                by_hour.select, "hour", *cohort.trend_aggregates()
            ),
        },
        "respiratory": {
            "respiratory_kpis": partial(
                cohort.respiratory_figures, cohort_metrics, settings
            ),
            "vital_histograms": partial(charts.vital_histograms, by_bin, cohort_stats),
            "patient_rankings": partial(cohort.rankings, patients),
        },
        "overview": {
            "patient_box_summaries": partial(charts.box_summaries, patients),
            "monitoring_hours_histogram": partial(charts.duration_histogram, patients),
            "dashboard_patients_load": partial(
                patients.select, *charts.PATIENT_TABLE_COLUMNS
            ),
            "cohort_kpis": partial(cohort.headline_figures, patients),
            "cohort_characteristics": partial(cohort.characteristics, patients),
        },
        "quality": {
            "completeness_report": partial(
                quality.completeness, cohort_metrics, settings
            ),
            "quality_flag_counts": partial(quality.flag_counts, cohort_metrics),
            "spo2_outlier_summary": partial(
                outliers.outlier_summary, by_bin, cohort_stats
            ),
        },
        "statistics": {
            "outcome_ttest": partial(
                statistics.saturation_by_outcome, patients, settings
            ),
            "correlation_matrix": partial(statistics.correlation_matrix, correlations),
            "top_correlations": partial(
                statistics.strongest_correlations, correlations
            ),
        },
    }
    module_by_dataset = {
        name: module
        for module, builders in builders_by_module.items()
        for name in builders
    }

    def write_dataset(name: str) -> None:
        draft.write(name, builders_by_module[module_by_dataset[name]][name]())

    with Store(spark, out_dir).release() as draft:
        run_concurrently(
            spark, [partial(write_dataset, name) for name in module_by_dataset]
        )
        dataset_counts = [
            (name, module_by_dataset[name], count)
            for name, count in draft.row_counts(module_by_dataset).items()
        ]
    return create_literal_df(
        spark, dataset_counts, "dataset string, module string, row_count bigint"
    )


def dashboard_vitals_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load vitals CSV files with differing schemas into one typed table and quarantine malformed lines."""
    parsed = csv_lines.parse_lines(csv_lines.read_lines(spark, data_dir), settings)
    malformed = parsed.filter("is_malformed").select(
        "file_name", "line_no", "line_text"
    )
    Store(spark, out_dir).publish("malformed_lines", malformed.hint("rebalance"))
    return parsed.filter("NOT is_malformed").select(
        "file_name", "line_no", *csv_lines.LOADED_COLUMNS
    )


def dashboard_patients_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the patient table used by lists and scatter charts, and publish download and display versions."""
    patients = checkpointed(
        _read_monitored_patients(spark, data_dir, settings).select(
            *charts.PATIENT_TABLE_COLUMNS
        )
    )
    outputs = {
        "patients_download": patients,
        "patients_display": charts.patient_list(patients),
    }
    with Store(spark, out_dir).release() as draft:
        run_concurrently(
            spark,
            [partial(draft.write, name, df, "csv") for name, df in outputs.items()],
        )
    return patients


def cohort_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cohort KPIs: size, monitoring time and hypoxemia burden."""
    return cohort.headline_figures(
        compute_patient_metrics(read_readings(spark, data_dir), settings)
    )


def cohort_characteristics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the monitored cohort by age, gender, length of stay and mortality."""
    return cohort.characteristics(_read_monitored_patients(spark, data_dir, settings))


def respiratory_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the cohort's mean vitals, deviation from the SpO2 target and proportion of hypoxemic readings."""
    return cohort.respiratory_figures(
        compute_cohort_metrics(read_readings(spark, data_dir), settings), settings
    )


def cohort_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cohort's vitals by hour of stay, with standard deviations for error bars."""
    return cohort.compute_hourly_trend(read_readings(spark, data_dir))


def monitoring_hours_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of per-patient monitoring duration."""
    return charts.duration_histogram(
        compute_patient_metrics(read_readings(spark, data_dir), settings)
    )


def vital_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute histograms of minute-level SpO2 and respiratory rate."""
    readings = read_readings(spark, data_dir)
    ranges = (
        compute_cohort_metrics(readings, settings)
        .select(*(f"{vital}_range" for vital in charts.VITAL_BINS))
        .first()
    )
    return charts.vital_histograms(
        readings.groupBy(charts.vital_bin_numbers(ranges)).count(), ranges
    )


def patient_box_summaries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute box plot statistics for the patient metrics, overall and by outcome."""
    return charts.box_summaries(_read_monitored_patients(spark, data_dir, settings))


def patient_rankings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all patients by mean SpO2 and by hypoxemia burden."""
    return cohort.rankings(
        compute_patient_metrics(read_readings(spark, data_dir), settings)
    )


def median_risk_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag patients whose hypoxemia rate is above the cohort median."""
    return cohort.split_by_median(
        compute_patient_metrics(read_readings(spark, data_dir), settings)
    )


def patient_drilldown(
    spark: SparkSession,
    data_dir: str,
    subject_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the drilldown for all patients, or for ``subject_id`` only. An unknown subject returns no rows."""
    readings = read_readings(spark, data_dir)
    if subject_id is not None:
        readings = readings.filter(col("subject_id") == subject_id)
    patients = cohort.summarise_monitored_patients(
        readings, read_table(spark, data_dir, "patients"), settings
    )
    return charts.patient_series(readings, patients, settings)


def vitals_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the first ``DOWNLOAD_ROWS`` readings as one CSV file, plus a preview with the total row count."""
    readings = read_readings(spark, data_dir)
    extract = checkpointed(charts.first_readings(readings, DOWNLOAD_ROWS, settings))
    total_rows = readings.agg(F.count("*")).scalar()
    preview = extract.filter(col("row_no") <= PREVIEW_ROWS).withColumn(
        "total_rows", total_rows
    )
    with Store(spark, out_dir).release() as draft:
        draft.write("vitals_extract", extract, "csv")
        draft.write("vitals_extract_preview", preview)
    return extract


def vitals_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all readings as CSV with event flags, variability, ventilation type and quality flag, plus a preview."""
    annotated = charts.annotated_readings(read_readings(spark, data_dir), settings)
    total_rows = lit(annotated.count()).cast("bigint")
    preview = annotated.filter(col("row_no") <= PREVIEW_ROWS).withColumn(
        "total_rows", total_rows
    )
    with Store(spark, out_dir).release() as draft:
        draft.write("vitals_preview", preview)
        return draft.write("vitals_download", annotated, "csv")


def configured_vital_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the vitals in ``channel_config``, a mean measure for each, and a report by patient and time of stay.

    As with every extraction, data is limited to the study window (by default, the first 72 hours of each record).
    """
    source = DecodedRecords.read(spark, data_dir)
    configured_vitals = read_configured_vitals(spark, data_dir)
    labelled_vitals = with_configured_vitals(settings, configured_vitals).vitals
    vital_columns = [vital.name for vital in labelled_vitals]
    harmonised = harmonise_records(
        source,
        filter_readable(source.numerics()),
        labelled_vitals,
        settings.last_minute,
    )
    with Store(spark, out_dir).release() as draft:
        stored_df = draft.write("configured_vitals", harmonised.drop("other_channels"))
        draft.write_document(
            "dax_measures",
            build_measure_catalogue(settings)
            | build_mean_measures("configured_vitals", vital_columns),
        )
        return draft.write(
            "configured_vital_report",
            build_vital_report(stored_df, configured_vitals, vital_columns),
        )


def _hourly_trend_and_histogram(
    readings: DataFrame, cohort_stats: Row, settings: Settings
) -> DataFrame:
    """Compute the hourly trend and the ``count`` by histogram bins and outlier flag in a single pass."""
    bin_exprs = *charts.vital_bin_numbers(cohort_stats), outliers.is_outlier(
        cohort_stats, settings
    ).alias("is_outlier")
    bin_columns = readings.select(*bin_exprs).columns
    binned = readings.select("*", hour_of_stay().alias("hour"), *bin_exprs)
    return binned.groupingSets([["hour"], bin_columns], "hour", *bin_columns).agg(
        (grouping("hour") == 0).alias("is_hourly"),
        F.count("*").alias("count"),
        *(agg_expr.alias(name) for name, agg_expr in cohort.trend_aggregates().items()),
    )


def _read_monitored_patients(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return cohort.summarise_monitored_patients(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "patients"),
        settings,
    )
