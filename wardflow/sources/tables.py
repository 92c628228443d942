"""Input table schemas and readers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StructField, StructType

from wardflow.functions.numeric import nan_as_null
from wardflow.settings import Vital
from wardflow.storage import files
from wardflow.storage.store import Store

RECORD_KEY = ("subject_id", "record_name")
# The grain of the vitals table. ``minutes`` restarts in every record, so subject and minute alone are not unique.
READING_KEY = (*RECORD_KEY, "minutes")
READING_VITALS = (
    "heart_rate",
    "respiratory_rate",
    "spo2",
    "systolic_bp",
    "diastolic_bp",
    "mean_arterial_pressure",
    "peep",
    "tidal_volume",
)

_READING = "subject_id string, record_name string, minutes bigint, " + ", ".join(
    f"{v} double" for v in READING_VITALS
)

SCHEMAS = {
    "vital_readings": _READING,
    "vital_drops": f"change_id bigint, drop_date date, {_READING}, quality_flag string",
    "patients": "subject_id string, age double, gender string, outcome string",
    "record_headers": "record_id bigint, path string, sig_names array<string>, remarks string",
    "record_frames": "record_id bigint, sample_no bigint, samples array<double>",
    "record_files": "path string, content binary",
    "waveform_files": "path string, content binary",
    "monitor_feed": (
        "message_id bigint, subject_id string, record_name string, measured_at timestamp, "
        "received_at timestamp, channel string, reading double"
    ),
    "vitals_csv_lines": "file_name string, line_no bigint, line_text string",
    "run_steps": "run_id string, step string, status string, ts timestamp, details string",
    "channel_config": "standard_name string, source_names array<string>, min_valid double, max_valid double",
}

# Name of the readings table, both as an input and in the store that data drops are merged into.
READINGS = "vital_readings"
# The two tables published by an extraction.
VITALS, SUMMARY = "vitals", "patient_summary"
VITALS_SCHEMA = (
    "subject_id string, record_name string, hours double, minutes bigint, heart_rate double, "
    "respiratory_rate double, spo2 double, systolic_bp double, diastolic_bp double, mean_arterial_pressure double, "
    "hypoxemia int, tachypnea int, spo2_variability double, ventilation_type string"
)
SUMMARY_SCHEMA = (
    "subject_id string, ventilation_type string, hours_max double, spo2_mean double, spo2_std double, "
    "spo2_min double, respiratory_rate_mean double, respiratory_rate_std double, respiratory_rate_max double, "
    "heart_rate_mean double, heart_rate_std double, hypoxemia_sum bigint, tachypnea_sum bigint, "
    "monitoring_hours double, hypoxemia_rate double"
)
VITALS_COLUMNS = tuple(field.split()[0] for field in VITALS_SCHEMA.split(", "))
SUMMARY_COLUMNS = tuple(field.split()[0] for field in SUMMARY_SCHEMA.split(", "))

# Each configured vital becomes a column, so a config table with more rows than this is a misconfiguration.
MAX_CONFIGURED_VITALS = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns and NaN values become null."""
    return replace_nan_with_null(_scan(spark, data_dir, name))


def read_readings(
    spark: SparkSession, data_dir: str, prefilter: Column | None = None
) -> DataFrame:
    """Read the stored minute-level vitals. Rows with the same subject, record and minute are duplicates.

    ``data_dir`` may also be a store root, so any analysis can run on newly extracted or merged vitals.
    ``prefilter`` is applied to the raw values, including NaN, which allows predicate pushdown.
    """
    published_df = (
        None
        if files.exists(spark, table_path(data_dir, READINGS))
        else _read_published_readings(spark, data_dir)
    )
    raw_df = _scan(spark, data_dir, READINGS) if published_df is None else published_df
    return replace_nan_with_null(
        raw_df if prefilter is None else raw_df.filter(prefilter)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files that share a header and cast columns by name. Use ``csv_lines`` if the headers differ."""
    return replace_nan_with_null(
        conform_to_schema(
            spark.read.csv(path, header=True, enforceSchema=False, escape='"'), schema
        )
    )


def read_configured_vitals(spark: SparkSession, data_dir: str) -> tuple[Vital, ...]:
    """Return the vitals defined in the ``channel_config`` table, sorted by name."""
    rows = read_table(spark, data_dir, "channel_config").take(MAX_CONFIGURED_VITALS + 1)
    if len(rows) > MAX_CONFIGURED_VITALS:
        raise ValueError(
            f"channel_config holds more than {MAX_CONFIGURED_VITALS} vitals"
        )
    return tuple(
        Vital(
            name,
            tuple(channel for channel in channels if channel is not None),
            min_valid,
            max_valid,
        )
        for name, channels, min_valid, max_valid in sorted(
            rows, key=lambda row: row.standard_name
        )
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns and unparseable numbers become null."""
    source_types = dict(df.dtypes)

    def cast_field(field: StructField) -> Column:
        value = col(field.name) if field.name in source_types else lit(None)
        # Cast via double, because tools without nullable integers write whole numbers like 3.0.
        if source_types.get(field.name) == "string" and isinstance(
            field.dataType, NumericType
        ):
            value = value.try_cast("double")
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, StructType.fromDDL(schema)))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: nan_as_null(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Input table {name} is missing: expected it at {path}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_published_readings(spark: SparkSession, root: str) -> DataFrame | None:
    """Read a store's readings, falling back to its extracted vitals. Return None if it has neither.

    Extracted vitals keep any extra vital columns and the ventilation type, whose source signals may be gone.
    """
    release = Store(spark, root).current()
    if READINGS in release:
        return conform_to_schema(release.read(READINGS), SCHEMAS[READINGS])
    if VITALS not in release:
        return None
    vitals_df = release.read(VITALS)
    extra_fields = (
        f"`{name}` double"
        for name in vitals_df.columns
        if name not in (*VITALS_COLUMNS, *READING_VITALS)
    )
    return conform_to_schema(
        vitals_df,
        ", ".join((SCHEMAS[READINGS], "ventilation_type string", *extra_fields)),
    )
