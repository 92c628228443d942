"""Parse vitals CSV files whose schema varies from file to file.

Spark's CSV reader applies one header to all files and does not preserve line numbers, so these files are read as
lines (``file_name``, ``line_no``, ``line_text``) and each file is parsed using its own header. Fields are
split at every comma; quoting is not supported.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    transform,
    when,
)

from wardflow.functions import clinical
from wardflow.functions.numeric import parse_decimal
from wardflow.functions.projection import with_columns_evaluated_once
from wardflow.operators.skew import lookup_join
from wardflow.operators.slices import OrderedGroups
from wardflow.settings import Settings
from wardflow.sources.tables import RECORD_KEY, read_table, table_path
from wardflow.storage import files
from wardflow.storage.scratch import stage_to_parquet

NUMBER_COLUMNS = ("hours", "minutes", "heart_rate", "respiratory_rate", "spo2")
REQUIRED_COLUMNS = (*RECORD_KEY, *NUMBER_COLUMNS)
LOADED_COLUMNS = (*REQUIRED_COLUMNS, "quality_flag")
KNOWN_COLUMNS = (*LOADED_COLUMNS, "ventilation_type")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``vitals_csv_lines`` table, falling back to numbered lines from all ``*.csv`` files under it."""
    if files.exists(spark, table_path(folder, "vitals_csv_lines")):
        return read_table(spark, folder, "vitals_csv_lines")
    if files.exists(spark, folder):
        raw_lines = spark.read.text(
            folder, pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        if not raw_lines.isEmpty():
            return _with_line_numbers(raw_lines)
    raise FileNotFoundError(
        f"{folder} holds neither CSV files nor a vitals_csv_lines table"
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with the header position of each known column and any missing required columns."""
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        split(min_by("line_text", "line_no"), ",").alias("names"),
    )
    positions = transform(
        lit(list(KNOWN_COLUMNS)),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    return first_lines.select(
        "file_name",
        "header_line",
        size("names").alias("field_count"),
        positions.alias("positions"),
        array_except(lit(list(REQUIRED_COLUMNS)), "names").alias("missing_columns"),
    )


def parse_lines(
    lines: DataFrame, settings: Settings, headers: DataFrame | None = None
) -> DataFrame:
    """Parse every non-empty line after the header into typed columns.

    ``is_malformed`` is set when a line's field count differs from the header's; its values are then null.
    ``is_unparsable`` is set when a numeric field cannot be parsed. Source quality flags are preserved;
    they are computed for files without that column. Pass ``headers`` to reuse already parsed headers.
    """
    headers = parse_file_headers(lines) if headers is None else headers
    data_lines = lookup_join(
        lines.filter(col("line_text") != ""),
        headers.drop("missing_columns"),
        ["file_name"],
    )
    data_lines = with_columns_evaluated_once(
        data_lines.filter(col("line_no") > col("header_line")),
        fields=split("line_text", ","),
    )
    data_lines = data_lines.withColumn(
        "fields", when(size("fields") == col("field_count"), col("fields"))
    )

    raw_fields = data_lines.withColumns(
        {f"{name}_text": _field(name) for name in KNOWN_COLUMNS}
    )
    parsed_fields = raw_fields.withColumns(
        {name: parse_decimal(_text(name)) for name in NUMBER_COLUMNS}
    )
    has_own_flags = _field_index("quality_flag") >= 0
    parse_failures = (
        col(name).isNull() & _text(name).isNotNull() for name in NUMBER_COLUMNS
    )
    return parsed_fields.select(
        *lines.columns,
        *(_text(name).alias(name) for name in RECORD_KEY),
        *NUMBER_COLUMNS,
        when(has_own_flags, _text("quality_flag"))
        .otherwise(clinical.quality_flag(settings))
        .alias("quality_flag"),
        has_own_flags.alias("has_own_flags"),
        _text("ventilation_type").alias("ventilation_type"),
        col("fields").isNull().alias("is_malformed"),
        reduce(operator.or_, parse_failures).alias("is_unparsable"),
    )


def _with_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Number lines by block offset, then by position within the block, since large files are split across tasks."""
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    numbered_lines = OrderedGroups(
        stage_to_parquet(lines), ["file_name"], ["block", "serial"]
    ).numbered("line_no", start=1)
    return numbered_lines.select("file_name", "line_no", "line_text")


def _field_index(name: str) -> Column:
    return get("positions", KNOWN_COLUMNS.index(name))


def _field(name: str) -> Column:
    return nullif(get("fields", _field_index(name)), lit(""))


def _text(name: str) -> Column:
    return col(f"{name}_text")
