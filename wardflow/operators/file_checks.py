"""Pre-release data quality checks for vitals CSV files, run on the output of ``csv_lines.parse_lines``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    least,
    lit,
    max_by,
    min_by,
    size,
    when,
)

from wardflow.functions.clinical import is_implausible
from wardflow.functions.numeric import floor_div
from wardflow.settings import SHORT_NAMES, Settings
from wardflow.sources.tables import RECORD_KEY

LINES_PER_BLOCK = 65536


def build_file_report(
    parsed: DataFrame, headers: DataFrame, settings: Settings
) -> DataFrame:
    """Return violation counts and a ``passed`` flag for each file, including header-only files."""
    is_malformed = col("is_malformed")
    violations = {
        "malformed_lines": is_malformed,
        "missing_subjects": ~is_malformed & col("subject_id").isNull(),
        "unparsable_lines": col("is_unparsable"),
        **{
            f"{short_name}_out_of_range": condition
            for short_name, condition in _range_violations(settings).items()
        },
    }
    counts = (
        parsed.withColumns(violations)
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            *(count_if(name).alias(name) for name in violations),
        )
    )
    report = (
        headers.select("file_name", "missing_columns")
        .join(counts, "file_name", "left")
        .fillna(0)
    )
    return report.withColumn(
        "passed", sum(map(col, violations), size("missing_columns")) == 0
    )


def check_time_order(
    parsed: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Count out-of-order lines per file and record, where ``hours`` is less than on the record's previous line.

    Lines are compared within blocks first and then across block boundaries, so a large file is never
    sorted in a single task.
    """
    key_cols = ["file_name", *RECORD_KEY]
    lines = parsed.select(*key_cols, "line_no", "hours").dropna()
    lines = lines.withColumn("block", floor_div(col("line_no"), lines_per_block))
    previous_hours = lag("hours").over(
        Window.partitionBy(*key_cols, "block").orderBy("line_no")
    )
    blocks = (
        lines.withColumn(
            "bad_line", when(col("hours") < previous_hours, col("line_no"))
        )
        .groupBy(*key_cols, "block")
        .agg(
            count("*").alias("readings"),
            count("bad_line").alias("inner_steps"),
            F.min("bad_line").alias("inner_line"),
            F.min("line_no").alias("first_line"),
            min_by("hours", "line_no").alias("first_hours"),
            max_by("hours", "line_no").alias("last_hours"),
        )
    )
    previous_hours = lag("last_hours").over(
        Window.partitionBy(*key_cols).orderBy("block")
    )
    return (
        blocks.withColumn(
            "edge_line", when(col("first_hours") < previous_hours, col("first_line"))
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("inner_steps") + count("edge_line")).alias("backward_steps"),
            F.min(least("inner_line", "edge_line")).alias("first_bad_line"),
        )
        .withColumn("is_monotonic", col("backward_steps") == 0)
    )


def validation_summary(parsed: DataFrame, settings: Settings) -> DataFrame:
    """Run six checks across all files and return the issue count and status of each. Reads ``parsed`` three times."""
    violations = {
        f"{short_name}_range": condition
        for short_name, condition in _range_violations(settings).items()
    }
    violations["data_format"] = col("is_malformed") | col("is_unparsable")
    counts = parsed.agg(
        *(count_if(condition).alias(name) for name, condition in violations.items())
    )

    out_of_order = check_time_order(parsed).agg(
        lit("temporal_consistency"), F.sum("backward_steps")
    )
    key_counts = (
        parsed.filter(~col("is_malformed"))
        .groupBy("subject_id", "hours", "minutes")
        .count()
    )
    duplicates = key_counts.filter("count > 1").agg(
        lit("duplicate_records"), F.sum("count")
    )

    checks = (
        counts.unpivot([], list(violations), "check_name", "issues")
        .union(out_of_order)
        .union(duplicates)
        .fillna(0)
    )
    return checks.withColumn(
        "status", when(col("issues") == 0, "Passed").otherwise("Failed")
    )


def _range_violations(settings: Settings) -> dict[str, Column]:
    return {
        short_name: is_implausible(settings.vital(name))
        for name, short_name in SHORT_NAMES.items()
    }
