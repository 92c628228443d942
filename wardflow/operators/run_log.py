"""Reports on the gate log of past refreshes (``run_id``, ``step``, ``status``, ``ts`` and ``details``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    sort_array,
    split,
    struct,
    trunc,
    when,
)

from wardflow.functions import verdicts
from wardflow.functions.clock import utc_date
from wardflow.settings import KEY_VITALS

NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
# Regexes matching the issue messages emitted by the quality gate.
ISSUE_PATTERNS = {
    **{
        f"{vital}_completeness": rf"{vital} completeness {NUMBER_PATTERN}% < target"
        for vital in KEY_VITALS
    },
    "spo2_range": rf"SpO2 out-of-range {NUMBER_PATTERN}%",
    "duplicates": rf"{NUMBER_PATTERN} duplicate records",
}


def run_reports(log: DataFrame) -> DataFrame:
    """Return one row per run, with the final log entry for each step in ``steps``.

    Retried steps use their latest entry. If timestamps tie, a failure takes precedence.
    """
    entry = struct(
        "ts", verdicts.is_failure(col("status")).alias("failed"), "status", "details"
    )
    steps = log.groupBy("run_id", "step").agg(
        F.min("ts").alias("first_ts"), F.max(entry).alias("entry")
    )
    failed = col("entry.failed")
    return steps.groupBy("run_id").agg(
        F.min("first_ts").alias("started_at"),
        F.max("entry.ts").alias("completed_at"),
        count("*").alias("steps_logged"),
        sort_array(collect_list(when(failed, col("step")))).alias("failed_steps"),
        when(bool_or(failed), verdicts.FAILED)
        .otherwise(verdicts.SUCCESS)
        .alias("overall"),
        sort_array(
            collect_list(struct("entry.ts", "step", "entry.status", "entry.details"))
        ).alias("steps"),
    )


def compute_warning_trend(log: DataFrame) -> DataFrame:
    """Count quality gate warnings by UTC month and issue type, with the min and max reported values."""
    warnings = log.filter(
        (col("step") == verdicts.QUALITY_GATE) & (col("status") == verdicts.WARN)
    )
    entries = warnings.select("run_id", "ts", "details").distinct()
    messages = entries.withColumn("piece", explode(split("details", "; ")))
    message = col("piece")
    issue = coalesce(
        *(
            when(message.rlike(rf"\A{pattern}\z"), name)
            for name, pattern in ISSUE_PATTERNS.items()
        )
    )
    value = when(
        col("issue").isNotNull(),
        regexp_extract(message, rf"(?:\A| )({NUMBER_PATTERN})", 1),
    ).cast("double")
    return (
        messages.withColumn("issue", issue)
        .withColumn("figure", value)
        .groupBy(
            trunc(utc_date("ts"), "month").alias("month"),
            coalesce("issue", lit("other")).alias("issue"),
        )
        .agg(
            count("*").alias("mentions"),
            count_distinct("run_id").alias("runs"),
            F.min("figure").alias("least_value"),
            F.max("figure").alias("greatest_value"),
        )
    )
