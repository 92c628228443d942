"""Status constants and checks for quality gates and pipeline runs."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from wardflow.functions.numeric import percent
from wardflow.settings import Settings

PASS = "PASS"
WARN = "WARN"
SKIP = "SKIP"
FAIL = "FAIL"
NON_FAILURE_STATUSES = (PASS, WARN, SKIP)
SUCCESS = "SUCCESS"
FAILED = "FAILED"
INCOMPLETE = "INCOMPLETE"

# Refresh gate names as recorded in the gate log, in execution order.
SOURCE_GATE = "source_validation"
ETL_GATE = "etl"
QUALITY_GATE = "quality"
EXPORT_GATE = "powerbi_export"


def is_failure(status: Column) -> Column:
    """Return whether the status is null or not an exact match for one of ``NON_FAILURE_STATUSES``."""
    return status.isNull() | ~status.isin(*NON_FAILURE_STATUSES)


def is_incomplete(
    non_null_count: Column, total_count: Column, settings: Settings
) -> Column:
    return percent(non_null_count, total_count) < settings.completeness_target


def is_unreliable(
    out_of_range_count: Column, non_null_count: Column, settings: Settings
) -> Column:
    return percent(out_of_range_count, non_null_count) > settings.out_of_range_limit


def channel_status(
    total_count: Column,
    non_null_count: Column,
    out_of_range_count: Column,
    settings: Settings,
) -> Column:
    """Return WARN if a vital misses the completeness target or exceeds the out-of-range limit, otherwise PASS."""
    has_issue = is_incomplete(non_null_count, total_count, settings) | is_unreliable(
        out_of_range_count, non_null_count, settings
    )
    return when(has_issue, WARN).otherwise(PASS)
