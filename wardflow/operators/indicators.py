"""Derive respiratory indicators for each monitored minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    shiftright,
    stddev_samp,
)

from wardflow.functions import clinical
from wardflow.operators.sieves import build_bloom_filter
from wardflow.operators.slices import OrderedGroups
from wardflow.settings import Settings
from wardflow.sources.tables import READING_KEY, RECORD_KEY

# Per-subject flags indicating whether a channel was ever monitored.
PRESENCE_COLUMNS = ("has_spo2", "has_respiratory_rate")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by record and minute.

    A bitmap aggregate (one bit per minute) finds 64-minute buckets with duplicates, so only candidate rows are shuffled.
    """
    minute = col("minutes")
    bucket = shiftright(minute, 6)
    minute_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), minute.bitwiseAND(63).cast("int")
    )
    buckets = readings.groupBy(*RECORD_KEY, bucket).agg(
        F.min(minute).alias("minutes"),
        count("*").eqNullSafe(bit_count(bit_or(minute_bit))).alias("is_distinct"),
    )
    maybe_duplicate = build_bloom_filter(
        buckets.filter(~col("is_distinct")), [*RECORD_KEY, bucket]
    )
    return readings.filter(~maybe_duplicate).union(
        readings.filter(maybe_duplicate).dropDuplicates(list(READING_KEY))
    )


def build_patient_timelines(
    readings: DataFrame,
    per_subject: DataFrame | None = None,
    tie_breakers: Sequence[str] = (),
) -> OrderedGroups:
    """Order each subject's readings by record and minute. ``tie_breakers`` order non-duplicate rows within a minute."""
    return OrderedGroups(
        readings,
        ["subject_id"],
        ["record_name", "minutes", *tie_breakers],
        per_group=per_subject,
    )


def with_variability(
    timelines: OrderedGroups,
    settings: Settings,
    keep_copies: bool = False,
    position_col: str | None = None,
) -> DataFrame:
    """Add the rolling standard deviation of SpO2. The window is row-based: null readings count, time gaps do not."""
    spo2_std = stddev_samp("spo2")
    return timelines.trailing(
        "spo2_variability",
        spo2_std,
        settings.variability_window,
        keep_copies,
        position_col,
    )


def with_event_flags(readings: DataFrame, settings: Settings) -> DataFrame:
    """Add ``hypoxemia``, ``tachypnea`` and ``bradypnea`` flags. ``readings`` must include ``PRESENCE_COLUMNS``."""
    has_spo2, has_rate = map(col, PRESENCE_COLUMNS)
    return readings.withColumns(
        {
            "hypoxemia": clinical.event_flag(clinical.is_hypoxemic(settings), has_spo2),
            "tachypnea": clinical.event_flag(
                clinical.is_tachypneic(settings), has_rate
            ),
            "bradypnea": clinical.event_flag(
                clinical.is_bradypneic(settings), has_rate
            ),
        }
    )
