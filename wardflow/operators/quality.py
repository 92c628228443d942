"""Data quality checks on typed vitals: completeness, plausibility and duplicates."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    initcap,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    translate,
    when,
)

from wardflow.functions import clinical, verdicts
from wardflow.functions.numeric import percent, format_percent
from wardflow.settings import KEY_VITALS, Settings, Vital
from wardflow.sources.tables import RECORD_KEY

# Below-target completeness is orange at or above this percentage, and red otherwise.
COMPLETENESS_FLOOR = 90

# Duplicate checks pivot the counts for this many consecutive minutes into one row. Grouping by
# individual minute would shuffle nearly every reading.
MINUTES_PER_ROW = 16
MINUTE_COLUMNS = tuple(f"rows_at_{offset}" for offset in range(MINUTES_PER_ROW))


def evaluate_quality_gate(
    readings: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return quality metrics, a PASS or WARN status and details, as one row overall or one per ``by`` group.

    Rows with the same subject and minute are duplicates, even across records. Additional vitals from the
    settings are also checked if they define a range.
    """
    added_vitals = [
        name
        for name in settings.added_vitals
        if name in readings.columns and settings.vital(name).has_range
    ]
    agg_exprs = {
        "total_rows": count("*"),
        **{f"filled_{name}": count(name) for name in (*KEY_VITALS, *added_vitals)},
        **{
            f"bad_{name}": count_if(clinical.is_implausible(settings.vital(name)))
            for name in ("spo2", *added_vitals)
        },
    }
    buckets = _minute_counts(
        readings,
        [*by, "subject_id"],
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    unique_count = sum((col(name) == 1).cast("int") for name in MINUTE_COLUMNS)
    duplicate_count = F.sum(col("total_rows") - unique_count).alias("duplicate_rows")
    counts = (
        buckets.groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs), duplicate_count)
        .fillna(0)
    )
    has_issues = col("issues") != ""
    return counts.withColumn(
        "issues", concat_ws("; ", *_issue_messages(settings, added_vitals))
    ).select(
        *by,
        "total_rows",
        *(
            percent(col(f"filled_{vital}"), col("total_rows")).alias(f"{vital}_pct")
            for vital in KEY_VITALS
        ),
        percent(col("bad_spo2"), col("filled_spo2")).alias("out_of_range_pct"),
        "duplicate_rows",
        when(has_issues, verdicts.WARN).otherwise(verdicts.PASS).alias("status"),
        when(has_issues, col("issues")).otherwise("All checks passed").alias("details"),
    )


def find_duplicate_minutes(readings: DataFrame) -> DataFrame:
    """Find duplicate (subject, minute) keys, counting overlapping ``records`` and within-record ``copies``."""
    agg_exprs = (
        struct(F.sum(name).alias("row_count"), count_if(col(name) > 0).alias("records"))
        for name in MINUTE_COLUMNS
    )
    return (
        _minute_counts(readings, RECORD_KEY)
        .groupBy("subject_id", "first_minute")
        .agg(array(*agg_exprs).alias("tallies"))
        .select(
            "subject_id", "first_minute", posexplode("tallies").alias("offset", "tally")
        )
        .select(
            "subject_id",
            (col("first_minute") + col("offset")).alias("minutes"),
            "tally.*",
        )
        .filter("row_count > 1")
        .withColumn("copies", col("row_count") - col("records"))
    )


def completeness(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return each key vital's non-null percentage and traffic-light band from the cohort totals."""
    counts = totals.select(col("total").alias("total_records"), *KEY_VITALS)
    total = col("total_records")
    complete = col("complete")
    pct = percent(complete, total)
    band = when(pct >= settings.completeness_target, "green").when(
        pct >= COMPLETENESS_FLOOR, "orange"
    )
    return counts.unpivot(
        "total_records", list(KEY_VITALS), "vital", "complete"
    ).select(
        initcap(translate("vital", "_", " ")).alias("variable"),
        total,
        complete,
        (total - complete).alias("missing"),
        pct.alias("completeness_pct"),
        band.when(pct.isNotNull(), "red").alias("band"),
    )


def flag_counts(totals: DataFrame) -> DataFrame:
    """Unpivot the cohort totals into one row per quality flag, including flags with no readings."""
    return totals.unpivot(
        "total", list(clinical.QUALITY_FLAGS), "quality_flag", "records"
    ).select(
        "quality_flag",
        "records",
        percent(col("records"), col("total")).alias("pct"),
        (col("quality_flag") == clinical.VALID).alias("is_valid_for_analysis"),
    )


def evaluate_channel_quality(
    df: DataFrame, vitals: Sequence[Vital], settings: Settings
) -> DataFrame:
    """Validate the columns of ``df`` against ``vitals``, matched by position. Vitals with no limits are skipped."""
    df = df.toDF(*(f"_{index}" for index in range(len(vitals))))
    agg_exprs = [
        struct(
            lit(vital.name),
            lit(vital.has_range),
            count(column),
            count_if(clinical.is_implausible(vital, col(column))),
        )
        for vital, column in zip(vitals, df.columns, strict=True)
    ]
    counts_type = "array<struct<standard_name string, has_limit boolean, filled bigint, out_of_range bigint>>"
    counts = df.agg(
        count("*").alias("total"), array(*agg_exprs).cast(counts_type).alias("tallies")
    )
    total = col("total")
    non_null = col("filled")
    out_of_range = col("out_of_range")
    status = verdicts.channel_status(total, non_null, out_of_range, settings)
    return counts.select("total", inline("tallies")).select(
        "standard_name",
        total,
        non_null,
        percent(non_null, total).alias("completeness_pct"),
        out_of_range,
        when(col("has_limit"), status).otherwise(verdicts.SKIP).alias("status"),
    )


def _issue_messages(
    settings: Settings, added_vitals: Sequence[str]
) -> Iterator[Column]:
    """Yield a message column per check, null if it passes. ``compute_warning_trend`` parses these messages."""
    total = col("total_rows")
    duplicate_count = col("duplicate_rows")
    for name in (*KEY_VITALS, *added_vitals):
        non_null = col(f"filled_{name}")
        message = format_string(
            f"{name} completeness %s < target", format_percent(non_null, total)
        )
        yield when(verdicts.is_incomplete(non_null, total, settings), message)
    for name, label in zip(
        ("spo2", *added_vitals), ("SpO2", *added_vitals), strict=True
    ):
        non_null = col(f"filled_{name}")
        out_of_range = col(f"bad_{name}")
        message = format_string(
            f"{label} out-of-range %s", format_percent(out_of_range, non_null)
        )
        yield when(verdicts.is_unreliable(out_of_range, non_null, settings), message)
    yield when(
        duplicate_count > 0, format_string("%d duplicate records", duplicate_count)
    )


def _minute_counts(
    readings: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count rows per group and time bucket starting at ``first_minute``, with one column per minute."""
    offset = col("_offset")
    return (
        readings.withColumn("_offset", pmod("minutes", lit(MINUTES_PER_ROW)))
        .groupBy(*group_by, (col("minutes") - offset).alias("first_minute"))
        .agg(
            *(
                count_if(offset == n).alias(name)
                for n, name in enumerate(MINUTE_COLUMNS)
            ),
            *extra_aggs,
        )
    )
