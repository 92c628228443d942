"""Expressions for time of stay, measured from the start of a record, and UTC wall-clock time for the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    rint,
    timestamp_micros,
    unix_micros,
    when,
)

from wardflow.functions.numeric import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Labels for day 1, day 2 and all later days of a stay.
STAY_PERIODS = ("First 24h", "24-48h", "48-72h")
# First and last hour of the day shift.
DAY_SHIFT = (7, 18)


def round_to_hour(hours: Column) -> Column:
    """Round to the nearest hour using half-even rounding."""
    return rint(hours).cast("int")


def hour_of_stay() -> Column:
    """Convert the ``minutes`` column to the nearest hour of stay."""
    return round_to_hour(col("minutes") / 60)


def stored_hour(readings_df: DataFrame) -> Column:
    """Return the hour of stay from the ``hours`` column if it exists, otherwise from ``minutes``."""
    return (
        round_to_hour(col("hours"))
        if "hours" in readings_df.columns
        else hour_of_stay()
    )


def shift_label(hour: Column) -> Column:
    return when((hour % 24).between(*DAY_SHIFT), "Day").otherwise("Night")


def day_of_stay(hour: Column) -> Column:
    return (floor(hour / 24) + 1).cast("int")


def period(hour: Column) -> Column:
    return (
        when(hour < 24, STAY_PERIODS[0])
        .when(hour < 48, STAY_PERIODS[1])
        .otherwise(STAY_PERIODS[2])
    )


def stay_attributes(hour: Column) -> dict[str, Column]:
    """Return the time dimension attributes used in reports for an hour of stay."""
    return {
        "shift": shift_label(hour),
        "day_of_stay": day_of_stay(hour),
        "period": period(hour),
    }


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(unix_micros(timestamp), MICROS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_micros(epoch_hour(timestamp) * MICROS_PER_HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
