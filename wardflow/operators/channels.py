"""Map monitor channels to standard vitals, since channel names and availability vary between records.

Names are matched exactly. If a record has duplicate channel names, only the first is used. Each vital takes
the first non-null value among its channels.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    max_by,
    stddev_samp,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from wardflow.functions.clinical import measured_value
from wardflow.functions.literals import typed_literal
from wardflow.functions.numeric import nan_as_null
from wardflow.settings import Vital
from wardflow.sources.records import DecodedRecords, RecordSource, filter_readable
from wardflow.sources.tables import RECORD_KEY

TICK_KEY = (*RECORD_KEY, "measured_at")

# The limits of agreement cover 95% of the differences between two channels.
AGREEMENT_DEVIATIONS = 1.96
AGREEMENT_SCHEMA = (
    "standard_name string, preferred string, alias string, stand_ins bigint, pairs bigint, "
    "bias double, lower_limit double, upper_limit double"
)


def get_channel_names(vitals: Iterable[Vital]) -> list[str]:
    return list(
        dict.fromkeys(channel for vital in vitals for channel in vital.channels)
    )


def standard_name(channel: Column, vitals: Iterable[Vital]) -> Column:
    """Look up the vital name for a raw channel: the first in sort order if several match, or null if unmapped."""
    vitals_desc = sorted(vitals, key=lambda vital: vital.name, reverse=True)
    channel_to_vital = {
        channel_name: vital.name
        for vital in vitals_desc
        for channel_name in vital.channels
    }
    return try_element_at(
        typed_literal(channel_to_vital, "map<string, string>"), channel
    )


def harmonise_records(
    source: RecordSource,
    records: DataFrame,
    vitals: Sequence[Vital],
    last_minute: int | None = None,
) -> DataFrame:
    """Return one row per record frame, with a column per vital and unmapped channels in ``other_channels``.

    Channel names are resolved to positions once per header, so each frame only needs array lookups.
    """
    names = get_channel_names(vitals)
    mapped = typed_literal(names, "array<string>")
    unmapped = array_except(array_compact("sig_names"), mapped)

    def get_positions(channels: Column) -> Column:
        return transform(
            channels, lambda name: (array_position("sig_names", name) - 1).cast("int")
        )

    def get_sample(position: Column) -> Column:
        return nan_as_null(get("samples", position))

    unmapped_positions = map_from_arrays(unmapped, get_positions(unmapped)).alias(
        "others"
    )
    frames = source.frames(
        records,
        *RECORD_KEY,
        get_positions(mapped).alias("positions"),
        unmapped_positions,
        last_sample=last_minute,
    )
    values = {
        name: get_sample(col("positions")[index]) for index, name in enumerate(names)
    }
    return frames.select(
        *RECORD_KEY,
        col("sample_no").alias("minutes"),
        *_vital_columns(vitals, values),
        transform_values("others", lambda _, position: get_sample(position)).alias(
            "other_channels"
        ),
    )


def harmonise_messages(messages: DataFrame, vitals: Sequence[Vital]) -> DataFrame:
    """Pivot per-channel monitor messages into one row per tick, in a single shuffle.

    Each channel keeps the reading with the highest message ID, so corrections apply and duplicates have no effect.
    """
    latest = {
        name: max_by("reading", when(col("channel") == name, col("message_id")))
        for name in get_channel_names(vitals)
    }
    return (
        messages.filter(col("measured_at").isNotNull())
        .groupBy(*TICK_KEY)
        .agg(*_vital_columns(vitals, latest))
    )


def build_channel_inventory(
    source: DecodedRecords, vitals: Sequence[Vital]
) -> DataFrame:
    """Summarise each raw channel in the readable records: record and subject counts, completeness and mapped vital."""
    channels = explode(array_distinct(array_compact("sig_names")))
    exploded = filter_readable(source.numerics()).withColumn("channel", channels)
    exploded = exploded.withColumn(
        "position", (array_position("sig_names", col("channel")) - 1).cast("int")
    )
    return (
        exploded.join(source.filled_frames(), ["record_id", "position"])
        .groupBy("channel")
        .agg(
            standard_name(col("channel"), vitals).alias("standard_name"),
            count("*").alias("records"),
            count_distinct("subject_id").alias("subjects"),
            F.sum("frames").alias("frames"),
            F.sum("filled").alias("filled"),
        )
    )


def compute_alias_agreement(source: RecordSource, vitals: Sequence[Vital]) -> DataFrame:
    """Compute each alias's fallback count and its agreement with the vital's ``preferred`` channel.

    Agreement is the Bland-Altman ``bias`` and limits of agreement, over the ``pairs`` where both were measured.
    """
    columns = {
        name: f"channel_{index}" for index, name in enumerate(get_channel_names(vitals))
    }
    single_channel_vitals = [Vital(column, (name,)) for name, column in columns.items()]
    frames = harmonise_records(
        source, filter_readable(source.numerics()), single_channel_vitals
    )

    def compare_alias(vital: Vital, alias: str) -> Column:
        preferred_col = columns[vital.channels[0]]
        alias_col = columns[alias]
        difference = measured_value(alias_col) - measured_value(preferred_col)
        bias = avg(difference)
        margin = AGREEMENT_DEVIATIONS * stddev_samp(difference)
        fallback_count = count_if(
            col(preferred_col).isNull() & col(alias_col).isNotNull()
        )
        labels = map(lit, (vital.name, vital.channels[0], alias))
        return struct(
            *labels,
            fallback_count,
            count(difference),
            bias,
            bias - margin,
            bias + margin,
        )

    comparisons = array(
        *(
            compare_alias(vital, alias)
            for vital in vitals
            for alias in vital.channels[1:]
        )
    )
    return frames.agg(
        comparisons.cast(f"array<struct<{AGREEMENT_SCHEMA}>>").alias("rows")
    ).select(inline("rows"))


def make_unique_labels(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Append underscores to column names to avoid case-insensitive collisions with each other and with ``taken``."""
    used = {name.lower() for name in taken}
    labels = []
    for label in names:
        while label.lower() in used:
            label += "_"
        used.add(label.lower())
        labels.append(label)
    return labels


def _vital_columns(
    vitals: Sequence[Vital], values: Mapping[str, Column]
) -> list[Column]:
    null_value = lit(None).cast("double")
    return [
        coalesce(
            *(values[name] for name in vital.channels if name in values), null_value
        ).alias(vital.name)
        for vital in vitals
    ]
