"""Breath detection and breathing pattern classification for high-rate respiration waveforms.

The signal is averaged into 0.1-second ticks and compared with its local baseline. Onset detection uses
hysteresis to reject noise: a breath begins when the signal rises above a band around the baseline
after having been below that band.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    nullifzero,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from wardflow.settings import Settings
from wardflow.sources.record_files import RecordFiles
from wardflow.sources.records import filter_readable
from wardflow.sources.tables import RECORD_KEY
from wardflow.storage.scratch import checkpointed, stage_to_parquet

WAVEFORM_TABLES = ("record_files", "waveform_files")
# Respiration channel names, in order of preference.
RESPIRATION_CHANNELS = ("RESP", "Resp")
# Minimum sampling rate, in hertz, needed to resolve fast breathing.
MIN_FREQUENCY = 2
TICKS_PER_SECOND = 10
# A cycle missing more signal than this could contain an undetected breath.
MAX_MISSING_SECONDS = 0.5
# The baseline is the mean over an epoch of about this length, which tracks drift but not individual breaths.
EPOCH_SECONDS = 30
# Half-width of the hysteresis band, in standard deviations of the record's signal around its baseline.
HYSTERESIS_STDDEVS = 0.3
# Shorter cycles (over 50 per minute) are cardiac artifact or noise. A channel with a larger fraction of them is unusable.
SHORTEST_CYCLE_SECONDS = 1.2
MAX_NOISE_SHARE = 0.25
# One breath plus the ten-second pause that defines an apnea.
APNEA_CYCLE_SECONDS = 14
# Breathing is irregular when the coefficient of variation of cycle duration exceeds this threshold.
IRREGULAR_VARIATION = 0.25

EPOCH_KEY = (*RECORD_KEY, "epoch")


def find_respiration_records(source: RecordFiles) -> DataFrame:
    """Find waveform records with a respiration channel or unknown channels. ``reason`` is set for unusable ones."""
    channel_positions = (
        nullifzero(array_position("sig_names", channel))
        for channel in RESPIRATION_CHANNELS
    )
    derived_cols = {
        "position": (coalesce(*channel_positions) - 1).cast("int"),
        "duration_seconds": try_divide("n_samples", "frequency"),
        "reason": coalesce(
            "reason", when(col("frequency") < MIN_FREQUENCY, "sampled_too_slowly")
        ),
    }
    waveforms = source.catalog().filter(~col("is_numerics")).withColumns(derived_cols)
    return checkpointed(
        waveforms.filter(col("position").isNotNull() | col("sig_names").isNull())
    )


def read_respiration_signal(source: RecordFiles, records: DataFrame) -> DataFrame:
    """Return ``second`` and ``value`` for each sample of the readable records, with record frequency and duration."""
    columns = *RECORD_KEY, "frequency", "duration_seconds"
    second = col("sample_no") / col("frequency")
    value = get("samples", "position")
    frames = source.frames(filter_readable(records), *columns, "position")
    return frames.select(*columns, second.alias("second"), value.alias("value"))


def detect_breathing_cycles(signal: DataFrame) -> DataFrame:
    """Split each record into cycles at breath onsets. Leading and trailing partial cycles are not ``is_complete``.

    ``lost_seconds`` is the duration of missing signal in a cycle. Windows over ticks and segments are
    partitioned by epoch; record-level windows process only one row per epoch.
    """
    segments = checkpointed(_hysteresis_segments(signal))
    epoch_window = Window.partitionBy(*EPOCH_KEY).orderBy("start")
    is_onset = col("side") > coalesce(lag("side").over(epoch_window), "side_before")
    return (
        segments.join(_epoch_boundary_state(segments), list(EPOCH_KEY))
        .withColumn("is_onset", is_onset)
        .withColumn(
            "breath_no", col("onsets_before") + count_if("is_onset").over(epoch_window)
        )
        .groupBy(*RECORD_KEY, "breath_no")
        .agg(
            (F.min("start") / TICKS_PER_SECOND).alias("onset_second"),
            (F.sum("samples") / F.max("frequency")).alias("cycle_seconds"),
            (F.sum("lost_samples") / F.max("frequency")).alias("lost_seconds"),
            (F.max("high") - F.min("low")).alias("amplitude"),
            col("breath_no")
            .between(1, F.max("onsets_in_record") - 1)
            .alias("is_complete"),
        )
    )


def breaths(cycles: DataFrame) -> DataFrame:
    """Return complete cycles long enough to be breaths. The duration is unreliable when ``has_signal_gap`` is true."""
    valid_cycles = cycles.filter(
        col("is_complete") & (col("cycle_seconds") >= SHORTEST_CYCLE_SECONDS)
    )
    return valid_cycles.withColumn(
        "has_signal_gap", col("lost_seconds") > MAX_MISSING_SECONDS
    ).drop("is_complete")


def classify_breathing_patterns(
    records: DataFrame, cycles: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each record's breathing rate, amplitude and regularity, and classify its breathing pattern.

    Pauses at the start or end of a record also count as apneas. A fully missing or noise-only channel is
    ``no_signal``, a flat one is ``no_breaths``, and a record with a ``reason`` is ``not_analysed``.
    """
    cycle_seconds = col("cycle_seconds")
    missing_seconds = col("lost_seconds")
    is_gap_free = missing_seconds <= MAX_MISSING_SECONDS
    is_measurable = col("is_complete") & is_gap_free
    is_breath = is_measurable & (cycle_seconds >= SHORTEST_CYCLE_SECONDS)
    # A signal gap may hide an onset, so double the threshold to allow one normal cycle on each side of it.
    is_apnea = (
        cycle_seconds - missing_seconds
        >= when(is_gap_free, 1).otherwise(2) * APNEA_CYCLE_SECONDS
    )
    breath_seconds = when(is_breath, cycle_seconds)
    is_noise = count_if(is_measurable & ~is_breath) > MAX_NOISE_SHARE * count_if(
        is_measurable
    )
    has_signal = (count("amplitude") > 0) & ~is_noise
    # Baseline drift alone crosses the band about once per epoch and must not count as breathing.
    has_breaths = has_signal & (F.min(breath_seconds) < APNEA_CYCLE_SECONDS)
    metrics = {
        "breaths": count(breath_seconds),
        "breaths_per_minute": 60 / avg(breath_seconds),
        "cycle_variation": stddev_samp(breath_seconds) / avg(breath_seconds),
        "longest_cycle_seconds": F.max(when(is_gap_free, cycle_seconds)),
        "mean_amplitude": avg(when(is_breath, col("amplitude"))),
        "apneas": count_if(is_apnea),
    }
    record_metrics = cycles.groupBy(*RECORD_KEY).agg(
        has_signal.alias("has_signal"),
        *(when(has_breaths, metric).alias(name) for name, metric in metrics.items()),
    )
    rate = col("breaths_per_minute")
    pattern = (
        when(col("reason").isNotNull(), "not_analysed")
        .when(~col("has_signal"), "no_signal")
        .when(rate.isNull(), "no_breaths")
        .when(col("apneas") > 0, "apneic")
        .when(rate > settings.tachypnea_above, "tachypneic")
        .when(rate < settings.bradypnea_below, "bradypneic")
        .when(col("cycle_variation") > IRREGULAR_VARIATION, "irregular")
        .otherwise("regular")
    )
    enriched_df = records.join(record_metrics, list(RECORD_KEY), "left").fillna(
        {"breaths": 0, "apneas": 0}
    )
    return enriched_df.select(
        *RECORD_KEY, "duration_seconds", *metrics, pattern.alias("pattern"), "reason"
    )


def _hysteresis_segments(signal: DataFrame) -> DataFrame:
    """Segment each epoch by hysteresis state: ``side`` is 1 if the signal last exited above the band, -1 if below."""
    duration = col("duration_seconds")
    value = col("value")
    # Use equal-length epochs within a record, since a short final epoch would have a biased baseline.
    epoch_ticks = (
        TICKS_PER_SECOND * duration / greatest(floor(duration / EPOCH_SECONDS), lit(1))
    )
    ticks = stage_to_parquet(
        signal.withColumn("tick", floor(col("second") * TICKS_PER_SECOND))
        .groupBy(
            *RECORD_KEY,
            floor(col("tick") / epoch_ticks).alias("epoch"),
            "tick",
            "frequency",
        )
        .agg(
            avg(value).alias("value"),
            count("*").alias("samples"),
            count_if(value.isNull()).alias("lost"),
        )
    )
    # Weight each epoch's variance by itself so that epochs with breathing dominate, regardless of pause length.
    variance = var_pop(value)
    record_window = Window.partitionBy(*RECORD_KEY)
    stddev = sqrt(
        try_divide(
            F.sum(variance**2).over(record_window), F.sum(variance).over(record_window)
        )
    )
    bands = ticks.groupBy(*EPOCH_KEY).agg(
        avg(value).alias("baseline"),
        sqrt(variance).alias("spread"),
        (HYSTERESIS_STDDEVS * stddev).alias("band"),
    )

    detrended = value - col("baseline")
    epoch_window = Window.partitionBy(*EPOCH_KEY).orderBy("tick")
    # Treat a low-variance epoch as no chest movement, even if drift and noise cross the band.
    state = when((col("spread") < col("band")) | (detrended < -col("band")), -1).when(
        detrended > col("band"), 1
    )
    return (
        ticks.join(bands, list(EPOCH_KEY))
        .withColumn("side", last(state, ignorenulls=True).over(epoch_window))
        .withColumn("is_turn", ~col("side").eqNullSafe(lag("side").over(epoch_window)))
        .withColumn("swing_no", count_if("is_turn").over(epoch_window))
        .groupBy(*EPOCH_KEY, "swing_no", "side", "frequency")
        .agg(
            F.min("tick").alias("start"),
            F.sum("samples").alias("samples"),
            F.sum("lost").alias("lost_samples"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )


def _epoch_boundary_state(segments: DataFrame) -> DataFrame:
    """Compute each epoch's incoming hysteresis state, its preceding onset count and the record's total onset count."""
    side = col("side")
    is_first = col("swing_no") == 1
    epochs = segments.groupBy(*EPOCH_KEY).agg(
        F.max(when(is_first, side)).alias("first_side"),
        max_by(side, "swing_no").alias("last_side"),
        count_if((side == 1) & ~is_first).alias("onsets"),
    )
    record_window = Window.partitionBy(*RECORD_KEY)
    preceding_window = record_window.orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    epochs = epochs.withColumn(
        "side_before", last("last_side", ignorenulls=True).over(preceding_window)
    )
    onsets = col("onsets") + when(col("first_side") > col("side_before"), 1).otherwise(
        0
    )
    return epochs.select(
        *EPOCH_KEY,
        "side_before",
        coalesce(F.sum(onsets).over(preceding_window), lit(0)).alias("onsets_before"),
        F.sum(onsets).over(record_window).alias("onsets_in_record"),
    )
