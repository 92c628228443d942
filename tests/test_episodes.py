"""Test detection of episodes, monitoring gaps and stuck-sensor periods, including across block boundaries."""

from dataclasses import replace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    reading,
    create_readings_df,
    create_df,
    collect_sorted_tuples,
)
from wardflow.operators import episodes, signal_faults
from wardflow.settings import DEFAULTS

intervals = st.lists(
    st.tuples(
        st.sampled_from("ab"), st.integers(-60, 60), st.sampled_from([0, 0, 1, 2, 25])
    )
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(spans=intervals, gap=st.integers(1, 3))
@example(spans=[("a", start, 0) for start in range(-40, 40, 2) if start % 22], gap=2)
def test_blockwise_interval_merge_matches_single_pass(spark, spans, gap):
    rows = [(bed, start, start + length, 1) for bed, start, length in spans]
    expected = []
    for bed, start, end, count in sorted(rows):
        if expected and expected[-1][0] == bed and start - expected[-1][2] <= gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((bed, start, end, count))

    intervals_df = create_df(
        spark, rows, "bed string, start bigint, end bigint, n bigint"
    )
    assert (
        collect_sorted_tuples(
            episodes.merge_intervals(
                intervals_df, ["bed"], gap, {"n": F.sum}, gaps_per_block=4
            )
        )
        == expected
    )


def test_missing_null_or_normal_reading_ends_hypoxemia_episode(spark):
    spo2 = {
        0: 88.0,
        1: 0.0,
        2: 90.0,
        3: 85.0,
        4: NAN,
        5: 80.0,
        7: 89.0,
        4095: 84.0,
        4096: 86.0,
    }
    rows = [reading(minute, spo2=value) for minute, value in spo2.items()]
    episodes_df = episodes.hypoxemia_episodes(
        create_readings_df(spark, [*rows, rows[0]]), DEFAULTS
    )
    assert collect_sorted_tuples(
        episodes_df, "start_minute", "duration_minutes", "spo2_min", "spo2_mean"
    ) == [
        (0, 2, 0.0, 44.0),
        (3, 1, 85.0, 85.0),
        (5, 1, 80.0, 80.0),
        (7, 1, 89.0, 89.0),
        (4095, 2, 84.0, 85.0),
    ]


def test_breathing_rate_episodes_require_sustained_nonzero_readings(spark):
    rates = [30.0] * 5 + [8.0] * 6 + [0.0] * 9 + [25.0] * 4
    rows = [reading(minute, respiratory_rate=rate) for minute, rate in enumerate(rates)]
    episodes_df = episodes.find_breathing_rate_episodes(
        create_readings_df(spark, rows * 2), DEFAULTS
    )
    assert collect_sorted_tuples(episodes_df, "start_minute", "end_minute", "kind") == [
        (0, 4, "tachypnea"),
        (5, 10, "bradypnea"),
    ]


def test_gaps_span_missing_null_and_zero_readings(spark):
    spo2 = {
        0: None,
        20: 97.0,
        35: 97.0,
        40: 0.0,
        45: NAN,
        51: 97.0,
        100_000: 97.0,
        100_100: None,
    }
    readings_df = create_readings_df(
        spark, [reading(minute, spo2=value) for minute, value in spo2.items()]
    )
    gaps_df = signal_faults.find_monitoring_gaps(readings_df, DEFAULTS)
    assert collect_sorted_tuples(gaps_df, "start_minute", "end_minute", "kind") == [
        (0, 19, "opening"),
        (36, 50, "inner"),
        (52, 99_999, "inner"),
        (100_001, 100_100, "closing"),
    ]
    assert (
        signal_faults.find_monitoring_gaps(
            readings_df, replace(DEFAULTS, reported_gap_minutes=14)
        ).count()
        == 5
    )


def test_record_without_spo2_is_single_gap_if_long_enough(spark):
    rows = [
        reading(minute, record_name=name)
        for name, end_minute in (("long", 19), ("short", 18))
        for minute in (5, end_minute)
    ]
    gaps_df = signal_faults.find_monitoring_gaps(
        create_readings_df(spark, rows), DEFAULTS
    )
    assert collect_sorted_tuples(gaps_df) == [("p1", "long", 5, 19, 15, "whole_record")]


@pytest.mark.parametrize("minutes_per_block", [4096, 7])
def test_stuck_sensor_is_detected_across_hour_and_block_boundaries(
    spark, minutes_per_block
):
    def make_vitals(minute: int) -> dict[str, float | None]:
        return {
            "heart_rate": 80.0 if 1 <= minute <= 118 else 60.0 + minute % 7,
            # A single different value or a 15-minute gap ends a run; a shorter gap does not.
            "spo2": (
                None
                if minute in range(60, 74) or minute in range(130, 145)
                else 97.0 - (minute == 29)
            ),
            "respiratory_rate": 0.0,
        }

    readings_df = create_readings_df(
        spark, [reading(minute, **make_vitals(minute)) for minute in range(175)] * 2
    )
    periods_df = signal_faults.find_stuck_sensor_periods(
        readings_df, DEFAULTS, minutes_per_block
    )
    assert collect_sorted_tuples(
        periods_df, "vital", "value", "start_minute", "end_minute", "measured_minutes"
    ) == [
        ("heart_rate", 80.0, 1, 118, 118),
        ("spo2", 97.0, 30, 129, 86),
        ("spo2", 97.0, 145, 174, 30),
    ]
