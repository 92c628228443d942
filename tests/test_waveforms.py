"""Tests for breath detection on synthetic respiration signals with known breaths."""

import numpy as np
import pytest

from tests.awkward import encode_record
from tests.support import write_tables
from wardflow.plans.extraction.jobs import respiratory_waveform_analysis
from wardflow.storage.store import Store

FREQUENCY, LOST = 25, -32768


def generate_breathing_signal(*cycle_seconds: float) -> np.ndarray:
    """Generate a signal with one breath per cycle, each starting from full exhalation."""
    return np.concatenate(
        [
            -np.cos(np.arange(0, 1, 1 / (FREQUENCY * cycle)) * 2 * np.pi)
            for cycle in cycle_seconds
        ]
    )


def simulate_recording(signal: np.ndarray) -> np.ndarray:
    """Add sensor noise and baseline drift, then quantize to integer samples."""
    noise = np.random.default_rng(1).normal(0, 0.08, len(signal))
    return np.rint(1000 * (signal + noise + np.linspace(0, 1.5, len(signal)))).astype(
        int
    )


@pytest.fixture(scope="module")
def analysis(spark, tmp_path_factory):
    interrupted = simulate_recording(generate_breathing_signal(*[4] * 45))
    interrupted[60 * FREQUENCY : 80 * FREQUENCY] = LOST
    signals = {
        "regular": simulate_recording(generate_breathing_signal(*[4] * 90)),
        "tachypneic": simulate_recording(generate_breathing_signal(*[2] * 60)),
        "bradypneic": simulate_recording(generate_breathing_signal(*[7.5] * 20)),
        "irregular": simulate_recording(generate_breathing_signal(*[2, 2, 6, 6] * 10)),
        "apneic": simulate_recording(
            np.concatenate(
                [
                    generate_breathing_signal(*[4] * 20),
                    np.full(16 * FREQUENCY, -1),
                    generate_breathing_signal(*[4] * 20),
                ]
            )
        ),
        "no_breaths": np.full(1000, 7),
        "interrupted": interrupted,
        "closing_pause": simulate_recording(
            np.concatenate(
                [generate_breathing_signal(*[4] * 22), np.full(90 * FREQUENCY, -1)]
            )
        ),
        "opening_pause": simulate_recording(
            np.concatenate(
                [np.full(90 * FREQUENCY, -1), generate_breathing_signal(*[4] * 22)]
            )
        ),
        "noise": np.random.default_rng(2).integers(-300, 300, 180 * FREQUENCY),
        "drifting_noise": simulate_recording(np.zeros(180 * FREQUENCY)),
        "heartbeat": simulate_recording(generate_breathing_signal(*[0.8] * 200)),
        "lost": np.full(3000, LOST),
    }
    record_files = encode_record("p10/p101/minutesn", ["RESP"], [[18], [19]])
    record_files |= encode_record(
        "p10/p101/heart", ["II"], [[1], [2]], frequency=str(FREQUENCY)
    )
    for name, signal in signals.items():
        frames = [[0, value] for value in signal.tolist()]
        record_files |= encode_record(
            f"p10/p101/{name}",
            ["II", "RESP"],
            frames,
            scale="1000",
            frequency=str(FREQUENCY),
        )

    record_files |= encode_record("p10/p101/slow", ["RESP"], [[1], [2]], frequency="1")
    record_files |= {"p10/p101/page.hea": b"<html>Try again later</html>"}
    file_rows = [
        {"path": path, "content": content} for path, content in record_files.items()
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("waveforms"), waveform_files=file_rows
    )
    store = Store(spark)
    patterns = {
        row.record_name: row
        for row in respiratory_waveform_analysis(spark, data_dir, store.root).collect()
    }
    assert set(patterns) == {*signals, "slow", "page"}
    return patterns, store.read("breaths")


@pytest.mark.parametrize(
    "pattern",
    ["regular", "tachypneic", "bradypneic", "irregular", "apneic", "no_breaths"],
)
def test_classifies_breathing_pattern(analysis, pattern):
    assert analysis[0][pattern].pattern == pattern


@pytest.mark.parametrize(
    ("name", "rate"),
    [("regular", 15), ("tachypneic", 30), ("bradypneic", 8), ("interrupted", 15)],
)
def test_estimates_rate_and_amplitude(analysis, name, rate):
    assert analysis[0][name].breaths_per_minute == pytest.approx(rate, rel=0.02)
    assert analysis[0][name].mean_amplitude == pytest.approx(2, rel=0.1)


def test_cycle_variation_uses_onset_intervals(analysis):
    """Onsets occur a quarter into each cycle, so cycles of 2, 2, 6 and 6 seconds give intervals of 2, 3, 6 and 5."""
    assert analysis[0]["irregular"].cycle_variation == pytest.approx(
        np.std([2, 3, 6, 5]) / 4, rel=0.05
    )


@pytest.mark.parametrize("name", ["opening_pause", "closing_pause"])
def test_leading_or_trailing_pause_counts_as_apnea(analysis, name):
    result = analysis[0][name]
    assert (result.pattern, result.apneas) == ("apneic", 1)
    assert result.longest_cycle_seconds == pytest.approx(92, abs=2)


@pytest.mark.parametrize("name", ["noise", "drifting_noise", "heartbeat", "lost"])
def test_detects_no_breaths_in_non_respiratory_signal(analysis, name):
    result = analysis[0][name]
    assert (result.pattern, result.breaths, result.breaths_per_minute) == (
        "no_signal",
        0,
        None,
    )
    assert analysis[1].filter(analysis[1].record_name == name).isEmpty()


def test_reports_skipped_records_with_reason(analysis):
    skipped = {
        name: row.reason
        for name, row in analysis[0].items()
        if row.pattern == "not_analysed"
    }
    assert skipped == {"slow": "sampled_too_slowly", "page": "bad_header"}


def test_signal_dropout_does_not_count_as_apnea(analysis):
    assert (analysis[0]["interrupted"].apneas, analysis[0]["apneic"].apneas) == (0, 1)


def test_detects_each_breath_once_at_expected_onset(analysis):
    onsets = [
        row.onset_second
        for row in analysis[1]
        .filter("record_name = 'regular'")
        .orderBy("breath_no")
        .collect()
    ]
    assert onsets == pytest.approx([1 + 4 * n for n in range(89)], abs=0.35)
