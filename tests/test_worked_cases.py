"""Small test cases with hand-calculated expected results."""

import math
from datetime import date

import pytest

from tests.support import (
    reading,
    create_readings_df,
    collect_sorted_tuples,
    write_tables,
)
from wardflow.operators.statistics import estimate_time_to_hypoxemia
from wardflow.plans.extraction.jobs import alias_agreement
from wardflow.plans.quality.jobs import drop_drift
from wardflow.settings import DEFAULTS


def test_time_to_hypoxemia(spark):
    """Four patients: one event in hour 0, one censored in hour 1, and one event among the two at risk in hour 2."""
    last_readings = {
        "a": (30, 85.0),
        "b": (90, 97.0),
        "c": (130, 85.0),
        "d": (170, 97.0),
    }
    rows = [
        reading(minute, subject, spo2=spo2)
        for subject, (minute, spo2) in last_readings.items()
    ]
    survival_curve = collect_sorted_tuples(
        estimate_time_to_hypoxemia(
            create_readings_df(spark, [*rows, reading(5, "d", spo2=0.0)]), DEFAULTS
        )
    )
    assert survival_curve == [
        (False, 0, 4, 1, 0, 0.75, pytest.approx(0.75 * math.sqrt(1 / 12))),
        (False, 1, 3, 0, 1, 0.75, pytest.approx(0.75 * math.sqrt(1 / 12))),
        (False, 2, 2, 1, 1, 0.375, pytest.approx(0.375 * math.sqrt(1 / 12 + 1 / 2))),
    ]


def test_drop_drift(spark, tmp_path):
    """Ten readings move between two of 13 bins. With 0.5 smoothing per bin, both proportions change by 10 / 16.5."""
    baseline_rows = [reading(n, spo2=98.0, heart_rate=70.0) for n in range(10)]
    drop_rows = [
        reading(n, change_id=n, drop_date=date(2033, 1, 1), spo2=80.0, heart_rate=71.0)
        for n in range(10)
    ]
    drift_df = drop_drift(
        spark,
        write_tables(tmp_path, vital_readings=baseline_rows, vital_drops=drop_rows),
    )
    assert collect_sorted_tuples(drift_df, "vital", "stability_index", "shift") == [
        ("heart_rate", 0, "none"),
        ("respiratory_rate", 0, "none"),
        ("spo2", pytest.approx(2 * 10 / 16.5 * math.log(10.5 / 0.5)), "major"),
    ]


def test_alias_agreement(spark, tmp_path):
    """PULSE exceeds HR by 1, 2 and 3. One more sample has no HR, and another has a zero PULSE (loose probe)."""
    samples = [[80.0, 81.0], [80.0, 82.0], [80.0, 83.0], [None, 90.0], [80.0, 0.0]]
    data_dir = write_tables(
        tmp_path,
        record_headers=[
            {"record_id": 1, "path": "p10/p101/an.hea", "sig_names": ["HR", "PULSE"]}
        ],
        record_frames=[
            {"record_id": 1, "sample_no": n, "samples": pair}
            for n, pair in enumerate(samples)
        ],
    )
    result = alias_agreement(spark, data_dir).filter("alias = 'PULSE'").first()
    assert result[3:] == pytest.approx((1, 3, 2, 2 - 1.96, 2 + 1.96))
