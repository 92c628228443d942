"""Validate sketches and iterative algorithms against exact results computed in memory."""

import numpy as np
import pandas as pd
import pytest

from tests.support import reading, create_readings_df, collect_sorted_tuples
from wardflow.operators.outliers import trim_outliers
from wardflow.operators.statistics import QUANTILE_BANDS, estimate_patient_counts
from wardflow.plans.quality.jobs import iterative_outlier_trimming
from wardflow.plans.statistics.jobs import approx_patient_counts, approx_vital_quantiles
from wardflow.settings import DEFAULTS, KEY_VITALS
from wardflow.sources.tables import table_path


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def readings(data) -> pd.DataFrame:
    return pd.read_parquet(table_path(data, "vital_readings")).assign(
        hour=lambda df: np.rint(df.minutes / 60)
    )


def test_small_patient_counts_are_exact(spark, data, readings):
    expected = {
        hour: [
            len(group),
            group.subject_id.nunique(),
            group[group.spo2 < 90].subject_id.nunique(),
        ]
        for hour, group in readings.groupby("hour")
    }
    assert {
        hour: counts for hour, *counts in approx_patient_counts(spark, data).collect()
    } == expected


def test_large_patient_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS subject_id", "0L AS minutes", "85.0 + id % 20 AS spo2"
    )
    counts = estimate_patient_counts(df, DEFAULTS).first()
    counts_with_duplicates = estimate_patient_counts(
        df.union(df.repartition(3)), DEFAULTS
    ).first()
    assert (
        counts[2:]
        == counts_with_duplicates[2:]
        == pytest.approx((200_000, 50_000), rel=0.03)
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data, readings
):
    periods = pd.cut(
        readings.hour,
        [0, 24, 48, np.inf],
        right=False,
        labels=["First 24h", "24-48h", "48-72h"],
    )
    actual = approx_vital_quantiles(spark, data).collect()
    assert len(actual) == 9
    for row in actual:
        values = np.sort(
            readings[row.vital][(periods == row.period) & (readings[row.vital] > 0)]
        )
        assert row.readings == len(values)
        for name, probability in QUANTILE_BANDS.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_outlier_trimming_matches_numpy_reference(spark, data, readings):
    actual = {
        vital: stats
        for vital, *stats in iterative_outlier_trimming(spark, data).collect()
    }
    for vital in KEY_VITALS:
        values = readings[vital][readings[vital] > 0].to_numpy()
        inliers, iterations = values, 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected = [
            iterations,
            len(inliers),
            len(values) - len(inliers),
            inliers.mean(),
            inliers.std(),
            inliers.min(),
            inliers.max(),
        ]
        assert actual[vital] == pytest.approx(expected, rel=1e-9)


def test_outlier_trimming_keeps_constant_and_boundary_values(spark):
    rows = [
        reading(n, spo2=97.3, heart_rate=80.0 if n else 90.0, respiratory_rate=0.0)
        for n in range(10)
    ]
    result_df = trim_outliers(create_readings_df(spark, rows), DEFAULTS)
    assert collect_sorted_tuples(result_df, "vital", "removed", "kept_std") == [
        ("heart_rate", 0, 3.0),
        ("spo2", 0, 0.0),
    ]
