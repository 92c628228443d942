"""Test boundary values and edge cases of the clinical and numeric functions."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from tests.support import evaluate, create_df
from wardflow.functions import clinical, clock, inference, numeric
from wardflow.settings import DEFAULTS, Vital


def test_hour_of_stay_rounds_half_to_even(spark):
    assert evaluate(
        spark, clock.hour_of_stay(), "minutes bigint", 29, 30, 31, 90, 150, 210
    ) == [0, 0, 1, 2, 2, 4]


def test_shift_day_and_period_change_at_boundaries(spark):
    expected = {
        6: ("Night", 1, "First 24h"),
        7: ("Day", 1, "First 24h"),
        18: ("Day", 1, "First 24h"),
        23: ("Night", 1, "First 24h"),
        24: ("Night", 2, "24-48h"),
        43: ("Night", 2, "24-48h"),
        48: ("Night", 3, "48-72h"),
        79: ("Day", 4, "48-72h"),
    }
    attributes = evaluate(
        spark, struct(*clock.stay_attributes(col("x")).values()), "x int", *expected
    )
    assert attributes == list(expected.values())


def test_event_thresholds_are_exclusive_and_nulls_are_not_flagged(spark):
    def evaluate_flags(predicate, vital, *values):
        return evaluate(
            spark,
            clinical.event_flag(predicate(DEFAULTS), lit(True)),
            f"{vital} double",
            *values,
        )

    assert evaluate_flags(clinical.is_hypoxemic, "spo2", 90, 89.9, 0, None) == [
        0,
        1,
        1,
        0,
    ]
    assert evaluate_flags(
        clinical.is_tachypneic, "respiratory_rate", 24, 24.1, None
    ) == [0, 1, 0]
    assert evaluate_flags(
        clinical.is_bradypneic, "respiratory_rate", 12, 11.9, None
    ) == [0, 1, 0]


def test_risk_category_upper_bounds_are_inclusive(spark):
    rates = 0, 10, 10.5, 30, 100, 100.5, None
    expected = ["Low", "Low", "Moderate", "Moderate", "High", None, None]
    assert (
        evaluate(spark, clinical.risk_category(col("x"), DEFAULTS), "x double", *rates)
        == expected
    )
    unbounded_settings = replace(DEFAULTS, risk_limits=(10, 30, math.inf))
    assert evaluate(
        spark,
        clinical.risk_category(col("x"), unbounded_settings),
        "x double",
        5000,
        None,
    ) == ["High", None]


def test_suspicious_respiratory_rate_takes_precedence_over_spo2_on_dashboard_only(
    spark,
):
    schema = "spo2 double, respiratory_rate double"
    rows = [(60, 50), (60, 45), (100, None), (None, None)]
    dashboard_flags = evaluate(spark, clinical.quality_flag(DEFAULTS), schema, *rows)
    fact_flags = evaluate(spark, clinical.range_flag(DEFAULTS), schema, *rows)
    assert dashboard_flags == ["Suspicious", "Out_of_range", "Valid", "Valid"]
    assert fact_flags == ["Out_of_range", "Out_of_range", "Valid", "Valid"]


def test_is_implausible_ignores_unset_bound(spark):
    is_implausible = clinical.is_implausible(Vital("x", (), min_valid=21))
    assert evaluate(spark, is_implausible, "x double", 20.9, 21, 1e300, None) == [
        True,
        False,
        False,
        None,
    ]


def test_parse_decimal_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {"97": 97.0, " -1.5e2 ": -150.0, "+.5": 0.5, "3.": 3.0}
    # Synthetic malformed values typical of hand-edited files.
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "80d",
        "0x10",
        "97%",
        "９７",
        "9\t",
        "9\n",
        "1 2",
        "1" * 5000 + "x",
    ]
    assert evaluate(
        spark, numeric.parse_decimal(col("x")), "x string", *valid_cases
    ) == list(valid_cases.values())
    assert evaluate(
        spark, numeric.parse_decimal(col("x")), "x string", *invalid_inputs
    ) == [None] * len(invalid_inputs)


def test_format_percent_rounds_half_to_even(spark):
    fractions = (1885, 2000), (1887, 2000), (1, 2000), (2, 3), (7, 7)
    formatted = evaluate(
        spark,
        numeric.format_percent(col("x"), col("whole")),
        "x bigint, whole bigint",
        *fractions,
    )
    assert formatted == ["94.2%", "94.4%", "0.0%", "66.7%", "100.0%"]


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    numbers = [-61, -60, -1, 0, 59, 2**63 - 1]
    assert evaluate(spark, numeric.floor_div(col("x"), 60), "x bigint", *numbers) == [
        n // 60 for n in numbers
    ]


def test_constant_column_has_zero_std_and_null_correlation(spark):
    df = create_df(
        spark, [(97.3, float(n)) for n in range(999)], "x double, y double"
    ).repartition(7)
    aggregates = (
        numeric.sample_std("x"),
        numeric.population_std("x"),
        inference.pearson_corr("x", "y"),
    )
    assert df.agg(*aggregates).first() == (0.0, 0.0, None)


def compute_p_value_by_integration(t: float, dof: float) -> float:
    """Compute the two-sided p-value by integrating Student's t density, with x = |t| + tan(angle) for a finite range."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    angles = (nodes + 1) * math.pi / 4
    log_scale = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    density = np.exp(
        log_scale - (dof + 1) / 2 * np.log1p((abs(t) + np.tan(angles)) ** 2 / dof)
    )
    return math.pi / 2 * np.sum(weights * density / np.cos(angles) ** 2)


def test_p_values_match_numerical_integration(spark):
    cases = [
        (0.0, 5.0),
        (1e-7, 3000.0),
        (-0.7, 2.0),
        (1.0, 30.0),
        (2.5, 7.0),
        (-12.0, 3400.0),
        (4.0, 1e5),
    ]
    p_value = inference.two_sided_p_value(col("t"), col("freedom"))
    actual = evaluate(
        spark, p_value, "t double, freedom double", *cases, (90.0, 3000.0), (None, 5.0)
    )
    assert actual[:-2] == pytest.approx(
        [compute_p_value_by_integration(*case) for case in cases], rel=1e-8, abs=0
    )
    assert actual[-2:] == [0.0, None]


def test_effect_sizes_are_labelled_by_magnitude(spark):
    labels = evaluate(
        spark,
        inference.effect_size_label(col("x")),
        "x double",
        0.49,
        -0.5,
        0.79,
        -0.8,
        None,
    )
    assert labels == ["Small", "Medium", "Medium", "Large", None]
