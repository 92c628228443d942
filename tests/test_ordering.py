"""Distributed row numbers, ranks and quantiles match those computed from a sorted in-memory list."""

import random

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_tuples
from wardflow.operators.ordering import (
    exact_quantiles,
    with_descending_rank,
    with_row_number,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

SCHEMA = "id string, arm string, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random rows in which about a third of the values are tied at zero."""
    rng = random.Random(5)
    values = [
        (
            f"p{n}",
            rng.choice("ab"),
            rng.choice([0.0, rng.uniform(-5, 5), rng.randint(1, 9)]),
        )
        for n in range(400)
    ]
    return [*values, ("\U0001f600", "alone", 1.0), ("￮", "a", 2.0), ("", "b", 2.0)]


def test_row_numbers_are_consecutive_and_in_code_point_order(spark, rows):
    numbered_df = with_row_number(create_df(spark, rows, SCHEMA), ["id"], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(numbered_df, "place", "id") == list(
        enumerate(sorted(row[0] for row in rows), start=1)
    )


def test_ties_share_a_rank_and_leave_a_gap(spark, rows):
    ranked_df = with_descending_rank(
        create_df(spark, rows, SCHEMA), "value", "id", "rank"
    )
    expected = {
        key: 1 + sum(other[2] > value for other in rows) for key, _, value in rows
    }
    assert dict(collect_sorted_tuples(ranked_df, "id", "rank")) == expected


def test_quantiles_interpolate_and_skip_nulls(spark, rows):
    probabilities = {"least": 0, "odd": 0.37, "median": 0.5, "greatest": 1}
    df = create_df(spark, [*rows, ("x", "a", None), ("y", "only null", None)], SCHEMA)
    actual = {
        arm: stats
        for arm, *stats in exact_quantiles(
            df, ["arm"], "value", "id", probabilities
        ).collect()
    }
    assert set(actual) == {"a", "b", "alone"}
    for arm, stats in actual.items():
        arm_values = [value for _, row_arm, value in rows if row_arm == arm]
        assert stats == pytest.approx(
            [len(arm_values), *np.quantile(arm_values, list(probabilities.values()))]
        )
