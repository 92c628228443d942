"""Pruning and pre-filtering optimisations must never change query results."""

import random

import pytest
from pyspark.sql.functions import col, greatest, lit

from tests.support import session_settings, create_df, collect_sorted_tuples
from wardflow.operators import sieves
from wardflow.operators.skew import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    find_skewed_groups,
    semi_join,
    anti_join,
)


@pytest.mark.parametrize("limit", ["1000000", "1"])
def test_semi_and_anti_join_results_are_independent_of_broadcast_limit(spark, limit):
    df = spark.range(300).select(lit("x").alias("note"), "id")
    keys_df = spark.range(0, 600, 7)
    with session_settings(spark, {MAX_BROADCAST_BYTES: limit}):
        assert collect_sorted_tuples(semi_join(df, keys_df)) == [
            ("x", n) for n in range(0, 300, 7)
        ]
        assert collect_sorted_tuples(anti_join(df, keys_df)) == [
            ("x", n) for n in range(300) if n % 7
        ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        n
        for (n,) in spark.range(20_000)
        .filter(sieves.build_bloom_filter(spark.range(500), ["id"]))
        .collect()
    }
    assert set(range(500)) <= matched_ids and len(matched_ids) < 700


@pytest.mark.parametrize("max_values", [20_000, 30])
def test_range_filter_covers_all_values_with_bounded_range_count(
    spark, monkeypatch, max_values
):
    monkeypatch.setattr(sieves, "MAX_RANGE_VALUES", max_values)
    values = sorted(random.Random(0).sample(range(-(10**6), 10**6), 300)) + [10**12]
    df = create_df(spark, [(value,) for value in [*values, None]], "value bigint")
    ranges = sieves.covering_ranges(df, col("value"))
    assert len(ranges) <= sieves.MAX_RANGES and not any(
        low <= 10**9 <= high for low, high in ranges
    )
    assert collect_sorted_tuples(
        df.filter(sieves.build_range_filter("value", ranges))
    ) == [(value,) for value in values]


def test_group_above_row_limit_is_skewed_regardless_of_relative_size(spark):
    df = spark.range(200_000).select(greatest("id", lit(2000)).alias("key"))
    assert find_skewed_groups(df, ["key"]) == []
    with session_settings(spark, {MAX_GROUP_ROWS: "1000"}):
        assert [group.key for group in find_skewed_groups(df, ["key"])] == [(2000,)]


def test_explain_output_omits_bloom_filter_bits(spark, capsys):
    filtered_df = spark.range(200_000).filter(
        sieves.build_bloom_filter(spark.range(100_000), ["id"])
    )
    filtered_df.explain("extended")
    assert len(capsys.readouterr().out) < 10_000
    assert filtered_df.filter("id < 100000").count() == 100_000
