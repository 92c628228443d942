"""Sliced windows and salted joins match their standard equivalents regardless of how groups are split."""

import random
import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id

from tests.support import create_df, collect_sorted_tuples
from wardflow.operators.skew import find_skewed_groups, lookup_join
from wardflow.operators.slices import OrderedGroups

SCHEMA = "ward string, bed int, record string, minute bigint, value double"
GROUP = ["ward", "bed"]
ORDER = ["record", "minute"]
# The two large groups share no key value, so small groups that mix their values look skewed only when matched per column.
GROUP_SIZES = {
    ("a", 1): 1500,
    ("\U0001f600", 2): 900,
    ("a", 2): 40,
    ("\U0001f600", 1): 1,
    ("￮", 7): 25,
    ("", 0): 3,
}


def generate_rows(hot_copies: int) -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (
            *key,
            rng.choice("aBé"),
            minute,
            rng.choice([None, 0.0, rng.uniform(80, 100), rng.uniform(80, 100)]),
        )
        for key, size in GROUP_SIZES.items()
        for minute in range(size)
    ]
    rows += rng.choices(rows, k=150) + [rows[700]] * hot_copies
    return rng.sample(rows, len(rows))


def group_rows(rows) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: row[:4])
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[:2])]


@pytest.fixture(params=["plain", "hot groups", "hot copies"])
def rows(request) -> list[tuple]:
    if request.param != "plain":
        request.getfixturevalue("as_if_huge")
    return generate_rows(hot_copies=1200 if request.param == "hot copies" else 0)


@pytest.fixture
def slices(spark, rows) -> OrderedGroups:
    sizes_df = create_df(
        spark,
        [(*key, size) for key, size in GROUP_SIZES.items()],
        "ward string, bed int, size int",
    )
    return OrderedGroups(
        create_df(spark, rows, SCHEMA), GROUP, ORDER, per_group=sizes_df
    )


def test_distinct_removes_duplicates_and_keeps_group_columns(slices, rows):
    assert Counter(collect_sorted_tuples(slices.distinct())) == Counter(
        (*row, GROUP_SIZES[row[:2]]) for row in set(rows)
    )


def test_row_numbers_are_consecutive_per_group_including_duplicates(slices, rows):
    expected = [
        (*row[:4], n, GROUP_SIZES[row[:2]])
        for group in group_rows(rows)
        for n, row in enumerate(group, 5)
    ]
    assert (
        collect_sorted_tuples(
            slices.numbered("n", start=5), *GROUP, *ORDER, "n", "size"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("size", "keep_copies"), [(10, False), (10, True), (1, True), (100, False)]
)
def test_trailing_window_spans_slices_but_not_groups(slices, rows, size, keep_copies):
    row_counts, expected = Counter(rows), []
    for group in group_rows(row_counts):
        for end, row in enumerate(group, start=1):
            values = [
                frame_row[-1]
                for frame_row in group[max(0, end - size) : end]
                if frame_row[-1] is not None
            ]
            expected += [statistics.fmean(values) if values else None] * (
                row_counts[row] if keep_copies else 1
            )

    result = collect_sorted_tuples(
        slices.trailing("mean", avg("value"), size, keep_copies),
        *GROUP,
        *ORDER,
        "size",
        "mean",
    )
    assert [row[-1] for row in result] == pytest.approx(expected)
    assert all(row[-2] == GROUP_SIZES[row[:2]] for row in result)


def test_slice_boundaries_preserve_microsecond_precision(spark, as_if_huge):
    start = datetime(2034, 3, 7, tzinfo=UTC)
    df = create_df(
        spark,
        [("a", start + timedelta(microseconds=n)) for n in range(900)],
        "bed string, at timestamp",
    )
    counts_df = OrderedGroups(df, ["bed"], ["at"]).trailing("n", F.count("*"), 10)
    assert [n for _, n in collect_sorted_tuples(counts_df, "at", "n")] == [
        min(n, 10) for n in range(1, 901)
    ]


def test_adjacent_skewed_groups_are_processed_independently(spark, as_if_huge):
    df = spark.range(12 * 700).selectExpr("id % 12 AS bed", "id div 12 AS minute")
    slices = OrderedGroups(
        df,
        ["bed"],
        ["minute"],
        per_group=spark.range(12).selectExpr("id AS bed", "id AS tag"),
    )
    assert len(find_skewed_groups(df, ["bed"], ["minute"])) == 12
    assert slices.numbered("n").filter("n = minute AND tag = bed").count() == 12 * 700
    assert (
        slices.trailing("n", F.count("*"), 10)
        .filter("n = least(minute + 1, 10) AND tag = bed")
        .count()
        == 12 * 700
    )


def test_supports_timestamp_as_skewed_key(spark, as_if_huge):
    timestamp = datetime(2034, 3, 7, 1, 0, 0, 7, tzinfo=UTC)
    df = create_df(spark, [(timestamp, n) for n in range(900)], "key timestamp, id int")
    tags_df = create_df(spark, [(timestamp, "x")], "key timestamp, tag string")
    assert collect_sorted_tuples(lookup_join(df, tags_df, ["key"]), "id", "tag") == [
        (n, "x") for n in range(900)
    ]
    numbered_df = OrderedGroups(df, ["key"], ["id"], per_group=tags_df).numbered("n")
    assert collect_sorted_tuples(numbered_df, "id", "n", "tag") == [
        (n, n, "x") for n in range(900)
    ]


def test_detects_skewed_groups_and_heavily_duplicated_row(spark, as_if_huge):
    skewed_groups = find_skewed_groups(
        create_df(spark, generate_rows(hot_copies=1200), SCHEMA), GROUP, ORDER
    )
    assert [(group.key, group.has_hot_rows) for group in skewed_groups] == [
        (("a", 1), True),
        (("\U0001f600", 2), False),
    ]
    assert all(len(group.cuts) > 10 for group in skewed_groups)


@pytest.mark.parametrize(
    "hot_position", ["id", "0L"], ids=["one hot group", "copies of one row"]
)
def test_skewed_key_is_spread_across_partitions(spark, as_if_huge, hot_position):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id div 300) AS bed",
        f"if(id % 3 = 0, {hot_position}, id) AS minute",
    )
    slices = OrderedGroups(df, ["bed"], ["minute"])
    beds_df = spark.range(-1, 3000).withColumnRenamed("id", "bed")
    window_dfs = slices.numbered("n"), slices.trailing(
        "n", F.count("*"), 10, keep_copies=True
    )
    for result_df in (
        *window_dfs,
        lookup_join(df, beds_df.withColumn("n", col("bed")), ["bed"]),
    ):
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
        partition_sizes = [count for _, count, _ in partition_stats]
        assert sum(partition_sizes) == 900_000
        assert max(partition_sizes) < 900_000 / 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(spark, rows, how):
    df = create_df(spark, [*rows, (None, 1, "a", 0, 1.0)], SCHEMA)
    lookup_df = create_df(
        spark,
        [("a", 1, "x"), ("a", 2, None), ("unused", 1, "y")],
        "ward string, bed int, tag string",
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, GROUP, how)
    ) == collect_sorted_tuples(df.join(lookup_df, GROUP, how))
