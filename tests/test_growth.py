"""Test how shuffle volume, single-task sort size and driver memory usage scale with table size."""

import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    reading,
    create_readings_df,
    spark_work,
    collect_sorted_tuples,
    write_tables,
)
from wardflow.operators.indicators import deduplicate_readings
from wardflow.sources.tables import read_table

ROWS = 20_000
SMALL_SORT_CONF = {"spark.wardflow.sortRows": "1000"}


@pytest.fixture(scope="module")
def data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic readings with a few duplicates, plus one nightly data drop, and return the directory."""
    rows = [
        reading(
            minute,
            f"p{subject}",
            spo2=85.0 + minute * subject % 13,
            heart_rate=60.0 + minute // 40,
        )
        for subject in range(ROWS // 100)
        for minute in range(100)
    ]
    changes = [
        reading(minute, change_id=minute, drop_date=date(2033, 1, 1), spo2=80.0)
        for minute in range(90, 110)
    ]
    return write_tables(
        tmp_path_factory.mktemp("growth"),
        vital_readings=rows + rows[60:70],
        vital_drops=changes,
    )


def get_max_partition_rows(df: DataFrame, column: str) -> int:
    return max(
        count
        for _, count, _ in df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(column))
        .collect()
    )


def test_removes_duplicates_without_shuffling_unique_readings(spark):
    minutes = [None, *range(-1000, 4000)]
    readings_df = create_readings_df(
        spark, map(reading, [*minutes, None, -1, 0, 63, 63, 64])
    )
    with spark_work(spark) as metrics:
        assert collect_sorted_tuples(deduplicate_readings(readings_df), "minutes") == [
            (minute,) for minute in minutes
        ]
    assert 0 < metrics.shuffled_rows < 1000
