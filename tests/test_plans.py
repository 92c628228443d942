"""Tests for physical plan properties that affect performance on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tests.support import session_settings
from wardflow.operators.extraction import get_study_window_readings
from wardflow.operators.skew import MAX_BROADCAST_BYTES, lookup_join
from wardflow.operators.star import build_star_from_readings
from wardflow.settings import DEFAULTS
from wardflow.sources.tables import read_readings


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_sliced_fact_table_scans_once_and_reuses_shuffle_for_patient_lookup(
    spark, tiny_data, as_if_huge
):
    plan = get_query_plan(
        build_star_from_readings(read_readings(spark, tiny_data), DEFAULTS).fact_vitals
    )
    assert "_slice" in plan
    assert (
        steps(plan, "Scan parquet"),
        steps(plan, "Exchange"),
        steps(plan, "Sort"),
    ) == (1, 2, 2)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("1000", False)])
def test_lookup_join_broadcasts_only_when_measured_size_is_within_limit(
    spark, limit, is_broadcast
):
    with session_settings(
        spark, {MAX_BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        assert (
            "BroadcastHashJoin"
            in get_query_plan(lookup_join(spark.range(5000), spark.range(1000), ["id"]))
        ) == is_broadcast
