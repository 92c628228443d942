"""Test that loading data drops is order-independent, idempotent and resumable."""

import json
from datetime import date

import pytest

from tests.support import (
    reading,
    collect_sorted_tuples,
    write_tables,
)
from wardflow.plans.star import export
from wardflow.plans.star.jobs import star_orphan_check
from wardflow.sources.tables import read_table
from wardflow.storage.store import Store


@pytest.mark.parametrize(
    ("subject", "is_published"), [("p1", True), ("stranger", False)]
)
def test_drop_facts_are_published_only_if_no_orphan_check_fails(
    spark, tmp_path, subject, is_published
):
    change_row = reading(
        5, subject, change_id=1, drop_date=date(2033, 1, 1), quality_flag="misspelt"
    )
    data_dir = write_tables(
        tmp_path / "in", vital_readings=[reading(0)], vital_drops=[change_row]
    )
    statuses = dict(
        collect_sorted_tuples(
            star_orphan_check(spark, data_dir, str(tmp_path / "out")),
            "dimension",
            "status",
        )
    )
    assert statuses == {
        "dim_patient": "PASS" if is_published else "FAIL",
        "dim_time": "PASS",
        "dim_quality": "WARN",
    }
    assert (
        "drop_facts" in Store(spark, str(tmp_path / "out")).current()
    ) == is_published


def make_change_row(
    drop_day: int,
    minutes: int,
    subject_id: str = "p1",
    record_name: str = "a",
    **values
) -> dict:
    return reading(
        minutes,
        subject_id,
        record_name,
        change_id=1000 * drop_day + minutes,
        drop_date=date(2033, 1, drop_day),
        **values
    )
