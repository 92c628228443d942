"""Test the files published by the dashboard jobs."""

import csv
from pathlib import Path

from tests.support import assert_same_rows, collect_sorted_tuples
from wardflow.plans.dashboard import jobs
from wardflow.sources.tables import read_readings
from wardflow.storage.store import Store


def test_vitals_extract_writes_single_sorted_csv_and_preview(
    spark, small_data, tmp_path, as_if_huge
):
    jobs.vitals_extract(spark, small_data, str(tmp_path))
    release = Store(spark, str(tmp_path)).current()
    (csv_path,) = Path(release.location("vitals_extract")).glob("*.csv")
    reader = csv.DictReader(csv_path.read_text(encoding="utf-8").splitlines())
    assert [int(row["row_no"]) for row in reader] == list(range(1, 10_001))
    total_rows = read_readings(spark, small_data).count()
    preview_df = release.read("vitals_extract_preview")
    assert collect_sorted_tuples(preview_df, "row_no", "total_rows") == [
        (n, total_rows) for n in range(1, 101)
    ]


def test_vitals_download_preview_includes_event_flags(spark, awkward_data, tmp_path):
    download_df = jobs.vitals_download(spark, awkward_data, str(tmp_path))
    preview_df = Store(spark, str(tmp_path)).read("vitals_preview")
    assert {"hypoxemia", "tachypnea"} < set(preview_df.columns)
    assert_same_rows(preview_df.drop("total_rows"), download_df.filter("row_no <= 100"))
    assert set(collect_sorted_tuples(preview_df, "total_rows")) == {
        (download_df.count(),)
    }


def test_every_configured_vital_is_stored_and_has_dax_measure(
    spark, awkward_data, tmp_path
):
    report_df = jobs.configured_vital_report(spark, awkward_data, str(tmp_path))
    release = Store(spark, str(tmp_path)).current()
    vital_columns = release.read("configured_vitals").columns[3:]
    assert len(vital_columns) == report_df.select("standard_name").distinct().count()
    assert {f"Mean {column}" for column in vital_columns} < set(
        release.read_document("dax_measures")
    )


def test_patient_list_is_rounded_for_display_but_not_for_download(
    spark, awkward_data, tmp_path
):
    patients_df = jobs.dashboard_patients_load(spark, awkward_data, str(tmp_path))
    release = Store(spark, str(tmp_path)).current()
    assert_same_rows(release.read("patients_download"), patients_df)
    expected = [
        (subject_id, std and round(std, 2))
        for subject_id, std in collect_sorted_tuples(
            patients_df, "subject_id", "spo2_std"
        )
    ]
    assert (
        collect_sorted_tuples(release.read("patients_display"), "Patient ID", "SpO2 SD")
        == expected
    )


def test_patient_drilldown_filters_by_subject_id(spark, awkward_data):
    all_patients_df = jobs.patient_drilldown(spark, awkward_data)
    assert_same_rows(
        jobs.patient_drilldown(spark, awkward_data, "P1"),
        all_patients_df.filter("subject_id = 'P1'"),
    )
    assert jobs.patient_drilldown(spark, awkward_data, "nobody").isEmpty()
