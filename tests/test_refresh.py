"""Tests for refresh outputs, run reporting and the validation checks that block publishing."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import nullifzero

from tests.support import (
    assert_same_rows,
    reading,
    create_readings_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
    write_tree,
)
from wardflow.operators.star import build_star_from_readings
from wardflow.plans.extraction.jobs import etl_patient_summary, etl_vitals
from wardflow.plans.measures.jobs import (
    measures_by_patient_group,
    measures_by_ventilation,
)
from wardflow.plans.refresh import jobs
from wardflow.plans.respiratory.jobs import patient_summary, ventilation_classes
from wardflow.plans.star.export import InconsistentStarError, export_star, read_star
from wardflow.plans.star.jobs import star_export
from wardflow.settings import DEFAULTS
from wardflow.sources.tables import read_readings
from wardflow.statements import load_statement
from wardflow.storage.store import Store


def write_single_record(
    folder: Path, channels: list[str], frames: dict[int, list], **other_tables
) -> str:
    return write_tables(
        folder,
        record_headers=[
            {"record_id": 1, "path": "p10/p101/an.hea", "sig_names": channels}
        ],
        record_frames=[
            {"record_id": 1, "sample_no": n, "samples": samples}
            for n, samples in frames.items()
        ],
        **other_tables,
    )


def read_run_reports(root: Path, pattern: str = "*.json") -> list[dict]:
    return [
        json.loads(path.read_text())
        for path in sorted((root / "run_reports").glob(pattern))
    ]


def assert_star_tables_equal(first: Store, second: Store) -> None:
    for name, table in read_star(first.current()).tables().items():
        assert_same_rows(table, second.read(name))


@pytest.mark.parametrize(
    ("table", "harm", "complaint"),
    [
        (
            "dim_patient",
            lambda df: df.filter("patient_key != 2"),
            "1 facts have no row in dim_patient",
        ),
        (
            "dim_time",
            lambda df: df.filter("hour_key < 72"),
            "2 facts have no row in dim_time",
        ),
        (
            "fact_vitals",
            lambda df: df.withColumn("hour_key", nullifzero("hour_key")),
            "1 facts .* dim_time",
        ),
        ("dim_time", lambda df: df.filter("hour_key != 5"), None),
    ],
    ids=["patient lost", "last hour lost", "null key", "unused hour lost"],
)
def test_orphan_facts_block_the_export(spark, table, harm, complaint):
    star = build_star_from_readings(
        create_readings_df(
            spark, [reading(0, "a"), reading(4302, "b"), reading(4302, "c")]
        ),
        DEFAULTS,
    )
    modified_star = replace(star, **{table: harm(star.tables()[table])})
    store = Store(spark)
    if complaint is None:
        assert export_star(modified_star, store, DEFAULTS)["fact_vitals"] == 3
    else:
        with pytest.raises(InconsistentStarError, match=complaint):
            export_star(modified_star, store, DEFAULTS)
        assert not store.current().tables


def test_empty_extraction_publishes_nothing(spark, tmp_path):
    assert etl_patient_summary(
        spark,
        write_single_record(tmp_path / "in", ["HR"], {0: []}),
        str(tmp_path / "out"),
    ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_settings_override_thresholds_and_disable_hour_limit(spark, tmp_path):
    data_dir = write_single_record(tmp_path, ["SpO2"], {4320: [93.0], 4321: [96.0]})
    vitals_df = etl_vitals(
        spark, data_dir, settings=replace(DEFAULTS, max_hours=None, hypoxemia_below=94)
    )
    assert collect_sorted_tuples(vitals_df, "minutes", "hypoxemia", "tachypnea") == [
        (4320, 1, None),
        (4321, 0, None),
    ]


def test_configured_vital_is_validated_and_loaded_into_fact_table(spark, tmp_path):
    config = [
        {
            "standard_name": "spo2",
            "source_names": ["Sat"],
            "min_valid": 70.0,
            "max_valid": 100.0,
        },
        {"standard_name": "end-tidal CO2", "source_names": ["CO2"], "min_valid": 10.0},
        {"standard_name": "hours", "source_names": ["never seen"]},
    ]
    frames = {0: [97.0, 40.0], 1: [97.0, 5.0], 2: [97.0, None]}
    data_dir = write_single_record(
        tmp_path / "in", ["Sat", "CO2"], frames, channel_config=config
    )
    run_log_df = jobs.gated_run_configured(spark, data_dir, str(tmp_path / "out"))
    assert run_log_df.filter("step = 'quality'").first().details.split("; ") == [
        "respiratory_rate completeness 0.0% < target",
        "heart_rate completeness 0.0% < target",
        "end_tidal_CO2 completeness 66.7% < target",
        "end_tidal_CO2 out-of-range 50.0%",
    ]
    facts_df = Store(spark, str(tmp_path / "out")).read("fact_vitals")
    assert collect_sorted_tuples(facts_df, "end_tidal_CO2", "spo2", "hours_") == [
        (None, 97, None),
        (5, 97, None),
        (40, 97, None),
    ]
    assert "Mean end_tidal_CO2" in json.loads(
        (tmp_path / "out/export/dax_measures.json").read_text()
    )
    assert collect_sorted_tuples(
        read_readings(spark, str(tmp_path / "out")), "end_tidal_CO2"
    ) == [(None,), (5,), (40,)]


def test_run_from_files_loads_all_decoded_measurements_into_fact_table(
    spark, awkward_data
):
    measurement_count = sum(
        run_sql(load_statement("etl_from_record_files"), awkward_data)[
            "measurements"
        ].to_pylist()
    )
    assert collect_sorted_tuples(
        jobs.gated_run_from_files(spark, awkward_data), "step", "row_count", "overall"
    ) == [
        ("etl", measurement_count, "SUCCESS"),
        ("powerbi_export", measurement_count, "SUCCESS"),
        ("quality", measurement_count, "SUCCESS"),
        ("source_validation", 3, "SUCCESS"),
    ]


def test_run_from_csv_preserves_hours_quality_flags_and_ventilation_type(
    spark, tmp_path
):
    # The files and their invalid lines are synthetic test data.
    files = {
        "a.csv": b"subject_id,record_name,hours,minutes,spo2,ventilation_type\n"
        b"p1,a,0,0,60,INVASIVE_VENT\np1,a,2.5,0,97,\np1,a,0\n,a,0,0,97,\np1,a,-1,0,97,\np1,a,0,0.5,97,\n",
        "b.csv": b"subject_id,record_name,hours,minutes,spo2,quality_flag\np2,a,0,0,60,Valid\np2,a,0,1,97,Suspicious\n",
    }
    result_df = jobs.gated_run_from_csv(
        spark, write_tree(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(
        result_df, "subject_id", "fact_rows", "quarantined_rows"
    ) == [("p1", 2, 3), ("p2", 2, 3)]
    star = read_star(Store(spark, str(tmp_path / "out")).current())
    expected_facts = [(1, 0, 2, 60), (1, 2, 1, 97), (2, 0, 1, 60), (2, 0, 3, 97)]
    assert (
        collect_sorted_tuples(
            star.fact_vitals, "patient_key", "hour_key", "quality_key", "spo2"
        )
        == expected_facts
    )
    assert (
        star.dim_patient.filter("subject_id = 'p1'").first().ventilation_type
        == "INVASIVE_VENT"
    )
    quarantined = collect_sorted_tuples(
        Store(spark, str(tmp_path / "out/set_aside")).read("lines"), "line_no", "reason"
    )
    assert quarantined == [
        (4, "malformed"),
        (5, "no_subject_id"),
        (6, "bad_hours"),
        (7, "bad_minutes"),
    ]
