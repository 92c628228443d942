"""Tests for reading record directories and CSV files from disk, using synthetic valid and corrupt files."""

import random

import pytest

from tests import awkward
from tests.support import (
    assert_same_rows,
    create_input_df,
    sum_plan_metric,
    session_settings,
    collect_sorted_tuples,
    write_tables,
    write_tree,
)
from wardflow.operators.file_checks import check_time_order
from wardflow.plans.dashboard.jobs import dashboard_vitals_load
from wardflow.plans.extraction.jobs import etl_from_record_files, harmonise_channels
from wardflow.plans.extraction.publish import QUARANTINE
from wardflow.settings import DEFAULTS
from wardflow.sources import csv_lines
from wardflow.sources.record_files import FRAMES_PER_BLOCK, RecordFiles
from wardflow.sources.records import filter_readable
from wardflow.sources.tables import read_csv, read_readings
from wardflow.storage.store import Store


@pytest.mark.parametrize(("signal_format", "missing"), [(16, -32768), (80, -128)])
def test_all_sample_values_round_trip(spark, tmp_path, signal_format, missing):
    value_range = range(missing, -missing)
    values = [
        value_range[n % len(value_range)] for n in range(3 * (6 * FRAMES_PER_BLOCK + 5))
    ]
    frames = [values[n : n + 3] for n in range(0, len(values), 3)]
    files = awkward.encode_record(
        "p1/p100/an", ["HR", "HR", "TIDAL VOL"], frames, signal_format, scale="-2.5(7)"
    )
    source = RecordFiles.read(spark, write_tree(tmp_path, files))

    decoded = (
        source.frames(filter_readable(source.numerics()), "subject_id")
        .toArrow()
        .sort_by("sample_no")
        .to_pydict()
    )
    assert decoded["sample_no"] == list(range(len(frames)))
    assert decoded["samples"] == [
        [None if v == missing else (v - 7) / -2.5 for v in frame] for frame in frames
    ]
    assert set(decoded["subject_id"]) == {"p100"}


def test_catalog_reports_reason_for_each_corruption_type(spark, awkward_data):
    reasons = dict(
        collect_sorted_tuples(
            RecordFiles.read(spark, awkward_data).catalog(), "record_name", "reason"
        )
    )
    assert {
        reasons[f"{name}n"] for name in ("crlf", "unended", "zero", "further", "padded")
    } == {None}
    bad_headers = (
        "empty",
        "page",
        "noise",
        "cut",
        "surplus-line",
        "no-gain",
        "no-samples",
        "two-spaces",
        "two-files",
    )
    assert {reasons[f"{name}n"] for name in bad_headers} == {"bad_header"}
    assert reasons["other-formatn"] == "unknown_format"
    assert reasons["lostn"] == "no_signal_file"
    assert reasons["shortn"] == "short_signal_file"


def test_oversized_files_are_never_opened(spark, tmp_path):
    files = awkward.encode_record(
        "p1/a+é%20n", ["HR"], [[800]]
    ) | awkward.encode_record("p2/bign", ["HR"], [[700]])
    folder = write_tree(tmp_path / "raw tree", files)
    # Use sparse files to avoid consuming disk space.
    for name in ("p1/stray.tar", "p1/hugen.hea", "p2/bign.dat"):
        with open(f"{folder}/{name}", "ab") as file:
            file.truncate(2**31 + 1)
    assert collect_sorted_tuples(
        etl_from_record_files(spark, folder, str(tmp_path / "out")), "heart_rate_mean"
    ) == [(80,)]
    quarantine_df = Store(spark, str(tmp_path / "out")).read(QUARANTINE)
    assert collect_sorted_tuples(quarantine_df, "reason") == [
        ("bad_header",),
        ("oversized_signal_file",),
    ]


@pytest.mark.parametrize("as_table", [True, False])
def test_reading_numerics_does_not_shuffle_waveform_bytes(
    spark, tmp_path, as_if_huge, as_table
):
    files = awkward.encode_record("p10/p101/an", ["HR"], [[800]] * 10)
    for n in range(5):
        files |= awkward.encode_record(
            f"p10/p101/wave{n}", ["RESP"], [[1]] * 50_000, frequency="125"
        )
    rows = [{"path": path, "content": content} for path, content in files.items()]
    folder = (
        write_tables(tmp_path, record_files=rows)
        if as_table
        else write_tree(tmp_path, files)
    )
    source = RecordFiles.read(spark, folder)
    frames_df = source.frames(filter_readable(source.numerics()), "subject_id")
    assert 0 < sum_plan_metric(frames_df, "Exchange", "dataSize") < 2000
    assert as_table or sum_plan_metric(frames_df, "Scan binaryFile", "numFiles") == 1


def test_unmapped_channels_are_preserved_under_source_names(
    spark, awkward_data, tmp_path
):
    harmonise_channels(spark, awkward_data, str(tmp_path))
    row = (
        Store(spark, str(tmp_path))
        .read("harmonised_vitals")
        .filter("subject_id = 'p102'")
        .first()
    )
    assert set(row.other_channels) == {"spo2", "SpO₂", "SpO2 ", "etCO2", "ETCO2"}


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 50 else "" for n in range(1, 2000)]
    folder = write_tree(
        tmp_path, {"ward/a.csv": "\r\n".join(lines).encode(), "notes.txt": b"ignored"}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert collect_sorted_tuples(
            csv_lines.read_lines(spark, folder), "line_no", "line_text"
        ) == list(enumerate(lines, start=1))


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": b"subject_id,spo2\np1,60\np1,97,5\n",
        "b.csv": b"spo2,quality_flag,subject_id\nn/a,Checked,p2\n",
    }
    loaded_df = dashboard_vitals_load(
        spark, write_tree(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(loaded_df, "subject_id", "spo2", "quality_flag") == [
        ("p1", 60, "Out_of_range"),
        ("p2", None, "Checked"),
    ]
    malformed_df = Store(spark, str(tmp_path / "out")).read("malformed_lines")
    assert collect_sorted_tuples(malformed_df, "line_no", "line_text") == [
        (3, "p1,97,5")
    ]


def test_time_order_check_is_independent_of_block_size(spark):
    parsed = csv_lines.parse_lines(
        create_input_df(
            spark, "vitals_csv_lines", awkward.generate_csv_lines(random.Random(1))
        ),
        DEFAULTS,
    )
    assert_same_rows(
        check_time_order(parsed, lines_per_block=2500),
        check_time_order(parsed, lines_per_block=10**9),
    )


def test_csv_schema_is_applied_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'spo2,hypoxemia,subject_id\nNaN,1.0,"p,""1"\n97.5,,p2\n'
    )
    df = read_csv(
        spark,
        str(tmp_path),
        "subject_id string, spo2 double, hypoxemia int, peep double",
    )
    assert collect_sorted_tuples(df) == [
        ('p,"1', None, 1, None),
        ("p2", 97.5, None, None),
    ]


@pytest.mark.parametrize(
    ("read", "named"),
    [
        (read_readings, "vital_readings"),
        (csv_lines.read_lines, "CSV files"),
        (RecordFiles.read, "record headers"),
    ],
)
def test_error_message_identifies_missing_input(spark, tmp_path, read, named):
    with pytest.raises(FileNotFoundError, match=named):
        read(spark, str(tmp_path))
