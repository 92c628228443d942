"""Small input tables covering edge cases. All data, including the corrupted files and lines, is synthetic."""

import random
import struct
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from tests.support import NAN, reading
from wardflow.settings import STANDARD_VITALS

Rows = list[dict[str, Any]]

# Ids that differ only in case or whitespace, require CSV quoting, or sort differently in UTF-16.
SUBJECT_IDS = [
    "p1",
    "P1",
    "p1 ",
    'p"2',
    "p,3",
    "p\n4",
    "",
    "p￮",
    "p\U0001f600",
    *(f"q{n:02}" for n in range(20)),
]
EPOCH = datetime(2034, 1, 31, 22, 30, tzinfo=UTC)


def generate_tables() -> dict[str, Rows]:
    rng = random.Random(7)
    readings = vital_readings(rng)
    headers, frames = generate_decoded_records(rng)
    return {
        "vital_readings": readings,
        "vital_drops": vital_drops(rng, readings),
        "patients": patients(rng),
        "record_headers": headers,
        "record_frames": frames,
        "record_files": record_files(rng),
        "waveform_files": [
            {"path": "p30/p301/lost.hea", "content": b"<html>Try again later</html>\n"}
        ],
        "monitor_feed": monitor_feed(rng),
        "vitals_csv_lines": generate_csv_lines(rng),
        "run_steps": run_steps(rng),
        "channel_config": channel_config(),
    }


def generate_skewed_tables() -> dict[str, Rows]:
    """The same tables, with most rows of each in one record, file or run, and many of them copies of one row."""
    rng, tables = random.Random(11), generate_tables()
    long_record = [
        reading(n, "unidentified", "a", **_generate_vitals(rng))
        for n in range(900)
        if n % 200 < 180
    ]
    tables["vital_readings"] += (
        long_record + [long_record[400] | {"minutes": 900, "spo2": 85.0}] * 600
    )
    tables["vital_drops"] += [
        reading(
            n,
            "unidentified",
            "a",
            change_id=1000 + n,
            drop_date=date(2033, 1, 1 + n % 3),
            **_generate_vitals(rng),
        )
        for n in range(500, 1200)
    ]
    tables["record_frames"] += [
        {
            "record_id": 0,
            "sample_no": n,
            "samples": [
                _inject_dirty_value(rng, rng.uniform(20, 100)) for _ in range(4)
            ],
        }
        for n in range(100, 900)
    ]
    timestamps = (
        EPOCH + timedelta(seconds=45 * n) for n in rng.sample(range(1500), 1500)
    )
    tables["monitor_feed"] += [
        {
            "message_id": 5000 + n,
            "subject_id": "unidentified",
            "record_name": "a",
            "channel": "SpO2",
        }
        | {
            "measured_at": ts,
            "received_at": ts,
            "reading": _inject_dirty_value(rng, float(rng.randint(84, 93))),
        }
        for n, ts in enumerate(timestamps)
    ]
    tables["monitor_feed"] += [
        tables["monitor_feed"][-1] | {"message_id": 9000, "reading": 80.0}
    ] * 700
    tables["vitals_csv_lines"] += [
        {
            "file_name": "clean.csv",
            "line_no": 5000 + 300 * n,
            "line_text": f"p1,a,{n % 70},{n % 90},80,18,{n % 110}",
        }
        for n in range(800)
    ]
    tables["run_steps"] += [
        {"run_id": "run 1", "step": "etl", "status": "FAIL", "ts": EPOCH}
    ] * 600
    return tables


def vital_readings(rng: random.Random) -> Rows:
    rows = []
    for subject in SUBJECT_IDS:
        for record in rng.sample(["a", "B", "b", "é"], rng.randint(1, 3)):
            start = rng.choice([0, 0, 20, 80, 1400, 2840])
            minutes = [
                start + n for n in range(rng.randint(2, 45)) if rng.random() < 0.9
            ]
            rows += [
                reading(minute, subject, record, **_generate_vitals(rng))
                for minute in minutes
            ]
    rows += [
        reading(0, "single", spo2=80.0),
        reading(9000, "silent"),
        reading(150, "only nan", spo2=NAN, peep=NAN),
    ]
    rows += [
        reading(n, "stuck", spo2=97.3, respiratory_rate=14.1, heart_rate=60.0 + n)
        for n in range(40)
    ]
    # One hypoxemic reading over these durations falls exactly on each risk threshold, and just above the last.
    rows += [
        reading(minutes, f"limit {minutes}", spo2=89.0)
        for minutes in (600, 200, 60, 59)
    ]
    return _add_duplicates(rng, rows)


def vital_drops(rng: random.Random, readings: Rows) -> Rows:
    keys = [
        (row["minutes"], row["subject_id"], row["record_name"])
        for row in rng.sample(readings, 25)
    ]
    keys += [
        (minute, subject, "c")
        for subject in ("a new", "z new", "q01", "limit 200")
        for minute in (0, 90, 700)
    ]
    keys += [(600, "limit 600", "a"), (60, "limit 60", "a"), (20_000, "silent", "a")]
    rows = [
        reading(
            *rng.choice(keys),
            change_id=change_id,
            drop_date=date(2033, 1, rng.randint(1, 4)),
            quality_flag=rng.choice(
                [
                    None,
                    "",
                    "Valid",
                    "valid",
                    "Suspicious",
                    "Suspicious ",
                    "Out_of_range",
                ]
            ),
            **_generate_vitals(rng),
        )
        for change_id in range(-20, 160)
    ]
    return _add_duplicates(rng, rows)


def patients(rng: random.Random) -> Rows:
    return [
        {
            "subject_id": subject,
            "age": rng.choice([None, NAN, *(rng.uniform(18, 95) for _ in range(10))]),
            "gender": rng.choice(["M", "F", "m", "M ", None]),
            "outcome": rng.choice(["Survived", "Died"] * 4 + ["died", "Died ", None]),
        }
        for subject in [
            *SUBJECT_IDS[1:],
            "silent",
            "only nan",
            "single",
            "never monitored",
        ]
    ]


def generate_decoded_records(rng: random.Random) -> tuple[Rows, Rows]:
    layouts = {
        "p10/p101/an.hea": ["HR", "PULSE", "SpO2", "RESP"],
        "p10/p101/Bn.hea": ["SAO2", "SpO2", "SpO2", None, "PEEP", "ART.mean"],
        "p10/p101/a.hean.hea": ["RR"],
        "p10/p102/n.hea": ["spo2", "SpO₂", "SpO2 ", "HR", "etCO2", "ETCO2"],
        "p10/p103/an.hea": ["HR"],
        "p10/p103/beyond-windown.hea": ["SpO2", "TIDAL VOL"],
        "p10/p104/waveform.hea": ["RESP"],
        "p10/p104/upperN.hea": ["HR"],
        "p10/p105/no-namesn.hea": None,
        "p10/p105/empty-namesn.hea": [],
        "p10/p105/no-framesn.hea": ["HR"],
        "p10/p102/short-framen.hea": ["SpO2", "RESP"],
        "p10/p102/null-framen.hea": ["SpO2"],
    }
    headers = [
        {"record_id": n, "path": path, "sig_names": names}
        for n, (path, names) in enumerate(layouts.items())
    ]
    frames = [{"record_id": 99, "sample_no": 0, "samples": [1.0]}]
    for record_id, (path, names) in enumerate(layouts.items()):
        sample_nos = (
            []
            if "no-frames" in path
            else [4321] if "beyond" in path else [*range(25), 63, 64, 4320, 4321]
        )
        for sample_no in sample_nos:
            samples = [
                _inject_dirty_value(rng, rng.uniform(20, 100)) for _ in names or []
            ]
            frames.append(
                {"record_id": record_id, "sample_no": sample_no, "samples": samples}
            )
        if "-framen" in path:
            frames.append(
                {
                    "record_id": record_id,
                    "sample_no": 5000,
                    "samples": [1.0] if "short" in path else None,
                }
            )
    return headers, _add_duplicates(rng, frames)


def encode_record(
    stem: str,
    channels: Sequence[str],
    frames: Sequence[Sequence[int]],
    signal_format: int = 16,
    scale: str = "10",
    frequency: str = "0.0166667",
) -> dict[str, bytes]:
    """Return a record's header and signal file contents, keyed by path. ``frames`` holds the raw integer samples."""
    name = stem.rpartition("/")[2]
    lines = [f"{name} {len(channels)} {frequency} {len(frames)}"]
    lines += [
        f"{name}.dat {signal_format} {scale}/NU 16 0 0 0 0 {channel}"
        for channel in channels
    ]
    values = [value for frame in frames for value in frame]
    signal = (
        bytes(value + 128 for value in values)
        if signal_format == 80
        else struct.pack(f"<{len(values)}h", *values)
    )
    return {
        f"{stem}.hea": "".join(f"{line}\n" for line in lines).encode(),
        f"{stem}.dat": signal,
    }


def record_files(rng: random.Random) -> Rows:
    def make_frames(n_frames: int, n_channels: int) -> list[list[int]]:
        values = [-32768, 32767, -1, 128, *range(850, 1000, 9)]
        return [
            [rng.choice(values) for _ in range(n_channels)] for _ in range(n_frames)
        ]

    files = {
        **encode_record(
            "p20/p201/an",
            ["HR", "SpO2", "SpO2", "TIDAL VOL"],
            make_frames(30, 4),
            scale="-20.46(-512)",
        ),
        **encode_record("p20/p201/longn", ["SAO2"], make_frames(4400, 1)),
        **encode_record(
            "p20/p202/bytesn",
            ["RR", "SpO₂ "],
            [[-128, 127], [0, -127], [30, 5]],
            80,
            "1(-3)",
        ),
        **encode_record("p20/p202/wave", ["RESP"], make_frames(50, 1), frequency="25"),
        "p20/p202/RECORDS": b"bytesn\n",
        "p20/p203/emptyn.hea": b"",
        "p20/p203/pagen.hea": b"<html>Try again later</html>\n",
    }
    header_mutations = {
        "crlf": lambda header: b"# note\r\n\r\n" + header.replace(b"\n", b"\r\n"),
        "unended": lambda header: header[:-1],
        "zero": lambda header: header.replace(b"16 0 0 0 0", b"16 -7 0 0 0"),
        "further": lambda header: header.replace(b" 3\n", b" 3 12:00:00 01/01/2033\n"),
        "noise": lambda header: b"# \xff\xfe\n" + header,
        "cut": lambda header: header[: header.rindex(b"/NU")],
        "surplus-line": lambda header: header + header.splitlines(keepends=True)[-1],
        "no-gain": lambda header: header.replace(b" 10/", b" 0.0/"),
        "no-samples": lambda header: header.replace(b" 3\n", b" 0\n"),
        "two-spaces": lambda header: header.replace(b" 2 ", b"  2 "),
        "two-formats": lambda header: header.replace(b".dat 16", b".dat 80", 1),
        "two-files": lambda header: header.replace(b".dat", b".bin", 1),
        "other-format": lambda header: header.replace(b".dat 16", b".dat 212"),
        "lost": lambda header: header.replace(b".dat", b".bin"),
        "padded": lambda header: header.replace(b" 3\n", b" 2\n"),
        "short": lambda header: header.replace(b" 3\n", b" 9000000000000000000\n"),
    }
    for name, mutate in header_mutations.items():
        stem = f"p20/p203/{name}n"
        files |= encode_record(stem, ["PULSE", "RESP"], make_frames(3, 2))
        files[f"{stem}.hea"] = mutate(files[f"{stem}.hea"])
    return [{"path": path, "content": content} for path, content in files.items()]


def monitor_feed(rng: random.Random) -> Rows:
    """Generate events across hour, day and month boundaries, on both sides of the episode gap and lateness limits."""
    rows = []
    for subject, record in [("p1", "a"), ("p1", "b"), ("P1", "a"), ("p,3", "a")]:
        measured_at = EPOCH
        for _ in range(60):
            measured_at += timedelta(
                seconds=rng.choice([60, 60, 60, 30, 90, 90.000001, 1800, 2 * 86400])
            )
            for channel in rng.choices(
                ["SpO2", "SpO2", "SAO2", "HR", "PULSE", "RR", "PEEP", "spo2", None], k=4
            ):
                delay = timedelta(
                    seconds=rng.choice(
                        [1, 1, 1, 1, -95, -90_000, 3600, 3600.000001, 170_000]
                    )
                )
                rows.append(
                    {
                        "message_id": len(rows),
                        "subject_id": subject,
                        "record_name": record,
                        "measured_at": measured_at if rng.random() < 0.95 else None,
                        "received_at": measured_at + delay,
                        "channel": channel,
                        "reading": _inject_dirty_value(rng, float(rng.randint(82, 95))),
                    }
                )
    return _add_duplicates(rng, rows)


def generate_csv_lines(rng: random.Random) -> Rows:
    numbers = ["97", " 88.5 ", "+.5e2", "1.", "101", "46", "-0", "0"]
    numbers += ["", " ", "NaN", "inf", "1e999", "80d", "９７", "9\t"]
    headers = {
        "usual.csv": "subject_id,record_name,hours,minutes,heart_rate,respiratory_rate,spo2",
        "marked.csv": "spo2,hours,subject_id,quality_flag,record_name,minutes,respiratory_rate,heart_rate",
        "partial.csv": "subject_id,hours,spo2,spo2,Heart_Rate, minutes,record_name",
    }
    files = {
        "header only.csv": [headers["usual.csv"]],
        "blank header.csv": ["", "x", "x,y"],
    }
    texts = {
        "subject_id": ["p1", "p1", " p1", ""],
        "record_name": ["a", "a", ""],
        "quality_flag": ["Valid", "odd", ""],
    }
    for name, header in headers.items():
        body = [
            ",".join(
                rng.choice(texts.get(field, numbers)) for field in header.split(",")
            )
            for _ in range(150)
        ]
        files[name] = [header, *body, "", header, body[0], body[1] + ",", body[2][:4]]
    files["clean.csv"] = [
        headers["usual.csv"],
        "p1,a,0,0,30,5,70",
        "p1,a,0.5,30,200,50,100",
    ]
    rows = [
        {"file_name": name, "line_no": 3 + 1000 * index, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def run_steps(rng: random.Random) -> Rows:
    issues = [
        "spo2 completeness 94.2% < target",
        "heart_rate completeness 7% < target",
        "SpO2 out-of-range 6.5%",
    ]
    issues += ["12 duplicate records", "12 duplicate records\n", "1. duplicate records"]
    issues += ["SpO2 completeness 9% < target", ""]
    rows = [
        {
            "run_id": f"run {rng.randint(1, 12)}",
            "step": rng.choice(
                ["etl", "quality", "quality", "Quality", "powerbi_export"]
            ),
            "status": rng.choice(
                ["PASS", "WARN", "WARN", "WARN", "SKIP", "FAIL", "pass", None]
            ),
            "ts": EPOCH
            + timedelta(hours=rng.randint(0, 3), microseconds=rng.randint(0, 1)),
            "details": rng.choice(
                [
                    None,
                    *("; ".join(rng.choices(issues, k=count)) for count in (1, 2, 3)),
                ]
            ),
        }
        for _ in range(160)
    ]
    return _add_duplicates(rng, rows)


def channel_config() -> Rows:
    vitals = [
        (vital.name, list(vital.channels), vital.min_valid, vital.max_valid)
        for vital in STANDARD_VITALS
    ]
    vitals += [
        ("end tidal.co2", ["ETCO2", None, "etCO2"], 10, 90),
        ("SpO2", ["SpO₂", "SpO2"], None, 100),
        ("minutes", ["HR"], 0, None),
        ("unsourced", [], 21, None),
    ]
    return [
        dict(
            zip(
                ("standard_name", "source_names", "min_valid", "max_valid"),
                row,
                strict=True,
            )
        )
        for row in vitals
    ]


def _generate_vitals(rng: random.Random) -> dict[str, float | None]:
    spo2_boundary_values = [69.9, 70.0, 89.9, 90.0, 92.0, 100.0, 100.1, 250.0]
    return {
        "spo2": _inject_dirty_value(
            rng, rng.choice([*spo2_boundary_values, *[rng.uniform(85, 99)] * 20])
        ),
        "respiratory_rate": _inject_dirty_value(
            rng, rng.choice([11.9, 12.0, 24.0, 24.1, 45.0, 45.1, rng.uniform(8, 30)])
        ),
        "heart_rate": _inject_dirty_value(rng, rng.uniform(50, 130)),
        "tidal_volume": rng.choice([0.0, NAN, *[None] * 100]),
    }


def _inject_dirty_value(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, NAN, 0.0, *[value] * 17])


def _add_duplicates(rng: random.Random, rows: Rows) -> Rows:
    """Add 10% random duplicates and many copies of one row, and return all rows in random order."""
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[3]] * 30
    return rng.sample(rows, len(rows))
