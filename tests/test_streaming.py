"""Each stream produces the same final table regardless of micro-batch boundaries and restarts."""

import random
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    sum_plan_metric,
    session_settings,
    run_cases_concurrently,
    collect_sorted_tuples,
)
from wardflow.session import SHUFFLE_PARTITIONS, shuffle_tasks
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.tables import read_configured_vitals
from wardflow.storage.store import Store
from wardflow.streaming import jobs, run_alerts, saturation, vitals
from wardflow.streaming.message_log import MessageLog
from wardflow.streaming.streams import MIN_STATE_STORES, STREAMS

RESULTS = {
    "feed_ingest": vitals.landed_messages,
    "hourly_vitals": lambda store: store.read(vitals.HOURLY_VITALS),
    "patient_risk": lambda store: store.read(vitals.PATIENT_RISK),
    "feed_quality": lambda store: store.read(vitals.FEED_QUALITY),
    "spo2_variability": lambda store: store.read(saturation.VARIABILITY),
    "hypoxemia_episodes": lambda store: saturation.read_current_alerts(store.current()),
    "failed_run_alerts": lambda store: store.read(run_alerts.GATE_ALERTS),
}


class FailBeforePublishStore(Store):
    @contextmanager
    def release(self):
        with super().release() as draft:
            yield draft
            raise OSError("power cut")


class FailAfterPublishStore(Store):
    @contextmanager
    def release(self):
        with super().release() as draft:
            yield draft
        raise OSError("power cut")


def write_to_inbox(inbox: Path, table: str, rows: list[dict]) -> str:
    pq.write_table(
        create_arrow_table(table, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )
    return str(inbox)


def make_message(
    message_id: int, offset_seconds: int, value: float, delay: int = 1, **overrides
) -> dict:
    measured_at = awkward.EPOCH + timedelta(seconds=offset_seconds)
    timestamps = {
        "measured_at": measured_at,
        "received_at": measured_at + timedelta(seconds=delay),
    }
    source = {"subject_id": "p1", "record_name": "a", "channel": "SpO2"}
    return (
        {"message_id": message_id, "reading": value} | source | timestamps | overrides
    )


@pytest.fixture(scope="module")
def restart_check(request, spark, awkward_data, tmp_path_factory):
    tables = awkward.generate_tables()
    inbox_root = tmp_path_factory.mktemp("inboxes")

    def check(name: str) -> None:
        stream = STREAMS[name]
        inbox = inbox_root / name
        root = Store(spark).root
        settings = (
            Settings(vitals=read_configured_vitals(spark, awkward_data))
            if name == "feed_ingest"
            else DEFAULTS
        )
        rows = random.Random(name).sample(
            tables[stream.table], len(tables[stream.table])
        )
        inbox.mkdir()

        stream.catch_up(
            write_to_inbox(inbox, stream.table, rows[0::4]),
            Store(spark, root),
            settings,
        )
        for batch, failing_store_cls in (
            (1, FailAfterPublishStore),
            (2, FailBeforePublishStore),
        ):
            with pytest.raises(StreamingQueryException, match="power cut"):
                stream.catch_up(
                    write_to_inbox(inbox, stream.table, rows[batch::4]),
                    failing_store_cls(spark, root),
                    settings,
                )
        store = stream.catch_up(
            write_to_inbox(inbox, stream.table, rows[3::4]),
            Store(spark, root),
            settings,
        )
        assert store.current().number == 4
        assert_matches_sql(RESULTS[name](store), f"stream_{name}", awkward_data)

    yield from run_cases_concurrently(request, check)


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_out_of_order_batches_do_not_change_results(restart_check, name):
    restart_check(name=name)


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, tiny_data, tmp_path
):
    for _ in range(2):
        ingested_df = jobs.stream_feed_ingest(spark, tiny_data, str(tmp_path))
        assert_matches_sql(ingested_df, "stream_feed_ingest", tiny_data)
        assert Store(spark, str(tmp_path)).current().number == 3
    with pytest.raises(FileExistsError, match="belongs to the stream feed_ingest"):
        jobs.stream_hourly_vitals(spark, tiny_data, str(tmp_path))


def test_state_store_count_ignores_batch_shuffle_partitions(spark, tiny_data, tmp_path):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "5000"}):
        jobs.stream_feed_quality(spark, tiny_data, str(tmp_path))
        assert shuffle_tasks(spark) == 5000
    state_store_dirs = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == max(
        spark.sparkContext.defaultParallelism, MIN_STATE_STORES
    )


def test_late_reading_merges_alerts_only_within_allowed_lateness(spark, tmp_path):
    stream = STREAMS["hypoxemia_episodes"]
    store = Store(spark)
    query = stream.follow(
        write_to_inbox(
            tmp_path,
            stream.table,
            [make_message(1, 0, 88.0), make_message(2, 180, 87.0)],
        ),
        store,
        1,
    )

    def ingest_and_get_alerts(*messages: dict) -> list[tuple]:
        stream.catch_up(write_to_inbox(tmp_path, stream.table, list(messages)), store)
        return collect_sorted_tuples(
            saturation.read_current_alerts(store.current()), "low_ticks", "spo2_min"
        )

    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert ingest_and_get_alerts(
        make_message(3, 90, 70.0, delay=3601),
        make_message(4, 90, 70.0, measured_at=None),
    ) == [(1, 87), (1, 88)]
    assert ingest_and_get_alerts(
        make_message(5, 90, 85.0, delay=3600), make_message(1, 0, 88.0)
    ) == [(3, 85)]
    assert collect_sorted_tuples(
        MessageLog(store).set_aside(), "message_id", "disposition"
    ) == [(3, "too_late"), (4, "no_time")]


def test_rows_scanned_per_batch_do_not_scale_with_other_patients_history(
    spark, tmp_path, monkeypatch
):
    stream = STREAMS["patient_risk"]

    def count_scanned_rows(num_patients: int) -> int:
        inbox = tmp_path / str(num_patients)
        store = Store(spark)
        captured_dfs = []
        inbox.mkdir()
        history = [
            make_message(n, 1200 * (n % 5), 97.0, subject_id=f"p{n // 5}")
            for n in range(5 * num_patients)
        ]
        stream.catch_up(write_to_inbox(inbox, stream.table, history), store)

        def spy_on(read_fn):
            return lambda *args: captured_dfs.append(read_fn(*args)) or captured_dfs[-1]

        with monkeypatch.context() as patch:
            patch.setattr(MessageLog, "read", spy_on(MessageLog.read))
            patch.setattr(vitals, "near_subjects", spy_on(vitals.near_subjects))
            stream.catch_up(
                write_to_inbox(
                    inbox, stream.table, [make_message(10**9, 60, 80.0, delay=90_000)]
                ),
                store,
            )
        assert collect_sorted_tuples(
            store.read(vitals.PATIENT_RISK).filter("hypoxemia_sum > 0"),
            "subject_id",
            "ticks",
        ) == [("p1", 6)]
        assert len(captured_dfs) == 2
        return sum(
            sum_plan_metric(df, "Scan parquet", "numOutputRows") for df in captured_dfs
        )

    assert 0 < count_scanned_rows(15_000) <= 1.5 * count_scanned_rows(1500)
