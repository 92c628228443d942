"""Registry of named streams, each of which can process incoming files or backfill from an archive."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow.session import at_most_shuffle_tasks
from wardflow.settings import DEFAULTS, Settings
from wardflow.storage import files
from wardflow.storage.store import Store
from wardflow.streaming import run_alerts, saturation, vitals
from wardflow.streaming.inbox import replay_as_stream, read_file_stream

MIN_STATE_STORES = 8


@dataclass(frozen=True)
class Stream:
    """A streaming job defined by a source ``table`` and a writer factory. Each stream requires its own store."""

    name: str
    table: str
    maintain: Callable[[DataFrame, Store, Settings], DataStreamWriter]
    keeps_state: bool = False

    def follow(
        self,
        inbox_dir: str,
        store: Store,
        interval_seconds: int,
        settings: Settings = DEFAULTS,
    ) -> StreamingQuery:
        """Poll ``inbox_dir`` for new files every ``interval_seconds`` until the query is stopped."""
        return self._start(
            read_file_stream(store.spark, inbox_dir, self.table),
            store,
            settings,
            processingTime=f"{interval_seconds} seconds",
        )

    def catch_up(
        self, inbox_dir: str, store: Store, settings: Settings = DEFAULTS
    ) -> Store:
        """Process the files that have arrived in ``inbox_dir`` since the last run, then stop."""
        return self._drain(
            read_file_stream(store.spark, inbox_dir, self.table), store, settings
        )

    def backfill(
        self, data_dir: str, store: Store, settings: Settings = DEFAULTS
    ) -> Store:
        """Replay the archived table in several batches, resuming any interrupted backfill into the same store."""
        return self._drain(
            replay_as_stream(store.spark, data_dir, self.table, store.root),
            store,
            settings,
        )

    def _drain(self, stream_df: DataFrame, store: Store, settings: Settings) -> Store:
        query = self._start(stream_df, store, settings, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return store

    def _start(
        self,
        stream_df: DataFrame,
        store: Store,
        settings: Settings,
        **trigger_options: str | bool,
    ) -> StreamingQuery:
        self._claim(store)
        writer = self.maintain(stream_df, store, settings).trigger(**trigger_options)
        if not self.keeps_state:
            return writer.start()
        # Each shuffle partition has a state store that commits files every batch, so one partition per core is enough.
        with at_most_shuffle_tasks(
            store.spark,
            max(store.spark.sparkContext.defaultParallelism, MIN_STATE_STORES),
        ):
            return writer.start()

    def _claim(self, store: Store) -> None:
        """Record or verify ownership of the store, since reusing another stream's checkpoint would skip rows."""
        marker_path = f"{store.root}/stream.json"
        if not files.exists(store.spark, marker_path):
            files.write_document(store.spark, marker_path, self.name)
        elif (owner := files.read_document(store.spark, marker_path)) != self.name:
            raise FileExistsError(f"{store.root} belongs to the stream {owner}")


def _build_gate_alert_writer(
    entries: DataFrame, store: Store, _: Settings
) -> DataStreamWriter:
    return run_alerts.build_gate_alert_writer(entries, store)


STREAMS = {
    stream.name: stream
    for stream in (
        Stream("feed_ingest", "monitor_feed", vitals.ingest),
        Stream("hourly_vitals", "monitor_feed", vitals.hourly_vitals),
        Stream("patient_risk", "monitor_feed", vitals.patient_risk),
        Stream("feed_quality", "monitor_feed", vitals.feed_quality, keeps_state=True),
        Stream("spo2_variability", "monitor_feed", saturation.variability),
        Stream("hypoxemia_episodes", "monitor_feed", saturation.hypoxemia_alerts),
        Stream(
            "failed_run_alerts", "run_steps", _build_gate_alert_writer, keeps_state=True
        ),
    )
}
