"""A persistent log of all messages a stream has received.

Duplicates and corrections can arrive arbitrarily late, so messages cannot be evicted by a watermark. To avoid
unbounded state store growth, the streams store messages in Parquet, partitioned by day. Files are sorted by
``cell``, a composite of hour and subject bucket, so a micro-batch reads only the Parquet pages for its own cells.
"""

import random
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from wardflow.functions.clock import epoch_hour, utc_date, utc_hour
from wardflow.functions.literals import create_literal_df
from wardflow.operators.sieves import covering_ranges, build_range_filter
from wardflow.sources.tables import SCHEMAS
from wardflow.storage import files
from wardflow.storage.store import SMALL_PAGE_OPTIONS, Store

ACCEPTED = "accepted"
NO_TIME = "no_time"
NO_CHANNEL = "no_channel"
TOO_LATE = "too_late"
LOG_LAYOUT_COLUMNS = ("batch_id", "cell", "day")
LOG_SCHEMA = f"{SCHEMAS['monitor_feed']}, standard_name string, batch_id bigint, cell bigint, day date, disposition string"
SUBJECT_BUCKETS = 4096
CELLS_PER_DAY = 24 * SUBJECT_BUCKETS


@dataclass(frozen=True)
class MessageLog:
    """An append-only table stored alongside a store's releases, partitioned by ``day`` and ``disposition``."""

    store: Store

    @property
    def folder(self) -> str:
        return f"{self.store.root}/messages"

    def append(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append messages, which must have a ``disposition``, in as few files as their size allows.

        This is not idempotent: a retried batch appends its messages again, so readers must handle duplicates.
        """
        layout_exprs = (
            lit(batch_id).cast("bigint"),
            _cell(partition_time()),
            utc_date(partition_time()),
        )
        log_df = messages_df.withColumns(
            dict(zip(LOG_LAYOUT_COLUMNS, layout_exprs, strict=True))
        )
        sorted_df = log_df.hint("rebalance", "day", "disposition").sortWithinPartitions(
            "day", "disposition", "cell"
        )
        writer = sorted_df.write.partitionBy("day", "disposition").options(
            **SMALL_PAGE_OPTIONS
        )
        # Use a separate attempt ID so this write cannot commit pending files left by a crashed write.
        writer.option(
            "mapreduce.job.application.attempt.id", random.randrange(2**31)
        ).parquet(self.folder, "append")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all messages, or prune the scan to the ``subject_id`` and ``hour_start`` pairs in ``keys_df``.

        Pruning is approximate, so the result may include a few other messages.
        """
        spark = self.store.spark
        day_dirs = [
            name for name in files.names(spark, self.folder) if name.startswith("day=")
        ]
        cell_ranges = (
            None
            if keys_df is None
            else covering_ranges(keys_df, _cell(col("hour_start")))
        )
        paths = [
            f"{self.folder}/{day}"
            for day in day_dirs
            if cell_ranges is None or _overlaps_cell_ranges(day, cell_ranges)
        ]
        if not paths:
            return create_literal_df(spark, [], LOG_SCHEMA)
        messages_df = (
            spark.read.schema(LOG_SCHEMA)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return (
            messages_df
            if cell_ranges is None
            else messages_df.filter(build_range_filter("cell", cell_ranges))
        )

    def accepted(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but return only accepted messages, with ``hour_start`` derived from the measurement time."""
        return with_hour(self.read(keys_df).filter(is_accepted()))

    def set_aside(self) -> DataFrame:
        """Return the rejected messages, deduplicated."""
        return self.read().filter(~is_accepted()).drop(*LOG_LAYOUT_COLUMNS).distinct()


def is_accepted() -> Column:
    return col("disposition") == ACCEPTED


def partition_time() -> Column:
    """Return the timestamp used to partition a message, which is the same for all its duplicates."""
    return coalesce("measured_at", "received_at")


def with_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hour_start", utc_hour("measured_at"))


def with_bucket(rows: DataFrame) -> DataFrame:
    """Add the subject's hash ``bucket``. Tables with it as their leading key can be pruned by ``near_subjects``."""
    return rows.withColumn("bucket", _bucket())


def near_subjects(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter ``table`` to the bucket ranges covering the subjects in ``rows``. A few other subjects may remain."""
    return table.filter(build_range_filter("bucket", covering_ranges(rows, _bucket())))


def _bucket() -> Column:
    return pmod(xxhash64("subject_id"), SUBJECT_BUCKETS)


def _cell(timestamp: Column) -> Column:
    return epoch_hour(timestamp) * SUBJECT_BUCKETS + _bucket()


def _overlaps_cell_ranges(day_dir: str, cell_ranges: list[tuple[int, int]]) -> bool:
    day = day_dir.removeprefix("day=")
    # A clock set outside years 1 to 9999 produces a partition date Python cannot parse, so never prune it.
    if not "0001" < day < "9999-13":
        return True
    first_cell = (date.fromisoformat(day) - date(1970, 1, 1)).days * CELLS_PER_DAY
    return any(
        low < first_cell + CELLS_PER_DAY and first_cell <= high
        for low, high in cell_ranges
    )
