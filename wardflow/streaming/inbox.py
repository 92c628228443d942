"""File stream sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from wardflow.session import shuffle_tasks
from wardflow.sources.tables import (
    SCHEMAS,
    read_table,
    table_path,
    replace_nan_with_null,
)
from wardflow.storage.store import Store

# Minimum micro-batches per replay. More are used if a batch would exceed the file limit per shuffle task.
REPLAY_BATCHES = 3
MAX_FILES_PER_TASK = 4
MIN_ROWS_PER_FILE = 100_000


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using an input table's declared schema."""
    limit = MAX_FILES_PER_TASK * shuffle_tasks(spark)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", min(files_per_batch or limit, limit)
    )
    return replace_nan_with_null(reader.parquet(source_dir))


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, work_dir: str
) -> DataFrame:
    """Replay an archived table as a stream of several micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise it is first split, in stored order, into
    files under ``work_dir``, which a resumed replay reuses.
    """
    archive_df = read_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    if len(archive_df.inputFiles()) < REPLAY_BATCHES:
        source_dir = _split_archive_once(archive_df, work_dir)
        archive_df = spark.read.schema(SCHEMAS[table]).parquet(source_dir)
    return read_file_stream(
        spark, source_dir, table, max(1, len(archive_df.inputFiles()) // REPLAY_BATCHES)
    )


def _split_archive_once(archive_df: DataFrame, work_dir: str) -> str:
    spark = archive_df.sparkSession
    inbox = Store(spark, f"{work_dir}/inbox")
    if "rows" not in inbox.current():
        rows_per_batch = max(1, math.ceil(archive_df.count() / REPLAY_BATCHES))
        files_per_batch = max(
            1, min(shuffle_tasks(spark), rows_per_batch // MIN_ROWS_PER_FILE)
        )
        inbox.publish(
            "rows",
            archive_df,
            maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch),
        )
    return inbox.current().location("rows")
