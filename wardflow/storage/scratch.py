"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch space."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed while the DataFrame is written, avoiding a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputation. Best for aggregates that each consumer reads in full."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpointed``, but also return the values of the given aggregate metrics."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpointed(rows), observation.get


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Best for minute-level data whose consumers read few columns or subjects."""
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "stage")
    rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage_to_parquet``, but also return the values of the given aggregate metrics."""
    rows, observation = observe_metrics(rows, **metrics)
    return stage_to_parquet(rows), observation.get
