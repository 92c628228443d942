"""Hadoop FileSystem helpers for operations the DataFrame API lacks. The path determines the file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a directory. The destination must not already exist."""
    file_system, hadoop_path = _resolve(spark, destination)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve(spark, source)[1], hadoop_path
    ):
        raise FileExistsError(f"{source} could not be moved to {destination}")


def read_document(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent().toString()}/.pending-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another run")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
