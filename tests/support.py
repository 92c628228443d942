"""Test helpers for building input tables and comparing results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.operators.skew import MIN_HOT_ROWS
from wardflow.sources.tables import SCHEMAS, table_path, replace_nan_with_null
from wardflow.statements import load_statement

NAN = float("nan")

# Force large-scale code paths on small tables: treat large groups as hot keys and disable automatic broadcast joins.
LARGE_SCALE_CONF = {
    MIN_HOT_ROWS: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reading(
    minutes: int, subject_id: str = "p1", record_name: str = "a", **values: Any
) -> dict[str, Any]:
    return {
        "subject_id": subject_id,
        "record_name": record_name,
        "minutes": minutes,
        **values,
    }


def create_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Create an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return replace_nan_with_null(
        spark.createDataFrame(create_arrow_table(table_name, rows), SCHEMAS[table_name])
    )


def create_readings_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return create_input_df(spark, "vital_readings", rows)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def evaluate(
    spark: SparkSession, expression: Column, schema: str, *rows: Any
) -> list[Any]:
    """Evaluate the expression on each row, in input order. Single-column rows may be passed as scalars."""
    indexed_rows = [
        (i, *(row if isinstance(row, tuple) else [row])) for i, row in enumerate(rows)
    ]
    input_df = create_df(spark, indexed_rows, f"row_no int, {schema}")
    return [
        value
        for _, value in collect_sorted_tuples(
            input_df.select("row_no", expression.alias("result"))
        )
    ]


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), table_path(str(folder), table_name)
        )
    return str(folder)


def write_tree(folder: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=_sort_key)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    assert_same_rows(result_df, run_sql(load_statement(statement_name), data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        first_mismatch = _find_mismatch_indices(actual[name], expected[name])[:1]
        assert (
            not first_mismatch
        ), f"{name}: {actual.take(first_mismatch).to_pylist()} != {expected.take(first_mismatch).to_pylist()}"


def sum_plan_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute the DataFrame and sum a Spark metric over the plan nodes whose names start with ``operator_prefix``."""

    def sum_subtree(node: Any) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        node_value = (
            node.metrics().apply(metric).value()
            if name.startswith(operator_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@dataclass
class WorkloadMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    largest_result_bytes: int = 0


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Track shuffle writes and driver result sizes for jobs run in the block. The metrics are populated on exit."""
    metrics = WorkloadMetrics()
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so some may be missing.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage_data.shuffleWriteRecords()
        metrics.shuffled_bytes += stage_data.shuffleWriteBytes()
        metrics.largest_result_bytes = max(
            metrics.largest_result_bytes, stage_data.resultSize()
        )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, with ties counting as half."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Run ``check`` for a fixture's selected test cases in a thread pool, since small jobs leave cores idle.

    Yields a function that takes a case's parameters, waits for its check and re-raises any exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    float_keys = {
        f.name: pc.round(table[f.name], 6)
        for f in table.schema
        if pa.types.is_floating(f.type)
    }
    exact_keys = {
        f.name: table[f.name]
        for f in table.schema
        if f.name not in float_keys and not pa.types.is_nested(f.type)
    }
    sort_keys = exact_keys | float_keys
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _find_mismatch_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> list[int]:
    if actual.equals(expected):
        return []
    if not pa.types.is_floating(actual.type):
        return [
            index
            for index, (a, b) in enumerate(
                zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            )
            if a != b
        ]
    both_null = actual.is_null().to_numpy() & expected.is_null().to_numpy()
    is_close = np.isclose(actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-11)
    return np.flatnonzero(~(both_null | is_close)).tolist()


def _sort_key(values: Iterable[Any]) -> list[tuple]:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]
