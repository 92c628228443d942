"""Embed small Python values in a query plan as literals, avoiding a round trip through Python workers."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType

# Spark JSON options that preserve microsecond timestamp precision and null fields.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a nested list or dict to a literal column of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from rows of numbers, strings and booleans."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, ArrayType(row_type)))
    )
