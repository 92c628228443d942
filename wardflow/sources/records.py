"""Raw monitor record sources. Each record has a header listing its channels and one frame of samples per minute."""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    left,
    length,
    lit,
    posexplode,
    split_part,
    substring_index,
    when,
)

from wardflow.functions.literals import create_literal_df
from wardflow.functions.numeric import bitmap_bucket, bitmap_distinct_count, nan_as_null
from wardflow.operators.skew import lookup_join
from wardflow.operators.slices import OrderedGroups
from wardflow.sources.tables import SCHEMAS, read_table, table_path
from wardflow.storage import files
from wardflow.storage.scratch import checkpoint_with_metrics, stage_to_parquet

HEADER_SUFFIX = ".hea"
# Minute-level records, as opposed to high-rate waveforms.
NUMERICS_SUFFIX = "n.hea"


def path_columns() -> dict[str, Column]:
    """Derive columns from a header's ``path``: the parent folder is the subject ID and the stem is the record name."""
    file_name = substring_index("path", "/", -1)
    return {
        "subject_id": split_part("path", lit("/"), lit(-2)),
        "record_name": left(file_name, length(file_name) - len(HEADER_SUFFIX)),
        "is_numerics": col("path").endswith(NUMERICS_SUFFIX),
    }


class RecordSource(Protocol):
    """Interface that a raw record source must implement for extraction."""

    def subjects(self) -> DataFrame:
        """Return the distinct ``subject_id`` folders, including those with no usable records."""

    def of_subjects(self, subjects: DataFrame) -> Self:
        """Filter the source to the given subjects before any samples are read."""

    def numerics(self) -> DataFrame:
        """Return one row per minute-level record, with ``sig_names`` and a failure ``reason`` if it is unreadable."""

    def quarantine(self, numerics: DataFrame) -> DataFrame:
        """Return the unreadable records in ``numerics``, with the details needed to locate and repair them."""

    def frames(
        self, records: DataFrame, *columns: Column | str, last_sample: int | None = None
    ) -> DataFrame:
        """Return deduplicated frames of the given readable records: ``sample_no``, ``samples`` and record ``columns``."""

    def frames_after(self, records: DataFrame, last_sample: int) -> int:
        """Count the frames after ``last_sample`` in the given readable records."""


def filter_readable(numerics: DataFrame) -> DataFrame:
    return numerics.filter(col("reason").isNull())


@dataclass(frozen=True)
class DecodedRecords:
    """Records already decoded to physical values, stored as a headers table and a frames table."""

    headers: DataFrame
    stored_frames: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the headers and frames tables. The frames table is optional because headers may arrive first."""
        headers = (
            read_table(spark, data_dir, "record_headers")
            .drop("remarks")
            .withColumns(path_columns())
        )
        if not files.exists(spark, table_path(data_dir, "record_frames")):
            return cls(headers, create_literal_df(spark, [], SCHEMAS["record_frames"]))
        return cls(headers, read_table(spark, data_dir, "record_frames"))

    def subjects(self) -> DataFrame:
        return self.headers.select("subject_id").distinct()

    def of_subjects(self, subjects: DataFrame) -> Self:
        """Filter to the given subjects and stage their frames once, skipping files outside their record ID range."""
        headers = self.headers.join(subjects, "subject_id", "left_semi")
        headers, id_range = checkpoint_with_metrics(
            headers, first=F.min("record_id"), last=F.max("record_id")
        )
        frames = self.stored_frames.filter(
            col("record_id").between(id_range["first"], id_range["last"])
        )
        return DecodedRecords(
            headers,
            stage_to_parquet(
                lookup_join(
                    frames, headers.select("record_id"), ["record_id"], "left_semi"
                )
            ),
        )

    def numerics(self) -> DataFrame:
        """Return the minute-level records. Orphan frames with no header count as a record, as they may be numerics."""
        width = coalesce(array_size("samples"), lit(-1))
        frame_stats = (
            self.stored_frames.groupBy("record_id", bitmap_bucket("sample_no"))
            .agg(
                bitmap_distinct_count(col("sample_no")).alias("n"),
                F.min(width).alias("low"),
                F.max(width).alias("high"),
            )
            .groupBy("record_id")
            .agg(
                F.sum("n").alias("frames"),
                F.min("low").alias("narrowest"),
                F.max("high").alias("widest"),
            )
        )
        channel_count = coalesce(array_size("sig_names"), lit(0))
        reason = (
            when(col("path").isNull(), "no_header")
            .when(channel_count == 0, "no_channels")
            .when(col("frames").isNull(), "no_frames")
            .when(
                (col("narrowest") != channel_count) | (col("widest") != channel_count),
                "bad_frame",
            )
        )
        records = self.headers.join(frame_stats, "record_id", "full").filter(
            col("path").isNull() | col("is_numerics")
        )
        return (
            records.withColumn("reason", reason)
            .fillna({"frames": 0})
            .drop("narrowest", "widest")
        )

    def quarantine(self, numerics: DataFrame) -> DataFrame:
        return numerics.filter(col("reason").isNotNull()).select(
            "record_id", "path", "reason", "frames"
        )

    def frames(
        self, records: DataFrame, *columns: Column | str, last_sample: int | None = None
    ) -> DataFrame:
        """Deduplicate frames and join them to their headers in a single shuffle by record."""
        frames = self.stored_frames
        if last_sample is not None:
            frames = frames.filter(col("sample_no") <= last_sample)
        selected_records = records.select(
            "record_id", lit(True).alias("is_wanted"), *columns
        )
        frames = OrderedGroups(
            frames, ["record_id"], ["sample_no"], per_group=selected_records
        ).distinct()
        return frames.filter("is_wanted").drop("record_id", "is_wanted")

    def frames_after(self, records: DataFrame, last_sample: int) -> int:
        trailing_frames = self.stored_frames.filter(
            col("sample_no") > last_sample
        ).groupBy("record_id", bitmap_bucket("sample_no"))
        bucket_counts = trailing_frames.agg(
            bitmap_distinct_count(col("sample_no")).alias("n")
        )
        frame_counts = bucket_counts.groupBy("record_id").agg(F.sum("n").alias("n"))
        return (
            frame_counts.join(records, "record_id", "left_semi")
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )

    def filled_frames(self) -> DataFrame:
        """Count distinct frames with a non-null, non-NaN value (``filled``) per record and channel ``position``."""
        values = self.stored_frames.select(
            "record_id", "sample_no", posexplode("samples").alias("position", "value")
        )
        populated_sample_no = when(
            nan_as_null(col("value")).isNotNull(), col("sample_no")
        )
        return (
            values.groupBy("record_id", "position", bitmap_bucket("sample_no"))
            .agg(bitmap_distinct_count(populated_sample_no).alias("n"))
            .groupBy("record_id", "position")
            .agg(F.sum("n").alias("filled"))
        )
