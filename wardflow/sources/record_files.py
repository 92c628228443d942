"""Read raw monitor records as downloaded: a directory tree of text headers and binary signal files.

A header's first line is ``name n_signals frequency n_samples``. One line per channel follows::

    file format gain(baseline)/units bits zero first checksum block channel

The signal file is in the same folder and contains consecutive frames of raw integers. Parsing and
decoding use built-in Spark expressions, so no file content passes through Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    conv,
    explode,
    forall,
    format_string,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_validate_utf8,
    url_decode,
    when,
    zip_with,
)

from wardflow.functions.numeric import DECIMAL_PATTERN
from wardflow.functions.projection import with_columns_evaluated_once
from wardflow.operators.sieves import build_bloom_filter
from wardflow.operators.skew import lookup_join, semi_join
from wardflow.session import shuffle_tasks
from wardflow.sources.records import HEADER_SUFFIX, NUMERICS_SUFFIX, path_columns
from wardflow.sources.tables import read_table, table_path
from wardflow.storage import files
from wardflow.storage.scratch import checkpointed

INTEGER = r"[+-]?[0-9]++"
# Groups: n_signals, frequency, n_samples.
RECORD_LINE = rf"(?s)\A[^ ]++ ({INTEGER}) ({DECIMAL_PATTERN}) ({INTEGER})(?: .*)?\z"
# Groups: file, format, gain, baseline, zero, channel.
SIGNAL_LINE = (
    rf"(?s)\A([^ ]++) ({INTEGER}) ({DECIMAL_PATTERN})(?:\(({INTEGER})\))?/[^ ]*+ "
    rf"{INTEGER} ({INTEGER}) {INTEGER} {INTEGER} {INTEGER} (.+)\z"
)

# Signal formats: signed 16-bit little-endian words, and bytes offset by 128.
WORD_FORMAT, BYTE_FORMAT = 16, 80
# Each format uses its minimum value as the missing-value sentinel, given here in file byte order.
MISSING_WORD, MISSING_BYTE = 0x0080, 0x00

# Signal files are split into blocks of this many frames, so long recordings are decoded in parallel.
FRAMES_PER_BLOCK = 4096


@dataclass(frozen=True)
class RecordFiles:
    """A directory tree of record files, as rows of ``path``, ``file_name``, ``length`` and ``content``.

    For file sources, Spark opens only the files that pass the filters on ``file_name`` and ``length``, and only
    if ``content`` is selected. ``max_bytes`` is the maximum readable file size; table sources have no such limit.
    """

    tree: DataFrame
    max_bytes: int | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, tables: Sequence[str] = ("record_files",)
    ) -> Self:
        """Union the ``tables`` found in the folder, falling back to raw files in subject folders at any depth."""
        source_tables = [
            read_table(spark, folder, name)
            for name in tables
            if files.exists(spark, table_path(folder, name))
        ]
        if source_tables:
            metadata_columns = {
                "file_name": _file_name("path"),
                "length": length("content"),
            }
            return cls(
                reduce(DataFrame.union, source_tables).withColumns(metadata_columns)
            )
        if files.exists(spark, folder):
            # Spark returns the file name URL-encoded. Escape literal plus signs so they are not decoded as spaces.
            name = url_decode(
                F.replace("_metadata.file_name", lit("+"), lit("%2B"))
            ).alias("file_name")
            tree = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
            tree = tree.select("path", name, "length", "content")
            if not tree.filter(col("file_name").endswith(HEADER_SUFFIX)).isEmpty():
                return cls(
                    tree, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
                )
        raise FileNotFoundError(
            f"{folder} holds neither record headers nor a {' or '.join(tables)} table"
        )

    def subjects(self) -> DataFrame:
        headers = self.tree.filter(col("file_name").endswith(HEADER_SUFFIX))
        return headers.withColumns(path_columns()).select("subject_id").distinct()

    def of_subjects(self, subjects: DataFrame) -> Self:
        tree = semi_join(
            self.tree.withColumns(path_columns()), subjects.select("subject_id")
        )
        return replace(self, tree=tree.select(self.tree.columns))

    def catalog(self, suffix: str = HEADER_SUFFIX) -> DataFrame:
        """Return one row per header with its parsed fields and a failure ``reason`` if the record is unreadable."""
        is_header = col("file_name").endswith(suffix)
        listing = checkpointed(self._listing(is_header).hint("rebalance"))
        headers = _parse_headers(listing.filter(is_header))
        file_sizes = listing.select(col("path").alias("signal_path"), "length")
        reason = (
            when(col("n_signals").isNull(), "bad_header")
            .when(col("value_bytes").isNull(), "unknown_format")
            .when(col("length").isNull(), "no_signal_file")
            .when(
                col("length") / _frame_bytes() < col("n_samples"), "short_signal_file"
            )
            .when(~self._fits(), "oversized_signal_file")
        )
        return headers.join(file_sizes, "signal_path", "left").withColumns(
            {**path_columns(), "reason": reason}
        )

    def numerics(self) -> DataFrame:
        return self.catalog(NUMERICS_SUFFIX)

    def quarantine(self, numerics: DataFrame) -> DataFrame:
        return numerics.filter(col("reason").isNotNull()).select("path", "reason")

    def frames(
        self, records: DataFrame, *columns: Column | str, last_sample: int | None = None
    ) -> DataFrame:
        """Decode signal files into frames. Repartitions first, as raw bytes are far smaller than decoded rows."""
        layout_columns = (
            "signal_path",
            "n_signals",
            "n_samples",
            "value_bytes",
            "scales",
        )
        selected_records = records.select(
            *layout_columns, struct(*columns).alias("record")
        )
        if last_sample is not None:
            selected_records = selected_records.withColumn(
                "n_samples", least("n_samples", lit(last_sample + 1))
            )
        signals = self._files_to_open(records).select(
            col("path").alias("signal_path"), "content"
        )
        blocks = _split_into_blocks(
            lookup_join(signals, selected_records, ["signal_path"], "inner")
        )

        frame_pattern = format_string(".{%d}", 2 * _frame_bytes())
        frames = posexplode(regexp_extract_all(F.hex("block"), frame_pattern, 0)).alias(
            "offset", "frame"
        )
        return blocks.select("*", frames).select(
            "record.*",
            (col("first_sample") + col("offset")).alias("sample_no"),
            _decode_frame().alias("samples"),
        )

    def frames_after(self, records: DataFrame, last_sample: int) -> int:
        return (
            records.agg(
                F.sum(greatest(col("n_samples") - last_sample - 1, lit(0)))
            ).first()[0]
            or 0
        )

    def _listing(self, is_header: Column) -> DataFrame:
        """List all files with their sizes, keeping content only for headers. Table sources need a scan to get sizes."""
        if self.max_bytes is None:
            return self.tree.withColumn("content", when(is_header, col("content")))
        should_read = is_header & self._fits()
        metadata_only = self.tree.filter(~should_read).drop("content")
        return self.tree.filter(should_read).unionByName(
            metadata_only, allowMissingColumns=True
        )

    def _files_to_open(self, records: DataFrame) -> DataFrame:
        """Prune a file source to the records' signal files with a Bloom filter, which allows false positives.

        Table sources are filtered by the downstream join instead.
        """
        if self.max_bytes is None:
            return self.tree
        file_names = checkpointed(
            records.select(_file_name("signal_path").alias("file_name"))
        )
        return self.tree.filter(
            build_bloom_filter(file_names, ["file_name"], as_literal=True)
            & self._fits()
        )

    def _fits(self) -> Column:
        return lit(True) if self.max_bytes is None else col("length") <= self.max_bytes


def _file_name(path: str) -> Column:
    return substring_index(path, "/", -1)


def _frame_bytes() -> Column:
    return col("n_signals") * col("value_bytes")


def _parse_headers(header_files: DataFrame) -> DataFrame:
    """Parse each header into columns. The parsed fields are null for malformed headers."""
    text = try_validate_utf8(col("content").cast("string"))
    lines = F.filter(
        split(text, r"\r?\n"), lambda line: (line != "") & ~line.startswith("#")
    )
    n_signals, frequency, n_samples = (
        regexp_extract(get("lines", 0), RECORD_LINE, n) for n in range(1, 4)
    )
    fields = with_columns_evaluated_once(
        header_files.select("path", lines.alias("lines")),
        n_signals=n_signals.try_cast("int"),
        frequency=frequency.try_cast("double"),
        n_samples=n_samples.try_cast("bigint"),
        signals=transform(
            F.filter("lines", lambda _, line_no: line_no > 0), _parse_signal_line
        ),
    )

    first_signal = get("signals", 0)
    is_valid = (
        (col("n_signals") > 0)
        & (col("n_samples") > 0)
        & (array_size("signals") == col("n_signals"))
        & forall(
            "signals",
            lambda s: (s.scale.gain != 0)
            & (s.file == first_signal.file)
            & (s.format == first_signal.format),
        )
    )
    header = struct(
        "n_signals",
        "frequency",
        "n_samples",
        col("signals.channel").alias("sig_names"),
        col("signals.scale").alias("scales"),
        when(first_signal.format == WORD_FORMAT, 2)
        .when(first_signal.format == BYTE_FORMAT, 1)
        .alias("value_bytes"),
        concat(regexp_extract("path", r"(?s)\A(.*/)", 1), first_signal.file).alias(
            "signal_path"
        ),
    )
    headers = with_columns_evaluated_once(fields, header=when(is_valid, header)).select(
        "path", "header.*"
    )
    # Malformed headers use their own path as the join key, since null keys would skew them all into one task.
    return headers.withColumn("signal_path", coalesce("signal_path", "path"))


def _parse_signal_line(line: Column) -> Column:
    file, signal_format, gain, baseline, zero, channel = (
        regexp_extract(line, SIGNAL_LINE, n) for n in range(1, 7)
    )
    baseline = when(baseline == "", zero).otherwise(baseline)
    scale = struct(
        gain.try_cast("double").alias("gain"),
        baseline.try_cast("double").alias("baseline"),
    )
    format_code = signal_format.try_cast("double")
    return struct(
        file.alias("file"),
        format_code.alias("format"),
        scale.alias("scale"),
        channel.alias("channel"),
    )


def _split_into_blocks(signals: DataFrame) -> DataFrame:
    frame_bytes = _frame_bytes()
    signals = signals.withColumn(
        "content", substring("content", lit(1), col("n_samples") * frame_bytes)
    )
    # Counting the frames from the content makes generated code fetch it once per file, not once per block.
    last_sample = (length("content") / frame_bytes).cast("bigint") - 1
    blocks = signals.withColumn(
        "first_sample", explode(sequence(lit(0), last_sample, lit(FRAMES_PER_BLOCK)))
    )
    block = substring(
        "content", col("first_sample") * frame_bytes + 1, FRAMES_PER_BLOCK * frame_bytes
    )
    num_partitions = shuffle_tasks(signals.sparkSession)
    return (
        blocks.withColumn("block", block)
        .drop("content")
        .repartition(num_partitions, "record", "first_sample")
    )


def _decode_frame() -> Column:
    """Decode the hex-encoded ``frame`` column into an array of physical values."""
    hex_width = 2 * col("value_bytes")
    start_positions = sequence(lit(1), length("frame"), hex_width)
    big_endian = transform(
        start_positions,
        lambda start: conv(substring("frame", start, hex_width), 16, 10).cast("int"),
    )

    def decode_sample(raw: Column, scale: Column) -> Column:
        # The second byte is the high byte; shifting it to the top of an int and back down sign-extends it.
        word = shiftright(shiftleft(raw, 24), 16).bitwiseOR(shiftright(raw, 8))
        digital_value = when(hex_width == 4, when(raw != MISSING_WORD, word)).when(
            raw != MISSING_BYTE, raw - 128
        )
        return (digital_value - scale.baseline) / scale.gain

    return zip_with(big_endian, "scales", decode_sample)
