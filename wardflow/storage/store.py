"""Atomic table publishing, so that readers never see a job's partial output.

A job writes plain Parquet, CSV and JSON to a new release directory, then commits one small manifest
that records the current location of every table::

    manifests/00000002.json
    release-00000001-3f9c01aa/vitals/part-*.parquet
    release-00000002-b07e5512/vitals/part-*.parquet

Readers use the latest manifest, so a release replaces all its tables atomically, a failed job
changes nothing, and a rollback just republishes an earlier manifest. No file is ever
overwritten or deleted. A store supports only one writer at a time.

Reporting tools cannot read manifests, so the current release's export is moved to the fixed ``export``
directory, and moved back to its release directory when the next export replaces it.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StringType, StructType

from wardflow.functions.literals import LOSSLESS_JSON_OPTIONS, create_literal_df
from wardflow.storage import files
from wardflow.storage.layout import (
    PART,
    TASK,
    Layout,
    repartition_by_layout,
    prune_partitions,
)
from wardflow.storage.scratch import new_scratch_dir

FORMAT_OPTIONS = {
    "parquet": {},
    "json": LOSSLESS_JSON_OPTIONS,
    # RFC 4180, with string values preserved exactly.
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Maximum number of change directories a table can accumulate before compaction.
MAX_CHANGE_FOLDERS = 8
# In files sorted by key, small Parquet pages let selective key lookups skip most of the data.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# The fixed directory of the current export, and the marker file that records an export's original directory.
EXPORT, EXPORT_ORIGIN = "export", "_origin.json"


@dataclass(frozen=True)
class Table:
    """Table metadata. Data is at ``path``, or in ``parts`` if there is a ``layout``, relative to the store root.

    Rows in later ``changes`` replace earlier rows with the same ``keys``.
    """

    path: str
    format: str
    schema: dict[str, Any] | None = None
    keys: Sequence[str] = ()
    changes: Sequence[str] = ()
    layout: Layout = field(default_factory=dict)
    parts: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return list(self.parts.values()) if self.layout else [self.path, *self.changes]


@dataclass
class Release:
    """A consistent snapshot of a store's tables."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    # ID of the last committed micro-batch, if a stream maintains the tables.
    batch_id: int = -1
    # Directory of the tables exported for reporting tools.
    export: str | None = None

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def location(self, name: str) -> str:
        """Return the directory or file path for tools that read an export directly."""
        return self._resolve(self._table(name).path)

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table. If it is partitioned, optionally prune partitions that cannot hold any key in ``keys_df``."""
        table = self._table(name)
        if table.layout:
            partitions = (
                table.parts
                if keys_df is None
                else prune_partitions(keys_df, table.layout, table.parts)
            )
            return self._scan(
                table, [table.parts[partition] for partition in partitions]
            )
        base_df = self._scan(table, [table.path])
        if not table.changes:
            return base_df
        unchanged_df = base_df.join(
            self._scan(table, table.changes), list(table.keys), "left_anti"
        )
        return self._changed_rows(table).unionByName(unchanged_df)

    def row_counts(self, names: Collection[str]) -> dict[str, int]:
        """Return the row count of each named table, computed in a single job."""
        labels_df = reduce(
            DataFrame.union,
            (self.read(name).select(lit(name).alias("table")) for name in names),
        )
        return dict.fromkeys(names, 0) | dict(
            labels_df.groupBy("table").count().collect()
        )

    def read_document(self, name: str) -> Any:
        return files.read_document(self.spark, self.location(name))

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise FileNotFoundError(f"No table {name} is published in {self.root}")
        return self.tables[name]

    def _resolve(self, path: str) -> str:
        parent_dir, _, name = path.rpartition("/")
        is_active_export = parent_dir.endswith(
            f"/{EXPORT}"
        ) and parent_dir == _get_export_origin(self.spark, self.root)
        return (
            f"{self.root}/{EXPORT}/{name}"
            if is_active_export
            else f"{self.root}/{path}"
        )

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).options(**FORMAT_OPTIONS[table.format])
        if table.format == "csv":
            # multiLine makes files unsplittable, so enable it only if a string column could contain line breaks.
            has_strings = any(
                isinstance(column.dataType, StringType) for column in schema
            )
            # With the default nullValue, a quoted empty string would also be read as null.
            reader = reader.options(multiLine=has_strings, nullValue="\0")
        return reader.load([self._resolve(path) for path in paths], table.format)

    def _changed_rows(self, table: Table) -> DataFrame:
        if len(table.changes) == 1:
            return self._scan(table, table.changes)
        versions = [
            self._scan(table, [path]).withColumn("_version", lit(n))
            for n, path in enumerate(table.changes)
        ]
        row_num = row_number().over(
            Window.partitionBy(*table.keys).orderBy(desc("_version"))
        )
        return (
            reduce(DataFrame.union, versions)
            .withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_version", "_age")
        )


@dataclass
class Draft(Release):
    """An uncommitted release. It reads its own writes, which other readers cannot see until it is published."""

    folder: str = ""

    def new_export(self) -> Self:
        """Return a view of this draft that writes to a new export, replacing the one at the fixed path on publish."""
        self.export = f"{self.folder}/{EXPORT}"
        files.write_document(
            self.spark, f"{self.root}/{self.export}/{EXPORT_ORIGIN}", self.export
        )
        return replace(self, folder=self.export)

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Replace a table and return the written data. ``options`` are passed to the DataFrameWriter."""
        self.tables[name] = Table(
            self._save(name, rows, file_format, **options),
            file_format,
            rows.schema.jsonValue(),
        )
        return self.read(name)

    def write_document(self, name: str, document: Any) -> None:
        self.tables[name] = Table(f"{self.folder}/{name}.json", "document")
        files.write_document(self.spark, self.location(name), document)

    def write_parts(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        layout: Layout,
        sizing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Replace a table with a partitioned one, sorted by its unique ``keys``, and return the written data."""
        schema = rows.drop(PART, TASK).schema.jsonValue()
        self.tables[name] = Table(
            f"{self.folder}/{name}", "parquet", schema, keys, layout=layout
        )
        self.rewrite_parts(name, rows, sizing_df)
        return self.read(name)

    def dealt(
        self, name: str, rows: DataFrame, sizing_df: DataFrame | None = None
    ) -> DataFrame:
        """Repartition rows into write tasks for the table's layout; see ``repartition_by_layout``."""
        return repartition_by_layout(
            rows, self.tables[name].layout, self.tables[name].keys, sizing_df
        )

    def rewrite_parts(
        self, name: str, rows: DataFrame, sizing_df: DataFrame | None = None
    ) -> None:
        """Fully replace each partition that the rows belong to, leaving other partitions unchanged.

        Rows already repartitioned by ``dealt`` are not shuffled again.
        """
        table = self.tables[name]
        repartitioned_df = (
            rows if TASK in rows.columns else self.dealt(name, rows, sizing_df)
        )
        sorted_df = repartitioned_df.sortWithinPartitions(PART, TASK, *table.keys).drop(
            TASK
        )
        path = self._save(name, sorted_df, partitionBy=PART)
        partition_dirs = (
            entry
            for entry in files.names(self.spark, f"{self.root}/{path}")
            if entry.startswith(PART)
        )
        new_partitions = {
            entry.partition("=")[2]: f"{path}/{entry}" for entry in partition_dirs
        }
        self.tables[name] = replace(
            table, path=path, parts={**table.parts, **new_partitions}
        )

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, which must be unique and non-null.

        Only the given rows are written (merge-on-read), which suits frequent small updates from a stream.
        """
        rows = rows.sortWithinPartitions(*keys)
        if name not in self:
            self.write(name, rows, **SMALL_PAGE_OPTIONS)
            return
        table = self.tables[name]
        changes_path = self._save(f"{name}.changes", rows, **SMALL_PAGE_OPTIONS)
        self.tables[name] = replace(
            table, keys=keys, changes=[*table.changes, changes_path]
        )
        if len(table.changes) >= MAX_CHANGE_FOLDERS:
            self._compact(name)

    def _compact(self, name: str) -> None:
        """Compact the changes to keep reads cheap, or rewrite the table once they reach 25% of its base row count."""
        table = self.tables[name]
        if (
            4 * self._scan(table, table.changes).count()
            >= self._scan(table, [table.path]).count()
        ):
            self.write(
                name,
                self.read(name).sortWithinPartitions(*table.keys),
                **SMALL_PAGE_OPTIONS,
            )
        else:
            merged_df = self._changed_rows(table).sortWithinPartitions(*table.keys)
            self.tables[name] = replace(
                table,
                changes=[self._save(f"{name}.merged", merged_df, **SMALL_PAGE_OPTIONS)],
            )

    def _save(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> str:
        path = f"{self.folder}/{name}"
        rows.write.options(**FORMAT_OPTIONS[file_format]).save(
            f"{self.root}/{path}", file_format, **options
        )
        return path


class Store:
    """A directory of tables that are committed together. ``root`` defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_dir(spark, "output")
        self._last_seen = 0

    @property
    def export_folder(self) -> str:
        """The path where reporting tools read the current export. It is stable across releases."""
        return f"{self.root}/{EXPORT}"

    def current(self) -> Release:
        """Return the latest release. Reuse it to read several tables from the same snapshot."""
        version = self._latest_number()
        return (
            self._load(self._manifest(version))
            if version
            else Release(self.spark, self.root)
        )

    def as_of(self, version: int) -> Release:
        """Return the release with the given version number."""
        if not files.exists(self.spark, self._manifest(version)):
            raise FileNotFoundError(f"There is no release {version} in {self.root}")
        return self._load(self._manifest(version))

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def release(self) -> Iterator[Draft]:
        """Yield a draft release and publish it on exit, unless the block raises."""
        current = self.current()
        version = current.number + 1
        release_dir = f"release-{version:08d}-{uuid.uuid4().hex[:8]}"
        draft = Draft(
            self.spark,
            self.root,
            version,
            dict(current.tables),
            current.batch_id,
            current.export,
            release_dir,
        )
        yield draft
        self._publish(draft)

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Replace a single table in a new release and return the published data."""
        with self.release() as draft:
            return draft.write(name, rows, file_format, **options)

    def roll_back(self, version: int) -> None:
        """Restore an earlier release as the current one. No table data is read or written."""
        self._publish(replace(self.as_of(version), number=self.current().number + 1))

    def expired_folders(self, keep: int) -> list[str]:
        """List directories not referenced by the last ``keep`` releases, for an operator to archive or delete."""
        if keep < 1:
            raise ValueError("At least the current release must be kept")
        latest = self.current().number
        retained_releases = (
            self.as_of(version)
            for version in range(max(1, latest - keep + 1), latest + 1)
        )
        paths = (
            path
            for release in retained_releases
            for table in release.tables.values()
            for path in table.paths
        )
        referenced_dirs = {path.partition("/")[0] for path in paths}
        # Skip directories numbered after the latest release, as they may belong to a write in progress.
        names = [
            name
            for name in files.names(self.spark, self.root)
            if "release-" < name < f"release-{latest + 1:08d}"
        ]
        return [f"{self.root}/{name}" for name in names if name not in referenced_dirs]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version = self._last_seen
        step = 1
        is_expanding = True
        while step:
            manifest_exists = files.exists(self.spark, self._manifest(version + step))
            version = version + step * manifest_exists
            is_expanding = is_expanding and manifest_exists
            step = 2 * step if is_expanding else step // 2
        self._last_seen = version
        return version

    def _manifest(self, version: int) -> str:
        return f"{self.root}/manifests/{version:08d}.json"

    def _load(self, manifest_path: str) -> Release:
        manifest = files.read_document(self.spark, manifest_path)
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Release(
            self.spark,
            self.root,
            manifest["number"],
            tables,
            manifest["batch_id"],
            manifest.get("export"),
        )

    def _publish(self, release: Release) -> None:
        tables = {name: asdict(table) for name, table in sorted(release.tables.items())}
        manifest = {
            "number": release.number,
            "batch_id": release.batch_id,
            "export": release.export,
            "tables": tables,
        }
        files.write_document(self.spark, self._manifest(release.number), manifest)
        self._lend(release.export)

    def _lend(self, export: str | None) -> None:
        """Swap ``export`` into the fixed export path.

        Whole directories are moved, so tools never see a mix of exports. The next release finishes an interrupted swap.
        """
        active_export = _get_export_origin(self.spark, self.root)
        if active_export not in (None, export):
            files.move(self.spark, self.export_folder, f"{self.root}/{active_export}")
        if export not in (None, active_export):
            files.move(self.spark, f"{self.root}/{export}", self.export_folder)


def _get_export_origin(spark: SparkSession, root: str) -> str | None:
    """Return the original directory of the export at the fixed path, if there is one."""
    marker_path = f"{root}/{EXPORT}/{EXPORT_ORIGIN}"
    return (
        files.read_document(spark, marker_path)
        if files.exists(spark, marker_path)
        else None
    )
