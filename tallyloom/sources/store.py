"""Versioned outputs with atomic commits.

Each write goes to a new numbered folder and is committed by creating a marker file::

    transactions/v000001          full snapshot
    transactions/v000002-added    delta: appended rows and the keys of any deleted rows
    transactions/v000003          new snapshot that supersedes the previous two versions

An interrupted job leaves the previous version readable. No files are deleted: superseded folders are left to
the storage's retention policy. Each output supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of, named
from tallyloom.session import (
    WRITE_OPTIONS,
    map_concurrently,
    create_scratch_folder,
    get_source_size_bytes,
)
from tallyloom.sources import filesystem

logger = logging.getLogger(__name__)

Audit = Callable[[DataFrame], object]

COMPLETE_MARKER = "_COMPLETE"
ADDED_SUFFIX = "-added"
COMPACT_AFTER = 16
# A version may be partitioned by month, but the partition column is not part of the table schema.
READ_OPTIONS = {"recursiveFileLookup": "true"}

_VERSION_NAME_PATTERN = re.compile(rf"v(\d+)(?:{ADDED_SUFFIX})?")
_REMOVED_KEYS_PATH = "_removed/keys"
_MONTH_COLUMN = "stored_month"


class VersionedFolder:
    """A versioned output in any format, such as a CSV export or a saved model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def publish(self, write_fn: Callable[[str], object], added: bool = False) -> str:
        """Call ``write_fn`` with the next version folder, commit that version and return its path."""
        next_version = max(self._versions(), default=0) + 1
        folder = filesystem.join(
            self.path, f"v{next_version:06d}{ADDED_SUFFIX if added else ''}"
        )
        write_fn(folder)
        filesystem.create_marker(self.spark, filesystem.join(folder, COMPLETE_MARKER))
        logger.info("Wrote %s", folder)
        return folder

    def current_folders(self) -> list[str]:
        """Return the folders of the latest committed snapshot and the deltas committed after it, oldest first."""
        folders = []
        for _, name in sorted(self._versions().items(), reverse=True):
            folder = filesystem.join(self.path, name)
            if filesystem.exists(self.spark, filesystem.join(folder, COMPLETE_MARKER)):
                folders.insert(0, folder)
                if not name.endswith(ADDED_SUFFIX):
                    break
        return folders

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.current_folders())

    def location(self) -> str:
        """Return the folder of the latest committed version."""
        return self._required_folders()[-1]

    def _required_folders(self) -> list[str]:
        folders = self.current_folders()
        if not folders:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return folders

    def _versions(self) -> dict[int, str]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        return {int(match[1]): match[0] for match in matches if match}


class VersionedTable(VersionedFolder):
    """A Parquet table with atomic overwrites, appends and row-level changes.

    If ``by_month_of`` is set, writes are partitioned by the month of that column.
    """

    def __init__(self, spark: SparkSession, path: str, by_month_of: str | None = None):
        super().__init__(spark, path)
        self.by_month_of = by_month_of

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame.

        If ``dates`` is given, partitions for other months are pruned. Unpartitioned files are always read.
        """
        folders = self._required_folders()
        df = self.spark.read.options(**READ_OPTIONS).parquet(*folders)
        if dates is not None:
            month = F.regexp_extract(
                "_metadata.file_path", f"/{_MONTH_COLUMN}=([^/]+)/[^/]+$", 1
            )
            df = df.filter(month.isin("", *(day.isoformat()[:7] for day in dates)))
        return self.without_removed(df, folders)

    def replace(
        self, df: DataFrame, audit: Audit | None = None, label: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the rows read back from storage.

        ``audit`` is called on the written rows before the commit. If it raises, the previous version stays current.
        """
        return self._write(df, added=False, audit=audit, label=label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` without rewriting existing data, and return only the new rows, read back from storage."""
        return self._write(df, added=True, label=label)

    def change(self, removed: DataFrame, added: DataFrame) -> DataFrame:
        """Delete the rows matching the keys in ``removed``, insert ``added`` and return the updated table.

        Only the delta is written, and it is merged on read. The table is compacted once more than ``COMPACT_AFTER``
        deltas contain deletes. Every change to a table must use the same key columns.
        """
        self._write(added, added=True, removed=None if removed.isEmpty() else removed)
        needs_compaction = len(self.removals(self.current_folders())) > COMPACT_AFTER
        return self.replace(self.read()) if needs_compaction else self.read()

    def read_or_create(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the current rows, creating the table from ``build_fn`` if it has no committed version."""
        return self.read() if self.exists() else self.replace(build_fn())

    def was_last_written_as(self, label: str) -> bool:
        """Return whether the latest committed version was written with ``label``."""
        return self.exists() and filesystem.exists(
            self.spark, filesystem.join(self.location(), f"_{label}")
        )

    def removals(self, folders: Sequence[str]) -> dict[str, str]:
        """Map each version in ``folders`` that deletes rows to the path of its deleted keys."""
        key_paths = {
            folder: filesystem.join(folder, _REMOVED_KEYS_PATH) for folder in folders
        }
        return {
            folder: key_path
            for folder, key_path in key_paths.items()
            if filesystem.exists(self.spark, key_path)
        }

    def without_removed(self, scan_df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Filter a batch or streaming scan of ``folders`` to exclude rows deleted by a later version among them."""
        if not (removed_key_paths := self.removals(folders)):
            return scan_df
        keys_df = self.spark.read.parquet(*removed_key_paths.values())
        data_df, removed_df = (
            df.withColumn("_version", _extract_file_version())
            for df in (scan_df, keys_df)
        )
        keys_match = all_of(
            data_df[name] == removed_df[name] for name in keys_df.columns
        )
        active_df = data_df.join(
            removed_df,
            keys_match & (data_df["_version"] < removed_df["_version"]),
            "left_anti",
        )
        return active_df.select(*map(named, scan_df.columns))

    def _write(
        self,
        df: DataFrame,
        added: bool,
        audit: Audit | None = None,
        label: str | None = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        written_df = None

        def write_version(folder: str) -> None:
            nonlocal written_df
            self._write_files(df, folder)
            written_df = (
                self.spark.read.schema(df.schema)
                .options(**READ_OPTIONS)
                .parquet(folder)
            )
            if removed is not None:
                removed.write.parquet(filesystem.join(folder, _REMOVED_KEYS_PATH))
            if audit:
                audit(written_df)
            if label:
                filesystem.create_marker(
                    self.spark, filesystem.join(folder, f"_{label}")
                )

        self.publish(write_version, added)
        return written_df

    def _write_files(self, df: DataFrame, folder: str) -> None:
        if not self.by_month_of:
            df.write.options(**WRITE_OPTIONS).parquet(folder)
            return
        with_month_df = df.withColumn(
            _MONTH_COLUMN, F.date_format(named(self.by_month_of), "yyyy-MM")
        )
        # Rebalancing splits skewed months, but for a small table it would leave one task writing every partition.
        size_bytes = get_source_size_bytes(df)
        is_small = (
            size_bytes is not None
            and size_bytes < self.spark._jconf.filesMaxPartitionBytes()
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        repartitioned_df = (
            with_month_df.repartition(parallelism, _MONTH_COLUMN)
            if is_small
            else with_month_df.hint("rebalance", _MONTH_COLUMN)
        )
        repartitioned_df.write.options(**WRITE_OPTIONS).partitionBy(
            _MONTH_COLUMN
        ).parquet(folder)
        if not any(
            name.startswith(_MONTH_COLUMN)
            for name in filesystem.list_child_names(self.spark, folder)
        ):
            # A partitioned write with no rows creates no data files, so write an empty one to preserve the schema.
            df.limit(0).write.parquet(folder, mode="append")


class Outputs:
    """The output location of a job, with one folder per named output.

    Without ``output_dir``, outputs go to a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(output_dir) if output_dir else create_scratch_folder(spark, "outputs")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return filesystem.join(self.root, name)

    def folder(self, name: str) -> VersionedFolder:
        """Return the named output as a versioned folder that can hold any format."""
        return VersionedFolder(self.spark, self.path(name))

    def table(self, name: str, by_month_of: str | None = None) -> VersionedTable:
        """Return the named output as a versioned Parquet table."""
        return VersionedTable(self.spark, self.path(name), by_month_of)

    def replace(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return each one read back from storage."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
        return dict(zip(tables, written_dfs))


def _extract_file_version() -> Column:
    return F.regexp_extract(
        "_metadata.file_path", f".*/{_VERSION_NAME_PATTERN.pattern}/", 1
    ).cast("bigint")
