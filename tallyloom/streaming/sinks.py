"""Idempotent streaming sinks that tolerate a micro-batch being replayed after a restart."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.dates import month_start
from tallyloom.operators.deduplication import last_per_key
from tallyloom.session import WRITE_OPTIONS
from tallyloom.sources import filesystem
from tallyloom.sources.store import COMPACT_AFTER, VersionedTable

TOMBSTONE_COLUMN = "is_absent"

_BATCH_COLUMN = "batch_no"
_DAY_COLUMN = "paid_on"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_current_rows(table: VersionedTable, keys: Sequence[str]) -> DataFrame:
    """Return the current rows of a table that a stream upserts by ``keys``. Safe to call while the stream runs."""
    return _get_latest_rows(table.read(), keys).drop(TOMBSTONE_COLUMN, _BATCH_COLUMN)


@contextmanager
def held_in_memory(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context to avoid recomputing the batch."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class KeyedTable:
    """A merge-on-read table with one row per key, to which each batch appends only its changed rows.

    Reads take each key's row with the highest batch ID. After ``compact_after`` appends the table is compacted
    to drop superseded rows and keep reads cheap.
    """

    def __init__(
        self,
        table: VersionedTable,
        keys: Sequence[str],
        schema: StructType,
        compact_after: int = COMPACT_AFTER,
    ):
        self.table = table
        self.keys = keys
        self.columns = [name for name in schema.names if name != TOMBSTONE_COLUMN]
        self.compact_after = compact_after
        self._stored_schema = StructType([schema[name] for name in self.columns])
        self._stored_schema.add(TOMBSTONE_COLUMN, "boolean").add(_BATCH_COLUMN, "long")

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must be unique by key. A row whose optional ``is_absent`` flag is true deletes its key."""
        is_tombstone = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes_df.columns
            else F.lit(False)
        )
        delta_df = changes_df.select(
            *self.columns,
            is_tombstone.alias(TOMBSTONE_COLUMN),
            F.lit(batch_id).cast("bigint").alias(_BATCH_COLUMN),
        )
        self.table.append(delta_df, label=f"batch-{batch_id}")
        if len(self.table.current_folders()) > self.compact_after:
            self.table.replace(
                _get_latest_rows(self._written(), self.keys), label=f"batch-{batch_id}"
            )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those matching ``among``, a DataFrame of one or more key columns."""
        changelog_df = self._written()
        filtered_df = (
            changelog_df
            if among is None
            else changelog_df.join(among, among.columns, "left_semi")
        )
        return _get_latest_rows(filtered_df, self.keys).select(*self.columns)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed batch. Additive updates must not be applied twice."""
        return self.table.was_last_written_as(f"batch-{batch_id}")

    def _written(self) -> DataFrame:
        return _read_folders(
            self.table.spark, self.table.current_folders(), self._stored_schema
        )


class MonthlyPaymentSink:
    """A sink that deduplicates payments into a plain Parquet table partitioned by ``paid_month``.

    Duplicates can arrive arbitrarily late, so every ID must be retained. Looking IDs up in the table keeps them out
    of the state store. Duplicates share a payment date, so each batch is checked only against the IDs for the dates
    it contains. Files are sorted by ``paid_on``, which lets the scan skip the other dates in a partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self._stored_schema = StructType(
            [field for field in schema if field.name != _DAY_COLUMN]
        )
        self._stored_schema.add(_BATCH_COLUMN, "long").add(_DAY_COLUMN, "date").add(
            "paid_month", "date"
        )

    def add_new(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each payment exactly once. Replaying a partially written batch appends only the missing rows."""
        with held_in_memory(batch_df.distinct()) as payments_df:
            self.append(self.unseen(payments_df, before_batch=batch_id + 1), batch_id)

    def unseen(self, payments_df: DataFrame, before_batch: int) -> DataFrame:
        """Return the payments not written by any batch before ``before_batch``. Expects deduplicated input."""
        partition_value = F.coalesce(
            month_start("paid_at").cast("string"), F.lit(_NULL_PARTITION)
        )
        months, days = payments_df.agg(
            F.collect_set(partition_value),
            F.collect_set(F.to_date("paid_at").cast("string")),
        ).first()
        date_literals = ", ".join(f"DATE '{day}'" for day in days) or "null"
        existing_df = self.read(months).filter(
            f"({_DAY_COLUMN} in ({date_literals}) or {_DAY_COLUMN} is null) and {_BATCH_COLUMN} < {before_batch}"
        )
        # Semi-join first to avoid shuffling the stored IDs, provided the batch is small enough to broadcast.
        duplicate_ids_df = existing_df.select("transaction_id").join(
            payments_df, "transaction_id", "left_semi"
        )
        return payments_df.join(duplicate_ids_df, "transaction_id", "left_anti")

    def append(self, payments_df: DataFrame, batch_id: int) -> None:
        """Append payments without checking for duplicates."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        derived_columns = {
            _BATCH_COLUMN: batch_id_col,
            _DAY_COLUMN: F.to_date("paid_at"),
            "paid_month": month_start("paid_at"),
        }
        # Rebalancing coalesces a month's few late rows into one file and splits a skewed month across tasks.
        output_df = (
            payments_df.withColumns(derived_columns)
            .hint("rebalance", "paid_month")
            .sortWithinPartitions("paid_month", _DAY_COLUMN)
        )
        output_df.write.options(**WRITE_OPTIONS).partitionBy("paid_month").parquet(
            self.path, mode="append"
        )

    def read(self, months: Sequence[str] | None = None) -> DataFrame:
        """Read the stored payments. If ``months`` is given, other partitions are pruned before file listing."""
        partitions = [
            name
            for name in filesystem.list_child_names(self.spark, self.path)
            if name.startswith("paid_month=")
        ]
        selected_partitions = [
            name
            for name in partitions
            if months is None or name.removeprefix("paid_month=") in months
        ]
        folders = [filesystem.join(self.path, name) for name in selected_partitions]
        return _read_folders(
            self.spark, folders, self._stored_schema, basePath=self.path
        )


def _get_latest_rows(changelog_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return last_per_key(changelog_df, keys, [_BATCH_COLUMN]).filter(
        ~F.col(TOMBSTONE_COLUMN)
    )


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*folders)
