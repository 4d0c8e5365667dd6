"""Read the Parquet input tables and validate them against their declared schemas."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources import filesystem
from tallyloom.sources.schemas import INPUT_TABLES
from tallyloom.sources.store import Outputs, VersionedTable


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


def get_table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return filesystem.join(input_dir, f"{name}.parquet")


def read_any_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table from the input folder without schema validation.

    Falls back to the versioned table of the same name if ``<name>.parquet`` does not exist, so one job's output
    folder can be the next job's input.
    """
    versioned_table = find_versioned_table(spark, input_dir, name)
    return (
        versioned_table.read()
        if versioned_table
        else spark.read.parquet(get_table_path(input_dir, name))
    )


def read_table(
    spark: SparkSession, input_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given declared ``columns`` of an input table (all by default). Undeclared columns are ignored."""
    return select_declared_columns(
        read_any_table(spark, input_dir, name), name, *columns
    )


def select_declared_columns(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """Select declared columns of table ``name``, raising ``SchemaMismatchError`` for a missing column or wrong type."""
    schema = INPUT_TABLES[name]
    actual_types = dict(df.dtypes)
    expected_types = {
        column: schema[column].dataType.simpleString()
        for column in columns or schema.names
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def read_raw_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw card payments. A payment may be delivered more than once, always as an exact duplicate."""
    return read_table(spark, input_dir, "card_transactions")


def read_raw_transactions_covering_days(
    spark: SparkSession, input_dir: str, days: Iterable[date]
) -> DataFrame:
    """Read a superset of the raw payments for ``days``, pruning other months if the table is versioned."""
    versioned_table = find_versioned_table(spark, input_dir, "card_transactions")
    return (
        select_declared_columns(versioned_table.read(days), "card_transactions")
        if versioned_table
        else read_raw_transactions(spark, input_dir)
    )


def read_transactions(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated card payments with ``transaction_id`` and ``columns``, or all columns if none are given.

    Deduplication follows the projection, so only the selected columns are scanned and shuffled, and later filters
    are still pushed down. The versioned table written by the load jobs has no duplicates, so it needs no shuffle.
    """
    raw_df = read_raw_transactions(spark, input_dir)
    projected_df = raw_df.select("transaction_id", *columns) if columns else raw_df
    return (
        projected_df
        if find_versioned_table(spark, input_dir, "card_transactions")
        else projected_df.distinct()
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals, for reporting job metrics."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def find_versioned_table(
    spark: SparkSession, input_dir: str, name: str
) -> VersionedTable | None:
    """Return the versioned table ``name``, or ``None`` if it does not exist or ``<name>.parquet`` takes precedence."""
    table = Outputs(spark, input_dir).table(name)
    return (
        table
        if not filesystem.exists(spark, get_table_path(input_dir, name))
        and table.exists()
        else None
    )
