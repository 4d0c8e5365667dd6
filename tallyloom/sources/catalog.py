"""Register stored tables in the Spark SQL catalog."""

from collections.abc import Iterable
from threading import Lock

from tallyloom.functions.columns import quoted
from tallyloom.sources import filesystem
from tallyloom.sources.store import READ_OPTIONS, Outputs, VersionedTable

_catalog_lock = Lock()


def register_database(
    outputs: Outputs, database: str, table_names: Iterable[str]
) -> None:
    """Create the database if needed, set its location to the output root and register the given tables."""
    spark = outputs.spark
    location = _quote_sql_string(filesystem.qualify_path(outputs.spark, outputs.root))
    with _catalog_lock:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
        )
        spark.sql(f"ALTER DATABASE {quoted(database)} SET LOCATION {location}")
        for table_name in table_names:
            _register_table(
                outputs.table(table_name), f"{quoted(database)}.{quoted(table_name)}"
            )


def refresh_databases(outputs: Outputs, table_name: str) -> None:
    """Refresh a table's catalog entry in every database where it is registered. Call this after writing to it."""
    spark = outputs.spark
    location = filesystem.qualify_path(outputs.spark, outputs.root)
    for (database,) in spark.sql("SHOW DATABASES").collect():
        qualified_name = f"{database}.{quoted(table_name)}"
        with _catalog_lock:
            if spark.catalog.getDatabase(
                database
            ).locationUri == location and spark.catalog.tableExists(qualified_name):
                _register_table(outputs.table(table_name), qualified_name)


def _register_table(table: VersionedTable, qualified_name: str) -> None:
    """Register a single-folder table as an external table, or one with incremental changes as a merge-on-read view.

    Dropping either kind of catalog entry does not delete the data files.
    """
    spark, schema = table.spark, table.read().schema
    folders = [
        filesystem.qualify_path(spark, folder) for folder in table.current_folders()
    ]
    table_type = (
        spark.catalog.getTable(qualified_name).tableType
        if spark.catalog.tableExists(qualified_name)
        else None
    )
    if table_type == "EXTERNAL" or (table_type == "VIEW" and len(folders) == 1):
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
        )
    if len(folders) == 1:
        spark.catalog.createTable(
            qualified_name, folders[0], "parquet", schema, **READ_OPTIONS
        )
        return
    delete_paths = table.removals(folders)
    join_keys = (
        ", ".join(map(quoted, spark.read.parquet(*delete_paths.values()).columns))
        if delete_paths
        else ""
    )

    def build_folder_query(index: int) -> str:
        later_deletes = [
            delete_paths[folder]
            for folder in folders[index + 1 :]
            if folder in delete_paths
        ]
        sources = [
            f"parquet.{quoted(folders[index])}",
            *(f"parquet.{quoted(path)} USING ({join_keys})" for path in later_deletes),
        ]
        return f"SELECT {', '.join(map(quoted, schema.names))} FROM {' ANTI JOIN '.join(sources)}"

    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} AS {' UNION ALL '.join(map(build_folder_query, range(len(folders))))}"
    )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
