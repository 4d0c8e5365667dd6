"""Load classified lines into a keyed table, so that each line is either loaded or quarantined across repeated loads.

The source lines of stored rows are tracked in ``<table>_loaded_lines``; all other lines are quarantined in
``<table>_rejected_lines``. The target table is written last, so retrying an interrupted load gives the same statuses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import null_as_false
from tallyloom.operators.changes import (
    conform_to_schema,
    flag_new_keys,
    get_rows_to_insert,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.payments.files import DUPLICATE, LOADED, MALFORMED
from tallyloom.plans.payments.star_schema import (
    MIGRATED_COLUMN,
    migrate_cards,
    get_table,
)
from tallyloom.session import map_concurrently, materialize
from tallyloom.sources.catalog import refresh_databases
from tallyloom.sources.store import Outputs, VersionedTable
from tallyloom.sources.text_files import LINE_COLUMNS, LINE_KEY


def load_lines(
    outputs: Outputs,
    name: str,
    lines: DataFrame,
    schema: StructType,
    rank: Column | None = None,
) -> DataFrame:
    """Write the lines whose ``status`` is loaded, and return all lines with their final status.

    A line whose key already exists is a duplicate, unless it is the source line of that row. If ``rank``, an expression
    on the table's columns, is given, a line with a lower rank replaces the stored row, whose source line is quarantined.
    """
    key = schema.names[0]
    table = get_table(outputs, name)
    lineage_table = outputs.table(f"{name}_loaded_lines")
    # Keep the raw text only if the line can be replaced later. Otherwise a hash is enough to identify it on reload.
    line_text = F.lit(None).cast("string") if rank is None else F.col("line_text")
    source_line = F.struct(
        *LINE_KEY,
        F.xxhash64("line_text").alias("line_hash"),
        line_text.alias("line_text"),
    )
    is_loaded = F.col("status") == LOADED
    if not table.exists():
        audit_writes = [
            lambda: quarantine_lines(outputs, name, lines.filter(~is_loaded)),
            lambda: lineage_table.replace(
                lines.filter(is_loaded).select(key, source_line.alias("origin"))
            ),
        ]
        map_concurrently(outputs.spark, lambda write: write(), audit_writes)
        table.replace(lines.filter(is_loaded).select(*schema.names))
        return lines

    existing = table.read()
    has_lineage = lineage_table.exists()
    lineage = lineage_table.read_or_create(
        lambda: lines.select(key, source_line.alias("origin")).limit(0)
    )
    # Spark prunes the scans and joins of relations that the query plan shows to be empty.
    lineage = lineage if has_lineage else lineage.limit(0)
    should_replace = F.lit(False) if rank is None else F.col("gives_way")
    incoming_keys = lines.filter(F.col("status") != MALFORMED).select(key).distinct()
    rank = F.lit(0) if rank is None else rank
    key_matches = (
        existing.select(key, rank.alias("stored_rank"), F.lit(True).alias("is_stored"))
        .join(incoming_keys, key, "left_semi")
        .join(lineage.join(incoming_keys, key, "left_semi"), key, "left")
        .join(
            lines.filter(is_loaded).select(key, rank.alias("offered_rank")), key, "left"
        )
        .withColumn(
            "gives_way",
            null_as_false(
                F.col("origin").isNotNull()
                & (F.col("offered_rank") < F.col("stored_rank"))
            ),
        )
    )
    has_conflict = null_as_false(F.col("is_stored") & ~F.col("gives_way")) & (
        F.col("status") != MALFORMED
    )
    status = (
        F.when(~has_conflict, F.col("status"))
        .when(source_line == F.col("origin"), LOADED)
        .otherwise(DUPLICATE)
    )
    classified = join_lookup(lines, materialize(key_matches, "holders"), [key])
    classified = materialize(
        classified.withColumns({"is_new": is_loaded & ~has_conflict, "status": status}),
        "lines",
    )

    new_lines = classified.filter("is_new")
    replacements = new_lines.filter(should_replace & (source_line != F.col("origin")))
    superseded = replacements.select("origin.*", F.lit(DUPLICATE).alias("status"))
    _remove_from_quarantine(outputs.table(f"{name}_rejected_lines"), new_lines)
    quarantine_lines(
        outputs,
        name,
        classified.filter(~is_loaded).unionByName(superseded, allowMissingColumns=True),
    )
    lineage_table.change(
        lineage.select(key).join(new_lines, key, "left_semi"),
        new_lines.select(key, source_line.alias("origin")),
    )
    table.change(
        new_lines.filter(should_replace).select(key),
        _conform_to_table(new_lines.select(*schema.names), existing),
    )
    refresh_databases(outputs, name)
    return classified.select(*lines.columns)


def quarantine_lines(outputs: Outputs, name: str, rejected: DataFrame) -> None:
    """Add rejected lines, with their text and status, to a table's quarantine, skipping those already there."""
    insert_new_rows(
        outputs.table(f"{name}_rejected_lines"),
        rejected.select(*LINE_COLUMNS, "status"),
        *LINE_COLUMNS,
    )


def insert_new_rows(table: VersionedTable, df: DataFrame, *keys: str) -> None:
    """Insert the rows whose keys are not in the table yet, creating the table if it does not exist."""
    if table.exists():
        existing = table.read()
        table.append(
            get_rows_to_insert(
                existing, flag_new_keys(existing, materialize(df, "additions"), *keys)
            )
        )
    else:
        table.replace(df)


def _remove_from_quarantine(quarantine: VersionedTable, loaded: DataFrame) -> None:
    """Remove quarantined lines that now load, because their parent row arrived or the conflicting row was deleted."""
    if not quarantine.exists():
        return
    quarantined = quarantine.read()
    resolved = materialize(
        quarantined.join(loaded, list(LINE_COLUMNS), "left_semi").select(*LINE_COLUMNS),
        "released",
    )
    if not resolved.isEmpty():
        quarantine.change(resolved, quarantined.limit(0))


def _conform_to_table(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Conform incoming rows to the target schema, applying the card migration if the target is already migrated."""
    return conform_to_schema(
        migrate_cards(incoming) if MIGRATED_COLUMN in target.columns else incoming,
        target.schema,
    )
