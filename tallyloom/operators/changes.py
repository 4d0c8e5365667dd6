"""Inserts, updates and deletes as DataFrame transformations. The caller is responsible for writing the result.

The target table is always the streamed side of a join, so it is scanned but never shuffled as long as the changes are
small enough to broadcast. Larger changes require a shuffle, but keys are unique on both sides, so it is not skewed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import null_as_false, named
from tallyloom.session import materialize


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null. Raise ``ValueError`` for unknown columns."""
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}")
    return df.select(
        *(
            (named(f.name) if f.name in df.columns else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def flag_new_keys(
    target_df: DataFrame, source_df: DataFrame, *keys: str, matched: bool = False
) -> DataFrame:
    """Add an ``is_new`` column to ``source_df`` that is true for keys not in ``target_df``.

    Set ``matched`` to skip the semi join when ``target_df`` is already filtered to the keys in ``source_df``.
    """
    existing_df = target_df.select(*map(named, keys))
    if not matched:
        existing_df = materialize(
            existing_df.join(source_df, list(keys), "left_semi"), "known-keys"
        )
    flagged_df = source_df.join(
        existing_df.withColumn("is_new", F.lit(False)), list(keys), "left"
    ).fillna({"is_new": True})
    return flagged_df.select(*map(named, source_df.columns), "is_new")


def get_rows_to_insert(target_df: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Return the rows that ``flag_new_keys`` flagged as new, conformed to the target schema."""
    return conform_to_schema(
        flagged_df.filter("is_new").drop("is_new"), target_df.schema
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to rows matching ``condition``. New columns are added and are null in all other rows."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(
                named(name) if name in df.columns else None
            )
            for name, value in assignments.items()
        }
    )


def update_from(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Update ``target_df`` with the non-null values from ``changes_df``, matching rows on ``key``.

    ``changes_df`` must have at most one row per key and may contain any target columns. Unmatched keys are ignored.
    """
    update_columns = [name for name in changes_df.columns if name != key]
    # Join the changes unmodified so that other joins on them in the same plan can reuse the shuffle.
    joined_df = target_df.alias("stored").join(changes_df.alias("changes"), key, "left")
    nested_df = joined_df.select("stored.*", F.struct("changes.*").alias("_change"))
    assignments = {
        name: F.coalesce(F.col("_change")[name], named(name)) for name in update_columns
    }
    return nested_df.withColumns(assignments).select(*map(named, target_df.columns))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. As in SQL, a null condition keeps the row."""
    return df.filter(~null_as_false(condition))


def filter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``keys_df``. Unmatched keys are ignored."""
    distinct_keys_df = materialize(keys_df.toDF("_listed").distinct(), "listed")
    return df.join(distinct_keys_df, key == F.col("_listed"), "left_semi")
