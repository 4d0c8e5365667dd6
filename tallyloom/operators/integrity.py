"""Primary and foreign key validation. Parquet enforces neither constraint, so both are checked with queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import named
from tallyloom.operators.changes import conform_to_schema
from tallyloom.operators.joins import join_lookup

_MAX_ERROR_EXAMPLES = 3


class KeyViolation(ValueError):
    """Raised when rows violate a primary or foreign key constraint, or contain a code missing from a rule table."""


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of ``column`` in a child table to exist in the same column of ``parent``."""

    column: str
    parent: DataFrame

    def missing_keys(self, child_df: DataFrame) -> DataFrame:
        """Return the distinct child keys missing from the parent. Keys are deduplicated before the join."""
        key = named(self.column)
        child_keys_df = child_df.select(key).filter(key.isNotNull()).distinct()
        return child_keys_df.join(self.parent.select(key), self.column, "left_anti")

    def orphans(self, child_df: DataFrame) -> DataFrame:
        """Return child rows with no matching parent. The rows are not shuffled as long as few keys are missing."""
        return join_lookup(
            child_df, self.missing_keys(child_df), [self.column], "left_semi"
        )

    def stubs(self, child_df: DataFrame) -> DataFrame:
        """Return a placeholder parent row for each missing key, with all other columns null."""
        return conform_to_schema(self.missing_keys(child_df), self.parent.schema)

    def require(self, child_df: DataFrame) -> None:
        """Raise ``KeyViolation`` if any child has no parent."""
        require_empty(
            self.missing_keys(child_df), f"{self.column} has values without a parent"
        )


def require_primary_key(frame: DataFrame, key: str) -> None:
    """Raise ``KeyViolation`` unless ``key`` is unique and non-null."""
    counts_df = frame.groupBy(named(key).alias("key")).count()
    require_empty(
        counts_df.filter(F.col("key").isNull() | (F.col("count") > 1)),
        f"{key} is null or repeated",
    )


def count_rows_per_key(frame: DataFrame, key: str) -> DataFrame:
    """Count the total (``row_count``) and distinct (``distinct_rows``) rows per key, with the key cast to string."""
    row_counts_df = frame.groupBy(*map(named, frame.columns)).agg(
        F.count("*").alias("_copies")
    )
    return row_counts_df.groupBy(named(key).cast("string").alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def find_key_violations(frame: DataFrame, key: str) -> DataFrame:
    """Return ``count_rows_per_key`` for null and duplicate keys. Full rows are compared only for those keys."""
    null_safe_key = F.struct(named(key)).alias("_key")
    counts_df = frame.groupBy(named(key)).agg(F.count("*").alias("_rows"))
    invalid_keys_df = counts_df.filter(
        named(key).isNull() | (F.col("_rows") > 1)
    ).select(null_safe_key)
    return count_rows_per_key(
        join_lookup(
            frame.select("*", null_safe_key), invalid_keys_df, ["_key"], "left_semi"
        ).drop("_key"),
        key,
    )


def count_duplicates(violations_df: DataFrame) -> DataFrame:
    """Sum ``find_key_violations`` output into duplicate counts by key and by full row, excluding first occurrences."""
    row_count = F.col("row_count")
    return violations_df.agg(
        F.coalesce(F.sum(row_count - 1), F.lit(0)).alias("surplus_by_key"),
        F.coalesce(F.sum(row_count - F.col("distinct_rows")), F.lit(0)).alias(
            "surplus_by_row"
        ),
    )


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise ``KeyViolation`` if ``violations_df`` is not empty, with sample values from its first column."""
    examples = [row[0] for row in violations_df.take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise KeyViolation(f"{message}, for example {examples}")
