"""Entry points that inspect raw tables before cleaning. All rows are considered, including duplicates.

The jobs that take a ``table`` work on any Parquet table in the input folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import true_condition_names
from tallyloom.operators import profiling, sketches
from tallyloom.operators.deduplication import flag_duplicate_keys
from tallyloom.operators.integrity import (
    ForeignKey,
    find_key_violations,
    count_duplicates,
)
from tallyloom.operators.reshaping import union_tagged
from tallyloom.plans.staff.cleaning import rejection_reason
from tallyloom.session import map_concurrently
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import read_any_table, read_table

PRIMARY_KEYS = {
    "card_transactions": "transaction_id",
    "api_calls": "call_id",
    "staff_survey": "national_id",
    "client_profiles": "client_id",
}

# Surrogate ids assigned at ingestion. They differ even between two submissions of the same content.
INGESTION_COLUMNS = ("row_id", "entry_id")

# Each entry is (child table, child primary key, foreign key column, parent table).
FOREIGN_KEYS = (
    ("card_transactions", "transaction_id", "company_id", "companies"),
    ("card_transactions", "transaction_id", "user_id", "cardholders"),
    ("card_transactions", "transaction_id", "card_id", "credit_cards"),
    ("credit_cards", "card_id", "user_id", "cardholders"),
)


def survey_preview(spark: SparkSession, input_dir: str, *, rows: int = 3) -> DataFrame:
    """Return the first submitted employee forms, as a sanity check after loading."""
    return read_table(spark, input_dir, "staff_survey").orderBy("row_id").limit(rows)


def survey_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "staff_survey",
) -> DataFrame:
    """Compute exact statistics for every column: nulls, distinct values, mode, moments and quartiles.

    Also writes the profile, including each column's type, to ``column_profile``.
    """
    column_stats = profiling.profile(read_any_table(spark, input_dir, table))
    return (
        Outputs(spark, output_dir)
        .table("column_profile")
        .replace(column_stats)
        .drop("column_type")
    )


def null_profile(
    spark: SparkSession, input_dir: str, *, table: str = "staff_survey"
) -> DataFrame:
    """Count the missing values of every column in one scan."""
    return profiling.null_profile(read_any_table(spark, input_dir, table))


def value_counts(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "staff_survey",
    columns: Sequence[str] = (),
) -> DataFrame:
    """Count each value in ``columns`` (default: all string columns), most frequent first, to find inconsistent spellings."""
    df = read_any_table(spark, input_dir, table)
    counts = profiling.value_counts(
        df, columns or [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return counts.orderBy("column_name", F.desc("row_count"), "label")


def explore_columns(
    spark: SparkSession, input_dir: str, *, table: str = "card_transactions"
) -> DataFrame:
    """Summarize each column's distribution: a histogram if it is numeric, otherwise its ten most frequent values."""
    return profiling.profile_distributions(read_any_table(spark, input_dir, table))


def approx_transactions_profile(
    spark: SparkSession, input_dir: str, *, table: str = "card_transactions"
) -> DataFrame:
    """Profile a very large table in one scan: exact null counts and approximate distinct counts."""
    return sketches.approx_profile(read_any_table(spark, input_dir, table))


def approx_frequent_values(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "card_transactions",
    columns: Sequence[str] = ("company_id", "card_id", "product_ids", "campaign_id"),
    min_share: float = 0.002,
    max_error: float = 0.001,
) -> DataFrame:
    """Estimate the most frequent sellers, cards, baskets and campaigns without counting every rare value."""
    df = read_any_table(spark, input_dir, table)
    return sketches.find_frequent_values(df, columns, min_share, max_error).drop(
        "share"
    )


def primary_key_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find null and duplicate primary keys, distinguishing exact duplicates from conflicting rows.

    Writes them to ``key_violations``, and each table's duplicate row counts to ``surplus_rows``.
    """
    outputs = Outputs(spark, output_dir)
    violations = outputs.table("key_violations").replace(
        _union_findings(_find_violations_by_table(spark, input_dir))
    )
    duplicate_counts = {
        name: count_duplicates(violations.filter(F.col("table_name") == name))
        for name in PRIMARY_KEYS
    }
    outputs.replace(surplus_rows=_union_findings(duplicate_counts))
    return violations


def duplicate_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each table's duplicates by primary key and by full row, excluding first occurrences."""
    return _union_findings(
        {
            name: count_duplicates(df)
            for name, df in _find_violations_by_table(spark, input_dir).items()
        }
    )


def foreign_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the orphaned foreign key values in the payment tables, each with its count of distinct child keys."""

    def find_orphans(relationship: tuple[str, str, str, str]) -> tuple[str, DataFrame]:
        child, child_key, column, parent = relationship
        child_df = read_table(
            spark, input_dir, child, child_key, column
        ).withColumnRenamed(child_key, "child_key")
        orphans = ForeignKey(
            column, read_table(spark, input_dir, parent, column)
        ).orphans(child_df)
        return f"{child}.{column}", orphans.select(
            "child_key", F.col(column).cast("string").alias("key_value")
        )

    all_orphans = union_tagged(
        dict(map_concurrently(spark, find_orphans, FOREIGN_KEYS)), "child_column"
    )
    return all_orphans.groupBy("child_column", "key_value").agg(
        F.count_distinct("child_key").alias("child_rows")
    )


def forms_with_repeated_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every employee form with a duplicate national id, sorted by that id for review."""
    flagged = flag_duplicate_keys(
        read_table(spark, input_dir, "staff_survey"), "national_id", "id_repeats"
    )
    return (
        flagged.filter("id_repeats").drop("id_repeats").orderBy("national_id", "row_id")
    )


def unusable_forms(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the employee forms with a missing required field or junk data, with the first rejection reason that applies."""
    forms = read_table(spark, input_dir, "staff_survey")
    return forms.select("row_id", rejection_reason().alias("reason")).dropna(
        subset=["reason"]
    )


def survey_row_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the null count and percentage of each employee form, to compare forms that share a national id."""
    forms = profiling.with_null_count(read_table(spark, input_dir, "staff_survey"))
    null_stats = forms.select("row_id", "null_count", "null_pct", "national_id")
    return flag_duplicate_keys(null_stats, "national_id", "id_repeats").drop(
        "national_id"
    )


def children_flag_presence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate how often both, one or neither of the two redundant questions on children are answered."""
    return profiling.presence_crosstab(
        read_table(spark, input_dir, "staff_survey"), "has_children", "no_children"
    )


def survey_consistency_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the employee forms whose answers on car, mileage and fuel use contradict each other."""
    has_mileage = F.col("annual_km").isNotNull()
    has_fuel_use = F.col("fuel_use").isNotNull()
    violated_rules = true_condition_names(
        {
            "mobility_without_car": ~F.col("has_car") & (has_mileage | has_fuel_use),
            "fuel_without_mileage": has_fuel_use & ~has_mileage,
        }
    )
    forms = profiling.replace_nan_with_null(
        read_table(spark, input_dir, "staff_survey")
    )
    return forms.select("row_id", F.explode(violated_rules).alias("rule_name"))


def _find_violations_by_table(
    spark: SparkSession, input_dir: str
) -> dict[str, DataFrame]:
    return {
        name: find_key_violations(
            read_table(spark, input_dir, name).drop(*INGESTION_COLUMNS), key
        )
        for name, key in PRIMARY_KEYS.items()
    }


def _union_findings(findings: dict[str, DataFrame]) -> DataFrame:
    tagged = union_tagged(findings, "table_name")
    return tagged.select("table_name", *tagged.columns[:-1])
