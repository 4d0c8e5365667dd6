"""Exact-match recoding of string values using a rule table of any size."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.columns import named
from tallyloom.operators.integrity import require_empty
from tallyloom.operators.joins import join_lookup

RULE_COLUMNS = ("column_name", "old_value", "new_value")
CHANGES_COLUMN = "_changes"


def build_rule_table(
    spark: SparkSession, rules: Mapping[str, Mapping[str, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``RULE_COLUMNS`` from a ``{column_name: {old_value: new_value}}`` mapping."""
    rows = [
        dict(zip(RULE_COLUMNS, (name, *rule)))
        for name, value_map in rules.items()
        for rule in value_map.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(RULE_COLUMNS, pa.string())))
    )


def apply_rules(df: DataFrame, rules_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the recoded DataFrame and the names of the columns that have rules.

    The ``CHANGES_COLUMN`` array lists the rules that changed each row. Values are matched exactly, and rules are not
    chained. Rules that conflict or target anything other than a string column raise ``KeyViolation``.
    """
    rules_df, target_col = rules_df.select(*RULE_COLUMNS).distinct(), F.col(
        "column_name"
    )
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    require_empty(
        rules_df.filter(target_col.isNull() | ~target_col.isin(string_cols)),
        "Rules name what is no text column",
    )
    require_empty(
        rules_df.groupBy("old_value", target_col).count().filter("count > 1"),
        "Rules disagree about a value",
    )
    cols_with_rules = sorted(
        name for (name,) in rules_df.select(target_col).distinct().collect()
    )
    effective_rules_df = rules_df.filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )

    def recode_column(acc_df: DataFrame, name: str) -> DataFrame:
        lookup_df = (
            effective_rules_df.filter(target_col == name)
            .select("old_value", F.struct(*RULE_COLUMNS))
            .toDF(name, "_rule")
        )
        value = F.when(F.col("_rule").isNull(), named(name)).otherwise(
            F.col("_rule.new_value")
        )
        changes = F.array_compact(F.array_append(CHANGES_COLUMN, F.col("_rule")))
        return (
            join_lookup(acc_df, lookup_df, [name])
            .withColumns({name: value, CHANGES_COLUMN: changes})
            .drop("_rule")
        )

    initial_df = df.withColumn(
        CHANGES_COLUMN, F.array().cast(f"array<{rules_df.schema.simpleString()}>")
    )
    return (
        reduce(recode_column, cols_with_rules, initial_df).select(
            *map(named, df.columns), CHANGES_COLUMN
        ),
        cols_with_rules,
    )
