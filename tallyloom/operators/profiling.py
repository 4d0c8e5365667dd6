"""Exact data profiling for any table. Each column's statistics depend on its type, and NaN is treated as null."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType, TimestampType

from tallyloom.functions.columns import alias_columns, named
from tallyloom.functions.numbers import is_floating, field_nan_as_null
from tallyloom.operators.distributions import compute_histograms
from tallyloom.operators.quantiles import QUARTILES, compute_quantiles
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.reshaping import stack_columns
from tallyloom.session import materialize


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            field.name: field_nan_as_null(field)
            for field in df.schema
            if is_floating(field)
        }
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column: ``column_name, row_count, null_count, null_pct``."""
    return _aggregate_per_column(df, _null_statistics)


def with_null_count(df: DataFrame) -> DataFrame:
    """Add ``null_count`` and ``null_pct``, the number and percentage of null values in each row."""
    null_count = sum(
        (field_nan_as_null(field).isNull().cast("int") for field in df.schema), F.lit(0)
    )
    counted_df = df.withColumn("null_count", null_count)
    return counted_df.withColumn(
        "null_pct", F.col("null_count") * 100.0 / len(df.columns)
    )


def presence_crosstab(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Count the rows for each of the four null/non-null combinations of two columns."""
    first_present, second_present = (
        field_nan_as_null(df.schema[name]).isNotNull()
        for name in (first_col, second_col)
    )
    cells = [
        F.struct(
            F.lit(has_first).alias(f"{first_col}_given"),
            F.lit(has_second).alias(f"{second_col}_given"),
            F.count_if(
                (first_present == has_first) & (second_present == has_second)
            ).alias("row_count"),
        )
        for has_first in (True, False)
        for has_second in (True, False)
    ]
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def find_null_causes(df: DataFrame, lineage: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count the input values that produced null results: ``result_column, input_column, input_value, row_count``.

    ``lineage`` maps each derived column to its input columns.
    """
    candidates = [
        F.struct(
            named(result_col).isNull().alias("is_null"),
            F.lit(result_col).alias("result_column"),
            F.lit(input_col).alias("input_column"),
            named(input_col).cast("string").alias("input_value"),
        )
        for result_col, input_cols in lineage.items()
        for input_col in input_cols
    ]
    causes_df = df.select(F.inline(F.array(*candidates))).filter("is_null")
    return causes_df.groupBy("result_column", "input_column", "input_value").agg(
        F.count("*").alias("row_count")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value per column: ``column_name, label, row_count``."""
    labels_df = stack_columns(
        df, {name: {"label": _value_label(df.schema[name])} for name in columns}
    )
    non_null_df = labels_df.filter(F.col("label").isNotNull())
    return non_null_df.groupBy("column_name", "label").agg(
        F.count("*").alias("row_count")
    )


def profile_distributions(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute a histogram for each numeric column and the most frequent values for each non-numeric column."""
    numeric_cols = [field.name for field in df.schema if _is_numeric(field)]
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    dfs = []
    if numeric_cols:
        dfs.append(
            compute_histograms(df, numeric_cols).withColumn("label", null_string)
        )
    if non_numeric_cols:
        by_frequency = [F.desc("row_count"), "label"]
        top_df = top_per_group(
            value_counts(df, non_numeric_cols), ["column_name"], by_frequency, top_n
        )
        dfs.append(
            top_df.withColumns(
                {
                    "slot": F.col("place").cast("int"),
                    "low": null_double,
                    "high": null_double,
                }
            )
        )
    first, *rest = (
        part_df.select("column_name", "slot", "label", "low", "high", "row_count")
        for part_df in dfs
    )
    return first.union(*rest) if rest else first


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null statistics and exact distinct count.

    Numeric columns also get moments and exact quartiles; other columns get their most frequent value. The table
    is scanned twice and its value counts are shuffled once, regardless of the number of columns.
    """
    label = F.col("label")
    number = F.col("number")
    row_count = F.col("count")
    values_df = stack_columns(
        df, {field.name: _value_key_columns(field) for field in df.schema}
    )
    non_null_df = values_df.filter(label.isNotNull() | number.isNotNull())
    counts_df = materialize(
        non_null_df.groupBy("column_name", "label", "number").count(), "values"
    )
    non_numeric_count = F.when(number.isNull(), row_count)
    frequencies_df = counts_df.groupBy("column_name").agg(
        F.count("*").alias("distinct_count"),
        F.min_by(label, F.when(number.isNull(), F.struct(-row_count, label))).alias(
            "top_value"
        ),
        F.max(non_numeric_count).alias("top_count"),
    )
    quartiles_df = compute_quantiles(
        counts_df, "number", ["column_name"], weight="count"
    )
    stats_df = _aggregate_per_column(
        df, lambda field: {**_null_statistics(field), **_moments(field)}
    )
    return (
        stats_df.join(frequencies_df, "column_name", "left")
        .join(quartiles_df, "column_name", "left")
        .fillna({"distinct_count": 0})
        .select(
            *(
                "column_name",
                "column_type",
                "row_count",
                "null_count",
                "null_pct",
                "distinct_count",
            ),
            *(
                "top_value",
                "top_count",
                "mean_value",
                "std_value",
                "min_value",
                *QUARTILES,
                "max_value",
            ),
        )
    )


def _aggregate_per_column(
    df: DataFrame, agg_fn: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Compute the same aggregates for every column in one scan, returning one row per column."""
    structs = [
        F.struct(F.lit(field.name).alias("column_name"), *alias_columns(agg_fn(field)))
        for field in df.schema
    ]
    return df.agg(F.array(*structs).alias("columns")).select(F.inline("columns"))


def _null_statistics(field: StructField) -> dict[str, Column]:
    row_count = F.count("*")
    null_count = row_count - F.count(field_nan_as_null(field))
    return {
        "row_count": row_count,
        "null_count": null_count,
        "null_pct": F.try_divide(null_count * 100.0, row_count),
    }


def _moments(field: StructField) -> dict[str, Column]:
    agg_fns = {
        "mean_value": F.avg,
        "std_value": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    value = field_nan_as_null(field).cast("double")
    null_double = F.lit(None).cast("double")
    moments = {
        name: agg_fn(value) if _is_numeric(field) else null_double
        for name, agg_fn in agg_fns.items()
    }
    return {"column_type": F.lit(field.dataType.simpleString()), **moments}


def _value_key_columns(field: StructField) -> dict[str, Column]:
    """Return a value as a string and a double. The string keeps large integers distinct; floats do not need it."""
    value = field_nan_as_null(field)
    return {
        "label": (F.lit(None) if is_floating(field) else value).cast("string"),
        "number": (value if _is_numeric(field) else F.lit(None)).cast("double"),
    }


def _value_label(field: StructField) -> Column:
    label = field_nan_as_null(field).cast("string")
    is_timestamp = isinstance(field.dataType, TimestampType | TimestampNTZType)
    return F.substring_index(label, ".", 1) if is_timestamp else label


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)
