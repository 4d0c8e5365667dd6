"""Reshaping of DataFrames between wide and long formats."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, NumericType

from tallyloom.functions.columns import alias_columns, named
from tallyloom.session import materialize

COLUMNS_PER_PAGE = 1000


def clean_column_names(
    df: DataFrame, names_by_position: Mapping[int, str] | None = None
) -> DataFrame:
    """Replace spaces in column names with ``_`` and rename columns by their 1-based position."""
    overrides = names_by_position or {}
    return df.toDF(
        *(
            overrides.get(position, name.replace(" ", "_"))
            for position, name in enumerate(df.columns, 1)
        )
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames that have the same columns, recording each row's source name in ``tag_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(tag_col, F.lit(name)) for name, df in dfs.items()),
    )


def stack_columns(
    df: DataFrame,
    values_by_label: Mapping[str, Mapping[str, Column]],
    keep: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Return one row per input row and entry of ``values_by_label``, which maps a label to that row's values.

    Works like ``unpivot`` with multiple value columns. All entries must have the same column names and types.
    """
    entries = [
        F.struct(F.lit(name).alias(label), *alias_columns(values))
        for name, values in values_by_label.items()
    ]
    return df.select(*map(named, keep), F.inline(F.array(*entries)))


def melt(
    df: DataFrame, id_cols: Sequence[str], families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot mixed-type measures, grouped into named families, to one row per input row and measure.

    Numeric and boolean values go to ``value_num`` and all others to ``value_str``. Rows with null values are kept.
    """

    def build_value_columns(measure: str, family: str) -> dict[str, Column]:
        is_numeric = isinstance(df.schema[measure].dataType, NumericType | BooleanType)
        value_num, value_str = (
            (named(measure), F.lit(None))
            if is_numeric
            else (F.lit(None), named(measure))
        )
        return {
            "family": F.lit(family),
            "value_num": value_num.cast("double"),
            "value_str": value_str.cast("string"),
        }

    values_by_measure = {
        measure: build_value_columns(measure, family)
        for family, measures in families.items()
        for measure in measures
    }
    return stack_columns(df, values_by_measure, keep=id_cols, label="measure")


def with_margins(
    df: DataFrame, row_key: str, column_key: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by two keys in long format, with row, column and grand margins computed from the input rows.

    Rows with a null key are dropped, so a null ``row_key`` or ``column_key`` in the result identifies a margin.
    """
    non_null_df = df.where(named(row_key).isNotNull() & named(column_key).isNotNull())
    return non_null_df.cube(named(row_key), named(column_key)).agg(
        *alias_columns(aggregates)
    )


def crosstab(df: DataFrame, row_key: str, column_key: str, count_col: str) -> DataFrame:
    """Build a contingency table in long format, filling empty cells with 0. Rows with a null key are dropped."""
    non_null_df = df.where(named(row_key).isNotNull() & named(column_key).isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(named(row_key), named(column_key)).agg(
            F.count("*").alias(count_col)
        ),
        "cells",
    )
    column_keys_df = counts_df.select(named(column_key)).distinct()
    num_pages = column_keys_df.count() // COLUMNS_PER_PAGE + 1
    pages_df = column_keys_df.groupBy(
        F.pmod(F.hash(named(column_key)), num_pages).alias("_page")
    ).agg(F.collect_list(named(column_key)))
    row_keys_df = (
        counts_df.select(named(row_key))
        .distinct()
        .withColumn("_page", F.explode(F.sequence(F.lit(0), F.lit(num_pages - 1))))
    )
    cells_df = row_keys_df.join(
        pages_df.toDF("_page", "_headings"), "_page"
    ).withColumn(column_key, F.explode("_headings"))
    cell_counts_df = cells_df.drop("_page", "_headings").join(
        counts_df, [row_key, column_key], "left"
    )
    return cell_counts_df.withColumn(count_col, F.coalesce(named(count_col), F.lit(0)))


def pivot_in_pages(
    df: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    margin: str | None = None,
    page_columns: int = COLUMNS_PER_PAGE,
) -> Iterator[DataFrame]:
    """Pivot to wide format, with one row per ``row_key`` value and one column per ``column_key`` value, both sorted.

    Yields at least one page, each with every row and up to ``page_columns`` pivoted columns. For the output of
    ``with_margins``, pass ``margin`` to label the margins, which sort last.
    """
    column_keys_df = (
        df.select(named(column_key))
        .distinct()
        .orderBy(named(column_key).asc_nulls_last())
    )
    pivot_values = (
        value
        for (value,) in column_keys_df.toLocalIterator()
        if margin or value is not None
    )
    page = list(islice(pivot_values, page_columns))
    while True:
        yield _pivot_page(df, row_key, column_key, value_col, page, margin)
        if not (page := list(islice(pivot_values, page_columns))):
            return


def _pivot_page(
    df: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    pivot_values: list,
    margin: str | None,
) -> DataFrame:
    pivot_array = pa.array(pivot_values, to_arrow_type(df.schema[column_key].dataType))
    index_table = pa.table(
        {
            "_heading": pivot_array,
            "_place": pa.array(range(len(pivot_values)), pa.int32()),
        }
    )
    index_df = F.broadcast(df.sparkSession.createDataFrame(index_table))
    entry = F.when(F.col("_place").isNotNull(), F.struct("_place", named(value_col)))
    grouped_df = (
        df.join(index_df, named(column_key).eqNullSafe(F.col("_heading")), "left")
        .groupBy(named(row_key).alias("_row"))
        .agg(F.map_from_entries(F.collect_list(entry)).alias("_values"))
        .orderBy(F.col("_row").asc_nulls_last())
    )
    if margin:
        grouped_df = grouped_df.withColumn(
            "_row", F.coalesce(F.col("_row").cast("string"), F.lit(margin))
        )
    labels = [margin if value is None else str(value) for value in pivot_values]
    pivoted_df = grouped_df.selectExpr(
        "_row", *(f"_values[{i}]" for i in range(len(pivot_values)))
    )
    return pivoted_df.toDF(*_disambiguate_column_names([row_key, *labels]))


def _disambiguate_column_names(labels: Sequence[str]) -> list[str]:
    """Add a numeric suffix to labels that would collide as Spark column names, which are case-insensitive."""
    seen, names = Counter(), []
    for label in labels:
        name = label
        while seen[name.lower()]:
            seen[label.lower()] += 1
            name = f"{label} ({seen[label.lower()]})"
        seen[name.lower()] += 1
        names.append(name)
    return names
