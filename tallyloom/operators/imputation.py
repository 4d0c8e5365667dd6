"""Impute missing values from group statistics.

Statistics are aggregated and joined back rather than computed over a window, which would send an entire group to
a single task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyloom.functions.columns import alias_columns, named
from tallyloom.functions.numbers import unrounded_mean
from tallyloom.operators.joins import full_outer_join, join_lookup
from tallyloom.operators.quantiles import compute_medians

Statistic = Literal["mean", "median"]


@dataclass(frozen=True)
class GroupFill:
    """Fill nulls in ``column`` with a statistic computed per ``by`` group.

    The statistic is rounded half to even to ``decimals`` places. If ``only_if_known`` is set, nulls are filled only
    in rows where the column it names is non-null.
    """

    column: str
    statistic: Statistic
    by: tuple[str, ...]
    decimals: int | None = None
    only_if_known: str | None = None


@dataclass(frozen=True)
class ConstantFill:
    """Fill nulls in ``column`` with a constant ``value``."""

    column: str
    value: object
    statistic: ClassVar[str] = "constant"


def with_group_statistic(
    df: DataFrame,
    column: str,
    statistic: Statistic,
    group_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add each group's mean or exact median as ``output_column``. Rows with a null group key get null."""
    joined_df = join_lookup(
        df,
        _compute_group_statistics(df, {output_column: column}, statistic, group_by),
        group_by,
    )
    return joined_df.select(*map(named, df.columns), named(output_column))


def impute_nulls(df: DataFrame, fills: Sequence[GroupFill | ConstantFill]) -> DataFrame:
    """Apply ``fills``, each of which must target a different column. Non-null values are left unchanged.

    All statistics are computed before imputation. A value stays null if its group key is null or its group has
    no non-null values. ``df`` is scanned several times, so it should be materialized.
    """
    aggregations = defaultdict(dict)
    for fill in fills:
        if isinstance(fill, GroupFill):
            aggregations[fill.statistic, fill.by][_fill_column_name(fill)] = fill.column
    joined_df = df
    for (statistic, group_by), columns in aggregations.items():
        joined_df = join_lookup(
            joined_df,
            _compute_group_statistics(df, columns, statistic, group_by),
            group_by,
        )
    imputed_columns = {
        fill.column: _impute_column(fill, df.schema[fill.column].dataType)
        for fill in fills
    }
    return joined_df.withColumns(imputed_columns).select(*map(named, df.columns))


def _compute_group_statistics(
    df: DataFrame,
    columns: Mapping[str, str],
    statistic: Statistic,
    group_by: Sequence[str],
) -> DataFrame:
    """Return one row of statistics per group. ``columns`` maps output column names to input column names."""
    if statistic == "median":
        return full_outer_join(
            [
                compute_medians(df, column, group_by, name).drop("value_count")
                for name, column in columns.items()
            ],
            group_by,
        )
    if statistic == "mean":
        means = {
            name: unrounded_mean(named(column)) for name, column in columns.items()
        }
        return df.groupBy(*map(named, group_by)).agg(*alias_columns(means))
    raise ValueError(f"statistic must be 'mean' or 'median', not {statistic!r}")


def _impute_column(fill: GroupFill | ConstantFill, data_type: DataType) -> Column:
    if isinstance(fill, ConstantFill):
        return F.coalesce(named(fill.column), F.lit(fill.value).cast(data_type))
    fill_value = named(_fill_column_name(fill))
    if fill.decimals is not None:
        fill_value = F.bround(fill_value, fill.decimals)
    if fill.only_if_known:
        fill_value = F.when(named(fill.only_if_known).isNotNull(), fill_value)
    return F.coalesce(named(fill.column), fill_value.cast(data_type))


def _fill_column_name(fill: GroupFill) -> str:
    return f"_filler_for_{fill.column}"
