"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in a single task's memory. This module
instead computes value counts, range-partitions them into sorted slices, and searches only the slices that
contain a requested quantile position.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.functions.columns import any_of, named
from tallyloom.functions.numbers import nan_as_null, unrounded_mean
from tallyloom.operators.ranking import (
    GROUP,
    GROUP_TOTAL,
    SLICE,
    SLICE_TOTAL,
    TOTAL_BEFORE,
    group_key,
    running_total,
    compute_slice_offsets,
    sort_into_slices,
)

QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}
WHISKER_IQR_MULTIPLIER = Decimal("1.5")

_VALUE, _ROWS = "_value", "_value_rows"


def compute_quantiles(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str] = (),
    probabilities: Mapping[str, Fraction] = QUARTILES,
    interpolate: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and one column per named probability for each group with a non-null value.

    Quantile p of n sorted values is at zero-based position p(n-1). A fractional position is interpolated
    linearly, or takes the lower value if ``interpolate`` is false. Decimals stay exact. ``weight`` names
    a column of frequency weights.
    """
    counts_df = _sorted_counts(df, column, group_cols, weight)
    return _unpack_group_key(
        _locate_quantiles(
            counts_df,
            compute_slice_offsets(counts_df, F.col(_ROWS)),
            probabilities,
            interpolate,
        ),
        group_cols,
    )


def compute_medians(
    df: DataFrame, column: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return ``value_count`` and the exact median, as ``output_col``, for each group with a non-null value."""
    return compute_quantiles(df, column, group_cols, {output_col: Fraction(1, 2)})


def compute_quantile_edges(
    df: DataFrame, column: str, num_bins: int
) -> list[Decimal | float | None]:
    """Return the ``num_bins - 1`` upper edges of equal-frequency bins, all None if the column has no values."""
    probabilities = {f"edge_{i}": Fraction(i, num_bins) for i in range(1, num_bins)}
    edges = compute_quantiles(
        df, column, probabilities=probabilities, interpolate=False
    ).first()
    return [edges[name] if edges else None for name in probabilities]


def describe(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per group, including all-null groups."""
    value = _as_numeric(df, column)
    moments_df = df.groupBy(group_key(group_cols).alias(GROUP)).agg(
        F.count(value).alias("value_count"),
        unrounded_mean(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    counts_df = _sorted_counts(df, column, group_cols)
    quartiles_df = _locate_quantiles(
        counts_df, compute_slice_offsets(counts_df, F.col(_ROWS))
    ).drop("value_count")
    summary_df = moments_df.join(quartiles_df, GROUP, "left").select(
        GROUP,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *_quartiles_as_doubles(),
        "max_value",
    )
    return _unpack_group_key(summary_df, group_cols)


def compute_box_stats(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics for each group with a non-null value.

    The whiskers extend to the most extreme values within 1.5 IQR of the box; values beyond them are outliers.
    """
    counts_df = _sorted_counts(df, column, group_cols)
    offsets_df = compute_slice_offsets(counts_df, F.col(_ROWS))
    # Replicate the quartiles to each slice so the values are joined per slice rather than per whole group.
    slice_quartiles_df = offsets_df.select(GROUP, SLICE).join(
        _locate_quantiles(counts_df, offsets_df), GROUP
    )
    value = F.col(_VALUE)
    fence_distance = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = value.between(
        F.col("q1") - fence_distance, F.col("q3") + fence_distance
    )
    box_stats_df = (
        counts_df.join(slice_quartiles_df, [GROUP, SLICE])
        .groupBy(GROUP, "value_count", *_quartiles_as_doubles())
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col(_ROWS))).alias("outliers"),
        )
    )
    return _unpack_group_key(box_stats_df, group_cols)


def _as_numeric(df: DataFrame, column: str) -> Column:
    is_decimal = isinstance(df.schema[column].dataType, DecimalType)
    return named(column) if is_decimal else nan_as_null(named(column).cast("double"))


def _sorted_counts(
    df: DataFrame, column: str, group_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    non_null_df = df.withColumn(_VALUE, _as_numeric(df, column)).filter(
        F.col(_VALUE).isNotNull()
    )
    frequency = F.sum(named(weight)) if weight else F.count("*")
    counts_df = non_null_df.groupBy(*map(named, group_cols), _VALUE).agg(
        frequency.alias(_ROWS)
    )
    return sort_into_slices(counts_df, [_VALUE], group_cols).drop(
        *map(named, group_cols)
    )


def _locate_quantiles(
    counts_df: DataFrame,
    offsets_df: DataFrame,
    probabilities: Mapping[str, Fraction] = QUARTILES,
    interpolate: bool = True,
) -> DataFrame:
    positions = {
        name: _quantile_position(F.col(GROUP_TOTAL), prob)
        for name, prob in probabilities.items()
    }
    start = F.col(TOTAL_BEFORE)
    size = F.col(SLICE_TOTAL)
    target_slices_df = offsets_df.filter(
        any_of(pos.between(start - 1, start + size - 1) for pos in positions.values())
    )
    candidates_df = counts_df.join(target_slices_df, [GROUP, SLICE]).withColumn(
        "_reached", running_total(F.col(_ROWS), [_VALUE])
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_reached") > position, F.col(_VALUE)))

    def compute_quantile(position: Column, prob: Fraction) -> Column:
        lower = get_value_at(position)
        upper = get_value_at(position + 1)
        remainder = (F.col(GROUP_TOTAL) - 1) * prob.numerator % prob.denominator
        interpolated = (
            lower + (upper - lower) * remainder.cast("int") / prob.denominator
        )
        return (
            F.when((remainder > 0) & (upper != lower), interpolated).otherwise(lower)
            if interpolate
            else lower
        )

    quantiles_df = candidates_df.groupBy(GROUP, GROUP_TOTAL).agg(
        *(
            compute_quantile(positions[name], prob).alias(name)
            for name, prob in probabilities.items()
        )
    )
    return quantiles_df.withColumnRenamed(GROUP_TOTAL, "value_count")


def _quantile_position(count: Column, prob: Fraction) -> Column:
    return F.call_function("div", (count - 1) * prob.numerator, F.lit(prob.denominator))


def _quartiles_as_doubles() -> list[Column]:
    return [F.col(name).cast("double").alias(name) for name in QUARTILES]


def _unpack_group_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    other_cols = [named(name) for name in df.columns if name != GROUP]
    return df.select(*(F.col(GROUP)[key].alias(key) for key in group_cols), *other_cols)
