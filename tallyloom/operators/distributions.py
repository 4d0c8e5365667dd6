"""Compute histograms, kernel density estimates and heatmap intensities."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import named
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import GROUP, group_key
from tallyloom.operators.reshaping import stack_columns
from tallyloom.session import materialize

GRID_MARGIN_IN_BANDWIDTHS = 2

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF_IN_BANDWIDTHS = 39


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute an equal-width histogram for each numeric column: ``column_name, slot, low, high, row_count``.

    Empty bins are included, and the last bin includes its upper edge. ``bins`` defaults to Sturges' rule. Nulls, NaN
    and infinities are ignored. The input is scanned twice, regardless of the number of columns.
    """
    value = F.col("value")
    min_value = F.col("least")
    num_bins = F.col("bins")
    value_range = F.col("most") - min_value
    stacked_df = stack_columns(
        df, {name: {"value": named(name).cast("double")} for name in columns}
    )
    finite_df = stacked_df.filter(_is_finite(value))
    # The bit length of n - 1 gives ceil(log2 n) without floating-point error.
    target_bins = F.lit(bins) if bins else F.length(F.bin(F.col("size") - 1)) + 1
    ranges_df = (
        finite_df.groupBy("column_name")
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
        .withColumn("bins", F.when(value_range == 0, 1).otherwise(target_bins))
    )
    bin_number = (
        F.least(
            F.floor(F.try_divide((value - min_value) * num_bins, value_range)),
            num_bins - 1,
        )
        + 1
    )
    bin_counts_df = (
        finite_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", bin_number.cast("int").alias("slot"))
        .agg(F.count("*").alias("row_count"))
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, F.col("most")).otherwise(
            min_value + index * value_range / num_bins
        )

    all_bins_df = ranges_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), num_bins))
    )
    return all_bins_df.join(bin_counts_df, ["column_name", "slot"], "left").select(
        "column_name",
        "slot",
        bin_edge(F.col("slot") - 1).alias("low"),
        bin_edge(F.col("slot")).alias("high"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )


def estimate_kernel_density(
    df: DataFrame, column: str, group_by: Sequence[str], num_points: int
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on an evenly spaced grid: ``point_no, grid_value, density``.

    The bandwidth follows Scott's rule. Groups with fewer than two distinct values are omitted. Values are first
    aggregated into counts, then exploded only to the grid points within the kernel cutoff.
    """
    if num_points < 2:
        raise ValueError("A density grid needs at least two points")
    value, bandwidth, start, step = (
        F.col(name) for name in ("value", "bandwidth", "start", "step")
    )
    values_df = df.select(
        group_key(group_by).alias(GROUP), named(column).cast("double").alias("value")
    )
    counts_df = materialize(
        values_df.filter(_is_finite(value)).groupBy(GROUP, "value").count(), "values"
    )
    grids_df = materialize(_build_density_grids(counts_df, num_points), "grids")

    center = (value - start) / step + 1
    radius = bandwidth * _KERNEL_CUTOFF_IN_BANDWIDTHS / step
    first_point = F.greatest(F.floor(center - radius), F.lit(1)).cast("int")
    last_point = F.least(F.ceil(center + radius), F.lit(num_points)).cast("int")
    grid_value = start + (F.col("point_no") - 1) * step
    distance = (grid_value - value) / bandwidth
    kernel_sums_df = (
        join_lookup(counts_df, grids_df, [GROUP], "inner")
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .groupBy(GROUP, "point_no")
        .agg(F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("mass"))
    )
    density = F.coalesce("mass", F.lit(0.0)) / (
        F.col("size") * bandwidth * math.sqrt(2 * math.pi)
    )
    grid_points_df = grids_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(1), F.lit(num_points)))
    )
    return grid_points_df.join(kernel_sums_df, [GROUP, "point_no"], "left").select(
        *(F.col(GROUP)[key].alias(key) for key in group_by),
        "point_no",
        grid_value.alias("grid_value"),
        density.alias("density"),
    )


def with_intensity(df: DataFrame, column: str, within: Sequence[str]) -> DataFrame:
    """Add ``intensity``: ``column`` min-max scaled to [0, 1] within each group, or null if the group is constant."""
    value = named(column)
    keyed_df = df.withColumn(GROUP, group_key(within))
    ranges_df = keyed_df.groupBy(GROUP).agg(
        F.min(value).alias("_least"), F.max(value).alias("_most")
    )
    offset = value - F.col("_least")
    value_range = F.col("_most") - F.col("_least")
    intensity = F.try_divide(offset.cast("double"), value_range.cast("double"))
    return join_lookup(keyed_df, ranges_df, [GROUP]).select(
        *map(named, df.columns), intensity.alias("intensity")
    )


def _build_density_grids(counts_df: DataFrame, num_points: int) -> DataFrame:
    value, weight = F.col("value"), F.col("count")
    means_df = counts_df.groupBy(GROUP).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    stats_df = (
        join_lookup(counts_df, means_df, [GROUP], "inner")
        .groupBy(GROUP)
        .agg(
            F.sum(weight).alias("size"),
            F.sum(weight * (value - F.col("mean")) ** 2).alias("squares"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
        )
        .filter(F.col("least") < F.col("most"))
    )
    bandwidth = F.sqrt(F.col("squares") / (F.col("size") - 1)) * F.col("size") ** (
        -1 / 5
    )
    margin = bandwidth * GRID_MARGIN_IN_BANDWIDTHS
    return stats_df.select(
        GROUP,
        "size",
        bandwidth.alias("bandwidth"),
        (F.col("least") - margin).alias("start"),
        ((F.col("most") - F.col("least") + margin * 2) / (num_points - 1)).alias(
            "step"
        ),
    )


def _is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf
