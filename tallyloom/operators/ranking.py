"""Ranks and running totals over tables or groups of any size.

A window over a whole table, or over a heavily skewed group, runs in a single task. This module instead
range-partitions the rows into sorted, evenly sized slices. Each slice is numbered independently and then offset
by the totals of the preceding slices, which take only one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import Order, named
from tallyloom.functions.numbers import MONEY_TOTAL, percent
from tallyloom.session import materialize

GROUP, SLICE = "_group", "_slice"
TOTAL_BEFORE = "_total_before"
SLICE_TOTAL = "_slice_total"
GROUP_TOTAL = "_group_total"
_SERIAL, _PLACE_SHIFT = "_serial", "_place_shift"


def with_rank(df: DataFrame, order_by: Order, within: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, a consecutive 1-based rank within each group. ``order_by`` must not produce ties."""
    return _with_offsets(df, order_by, within, F.lit(1)).select(
        *map(named, df.columns), _rank_column()
    )


def sort_with_rank(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Rank like ``with_rank`` and order the rows by group and rank, so they can be written without another sort.

    Each slice is shuffled to the partition with the same ID and ranked there.
    """
    sliced_df = sort_into_slices(df, order_by, within)
    # Only a slice's first group can continue from an earlier slice, so at most one row per slice is broadcast.
    offsets_df = compute_slice_offsets(sliced_df, F.lit(1)).filter(
        F.col(TOTAL_BEFORE) > 0
    )
    num_slices = df.sparkSession._jconf.numShufflePartitions()
    partitioned_df = sliced_df.join(
        F.broadcast(offsets_df), [GROUP, SLICE], "left"
    ).repartitionById(num_slices, SLICE)
    rank = F.row_number().over(
        Window.partitionBy(SLICE, GROUP).orderBy(_SERIAL)
    ) + F.zeroifnull(TOTAL_BEFORE)
    return partitioned_df.select(*map(named, df.columns), rank.alias("place"))


def with_cumulative_share(df: DataFrame, amount_col: str, order_by: Order) -> DataFrame:
    """Add the rank ``place``, a money column's running total ``cumulative_<amount_col>`` and ``cumulative_pct``."""
    total_col = f"cumulative_{amount_col}"
    totals_df = _with_offsets(df, order_by, (), named(amount_col)).withColumn(
        total_col, running_total(named(amount_col), order_by).cast(MONEY_TOTAL)
    )
    share = percent(named(total_col), F.col(GROUP_TOTAL))
    return totals_df.select(
        *map(named, df.columns),
        _rank_column(),
        named(total_col),
        share.alias("cumulative_pct"),
    )


def top_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their rank in ``place``. Each task emits at most ``limit`` rows."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).withColumn("place", rank)


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their rank in ``place``."""
    # Up to this threshold, Spark applies the per-group limit in each task before the window shuffle.
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*map(named, within)).orderBy(*order_by)
        ranked_df = df.withColumn("place", F.row_number().over(window))
    else:
        ranked_df = with_rank(df, order_by, within)
    return ranked_df.filter(F.col("place") <= limit).withColumn(
        "place", F.col("place").cast("bigint")
    )


def deterministic_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, taking those with the lowest MD5 of ``<seed>:<key>``.

    The sample is independent of row order and partitioning, and can be reproduced outside Spark.
    """
    sample_hash = F.md5(F.concat(F.lit(f"{seed}:"), named(key).cast("string")))
    return (
        df.withColumn("_ticket", sample_hash)
        .orderBy("_ticket", named(key))
        .limit(size)
        .drop("_ticket")
    )


def group_key(within: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return F.struct(*map(named, within)) if within else F.lit(0)


def sort_into_slices(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Materialize the rows as sorted, evenly sized range partitions, adding the ``GROUP`` and ``SLICE`` columns.

    Spark samples the range boundaries, so they can differ between evaluations. Materializing keeps them stable.
    """
    sort_keys = [*map(named, within), *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    slice_cols = {
        GROUP: group_key(within),
        SLICE: F.spark_partition_id(),
        _SERIAL: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(slice_cols), "slices")


def compute_slice_offsets(sliced_df: DataFrame, weight: Column) -> DataFrame:
    """For each group and slice, sum ``weight`` over the slice, the preceding slices and the whole group."""
    totals_df = sliced_df.groupBy(GROUP, SLICE).agg(
        F.count("*").alias("_rows"),
        F.max(_SERIAL).alias("_last_serial"),
        F.sum(weight).alias(SLICE_TOTAL),
    )
    running_window = Window.partitionBy(GROUP).orderBy(SLICE)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals_df.select(
        GROUP,
        SLICE,
        SLICE_TOTAL,
        (F.sum(SLICE_TOTAL).over(running_window) - F.col(SLICE_TOTAL)).alias(
            TOTAL_BEFORE
        ),
        F.sum(SLICE_TOTAL).over(group_window).alias(GROUP_TOTAL),
        (F.sum("_rows").over(running_window) - F.col("_last_serial")).alias(
            _PLACE_SHIFT
        ),
    )


def running_total(weight: Column, order_by: Order) -> Column:
    """Return the inclusive running total of ``weight`` per group. Requires sliced rows joined to their offsets."""
    slice_window = (
        Window.partitionBy(GROUP, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.col(TOTAL_BEFORE) + F.sum(weight).over(slice_window)


def _with_offsets(
    df: DataFrame, order_by: Order, within: Sequence[str], weight: Column
) -> DataFrame:
    sliced_df = sort_into_slices(df, order_by, within)
    offsets_df = compute_slice_offsets(sliced_df, weight)
    # Ungrouped offsets are safe to broadcast: there is at most one row per shuffle partition.
    return sliced_df.join(
        offsets_df if within else F.broadcast(offsets_df), [GROUP, SLICE]
    )


def _rank_column() -> Column:
    return (F.col(_SERIAL) + F.col(_PLACE_SHIFT)).alias("place")
