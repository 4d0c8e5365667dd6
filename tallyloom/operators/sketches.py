"""Single-pass approximate aggregations with bounded memory.

Whole-table sketches are merged in two stages so that no single task has to read the sketches of every input split.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyloom.functions.columns import named
from tallyloom.functions.numbers import field_nan_as_null
from tallyloom.operators.reshaping import stack_columns

MERGE_GROUPS = 256

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_PROFILE_PRECISION = 14

# A frequent-items sketch of m counters overcounts by at most 3.5 / m of the rows.
_COUNTERS_PER_ERROR = 8


def estimated_distinct(column: Column | str, precision: int) -> Column:
    """Return an aggregate that estimates the non-null distinct count, with standard error 1.04 / sqrt(2^precision)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, precision))


def approx_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact ``row_count`` and ``null_count``, and a ``distinct_estimate``."""
    partial_aggs = []
    for field in df.schema:
        value = field_nan_as_null(field)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _PROFILE_PRECISION
        )
        partial_aggs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(value).alias("known"),
                sketch.alias("sketch"),
            )
        )
    partial_df = _group_for_merge(df).agg(
        F.count("*").alias("rows"), F.array(*partial_aggs).alias("columns")
    )
    totals_df = (
        partial_df.select("rows", F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - F.col("known")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return names_df.join(totals_df, "column_name", "left").fillna(0)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Find the heavy hitters of each column: ``column_name, frequent_value, estimated_rows, share``.

    Returns every non-null value that occurs in at least ``min_share`` of the rows, and none below ``min_share -
    max_error``. Each estimate is accurate to within ``max_error`` times the total row count.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    num_counters = F.lit(math.ceil(_COUNTERS_PER_ERROR / max_error))
    share_threshold = min_share - max_error / 2
    partial_df = _group_for_merge(df).agg(
        F.count("*").alias("rows"),
        *(
            F.call_function(
                "approx_top_k_accumulate", named(name).cast("string"), num_counters
            ).alias(f"sketch_{i}")
            for i, name in enumerate(columns)
        ),
    )
    sketches = {
        name: {"sketch": F.col(f"sketch_{i}")} for i, name in enumerate(columns)
    }
    totals_df = (
        stack_columns(partial_df, sketches, keep=["rows"])
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
        )
    )
    max_items = F.lit(math.ceil(1 / (min_share - max_error)))
    candidates = F.call_function(
        "approx_top_k_estimate", "sketch", F.least(max_items, num_counters)
    )
    return (
        totals_df.select("column_name", "rows", F.inline(candidates))
        .withColumn("share", F.col("count") / F.col("rows"))
        .filter(F.col("item").isNotNull() & (F.col("share") >= share_threshold))
        .select(
            "column_name",
            F.col("item").alias("frequent_value"),
            F.col("count").alias("estimated_rows"),
            "share",
        )
    )


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_merge_group"
    )
