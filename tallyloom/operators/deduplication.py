"""Deduplicate rows by key.

Uses aggregation instead of window functions to handle skew: with partial aggregation, even a hot key shuffles
only one row per task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import Order, alias_columns, null_as_false, named
from tallyloom.operators.joins import join_lookup


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. Null keys form one group, and nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.min_by, {})


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key, with any per-key ``aggregates`` appended."""
    return _select_row_per_key(df, keys, order_by, F.max_by, aggregates)


def deduplicate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates.

    Unlike ``distinct``, this leaves the result partitioned by the key, so joining on it needs no extra shuffle.
    """
    return _select_row_per_key(df, [key], [F.lit(0)], F.min_by, aggregates)


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    id_columns: Sequence[str],
    flag: str,
) -> DataFrame:
    """Add a ``flag`` column that is true only for each key's first row. ``id_columns`` must be a unique, non-null ID.

    The first rows are joined back on ``id_columns`` instead of the key to avoid a skewed join.
    """
    first_rows_df = df.groupBy(*map(named, keys)).agg(
        F.min_by(F.struct(*map(named, id_columns)), F.struct(*order_by)).alias("_row")
    )
    flagged_df = df.join(
        first_rows_df.select("_row.*", F.lit(True).alias(flag)),
        list(id_columns),
        "left",
    )
    return flagged_df.select(
        *map(named, df.columns), null_as_false(named(flag)).alias(flag)
    )


def flag_duplicate_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a ``flag`` column that is true for every row whose non-null ``key`` occurs more than once."""
    duplicates_df = (
        df.groupBy(named(key)).agg((F.count("*") > 1).alias(flag)).filter(named(flag))
    )
    return join_lookup(df, duplicates_df, [key]).select(
        *map(named, df.columns), null_as_false(named(flag)).alias(flag)
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[Column, Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    payload = F.struct(*(named(name) for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*map(named, keys)).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row"), *alias_columns(aggregates)
    )
    columns = [
        named(name) if name in keys else F.col("_row")[name].alias(name)
        for name in df.columns
    ]
    return aggregated_df.select(*columns, *map(named, aggregates))
