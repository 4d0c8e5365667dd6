"""Many-to-one joins against a lookup table with unique keys."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns, map_lookup, named
from tallyloom.operators.sketches import find_frequent_values
from tallyloom.session import estimate_size_bytes, materialize

# Maps the hash of each hot key to its fraction of the rows.
HotKeys = Mapping[int, float]

HOT_KEY_SHARE = 0.005

_SALT_BUCKETS_PER_PARTITION = 8
_SALT = "_salt"
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table that has one row per join key.

    A lookup under Spark's broadcast threshold is broadcast, which avoids shuffling ``df``. A lookup estimated
    to be larger is materialized to get its actual size. If it is still too large, the hot keys of ``df`` are
    salted. Detecting them takes an extra scan of the key columns, so ``df`` should be cheap to compute.
    If ``hot_keys`` is provided, the lookup is assumed too large to broadcast and neither table is inspected.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"how must be one of {', '.join(_LOOKUP_JOIN_TYPES)}, not {how!r}"
        )
    if hot_keys is None:
        lookup_df = _materialize_unless_broadcast(lookup_df)
        if _will_be_broadcast(lookup_df):
            return df.join(lookup_df, list(on), how)
        hot_keys = _find_hot_keys(df, {"key": on})["key"]
    return _salted_join(df, lookup_df, on, how, hot_keys)


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``join_lookup`` for each entry of ``lookups``, which maps a join key to its lookup table.

    All hot keys are detected in one scan up front, because a scan between joins would recompute the earlier joins.
    """
    prepared_lookups = {
        key: _materialize_unless_broadcast(lookup_df)
        for key, lookup_df in lookups.items()
    }
    shuffle_keys = {
        key: [key]
        for key, lookup_df in prepared_lookups.items()
        if not _will_be_broadcast(lookup_df)
    }
    hot_keys = _find_hot_keys(df, shuffle_keys) if shuffle_keys else {}
    for key, lookup_df in prepared_lookups.items():
        df = join_lookup(df, lookup_df, [key], hot_keys=hot_keys.get(key))
    return df


def full_outer_join(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key. An input's columns are null for keys it lacks."""
    return reduce(lambda left, right: left.join(right, list(on), "full_outer"), dfs)


def _will_be_broadcast(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _materialize_unless_broadcast(lookup_df: DataFrame) -> DataFrame:
    return (
        lookup_df if _will_be_broadcast(lookup_df) else materialize(lookup_df, "lookup")
    )


def _key_hash(on: Sequence[str]) -> Column:
    return F.xxhash64(*map(named, on))


def _find_hot_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> dict[str, HotKeys]:
    """Find the hot values of several join keys in one scan. ``keys`` maps each key's name to its columns."""
    hashes_df = df.select(
        *alias_columns({name: _key_hash(on) for name, on in keys.items()})
    )
    # Safe to collect: at most 2 / HOT_KEY_SHARE values are returned per key, regardless of its cardinality.
    rows = find_frequent_values(
        hashes_df, list(keys), HOT_KEY_SHARE, HOT_KEY_SHARE / 2
    ).collect()
    return {
        name: {
            int(row.frequent_value): row.share
            for row in rows
            if row.column_name == name
        }
        for name in keys
    }


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Join with each hot key split into salt buckets in proportion to its share, replicating its lookup row to each.

    Keys below the hot key threshold that are still large for one task are left to AQE's skew join handling.
    """
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    key_hash = _key_hash(on)
    total_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_by_key = {
        key: math.ceil(share * total_buckets) for key, share in hot_keys.items()
    }
    num_buckets = F.when(
        key_hash.isin(*buckets_by_key), map_lookup(key_hash, buckets_by_key)
    ).otherwise(1)
    # Unlike a random salt, this one is deterministic across task retries. Including the partition ID
    # also spreads exact duplicate rows across buckets.
    salt = F.pmod(F.hash(*map(named, df.columns), F.spark_partition_id()), num_buckets)
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return df.withColumn(_SALT, salt).join(replicated_df, [*on, _SALT], how).drop(_SALT)
