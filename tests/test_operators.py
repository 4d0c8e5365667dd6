"""Tests that compare DataFrame operators with pandas, NumPy and plain Python on data with nulls, ties and skew."""

import math
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyloom.functions.numbers import bin_by_upper_edges
from tallyloom.operators import (
    changes,
    distributions,
    integrity,
    profiling,
    quantiles,
    ranking,
    reshaping,
)
from tallyloom.operators.imputation import GroupFill, impute_nulls
from tallyloom.operators.joins import full_outer_join, join_lookup, join_lookups
from tests.support import create_df, collect_sorted_rows

SCHEMA = "id int, team string, value double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    teams = ["hot"] * 5 + ["a", "b", "", None]
    random_rows = [
        (rng.choice(teams), rng.choice([None, 1.0, round(rng.gauss(0, 9), 1)]))
        for _ in range(900)
    ]
    edge_cases = [("single", 4.0), ("blank", None), ("blank", math.nan)]
    return [(row_id, *row) for row_id, row in enumerate(random_rows + edge_cases)]


@pytest.fixture(scope="module")
def table(spread_spark, rows):
    return create_df(spread_spark, SCHEMA, rows).repartition(5, "id")


@pytest.fixture(scope="module")
def local(rows):
    return pd.DataFrame(rows, columns=["id", "team", "value"])


def test_skewed_group_is_split_into_multiple_slices(table):
    sliced_df = ranking.sort_into_slices(table, ["id"], ["team"])
    assert sliced_df.where("team = 'hot'").select(ranking.SLICE).distinct().count() > 1


def test_group_ranks_are_consecutive_across_slices(table, local):
    sorted_pdf = local.dropna(subset="value").sort_values(
        ["value", "id"], ascending=[False, True]
    )
    expected = sorted(
        zip(sorted_pdf.id, sorted_pdf.groupby("team", dropna=False).cumcount() + 1)
    )
    ranked_df = ranking.with_rank(
        table.dropna(subset=["value"]), [F.desc("value"), "id"], ["team"]
    )
    assert collect_sorted_rows(ranked_df.select("id", "place")) == expected


def test_sort_with_rank_orders_by_group_and_rank(table, local):
    by_value_pdf = local.dropna(subset="value").sort_values(
        ["value", "id"], ascending=[False, True]
    )
    sorted_pdf = by_value_pdf.sort_values("team", kind="stable", na_position="first")
    expected = list(
        zip(sorted_pdf.id, sorted_pdf.groupby("team", dropna=False).cumcount() + 1)
    )
    ranked_df = ranking.sort_with_rank(
        table.dropna(subset=["value"]), [F.desc("value"), "id"], ["team"]
    )
    assert list(map(tuple, ranked_df.select("id", "place").collect())) == expected


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_below_and_above_limit_pushdown_threshold(spread_spark, limit):
    df = spread_spark.range(4000).withColumn("parity", F.col("id") % 2)
    top_df = ranking.top_per_group(df, ["parity"], ["id"], limit)
    assert collect_sorted_rows(top_df) == [
        (row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * limit)
    ]


def test_sample_depends_on_seed_but_not_partitioning(table):
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            ranking.deterministic_sample(df, "id", 10, seed).select("id")
        )
        for df, seed in [(table, 1), (table.repartition(3), 1), (table, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert len(set(baseline)) == 10


def test_describe_matches_pandas(table, local):
    expected = local.fillna({"team": "(null)"}).groupby("team").value.describe()
    actual = (
        quantiles.describe(table, "value", ["team"])
        .fillna({"team": "(null)"})
        .toPandas()
        .set_index("team")
    )
    np.testing.assert_allclose(
        actual.loc[expected.index].to_numpy(float), expected.to_numpy(), atol=1e-12
    )


def test_arbitrary_quantiles_match_numpy(table, local):
    probabilities = {f"p{i}": Fraction(i, 7) for i in range(8)}
    actual = quantiles.compute_quantiles(
        table, "value", probabilities=probabilities
    ).first()
    assert [actual[name] for name in probabilities] == pytest.approx(
        np.nanquantile(local.value, np.arange(8) / 7)
    )


def test_equal_values_share_a_quantile_bin(spark):
    df = create_df(spark, "value int", [(value,) for value in (1, 2, 2, 2, 3, 4, 5)])
    bin_label = bin_by_upper_edges(
        F.col("value"),
        quantiles.compute_quantile_edges(df, "value", 3),
        ["low", "medium", "high"],
    )
    assert collect_sorted_rows(df.groupBy(bin_label).count()) == [
        ("high", 2),
        ("low", 4),
        ("medium", 1),
    ]


def test_histogram_matches_numpy(table, local):
    counts, edges = np.histogram(local.value.dropna(), bins=13)
    actual = (
        distributions.compute_histograms(table, ["value"], bins=13)
        .orderBy("slot")
        .toPandas()
    )
    assert list(actual.row_count) == list(counts)
    assert [*actual.low, actual.high.iloc[-1]] == pytest.approx(edges)


@pytest.mark.parametrize("statistic", ["mean", "median"])
def test_imputation_matches_pandas(table, local, statistic):
    expected = local.value.fillna(local.groupby("team").value.transform(statistic))
    imputed_df = impute_nulls(
        profiling.replace_nan_with_null(table),
        [GroupFill("value", statistic, ("team",))],
    )
    np.testing.assert_allclose(
        imputed_df.orderBy("id").toPandas().value, expected, atol=1e-12
    )


def test_margins_match_pandas_pivot_table(table, local):
    expected = (
        local.dropna()
        .assign(third=local.id % 3)
        .pivot_table("value", "team", "third", margins=True)
    )
    non_null_df = table.dropna().withColumn("third", F.col("id") % 3)
    long_df = reshaping.with_margins(non_null_df, "team", "third", mean=F.avg("value"))
    pages = reshaping.pivot_in_pages(
        long_df, "team", "third", "mean", margin="All", page_columns=3
    )
    actual = pd.concat([page.toPandas().set_index("team") for page in pages], axis=1)
    assert list(actual.index) == list(expected.index)
    assert list(actual.columns) == ["0", "1", "2", "All"]
    np.testing.assert_allclose(actual.to_numpy(float), expected.to_numpy(), atol=1e-12)


def test_pivot_disambiguates_column_names_differing_only_in_case(spark):
    long_df = create_df(
        spark,
        "row string, heading string, n int",
        [("r", "A", 1), ("r", "a", 2), ("r", "ROW", 3)],
    )
    (wide_df,) = reshaping.pivot_in_pages(long_df, "row", "heading", "n")
    assert wide_df.first().asDict() == {"row": "r", "A": 1, "ROW (2)": 3, "a (2)": 2}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spread_spark, table, how):
    lookup_df = create_df(
        spread_spark,
        "team string, coach string",
        [("hot", "x"), ("a", None), (None, "y"), ("idle", "z")],
    )
    df = table.select("id", "team")
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["team"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["team"], how))


def test_salting_distributes_hot_key_with_duplicate_rows(spread_spark):
    duplicates_df = spread_spark.range(40_000, numPartitions=40).select(
        F.least("id", F.lit(9)).alias("id")
    )
    joined_df = join_lookup(
        duplicates_df,
        spread_spark.range(10).withColumn("found", F.col("id") >= 0),
        ["id"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id(), "found").count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 20_000


@pytest.mark.parametrize("below", [0, 200])
def test_multiple_lookups_match_plain_joins_with_null_and_duplicate_keys(
    spread_spark, table, below
):
    coaches_df = create_df(
        spread_spark,
        "team string, coach string",
        [("hot", "x"), ("hot", "w"), ("a", None), (None, "y")],
    )
    grades_df = create_df(
        spread_spark,
        "value double, grade string",
        [(1.0, "one"), (None, "none"), (77.0, "idle")],
    )
    df = table.where(F.col("id") < below)
    expected_df = df.join(coaches_df, "team", "left").join(grades_df, "value", "left")
    assert collect_sorted_rows(
        join_lookups(df, {"team": coaches_df, "value": grades_df})
    ) == collect_sorted_rows(expected_df)


def test_hot_key_in_second_lookup_is_distributed_across_partitions(spread_spark):
    skewed_df = spread_spark.range(40_000, numPartitions=4).withColumn(
        "team", F.least("id", F.lit(9))
    )
    teams_df = spread_spark.range(10).select(
        F.col("id").alias("team"), (F.col("id") >= 0).alias("found")
    )
    joined_df = join_lookups(
        skewed_df, {"id": spread_spark.range(10), "team": teams_df}
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id(), "found").count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 20_000


def test_small_lookup_is_broadcast_without_shuffle(spark, capsys):
    join_lookup(spark.range(10**9), spark.range(10), ["id"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_full_outer_join_keeps_unmatched_keys(spark):
    left_df = create_df(spark, "k int, a int", [(1, 10), (2, 20)])
    right_df = create_df(spark, "k int, b int", [(2, 5), (3, 6)])
    assert collect_sorted_rows(full_outer_join([left_df, right_df], ["k"])) == [
        (1, 10, None),
        (2, 20, 5),
        (3, None, 6),
    ]


def test_update_and_delete_skip_rows_with_null_condition(spark):
    target_df = create_df(spark, "id int, n int", [(1, 1), (2, 5), (3, None)])
    is_large = F.col("n") > 2
    updated_df = changes.update_where(
        target_df, is_large, {"n": F.lit(0), "was": F.col("n")}
    )
    assert collect_sorted_rows(updated_df) == [(1, 1, None), (2, 0, 5), (3, None, None)]
    assert collect_sorted_rows(changes.delete_where(target_df, is_large)) == [
        (1, 1),
        (3, None),
    ]


def test_conform_to_schema_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="no column typo"):
        changes.conform_to_schema(
            create_df(spark, "id int, typo int", []), spark.range(0).schema
        )


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_primary_key_rejects_duplicates_and_nulls(spark, keys):
    with pytest.raises(integrity.KeyViolation, match="null or repeated"):
        integrity.require_primary_key(create_df(spark, "id int", zip(keys)), "id")


def test_foreign_key_rejects_orphans_and_allows_nulls(spark):
    foreign_key = integrity.ForeignKey("id", create_df(spark, "id int", [(1,)]))
    foreign_key.require(create_df(spark, "id int", [(1,), (None,)]))
    with pytest.raises(integrity.KeyViolation, match=r"for example \[2\]"):
        foreign_key.require(create_df(spark, "id int", [(2,), (2,)]))


def test_column_names_are_cleaned_by_position_and_by_rule(spark):
    raw_df = create_df(spark, "`Unnamed: 0` int, `first name` string", [])
    assert reshaping.clean_column_names(raw_df, {1: "row_id"}).columns == [
        "row_id",
        "first_name",
    ]


def test_profiling_handles_arbitrary_column_names_and_types(spark):
    df = create_df(
        spark,
        "`a.b` bigint, `count` date, `tag``s` array<int>",
        [(2**60, None, [1]), (2**60 + 1, None, [1])],
    )
    profile_df = profiling.profile(df).select(
        "column_name", "column_type", "distinct_count", "top_value"
    )
    assert collect_sorted_rows(profile_df) == [
        ("a.b", "bigint", 2, None),
        ("count", "date", 0, None),
        ("tag`s", "array<int>", 1, "[1]"),
    ]
    assert collect_sorted_rows(
        profiling.profile_distributions(df).select("column_name", "row_count")
    ) == [("a.b", 2), ("tag`s", 2)]
