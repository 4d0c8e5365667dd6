"""Tests that the approximate jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.cli import JOBS_BY_NAME
from tallyloom.expected_sql import load_expected_sql
from tallyloom.operators.sketches import find_frequent_values
from tests.awkward_tables import payment
from tests.support import collect_sorted_rows, run_sql, write_inputs


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def input_dir(request, data_dir):
    return (
        str(data_dir / request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def table_to_dict(table):
    return dict(zip(*table.to_pydict().values()))


def test_approx_product_buyers(spark, input_dir):
    lines_sql = load_expected_sql("basket_lines")
    exact = table_to_dict(
        run_sql(
            input_dir,
            f"SELECT product_id, count(DISTINCT user_id) AS n FROM ({lines_sql}) GROUP BY ALL HAVING n > 0",
        )
    )
    estimates = dict(JOBS_BY_NAME["approx_product_buyers"](spark, input_dir).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[product] - buyers) <= max(0.05 * buyers, 2)
        for product, buyers in exact.items()
    )


def test_approx_amount_quartiles(spark, input_dir):
    non_null_sql = "SELECT DISTINCT * FROM card_transactions WHERE company_id IS NOT NULL AND amount IS NOT NULL"
    exact = table_to_dict(
        run_sql(
            input_dir,
            f"SELECT company_id, list_sort(list(amount)) FROM ({non_null_sql}) GROUP BY ALL",
        )
    )
    estimates = JOBS_BY_NAME["approx_amount_quartiles"](spark, input_dir).collect()
    assert sorted(row.company_id for row in estimates) == sorted(exact)
    for company, count, *quartiles in estimates:
        amounts = exact[company]
        tolerance = 0.01 * count + 1
        assert count == len(amounts) and quartiles == sorted(quartiles)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_quartiles_preserve_decimal_precision(spark, tmp_path):
    amounts = {"c1": "9999999999999999.99", "c2": "-1234567890123456.78", "c3": "0.10"}
    payments = [
        payment(company, company, amount=amount) for company, amount in amounts.items()
    ]
    estimates_df = JOBS_BY_NAME["approx_amount_quartiles"](
        spark, write_inputs(tmp_path, card_transactions=payments)
    )
    assert collect_sorted_rows(estimates_df) == [
        (company, 1, *[Decimal(amount)] * 3) for company, amount in amounts.items()
    ]


def test_approx_transactions_profile(spark, input_dir):
    columns = run_sql(input_dir, "FROM card_transactions").to_pydict()
    profile = JOBS_BY_NAME["approx_transactions_profile"](spark, input_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(columns)
    for name, row_count, null_count, approx_distinct in profile:
        non_null = [
            value for value in columns[name] if value is not None and value == value
        ]
        assert (row_count, null_count) == (
            len(columns[name]),
            len(columns[name]) - len(non_null),
        )
        assert abs(approx_distinct - len(set(non_null))) <= 0.05 * len(set(non_null))


def test_approx_frequent_values(spark, input_dir):
    table = run_sql(
        input_dir,
        "SELECT company_id, card_id, product_ids, campaign_id FROM card_transactions",
    )
    exact = Counter(
        (name, value)
        for name in table.column_names
        for value in table[name].drop_null().to_pylist()
    )
    estimates = {
        (name, value): count
        for name, value, count in JOBS_BY_NAME["approx_frequent_values"](
            spark, input_dir
        ).collect()
    }
    max_error = 0.001 * table.num_rows
    assert {
        key for key, count in exact.items() if count >= 2 * max_error
    } <= estimates.keys()
    assert all(
        exact[key] >= max_error and abs(count - exact[key]) <= max_error
        for key, count in estimates.items()
    )


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    value = F.when(F.col("id") % 50 == 0, "frequent").when(
        F.col("id") % 101 == 0, "rare"
    )
    df = spark.range(200_000, numPartitions=7).select(
        F.coalesce(value, F.col("id").cast("string")).alias("v")
    )
    [(_, frequent_value, count, share)] = collect_sorted_rows(
        find_frequent_values(df, ["v"], min_share=0.02, max_error=0.01)
    )
    assert (
        frequent_value == "frequent"
        and abs(count - 4000) <= 2000
        and share == count / 200_000
    )
