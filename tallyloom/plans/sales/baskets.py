"""Explode payments into basket line items and identify each user's first purchase."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import money_total
from tallyloom.functions.text import matches_whole
from tallyloom.operators.deduplication import (
    first_per_key,
    flag_first,
    deduplicate_by_key,
)


def basket_lines(payments: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``product_ids`` into one row per line item, with ``keep_cols``, ``item_no`` and ``product_id``.

    A product listed twice produces two rows. Invalid IDs are dropped without renumbering the remaining items.
    """
    tokens = payments.select(
        *keep_cols, F.posexplode(F.split("product_ids", ",")).alias("index", "piece")
    )
    trimmed_id = F.trim("piece")
    return tokens.filter(matches_whole(trimmed_id, r"\d{1,18}")).select(
        *keep_cols,
        (F.col("index") + 1).alias("item_no"),
        trimmed_id.try_cast("bigint").alias("product_id")
    )


def aggregate_by_product_month(transactions: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``basket_revenue`` by product and month; undated line items have a null month.

    Basket revenue attributes the full payment amount to each of its line items.
    """
    line_items = basket_lines(
        transactions.withColumn("paid_month", month_start("paid_at")),
        "paid_month",
        "amount",
    )
    return line_items.groupBy("product_id", "paid_month").agg(
        F.count("*").alias("line_count"), money_total("amount").alias("basket_revenue")
    )


def first_purchases(raw_transactions: DataFrame) -> DataFrame:
    """Return each user's first payment. The input may contain duplicates and may be a streaming DataFrame."""
    purchases = _drop_null_users(raw_transactions).select(
        "user_id", "transaction_id", "paid_at", "product_ids"
    )
    return first_per_key(purchases, ["user_id"], _purchase_order())


def first_purchase_flags(raw_transactions: DataFrame) -> DataFrame:
    """Return deduplicated payments with a non-null user, with ``is_first`` true for exactly one per user."""
    payments = deduplicate_by_key(
        _drop_null_users(raw_transactions).select(
            "transaction_id", "user_id", "paid_at"
        ),
        "transaction_id",
    )
    return flag_first(
        payments, ["user_id"], _purchase_order(), ["transaction_id"], "is_first"
    ).drop("paid_at")


def _drop_null_users(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("user_id").isNotNull())


def _purchase_order() -> list[Column | str]:
    """Return the sort keys: ``paid_at`` ascending with nulls last, then ``transaction_id`` as a tie-breaker."""
    return [F.col("paid_at").isNull(), "paid_at", "transaction_id"]
