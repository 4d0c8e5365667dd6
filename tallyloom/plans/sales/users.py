"""User cohort retention and purchase recency."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import category_position
from tallyloom.functions.dates import month_start
from tallyloom.functions.numbers import bin_by_lower_edges, money_total

AS_OF = date(2025, 1, 1)

# Lower bound of each bucket, in days since the last purchase.
RECENCY_BUCKETS = {
    "1-30": 1,
    "31-90": 31,
    "91-180": 91,
    "181-365": 181,
    "366-730": 366,
    "731+": 731,
}
NEVER_PURCHASED = "never"


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active users, retention and revenue per cohort, defined by the month of first purchase."""
    valid_transactions = transactions.dropna(subset=["user_id", "paid_at"])
    monthly_spend = valid_transactions.groupBy(
        "user_id", month_start("paid_at").alias("month")
    ).agg(money_total("amount").alias("spent"))
    # Both windows have one row per month in each partition, regardless of transaction volume.
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        monthly_spend.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"), money_total("spent").alias("revenue"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_users",
            "active_users",
            "retention",
            "revenue",
        )
    )


def purchase_recency(
    transactions: DataFrame, cardholders: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute the purchase count and recency of every buyer and cardholder, using purchases before ``as_of``."""
    purchases = transactions.dropna(subset=["user_id"]).filter(
        F.col("paid_at") < F.lit(as_of).cast("timestamp_ntz")
    )
    buyers = purchases.groupBy("user_id").agg(
        F.count("*").alias("purchases"), F.max("paid_at").alias("last_paid_at")
    )
    users = (
        cardholders.select("user_id")
        .join(buyers, "user_id", "full_outer")
        .fillna({"purchases": 0})
    )
    return users.withColumn(
        "days_since", F.datediff(F.lit(as_of), F.to_date("last_paid_at"))
    )


def recency_distribution(recency: DataFrame) -> DataFrame:
    """Count users and purchases per recency bucket, most recent first."""
    bucket = F.coalesce(
        bin_by_lower_edges(F.col("days_since"), RECENCY_BUCKETS), F.lit(NEVER_PURCHASED)
    ).alias("days_band")
    counts = recency.groupBy(bucket).agg(
        F.count("*").alias("users"), F.sum("purchases").alias("purchases")
    )
    return counts.orderBy(
        category_position(F.col("days_band"), [*RECENCY_BUCKETS, NEVER_PURCHASED])
    )
