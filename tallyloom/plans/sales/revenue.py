"""Revenue and activity metrics by time, user and country. ``transactions`` has one row per payment."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import day_name, iso_day_of_week, month_start
from tallyloom.functions.numbers import money_total, unrounded_mean
from tallyloom.operators.distributions import estimate_kernel_density, with_intensity
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.quantiles import (
    QUARTILES,
    compute_box_stats,
    compute_quantiles,
)
from tallyloom.operators.ranking import top_rows, with_cumulative_share
from tallyloom.session import materialize

TOP_USERS = 15
DENSITY_POINTS = 100
NEGLIGIBLE_DENSITY = 1e-12
QUANTILE_RANK_ERROR = 0.002

_MAX_SAFE_DOUBLE_AMOUNT = Decimal("9999999999999.99")
_MONTHS = range(1, 13)
_HOUR_AND_OUTCOME = ("paid_hour", "declined")


def totals(transactions: DataFrame) -> DataFrame:
    """Return a single row with the transaction count, total revenue and mean amount."""
    return transactions.agg(
        F.count("*").alias("transactions"),
        money_total("amount").alias("revenue"),
        unrounded_mean("amount").alias("mean_amount"),
    )


def monthly_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per month in chronological order, omitting months with no transactions."""
    by_month = _drop_undated(transactions).groupBy(
        month_start("paid_at").alias("paid_month")
    )
    return by_month.agg(F.count("*").alias("transactions")).orderBy("paid_month")


def weekday_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per day of the week, starting with Monday."""
    counts = (
        _drop_undated(transactions)
        .groupBy(iso_day_of_week("paid_at").alias("day_no"))
        .count()
    )
    name = day_name(F.col("day_no"))
    return counts.select(
        "day_no", name.alias("day_name"), F.col("count").alias("transactions")
    ).orderBy("day_no")


def top_users(transactions: DataFrame, limit: int = TOP_USERS) -> DataFrame:
    """Return the top ``limit`` users by revenue."""
    return top_rows(_user_revenue(transactions), [F.desc("revenue"), "user_id"], limit)


def user_concentration(transactions: DataFrame) -> DataFrame:
    """Rank all users by revenue and add the cumulative revenue and share."""
    return with_cumulative_share(
        _user_revenue(transactions), "revenue", [F.desc("revenue"), "user_id"]
    )


def country_concentration(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank seller countries by revenue and add the cumulative share."""
    by_country = (
        transactions.groupBy("company_id")
        .agg(money_total("amount").alias("revenue"))
        .join(companies.filter(F.col("country").isNotNull()), "company_id")
        .groupBy("country")
        .agg(money_total("revenue").alias("revenue"))
    )
    ranked = with_cumulative_share(
        by_country, "revenue", [F.desc("revenue"), "country"]
    )
    return ranked.drop("cumulative_revenue").orderBy("place")


def seasonality_pivot(transactions: DataFrame) -> DataFrame:
    """Pivot revenue to one row per year and one column per month. Months with no transactions are null."""
    month_columns = [
        F.max(F.when(F.col("month_no") == month, F.col("revenue"))).alias(
            f"m{month:02d}"
        )
        for month in _MONTHS
    ]
    return (
        _monthly_revenue(transactions)
        .groupBy("paid_year")
        .agg(*month_columns)
        .orderBy("paid_year")
    )


def seasonality_heat(transactions: DataFrame) -> DataFrame:
    """Min-max scale the revenue of each calendar month across years."""
    return with_intensity(
        materialize(_monthly_revenue(transactions), "months"),
        "revenue",
        within=["month_no"],
    )


def amount_box_by_hour(transactions: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outliers of the amount by hour of day and payment outcome."""
    box_stats = compute_box_stats(
        _with_paid_hour(transactions), "amount", _HOUR_AND_OUTCOME
    )
    return box_stats.withColumnRenamed("value_count", "transactions")


def amount_density_by_hour(
    transactions: DataFrame, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a kernel density estimate of the amount by hour of day and payment outcome."""
    curves = estimate_kernel_density(
        _with_paid_hour(transactions), "amount", _HOUR_AND_OUTCOME, num_points
    )
    density = F.when(F.col("density") < NEGLIGIBLE_DENSITY, 0.0).otherwise(
        F.col("density")
    )
    return curves.withColumnRenamed("grid_value", "grid_amount").withColumn(
        "density", density
    )


def estimate_quartiles(
    transactions: DataFrame, rank_error: float = QUANTILE_RANK_ERROR
) -> DataFrame:
    """Estimate amount quartiles per seller using a bounded-size quantile sketch.

    Each estimate is one of the seller's observed amounts, with a relative rank error of at most ``rank_error``.
    The sketch stores doubles, so the rare seller with an amount beyond double precision falls back to exact quartiles.
    """
    amount = F.col("amount")
    sales = transactions.filter(F.col("company_id").isNotNull() & amount.isNotNull())
    summaries = sales.groupBy("company_id").agg(
        F.count("*").alias("amount_count"),
        F.percentile_approx(
            amount, list(map(float, QUARTILES.values())), round(1 / rank_error)
        ).alias("quartiles"),
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    estimates = summaries.select("company_id", "amount_count", *quartiles)
    fallback_sellers = (
        sales.filter(~amount.between(-_MAX_SAFE_DOUBLE_AMOUNT, _MAX_SAFE_DOUBLE_AMOUNT))
        .select("company_id")
        .distinct()
    )
    if fallback_sellers.isEmpty():
        return estimates
    exact_quartiles = compute_quantiles(
        join_lookup(sales, fallback_sellers, ["company_id"], "left_semi"),
        "amount",
        ["company_id"],
        interpolate=False,
    )
    return estimates.join(fallback_sellers, "company_id", "left_anti").union(
        exact_quartiles
    )


def _drop_undated(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("paid_at").isNotNull())


def _with_paid_hour(transactions: DataFrame) -> DataFrame:
    return (
        _drop_undated(transactions)
        .filter(F.col("declined").isNotNull())
        .withColumn("paid_hour", F.hour("paid_at"))
    )


def _user_revenue(transactions: DataFrame) -> DataFrame:
    user_transactions = transactions.filter(F.col("user_id").isNotNull())
    return user_transactions.groupBy("user_id").agg(
        money_total("amount").alias("revenue")
    )


def _monthly_revenue(transactions: DataFrame) -> DataFrame:
    by_month = _drop_undated(transactions).groupBy(
        F.year("paid_at").alias("paid_year"), F.month("paid_at").alias("month_no")
    )
    return by_month.agg(money_total("amount").alias("revenue"))
