"""Business reports on payments, companies and users.

``transactions`` has one row per payment. ``deliveries`` may contain duplicates; a report uses it when duplicates
cannot affect the result, or when it is cheaper to deduplicate after filtering. Payments are aggregated to one row
per join key before joining a dimension, so a high-volume seller does not skew the join.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import any_of
from tallyloom.functions.numbers import (
    MONEY,
    money_total,
    rounded_quotient,
    unrounded_mean,
)
from tallyloom.functions.text import equals_ignoring_case, like_ignoring_case
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import top_rows
from tallyloom.session import materialize

COUNTRY = "Germany"
COMPANY_NAME = "Quorvane Market Ltd"
FREQUENT_THRESHOLD = 80
HIGH_VOLUME_THRESHOLD = 400
TOP_DAYS = 5
LOW_AMOUNT = Decimal(350)
HIGH_AMOUNT = Decimal(400)
REPORT_DATES = (date(2015, 4, 19), date(2018, 7, 20), date(2024, 3, 13))

SUMMARY_COLUMNS = ("transaction_id", "company_id", "paid_at", "amount")


def selling_countries(deliveries: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the sorted distinct countries of companies with sales, with the non-null country count on each row."""
    countries = (
        companies.join(_distinct_sellers(deliveries), "company_id", "left_semi")
        .select("country")
        .distinct()
    )
    with_count = countries.withColumn(
        "country_count", countries.agg(F.count("country")).scalar()
    )
    return with_count.orderBy(F.asc_nulls_first("country"))


def inactive_companies(deliveries: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the companies with no payments."""
    return companies.join(
        _distinct_sellers(deliveries), "company_id", "left_anti"
    ).select("company_id", "company_name")


def top_company_by_average(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the company name with the highest rounded mean amount. Companies that share a name are grouped together."""
    return (
        _amount_totals(transactions.filter(F.col("amount").isNotNull()), "company_id")
        .join(companies, "company_id")
        .groupBy("company_name")
        .agg(_pooled_mean())
        .orderBy(F.desc("mean_amount"), F.asc_nulls_last("company_name"))
        .limit(1)
    )


def transactions_of_country(
    deliveries: DataFrame, companies: DataFrame, country: str = COUNTRY
) -> DataFrame:
    """Return the ids of payments to companies in ``country``, ignoring ASCII case."""
    company_ids = companies.filter(
        equals_ignoring_case(F.col("country"), country)
    ).select("company_id")
    sales = join_lookup(
        deliveries.select("transaction_id", "company_id"),
        company_ids,
        ["company_id"],
        "left_semi",
    )
    return sales.select("transaction_id").distinct()


def companies_above_average(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the companies whose largest payment exceeds the mean of all payments. Both are computed in one scan."""
    totals = materialize(_amount_totals(transactions, "company_id"), "company-totals")
    overall = totals.agg(
        F.struct(F.sum("amount_sum").alias("total"), F.sum("amounts").alias("size"))
    ).scalar()
    # Multiplying instead of dividing keeps the comparison with the mean exact.
    above_average = totals.filter(F.col("largest") * overall["size"] > overall["total"])
    return companies.join(above_average, "company_id", "left_semi").select(
        "company_id", "company_name"
    )


def frequent_users(
    transactions: DataFrame, cardholders: DataFrame, above: int = FREQUENT_THRESHOLD
) -> DataFrame:
    """Return the users in ``cardholders`` with more than ``above`` payments."""
    frequent = _count_transactions(transactions, "user_id").filter(
        F.col("transactions") > above
    )
    return cardholders.join(frequent, "user_id").select(
        "user_id", "first_name", "surname", "transactions"
    )


def average_amount_by_iban(
    deliveries: DataFrame,
    companies: DataFrame,
    cards: DataFrame,
    company_name: str = COMPANY_NAME,
) -> DataFrame:
    """Return the rounded mean amount per payer IBAN for each company named ``company_name``."""
    matching_companies = companies.filter(
        equals_ignoring_case(F.col("company_name"), company_name)
    )
    payments = deliveries.select("transaction_id", "company_id", "card_id", "amount")
    sales = join_lookup(
        payments,
        matching_companies.select("company_id", "company_name"),
        ["company_id"],
        "inner",
    ).distinct()
    return (
        _amount_totals(sales, "company_id", "company_name", "card_id")
        .join(cards.select("card_id", "iban"), "card_id")
        .groupBy("company_id", "iban", "company_name")
        .agg(_pooled_mean())
        .orderBy(F.desc_nulls_last("mean_amount"), "company_id", "iban")
    )


def top_days_by_revenue(transactions: DataFrame, num_days: int = TOP_DAYS) -> DataFrame:
    """Return the dates with the highest revenue, breaking ties by earliest date."""
    daily_revenue = (
        transactions.filter(F.col("paid_at").isNotNull() & F.col("amount").isNotNull())
        .groupBy(F.to_date("paid_at").alias("paid_on"))
        .agg(money_total("amount").alias("revenue"))
    )
    return top_rows(daily_revenue, [F.desc("revenue"), "paid_on"], num_days)


def amounts_in_range_on_dates(
    deliveries: DataFrame,
    companies: DataFrame,
    above: Decimal = LOW_AMOUNT,
    below: Decimal = HIGH_AMOUNT,
    dates: Sequence[date] = REPORT_DATES,
) -> DataFrame:
    """Return the sales on ``dates`` with an amount strictly between ``above`` and ``below``, largest first."""
    day_starts = [F.lit(day).cast("timestamp_ntz") for day in dates]
    paid_at = F.col("paid_at")
    one_day = F.expr("INTERVAL 1 DAY")
    sales = (
        deliveries.filter(
            any_of(
                (paid_at >= day_start) & (paid_at < day_start + one_day)
                for day_start in day_starts
            )
        )
        .filter((F.col("amount") > above) & (F.col("amount") < below))
        .select(
            "transaction_id",
            "company_id",
            F.to_date("paid_at").alias("paid_on"),
            "amount",
        )
        .distinct()
    )
    return (
        join_lookup(
            sales,
            companies.select("company_id", "company_name", "phone", "country"),
            ["company_id"],
            "inner",
        )
        .select(
            "transaction_id", "company_name", "phone", "country", "paid_on", "amount"
        )
        .orderBy(F.desc("amount"), "transaction_id")
    )


def company_volume_class(
    transactions: DataFrame,
    companies: DataFrame,
    threshold: int = HIGH_VOLUME_THRESHOLD,
) -> DataFrame:
    """Return the payment count and volume class of each known company with sales, highest count first."""
    return (
        _count_transactions(transactions, "company_id")
        .join(companies, "company_id", "left_semi")
        .withColumn("volume_class", volume_class(F.col("transactions"), threshold))
        .orderBy(F.desc("transactions"), "company_id")
    )


def volume_class(
    transactions: Column, threshold: int = HIGH_VOLUME_THRESHOLD
) -> Column:
    """Return a label indicating whether a company has at least ``threshold`` payments."""
    return F.when(transactions >= threshold, f"Igual o més de {threshold}").otherwise(
        f"Menys de {threshold}"
    )


def marketing_contacts(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the contact details and unrounded mean payment amount of each company with sales."""
    mean_amounts = transactions.groupBy("company_id").agg(
        unrounded_mean("amount").alias("mean_amount")
    )
    return companies.join(mean_amounts, "company_id").select(
        "company_id", "company_name", "phone", "country", "mean_amount"
    )


def search_by_id(deliveries: DataFrame, pattern: str) -> DataFrame:
    """Return the payments whose id matches a ``LIKE`` pattern, ignoring ASCII case."""
    return (
        deliveries.filter(like_ignoring_case(F.col("transaction_id"), pattern))
        .select(*SUMMARY_COLUMNS)
        .distinct()
    )


def _distinct_sellers(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("company_id").distinct()


def _count_transactions(transactions: DataFrame, key: str) -> DataFrame:
    return transactions.groupBy(key).agg(F.count("*").alias("transactions"))


def _amount_totals(transactions: DataFrame, *keys: str) -> DataFrame:
    return transactions.groupBy(*keys).agg(
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amounts"),
        F.max("amount").alias("largest"),
    )


def _pooled_mean() -> Column:
    mean = rounded_quotient(F.sum("amount_sum"), F.sum("amounts"), half_even=False)
    return mean.cast(MONEY).alias("mean_amount")
