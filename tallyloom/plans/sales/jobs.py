"""Entry points for the sales analyses.

All analyses include declined payments and negative amounts. Duplicate records of a payment are counted once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.dates import calendar_parts
from tallyloom.operators.imputation import Statistic
from tallyloom.plans.report_runs import Report, ReportRun
from tallyloom.plans.sales import baskets, products, revenue, users
from tallyloom.session import materialize
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import (
    read_raw_transactions,
    read_table,
    read_transactions,
)


def sales_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the overall payment count, revenue and mean amount for reconciling other reports."""
    return revenue.totals(read_transactions(spark, input_dir, "amount"))


def payment_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add year, month, day of week and hour to each payment for slicing in downstream tools."""
    return read_transactions(spark, input_dir, "paid_at").withColumns(
        calendar_parts("paid_at")
    )


def monthly_transaction_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count payments by month to show the trend over time."""
    return revenue.monthly_counts(read_transactions(spark, input_dir, "paid_at"))


def weekday_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count payments by day of week."""
    return revenue.weekday_counts(read_transactions(spark, input_dir, "paid_at"))


def top_users_by_revenue(
    spark: SparkSession, input_dir: str, *, users: int = revenue.TOP_USERS
) -> DataFrame:
    """Return the users with the highest total spend."""
    return revenue.top_users(
        read_transactions(spark, input_dir, "user_id", "amount"), users
    )


def user_revenue_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all users by revenue with a cumulative percentage to measure revenue concentration."""
    return revenue.user_concentration(
        read_transactions(spark, input_dir, "user_id", "amount")
    )


def country_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank seller countries by revenue with a cumulative percentage to measure revenue concentration."""
    transactions = read_transactions(spark, input_dir, "company_id", "amount")
    return revenue.country_concentration(
        transactions, read_table(spark, input_dir, "companies")
    )


def seasonality_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot revenue into one row per year and one column per month to show seasonality."""
    return revenue.seasonality_pivot(
        read_transactions(spark, input_dir, "paid_at", "amount")
    )


def seasonality_heat(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each month's revenue against the same month of other years, for use in a heat map."""
    return revenue.seasonality_heat(
        read_transactions(spark, input_dir, "paid_at", "amount")
    )


def amount_box_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for accepted and declined amounts by hour of day."""
    return revenue.amount_box_by_hour(
        read_transactions(spark, input_dir, "paid_at", "declined", "amount")
    )


def amount_density_by_hour(
    spark: SparkSession, input_dir: str, *, points: int = revenue.DENSITY_POINTS
) -> DataFrame:
    """Estimate the density of accepted and declined amounts by hour of day, for use in a violin plot."""
    return revenue.amount_density_by_hour(
        read_transactions(spark, input_dir, "paid_at", "declined", "amount"), points
    )


def approx_amount_quartiles(
    spark: SparkSession,
    input_dir: str,
    *,
    rank_error: float = revenue.QUANTILE_RANK_ERROR
) -> DataFrame:
    """Estimate the quartiles of every seller's amounts, without sorting them."""
    return revenue.estimate_quartiles(
        read_transactions(spark, input_dir, "company_id", "amount"), rank_error
    )


def basket_bridge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``basket_bridge``, which links payments to products with one row per line item."""
    line_items = baskets.basket_lines(
        read_transactions(spark, input_dir, "product_ids"), "transaction_id"
    )
    return Outputs(spark, output_dir).table("basket_bridge").replace(line_items)


def first_purchase_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each user's first payment to distinguish new users from returning users."""
    return baskets.first_purchase_flags(read_raw_transactions(spark, input_dir))


def user_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute retention by monthly acquisition cohort to show how much revenue comes from returning users."""
    return users.cohort_retention(
        read_transactions(spark, input_dir, "user_id", "paid_at", "amount")
    )


def user_purchase_recency(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = users.AS_OF
) -> DataFrame:
    """Write each user's last purchase to ``purchase_recency`` to identify lapsed users.

    Also writes ``recency_distribution``, which counts users by time since their last purchase.
    """
    outputs = Outputs(spark, output_dir)
    transactions = read_transactions(spark, input_dir, "user_id", "paid_at")
    recency = users.purchase_recency(
        transactions, read_table(spark, input_dir, "cardholders", "user_id"), as_of
    )
    stored_recency = outputs.table("purchase_recency").replace(recency)
    outputs.table("recency_distribution").replace(
        users.recency_distribution(stored_recency)
    )
    return stored_recency


def product_revenue_top(
    spark: SparkSession, input_dir: str, *, top: int = products.TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue at list price."""
    line_items = baskets.basket_lines(
        read_transactions(spark, input_dir, "product_ids")
    ).withColumn("line_count", F.lit(1))
    return products.top_by_list_revenue(
        line_items, read_table(spark, input_dir, "products"), top
    ).drop("list_price")


def top_product_monthly_spread(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    top: int = products.TOP_PRODUCTS
) -> DataFrame:
    """Compute the spread of monthly revenue for the top products. Writes ``top_product_monthly_revenue``."""
    product_months = materialize(
        _read_product_months(spark, input_dir), "product-months"
    )
    top_products = products.top_by_list_revenue(
        product_months, read_table(spark, input_dir, "products"), top
    )
    return _build_monthly_spread(
        Outputs(spark, output_dir), product_months, top_products
    )


def top_product_monthly_revenue(
    spark: SparkSession, input_dir: str, *, top: int = products.TOP_PRODUCTS
) -> DataFrame:
    """Compute monthly revenue at list price for the top products."""
    product_months = materialize(
        _read_product_months(spark, input_dir), "product-months"
    )
    top_products = products.top_by_list_revenue(
        product_months, read_table(spark, input_dir, "products"), top
    )
    return products.monthly_list_revenue(product_months, top_products)


def product_revenue_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each product's revenue at list price to its basket revenue, including unsold and uncatalogued ones."""
    return products.compare_revenue(
        _read_product_months(spark, input_dir), read_table(spark, input_dir, "products")
    )


def product_acquisition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each product's revenue, monthly revenue standard deviation and number of new users acquired."""
    return products.compute_acquisition_metrics(
        _read_product_months(spark, input_dir), read_raw_transactions(spark, input_dir)
    )


def approx_product_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct buyer count per product, cheaply enough for frequent refreshes."""
    return products.estimate_distinct_buyers(read_raw_transactions(spark, input_dir))


def product_typology(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    centre: Statistic = "mean"
) -> DataFrame:
    """Classify products into four types by whether their revenue and new user count exceed the ``centre`` statistic.

    Writes ``typology_thresholds`` and ``typology_counts``.
    """
    product_metrics = materialize(product_acquisition(spark, input_dir), "products")
    return _build_typology(Outputs(spark, output_dir), product_metrics, centre)


def product_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group products into four k-means clusters, as an alternative to fixed thresholds.

    Cluster 1 has the highest mean revenue. Writes the cluster sizes and centroids to ``product_cluster_centres``.
    """
    clustered = products.cluster_products(
        materialize(product_acquisition(spark, input_dir), "products")
    )
    summary = (
        Outputs(spark, output_dir)
        .table("product_cluster_centres")
        .replace(products.summarize_clusters(clustered))
    )
    assignments = clustered.join(summary.select("cluster", "cluster_no"), "cluster")
    return assignments.select("product_id", "basket_revenue", "cluster_no")


def sales_report_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sales analyses, each to its own folder, and return their manifest.

    Rerunning with the same ``output_dir`` builds only the unfinished reports.
    """
    companies = read_table(spark, input_dir, "companies")
    catalog = read_table(spark, input_dir, "products")
    transactions = read_transactions(
        spark,
        input_dir,
        "company_id",
        "user_id",
        "paid_at",
        "amount",
        "declined",
        "product_ids",
    )
    run = ReportRun(spark, output_dir, job="sales_report_run", input_dir=input_dir)
    facts = run.shared("transactions", lambda: transactions)
    product_months = run.shared(
        "product_months", lambda: baskets.aggregate_by_product_month(facts)
    )
    product_metrics = run.shared(
        "product_measures",
        lambda: products.compute_acquisition_metrics(product_months, facts),
    )
    top_products = products.top_by_list_revenue(product_months, catalog)
    return run.write(
        [
            Report(
                "monthly_transaction_counts",
                "transactions",
                lambda: revenue.monthly_counts(facts),
            ),
            Report("top_users_by_revenue", "revenue", lambda: revenue.top_users(facts)),
            Report(
                "amount_box_by_hour",
                "outliers",
                lambda: revenue.amount_box_by_hour(facts),
            ),
            Report(
                "weekday_activity",
                "transactions",
                lambda: revenue.weekday_counts(facts),
            ),
            Report(
                "country_concentration",
                "revenue",
                lambda: revenue.country_concentration(facts, companies),
            ),
            Report(
                "seasonality_pivot", "m12", lambda: revenue.seasonality_pivot(facts)
            ),
            Report(
                "product_revenue_top",
                "list_revenue",
                lambda: top_products.drop("list_price"),
            ),
            Report(
                "top_product_monthly_spread",
                "month_count",
                lambda: _build_monthly_spread(
                    run.outputs, product_months, top_products
                ),
            ),
            Report("product_acquisition", "buyers", lambda: product_metrics),
            Report(
                "product_typology",
                "basket_revenue",
                lambda: _build_typology(run.outputs, product_metrics, "mean"),
            ),
        ]
    )


def _read_product_months(spark: SparkSession, input_dir: str) -> DataFrame:
    return baskets.aggregate_by_product_month(
        read_transactions(spark, input_dir, "paid_at", "amount", "product_ids")
    )


def _build_monthly_spread(
    outputs: Outputs, product_months: DataFrame, top_products: DataFrame
) -> DataFrame:
    monthly_revenue = outputs.table("top_product_monthly_revenue").replace(
        products.monthly_list_revenue(product_months, top_products)
    )
    return products.monthly_spread(monthly_revenue)


def _build_typology(
    outputs: Outputs, product_metrics: DataFrame, centre: Statistic
) -> DataFrame:
    thresholds = outputs.table("typology_thresholds").replace(
        products.typology_thresholds(product_metrics, centre)
    )
    classified = products.typology(product_metrics, thresholds)
    outputs.table("typology_counts").replace(
        classified.groupBy("typology").agg(F.count("*").alias("products"))
    )
    return classified
