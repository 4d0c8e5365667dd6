"""Product performance metrics: revenue, revenue variability and user acquisition.

``product_months`` is the output of ``baskets.aggregate_by_product_month``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    percent,
    rounded_quotient,
)
from tallyloom.functions.parsing import parse_price
from tallyloom.operators.clustering import with_cluster, with_standardized_point
from tallyloom.operators.imputation import Statistic
from tallyloom.operators.joins import full_outer_join
from tallyloom.operators.quantiles import compute_box_stats, compute_medians
from tallyloom.operators.ranking import top_rows
from tallyloom.operators.reshaping import stack_columns
from tallyloom.operators.sketches import estimated_distinct
from tallyloom.plans.sales.baskets import basket_lines, first_purchases
from tallyloom.session import materialize

TOP_PRODUCTS = 15
TYPOLOGY_MEASURES = ("basket_revenue", "new_users")
CLUSTER_MEASURES = ("basket_revenue", "monthly_std", "new_users", "new_user_pct")

# Product type labels, keyed by (high revenue, high new user count).
TYPOLOGIES = {
    (True, True): "Captador",
    (True, False): "Recurrent",
    (False, True): "Emergent",
    (False, False): "Estancat",
}

# HyperLogLog with 2^13 registers has a standard error of 1.2%.
BUYER_SKETCH_PRECISION = 13


def top_by_list_revenue(
    product_months: DataFrame, catalog: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the ``top_n`` products by revenue at list price, excluding those without a parseable price."""
    revenue = (
        _parse_list_prices(catalog)
        .filter(F.col("list_price").isNotNull())
        .join(
            product_months.groupBy("product_id").agg(
                F.sum("line_count").alias("line_count")
            ),
            "product_id",
        )
        .withColumn("list_revenue", _list_revenue())
    )
    return top_rows(revenue, [F.desc("list_revenue"), "product_id"], top_n)


def monthly_list_revenue(
    product_months: DataFrame, top_products: DataFrame
) -> DataFrame:
    """Compute monthly revenue at list price for the products from ``top_by_list_revenue``, excluding null months."""
    dated_sales = product_months.filter(F.col("paid_month").isNotNull())
    priced_sales = dated_sales.join(
        top_products.select("product_id", "list_price"), "product_id"
    )
    return priced_sales.select(
        "product_id", "paid_month", _list_revenue().alias("list_revenue")
    )


def monthly_spread(monthly_revenue: DataFrame) -> DataFrame:
    """Compute box plot statistics per product from the output of ``monthly_list_revenue``."""
    return compute_box_stats(
        monthly_revenue, "list_revenue", ["product_id"]
    ).withColumnRenamed("value_count", "month_count")


def compare_revenue(product_months: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return list and basket revenue for every sold or catalogued product, with nulls where the join has no match."""
    product_sales = product_months.groupBy("product_id").agg(
        F.sum("line_count").alias("line_count"),
        money_total("basket_revenue").alias("basket_revenue"),
    )
    return full_outer_join(
        [_parse_list_prices(catalog), product_sales], ["product_id"]
    ).withColumn("list_revenue", _list_revenue())


def compute_acquisition_metrics(
    product_months: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Compute revenue, its monthly standard deviation, buyer count and new user count per product.

    New users are buyers whose first payment included the product. Each metric is aggregated separately and then
    joined on ``product_id``, which avoids joining payments to their line items or users.
    """
    stddev = F.stddev_samp(
        F.when(F.col("paid_month").isNotNull(), F.col("basket_revenue"))
    )
    # Cast to a higher-scale decimal first to remove floating-point noise that could break an exact rounding tie.
    rounded_stddev = F.bround(stddev.cast(DecimalType(35, 9)), 2).cast(MONEY_TOTAL)
    revenue = product_months.groupBy("product_id").agg(
        money_total("basket_revenue").alias("basket_revenue"),
        rounded_stddev.alias("monthly_std"),
    )
    metric_dfs = [
        revenue,
        _count_users(raw_transactions, "buyers"),
        _count_users(first_purchases(raw_transactions), "new_users"),
    ]
    product_metrics = full_outer_join(metric_dfs, ["product_id"]).fillna(
        {"buyers": 0, "new_users": 0}
    )
    return product_metrics.withColumn(
        "new_user_pct", percent(F.col("new_users"), F.col("buyers"))
    )


def estimate_distinct_buyers(raw_transactions: DataFrame) -> DataFrame:
    """Estimate the distinct buyer count per product. Only HyperLogLog sketches are shuffled."""
    line_items = basket_lines(
        raw_transactions.filter(F.col("user_id").isNotNull()), "user_id"
    )
    return line_items.groupBy("product_id").agg(
        estimated_distinct("user_id", BUYER_SKETCH_PRECISION).alias("buyers")
    )


def typology_thresholds(
    product_metrics: DataFrame, statistic: Statistic = "mean"
) -> DataFrame:
    """Compute the ``threshold`` for each typology measure, above which a product is classified as high."""
    values = stack_columns(
        product_metrics,
        {name: {"value": F.col(name).cast(MONEY_TOTAL)} for name in TYPOLOGY_MEASURES},
        label="measure",
    )
    if statistic == "median":
        return compute_medians(values, "value", ["measure"], "threshold").drop(
            "value_count"
        )
    mean = rounded_quotient(F.sum("value"), F.count("value"), half_even=True)
    return values.groupBy("measure").agg(mean.alias("threshold"))


def typology(product_metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Classify each product from ``compute_acquisition_metrics`` into one of four types."""
    high_revenue, high_acquisition = (
        F.col(name)
        > thresholds.filter(F.col("measure") == name).select("threshold").scalar()
        for name in TYPOLOGY_MEASURES
    )
    label_exprs = [
        F.when(
            (F.col("high_revenue") == revenue_flag)
            & (F.col("high_intake") == acquisition_flag),
            label,
        )
        for (revenue_flag, acquisition_flag), label in TYPOLOGIES.items()
    ]
    flagged_products = product_metrics.withColumns(
        {"high_revenue": high_revenue, "high_intake": high_acquisition}
    )
    return flagged_products.select(
        "product_id", *TYPOLOGY_MEASURES, F.coalesce(*label_exprs).alias("typology")
    )


def cluster_products(product_metrics: DataFrame) -> DataFrame:
    """Add a ``cluster`` column using k-means initialized from the product types.

    Expects the materialized output of ``compute_acquisition_metrics``.
    """
    product_types = typology(
        product_metrics, typology_thresholds(product_metrics)
    ).select("product_id", "typology")
    features = with_standardized_point(product_metrics, CLUSTER_MEASURES).join(
        product_types, "product_id"
    )
    clustered = with_cluster(
        materialize(features, "points"),
        len(CLUSTER_MEASURES),
        "typology",
        len(TYPOLOGIES),
    )
    return clustered.drop("point", "typology")


def summarize_clusters(clustered_products: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid in the original units, numbered by descending mean revenue."""
    centroid_aggs = [
        F.avg(F.coalesce(F.col(name).cast("double"), F.lit(0.0))).alias(name)
        for name in CLUSTER_MEASURES
    ]
    summary = clustered_products.groupBy("cluster").agg(
        F.count("*").alias("products"), *centroid_aggs
    )
    ranked = top_rows(summary, [F.desc("basket_revenue"), "cluster"], len(TYPOLOGIES))
    return ranked.withColumn("cluster_no", F.col("place").cast("int")).drop("place")


def _parse_list_prices(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "product_id", "product_name", parse_price(F.col("price")).alias("list_price")
    )


def _list_revenue() -> Column:
    return (F.col("line_count") * F.col("list_price")).cast(MONEY_TOTAL)


def _count_users(payments: DataFrame, output_col: str) -> DataFrame:
    return (
        basket_lines(payments, "user_id")
        .groupBy("product_id")
        .agg(F.count_distinct("user_id").alias(output_col))
    )
