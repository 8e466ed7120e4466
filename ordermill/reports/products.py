"""Product sales performance reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.orders import (
    filter_completed_orders,
    filter_dated_completed_orders,
)
from ordermill.functions import money
from ordermill.functions.dates import month_start, year_month
from ordermill.operators.medians import compute_exact_medians
from ordermill.operators.ranking import top_n_per_group
from ordermill.reports.churn import ACTIVE_DAYS, is_churned, checkpoint_with_max_date
from ordermill.reports.revenue import count_orders, sum_revenue


def top_products_by_category(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by completed revenue per month and category, breaking ties by ascending name."""
    totals = (
        filter_dated_completed_orders(sales)
        .dropna(subset=["category", "product"])
        .groupBy(month_start("order_date").alias("month"), "category", "product")
        .agg(sum_revenue().alias("total_revenue"), count_orders().alias("num_orders"))
    )
    top_products = top_n_per_group(
        totals,
        ["month", "category"],
        [money.round_for_comparison("total_revenue").desc(), "product"],
        limit,
    )
    month = year_month("month").alias("order_year_month")
    return top_products.select(
        month, "category", "position", "product", "total_revenue", "num_orders"
    )


def catalog_performance(
    orders: DataFrame, catalog: DataFrame, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return each catalog product's highest list price, completed sales totals and exact median sale amount.

    A product is ``dormant`` unless it sold within ``days`` of the latest sale across all products. Duplicate catalog
    listings do not inflate sales in this report.
    """
    amount_counts = filter_completed_orders(orders).groupBy(
        F.col("product").alias("product_name"), F.col("amount").alias("value")
    )
    amount_counts = amount_counts.agg(
        F.count("*").alias("count"), F.max("order_date").alias("last_sold")
    )
    amount_counts, reference_date = checkpoint_with_max_date(amount_counts, "last_sold")

    medians = compute_exact_medians(
        amount_counts.dropna(subset=["product_name", "value"]), ["product_name"]
    ).table
    sales_totals = amount_counts.groupBy("product_name").agg(
        F.sum("count").alias("num_sales"),
        money.total("value", times="count").alias("revenue"),
        F.max("last_sold").alias("last_sold"),
    )
    list_prices = (
        catalog.dropna(subset="product_name")
        .groupBy("product_name")
        .agg(F.max("unit_price").alias("list_price"))
    )
    products = list_prices.join(sales_totals, "product_name", "left").join(
        medians, "product_name", "left"
    )
    return products.fillna(0, ["num_sales", "revenue"]).select(
        "product_name",
        "list_price",
        "num_sales",
        "revenue",
        F.col("median").alias("median_amount"),
        money.safe_ratio("median", "list_price", default=None).alias("price_ratio"),
        "last_sold",
        is_churned("last_sold", reference_date, days).alias("dormant"),
    )
