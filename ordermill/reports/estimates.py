"""Approximate reports that use sketches and sampling to reduce shuffling at the cost of a bounded error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.orders import (
    completed_amount,
    filter_completed_orders,
    is_completed,
    purchases,
)
from ordermill.functions import money
from ordermill.functions.dates import month_start, year_month
from ordermill.operators.columns import filter_not_null
from ordermill.operators.lookup import Lookup
from ordermill.operators.sampling import stratified_sample
from ordermill.operators.series import align_metrics
from ordermill.reports.revenue import customers_per_region, sum_revenue

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_regional_counts(sales: DataFrame, regions: Lookup) -> DataFrame:
    """Return exact customer counts and completed revenue per region, with approximate distinct orders and buyers."""
    regional_sales = (
        regions.attach(sales)
        .groupBy("region")
        .agg(
            sum_revenue(completed_amount()).alias("total_revenue"),
            F.hll_sketch_estimate(_hll_sketch_agg(F.col("order_id"))).alias(
                "approx_orders"
            ),
            F.hll_sketch_estimate(
                _hll_sketch_agg(F.when(is_completed(), F.col("customer_id")))
            ).alias("approx_buyers"),
        )
    )
    return align_metrics(
        [customers_per_region(regions.table), regional_sales], "region"
    )


def build_buyer_sketches(orders: DataFrame, regions: Lookup) -> DataFrame:
    """Return the purchase count and a mergeable HyperLogLog sketch of ``buyers`` per ``region`` and ``month``."""
    regional_purchases = regions.attach(purchases(orders)).dropna(subset="region")
    return regional_purchases.groupBy(
        "region", month_start("order_date").alias("month")
    ).agg(
        F.count("*").alias("num_rows"),
        _hll_sketch_agg(F.col("customer_id")).alias("buyers"),
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per region by month, quarter, year and all time from :func:`build_buyer_sketches`."""
    year = F.date_format("month", "yyyy")
    periods = F.array(
        year_month("month"),
        F.concat(year, F.lit("-Q"), F.quarter("month")),
        year,
        F.lit("all"),
    )
    approx_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(F.sum("num_rows").alias("num_rows"), approx_buyers.alias("approx_buyers"))
    )


def order_value_percentiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of completed order amounts per category, each within ``rank_error`` of its true rank."""
    # percentile_approx does not support weights, so explode each sale into one row per listing.
    amounts = _filter_valid_completed_sales(sales).select(
        "category", "amount", F.explode(F.sequence(F.lit(1), "listings"))
    )
    estimates = F.percentile_approx(
        "amount", [percent / 100 for percent in percentiles], round(1 / rank_error)
    )
    category_percentiles = amounts.groupBy("category").agg(
        F.count("*").alias("num_rows"), estimates.alias("amounts")
    )
    percentile_cols = F.inline(F.arrays_zip(F.lit(list(percentiles)), "amounts")).alias(
        "percentile", "amount"
    )
    return category_percentiles.select("*", percentile_cols).select(
        "category", "percentile", "num_rows", "amount"
    )


def draw_audit_sample(
    sales: DataFrame,
    inverse_sample_rate: int = 10,
    min_sample_size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of completed sales stratified by category, with each category's ``num_rows``."""

    def sample_size(num_rows: Column) -> Column:
        return F.least(
            num_rows,
            F.greatest(F.ceil(num_rows / inverse_sample_rate), F.lit(min_sample_size)),
        )

    return stratified_sample(
        _filter_valid_completed_sales(sales),
        "category",
        sample_size,
        copies="listings",
        seed=seed,
    )


def estimate_revenue(sample: DataFrame) -> DataFrame:
    """Estimate each category's revenue from the output of :func:`draw_audit_sample`."""
    estimate = money.total("amount") * (F.col("num_rows") / F.count("*"))
    return sample.groupBy("category", "num_rows").agg(
        F.count("*").alias("sample_size"), estimate.alias("estimated_revenue")
    )


def _filter_valid_completed_sales(sales: DataFrame) -> DataFrame:
    return filter_not_null(filter_completed_orders(sales), "amount").dropna(
        subset="category"
    )


def _hll_sketch_agg(col: Column) -> Column:
    return F.hll_sketch_agg(col, _HLL_LG_CONFIG_K)
