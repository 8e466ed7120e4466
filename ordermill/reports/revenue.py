"""Revenue by month, category and region.

``sales`` holds cleaned orders of every status, each weighted by its product's number of catalog listings, and
``regions`` is the customer-to-region lookup. Both come from :mod:`ordermill.cleaning.enrich`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.cleaning.orders import (
    completed_amount,
    filter_completed_orders,
    filter_dated_completed_orders,
)
from ordermill.functions import money
from ordermill.functions.cells import CANCELLED, COMPLETED, PENDING, REFUNDED
from ordermill.functions.dates import (
    month_number,
    month_number_to_date,
    month_start,
    year_month,
)
from ordermill.operators.lookup import Lookup
from ordermill.operators.series import align_metrics, fill_calendar
from ordermill.sources.workspace import checkpoint_eagerly

_ALL_MONTHS = 4
_ALL_REGIONS = 2
_ALL_CATEGORIES = 1


def sum_revenue(amount: Column | str = "amount") -> Column:
    """Return an aggregate that sums ``amount`` weighted by ``listings``, defaulting to 0."""
    return money.total(amount, times="listings")


def count_sales(condition: Column) -> Column:
    """Return an aggregate that counts sales matching ``condition``, weighted by ``listings``."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("listings"))))


def count_orders() -> Column:
    """Return an aggregate that counts sales with a non-null order ID, including duplicates."""
    return count_sales(F.col("order_id").isNotNull())


def preaggregate_sales(sales: DataFrame) -> DataFrame:
    """Pre-aggregate completed sales by month and category so that several revenue totals can share one scan."""
    grouped = filter_completed_orders(sales).groupBy(
        "status", month_start("order_date").alias("order_date"), "category"
    )
    return grouped.agg(sum_revenue().alias("amount"), F.lit(1).alias("listings"))


def revenue_per_category(sales: DataFrame) -> DataFrame:
    """Return completed ``total_revenue`` per category."""
    return (
        filter_completed_orders(sales)
        .dropna(subset="category")
        .groupBy("category")
        .agg(sum_revenue().alias("total_revenue"))
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Return ``total_revenue`` and ``num_rows`` of completed sales per ``order_year_month``."""
    by_month = filter_dated_completed_orders(sales).groupBy(
        month_start("order_date").alias("order_year_month")
    )
    totals_df = by_month.agg(
        sum_revenue().alias("total_revenue"), F.sum("listings").alias("num_rows")
    )
    return totals_df.withColumn("order_year_month", year_month("order_year_month"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue for each month with completed sales, including orders from unknown customers."""
    return monthly_totals(sales).drop("num_rows")


def category_performance(sales: DataFrame) -> DataFrame:
    """Return completed revenue, average order value and order count per category.

    The average covers all non-null amounts, while the count covers only rows with an order ID, so the average may
    differ from revenue divided by order count.
    """
    totals_df = (
        filter_completed_orders(sales)
        .dropna(subset="category")
        .groupBy("category")
        .agg(*category_agg_exprs())
    )
    return with_average_order_value(totals_df, "category")


def category_agg_exprs() -> list[Column]:
    """Return additive aggregates over sales: ``total_revenue``, ``num_amounts`` and ``num_orders``."""
    num_amounts = count_sales(F.col("amount").isNotNull())
    return [
        sum_revenue().alias("total_revenue"),
        num_amounts.alias("num_amounts"),
        count_orders().alias("num_orders"),
    ]


def with_average_order_value(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Derive the report columns, including ``average_order_value``, from :func:`category_agg_exprs` totals."""
    average = money.safe_ratio("total_revenue", "num_amounts", default=None)
    return totals_df.select(
        *keys, "total_revenue", average.alias("average_order_value"), "num_orders"
    )


def customers_per_region(customers: DataFrame) -> DataFrame:
    """Count cleaned customers with a non-null ID in each region, including non-buyers."""
    return (
        customers.dropna(subset="region")
        .groupBy("region")
        .agg(F.count("customer_id").alias("num_customers"))
    )


def sales_per_region(sales: DataFrame, regions: Lookup) -> DataFrame:
    """Return the distinct order count across all statuses (``num_orders``) and completed ``total_revenue`` per region."""
    regional_sales = regions.attach(sales).dropna(subset="region")
    return regional_sales.groupBy("region").agg(
        F.count_distinct("order_id").alias("num_orders"),
        sum_revenue(completed_amount()).alias("total_revenue"),
    )


def regional_analysis(sales: DataFrame, regions: Lookup) -> DataFrame:
    """Return customer count, order count, completed revenue and revenue per customer for each region.

    Orders from unknown customers are excluded. Revenue per customer divides by all customers, not only buyers.
    """
    report_df = align_metrics(
        [customers_per_region(regions.table), sales_per_region(sales, regions)],
        "region",
    )
    return report_df.withColumn(
        "avg_revenue_per_customer", money.safe_ratio("total_revenue", "num_customers")
    )


def monthly_revenue_growth(monthly_df: DataFrame) -> DataFrame:
    """Fill gaps in the monthly report and add month-over-month growth, year-over-year growth and year-to-date revenue.

    Growth is null if the comparison month precedes the report or had no positive revenue.
    """
    month = month_number(F.concat("order_year_month", F.lit("-01")).cast("date"))
    filled_df = fill_calendar(
        checkpoint_eagerly(monthly_df.select(month.alias("month"), "total_revenue")),
        "month",
    )
    for col_name, lag_months in (("month_growth", 1), ("year_growth", 12)):
        lagged_df = filled_df.select(
            (F.col("month") + lag_months).alias("month"),
            F.col("total_revenue").alias(col_name),
        )
        growth = money.safe_ratio("total_revenue", col_name, default=None) - 1
        filled_df = filled_df.join(lagged_df, "month", "left").withColumn(
            col_name, growth
        )
    ytd_window = Window.partitionBy(F.floor(F.col("month") / 12)).orderBy("month")
    return filled_df.select(
        year_month(month_number_to_date(F.col("month"))).alias("order_year_month"),
        "total_revenue",
        "month_growth",
        "year_growth",
        money.total("total_revenue", over=ytd_window).alias("year_to_date"),
    )


def daily_regional_revenue(sales: DataFrame, regions: Lookup) -> DataFrame:
    """Return ``revenue`` and ``num_sales`` for each ``region`` and ``day`` with completed sales."""
    regional_sales = regions.attach(filter_dated_completed_orders(sales)).dropna(
        subset="region"
    )
    grouped = regional_sales.groupBy("region", F.col("order_date").alias("day"))
    return grouped.agg(sum_revenue().alias("revenue"), F.count("*").alias("num_sales"))


def rolling_regional_revenue(
    sales: DataFrame, regions: Lookup, window_days: tuple[int, ...] = (7, 90)
) -> DataFrame:
    """Return daily revenue per region with trailing totals over ``window_days`` calendar days, including the current day."""
    window = Window.partitionBy("region").orderBy("day")
    rolling_totals = {
        f"revenue_{days}d": money.total("revenue", over=window.rowsBetween(1 - days, 0))
        for days in window_days
    }
    daily_df = checkpoint_eagerly(
        daily_regional_revenue(sales, regions).drop("num_sales")
    )
    return fill_calendar(daily_df, "day", ["region"]).withColumns(rolling_totals)


def revenue_cube(sales: DataFrame, regions: Lookup) -> DataFrame:
    """Aggregate completed revenue, orders and exact distinct buyers for every combination of month, region and category.

    ``rolled_up`` is a bitmask that distinguishes subtotals from real nulls: 4 for month, 2 for region, 1 for category.
    Each buyer has one region, so buyer counts are additive across regions and only four of the eight grouping levels
    need a distinct count. For those levels, a window flags each buyer's first row per subtotal, and the flags are
    summed like revenue. This avoids each task holding a hash table of its buyers at every level.
    """
    agg_exprs = [
        money.total("total_revenue").alias("total_revenue"),
        F.sum("num_orders").alias("num_orders"),
    ]
    customer_totals = (
        regions.attach(filter_completed_orders(sales))
        .groupBy(
            "customer_id",
            "region",
            month_start("order_date").alias("month"),
            "category",
        )
        .agg(sum_revenue().alias("total_revenue"), count_orders().alias("num_orders"))
    )
    # Even the largest customer now has one row per month and category, so partitioning by customer won't cause skew.
    customer_totals = customer_totals.repartition("customer_id")
    buyer_keys = ["customer_id", "region"]
    row_numbers = {
        0: F.lit(1),
        _ALL_CATEGORIES: F.row_number().over(
            Window.partitionBy(*buyer_keys, "month").orderBy("category")
        ),
        _ALL_MONTHS: F.row_number().over(
            Window.partitionBy(*buyer_keys, "category").orderBy("month")
        ),
        _ALL_CATEGORIES
        + _ALL_MONTHS: F.row_number().over(
            Window.partitionBy(*buyer_keys).orderBy("category", "month")
        ),
    }
    flagged_df = customer_totals.withColumns(
        {f"first_{level}": row_number == 1 for level, row_number in row_numbers.items()}
    )
    buyer_counts = (
        F.struct(
            F.lit(level).alias("level"),
            F.count(F.when(F.col(f"first_{level}"), F.col("customer_id"))).alias("n"),
        )
        for level in row_numbers
    )
    levels_df = flagged_df.groupBy("region", "month", "category").agg(
        *agg_exprs, F.array(*buyer_counts).alias("buyers")
    )
    levels_df = levels_df.select("*", F.inline("buyers"))
    for col_name, rollup_bit in (("month", _ALL_MONTHS), ("category", _ALL_CATEGORIES)):
        levels_df = levels_df.withColumn(
            col_name,
            F.when(F.col("level").bitwiseAND(rollup_bit) == 0, F.col(col_name)),
        )
    group_keys = ["level", "month", "category"]
    regional_df = levels_df.groupBy("region", *group_keys).agg(
        *agg_exprs, F.sum("n").alias("num_buyers")
    )
    cube_df = regional_df.groupingSets(
        [[*group_keys, "region"], group_keys], *group_keys, "region"
    ).agg(
        F.grouping("region").alias("all_regions"),
        *agg_exprs,
        F.sum("num_buyers").alias("num_buyers"),
    )
    return cube_df.select(
        (F.col("level") + _ALL_REGIONS * F.col("all_regions"))
        .cast("int")
        .alias("rolled_up"),
        year_month("month").alias("order_year_month"),
        "region",
        "category",
        "total_revenue",
        "num_orders",
        "num_buyers",
    )


def status_mix_by_category(sales: DataFrame) -> DataFrame:
    """Count orders by status per month and category, with cancellation and refund rates. Null keys form their own groups."""
    status = F.col("status")
    status_counts = {
        f"num_{name}": count_sales(status == name)
        for name in (COMPLETED, PENDING, CANCELLED, REFUNDED)
    }
    counts_df = sales.groupBy(month_start("order_date").alias("month"), "category").agg(
        *(count.alias(name) for name, count in status_counts.items()),
        F.sum("listings").alias("num_rows"),
        sum_revenue(F.when(status == REFUNDED, F.col("amount"))).alias(
            "refunded_amount"
        ),
    )
    return counts_df.select(
        year_month("month").alias("order_year_month"),
        "category",
        *status_counts,
        money.safe_ratio("num_cancelled", "num_rows").alias("cancel_rate"),
        money.safe_ratio(
            "num_refunded", F.col("num_completed") + F.col("num_refunded")
        ).alias("refund_rate"),
        "refunded_amount",
    )
