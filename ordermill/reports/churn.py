"""Customer activity, churn and retention reports.

A customer is active on a date if they have a completed order on it or in the preceding ``days`` days. The reference
date defaults to the latest completed order date across all customers, so results do not depend on the run date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.cleaning.orders import (
    filter_completed_orders,
    filter_dated_completed_orders,
    purchases,
)
from ordermill.functions import money
from ordermill.functions.dates import month_number, month_number_to_date, year_month
from ordermill.operators.running import with_running_total
from ordermill.operators.series import fill_calendar
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

ACTIVE_DAYS = 90


def checkpoint_with_max_date(df: DataFrame, date_col: str) -> tuple[DataFrame, Column]:
    """Checkpoint ``df`` and return it with the maximum of ``date_col`` as a constant column."""
    checkpointed, metrics = checkpoint_with_metrics(
        df, latest=F.max(F.unix_date(date_col))
    )
    return checkpointed, F.date_from_unix_date(F.lit(metrics["latest"]))


def is_churned(
    last_sale_date: Column | str, reference_date: Column, days: int = ACTIVE_DAYS
) -> Column:
    """Return whether ``last_sale_date`` is null or more than ``days`` before ``reference_date``."""
    return F.coalesce(F.datediff(reference_date, last_sale_date) > days, F.lit(True))


def recent_orders(
    orders: DataFrame, days: int = ACTIVE_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return completed orders at most ``days`` old, with ``age_days`` relative to ``as_of`` or the latest such order."""
    completed = filter_dated_completed_orders(orders)
    reference_date = (
        F.lit(as_of) if as_of else completed.agg(F.max("order_date")).scalar()
    )
    return completed.withColumn(
        "age_days", F.datediff(reference_date, "order_date")
    ).where(F.col("age_days").between(0, days))


def active_customers(
    orders: DataFrame, days: int = ACTIVE_DAYS, as_of: date | None = None
) -> DataFrame:
    """Return the distinct ids of customers with a recent completed order."""
    return recent_orders(orders, days, as_of).select("customer_id").dropna().distinct()


def flag_churn(
    customers: DataFrame,
    orders: DataFrame,
    days: int = ACTIVE_DAYS,
    as_of: date | None = None,
    **measures: Column
) -> DataFrame:
    """Add ``last_order_date``, ``days_inactive`` and ``churned`` to a table with one row per customer.

    Customers with no purchases count as churned. If ``as_of`` is set, these three columns are computed as of that date
    instead of the latest order date. ``measures`` are additional aggregates over all of a customer's completed orders,
    and are null if there are none. Orders are pre-aggregated so that a high-volume account cannot skew the join.
    """
    order_date = F.col("order_date")
    last_order_date = F.col("last_order_date")
    aggregates = {
        "last_order_date": F.max(
            F.when(order_date <= F.lit(as_of), order_date) if as_of else order_date
        ),
        **measures,
    }
    buyers = (
        filter_completed_orders(orders)
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    buyers, reference_date = (
        (buyers, F.lit(as_of))
        if as_of
        else checkpoint_with_max_date(buyers, "last_order_date")
    )
    churn_cols = {
        "days_inactive": F.datediff(reference_date, last_order_date),
        "churned": is_churned(last_order_date, reference_date, days),
    }
    return customers.join(buyers, "customer_id", "left").withColumns(churn_cols)


def churn_by_region(
    customers: DataFrame, orders: DataFrame, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Count active, lapsed and never-purchased customers per region, with the lifetime revenue of lapsed customers."""
    customer_regions = customers.select("customer_id", "region").dropna()
    never_purchased = F.col("last_order_date").isNull()
    is_lapsed = F.col("churned") & ~never_purchased
    return (
        flag_churn(customer_regions, orders, days, spend=money.total("amount"))
        .groupBy("region")
        .agg(
            F.count("*").alias("num_customers"),
            F.count_if(~F.col("churned")).alias("num_active"),
            F.count_if(is_lapsed).alias("num_lapsed"),
            F.count_if(never_purchased).alias("num_never"),
            money.safe_ratio(F.count_if(is_lapsed), F.count_if(~never_purchased)).alias(
                "lapse_rate"
            ),
            money.total(F.when(is_lapsed, F.col("spend"))).alias("lapsed_revenue"),
        )
    )


def aggregate_daily_purchases(orders: DataFrame) -> DataFrame:
    """Aggregate ``num_purchases`` and ``revenue`` per ``customer_id`` and ``day``.

    Each customer has at most one row per calendar day, which bounds the size of per-customer window partitions.
    """
    by_customer_day = purchases(orders).groupBy(
        "customer_id", F.col("order_date").alias("day")
    )
    return by_customer_day.agg(
        F.count("*").alias("num_purchases"), money.total("amount").alias("revenue")
    )


def sessionize_purchases(orders: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Group each customer's purchases into numbered sessions (``spell_no``) separated by at least one churned day."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    is_same_session = F.datediff("day", F.lag("day").over(customer_window)) <= days + 1
    return (
        aggregate_daily_purchases(orders)
        .withColumn("starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("spell_no", F.sum("starts").over(customer_window))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("num_purchases").alias("num_purchases"),
            money.total("revenue").alias("revenue"),
        )
    )


def rolling_active_customers(orders: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Return exact buyer and active customer counts for every day from the first purchase to the last.

    Uses a running total of daily activations minus lapses, which avoids exploding each purchase into one row per day
    of its activity window.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    was_active = F.datediff("day", F.lag("day").over(customer_window)) <= days
    stays_active = F.datediff(F.lead("day").over(customer_window), "day") <= days
    activity_flags = aggregate_daily_purchases(orders).select(
        "day", was_active.alias("was_active"), stays_active.alias("stays_active")
    )
    daily_counts = activity_flags.groupBy("day").agg(
        F.count("*").alias("num_buyers"),
        (F.count("*") - F.count_if("was_active")).alias("joining"),
        (F.count("*") - F.count_if("stays_active")).alias("last_seen"),
    )
    daily_counts = checkpoint_eagerly(daily_counts)
    lapses = daily_counts.select(
        F.date_add("day", days + 1).alias("day"), F.col("last_seen").alias("leaving")
    )
    calendar = fill_calendar(daily_counts, "day").join(lapses, "day", "left")
    net_change = F.col("joining") - F.zeroifnull("leaving")
    return with_running_total(calendar, ["day"], net_change, "num_active").select(
        "day", "num_buyers", "num_active"
    )


def monthly_churn_flow(orders: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Count new, retained and reactivated customers at each month end, and those lost since the previous month end.

    The final month is evaluated as of the latest purchase date. ``days`` must be at least 30 to cover a full month.
    """
    if days < 30:
        raise ValueError(
            "A purchase must keep its customer active until the end of its month"
        )
    customer_months = purchases(orders).groupBy(
        "customer_id", month_number("order_date").alias("month")
    )
    customer_months, reference_date = checkpoint_with_max_date(
        customer_months.agg(F.max("order_date").alias("last_day")), "last_day"
    )

    month = F.col("month")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    churn_date = F.date_add("last_day", days + 1)
    # The customer counts as churned at the end of this month unless they purchase again by then.
    churn_month = F.when(churn_date <= reference_date, month_number(churn_date))
    transitions = customer_months.select(
        "month",
        F.lag(month).over(customer_window).isNull().alias("is_new"),
        (F.lag(churn_month).over(customer_window) < month).alias("is_return"),
        F.when(
            F.coalesce(F.lead(month).over(customer_window) > churn_month, F.lit(True)),
            churn_month,
        ).alias("lost_in"),
    )
    flows = transitions.groupBy("month", "lost_in").agg(
        F.count_if("is_new").alias("num_new"),
        F.count_if("is_return").alias("num_returned"),
        F.count("*").alias("buyers"),
    )
    flows = checkpoint_eagerly(flows)
    losses = flows.dropna(subset="lost_in").select(
        F.col("lost_in").alias("month"), F.col("buyers").alias("num_lost")
    )
    monthly_counts = flows.unionByName(losses, allowMissingColumns=True).groupBy(
        "month"
    )
    monthly_counts = monthly_counts.agg(
        *(F.sum(name).alias(name) for name in ("num_new", "num_returned", "num_lost"))
    )

    activations = F.col("num_new") + F.col("num_returned")
    calendar = with_running_total(
        fill_calendar(monthly_counts, "month"),
        ["month"],
        activations - F.col("num_lost"),
        "num_active",
    )
    return calendar.select(
        year_month(month_number_to_date(month)).alias("order_year_month"),
        F.least(F.last_day(month_number_to_date(month)), reference_date).alias("as_of"),
        "num_active",
        "num_new",
        (F.col("num_active") - activations).alias("num_retained"),
        "num_returned",
        "num_lost",
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyers, retention rate and revenue by signup cohort and months since signup."""
    customer_cohorts = checkpoint_eagerly(
        customers.select(
            "customer_id", month_number("signup_date").alias("cohort")
        ).dropna()
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    by_customer_month = purchases(orders).groupBy(
        "customer_id", month_number("order_date").alias("month")
    )
    activity = (
        by_customer_month.agg(money.total("amount").alias("revenue"))
        .join(customer_cohorts, "customer_id")
        .where(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("num_buyers"), money.total("revenue").alias("revenue"))
    )
    return activity.join(cohort_sizes, "cohort").select(
        year_month(month_number_to_date(F.col("cohort"))).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "num_buyers",
        (F.col("num_buyers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )
