"""Customer spend, ranking and segmentation reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.orders import purchases
from ordermill.functions import money
from ordermill.functions.dates import year_month
from ordermill.operators.ranking import top_n_per_group
from ordermill.operators.running import sum_before, with_running_aggregates
from ordermill.reports.churn import ACTIVE_DAYS, flag_churn, checkpoint_with_max_date
from ordermill.reports.revenue import sum_revenue
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics


def spend_sort_order() -> list[Column]:
    """Return the sort order for spend reports: spend descending, then customer id ascending."""
    return [
        money.round_for_comparison("total_spend").desc(),
        F.col("customer_id").asc(),
    ]


def customer_spend(
    sales: DataFrame,
    customers: DataFrame,
    days: int = ACTIVE_DAYS,
    as_of: date | None = None,
) -> DataFrame:
    """Return total completed spend and a churn flag for each buyer with a non-null id, name and region."""
    valid_customers = customers.select("customer_id", "name", "region").dropna()
    flagged = flag_churn(valid_customers, sales, days, as_of, total_spend=sum_revenue())
    return flagged.where(F.col("total_spend").isNotNull()).select(
        *schemas.TOP_CUSTOMERS.names
    )


def top_customers(spend: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top spenders from :func:`customer_spend`, highest first."""
    return spend.orderBy(*spend_sort_order()).limit(limit)


def top_customers_by_region(spend: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top spenders in each region, with their ``position`` and share of regional spend."""
    spend = checkpoint_eagerly(spend)
    region_totals = spend.groupBy("region").agg(
        money.total("total_spend").alias("region_spend")
    )
    top_spenders = top_n_per_group(spend, ["region"], spend_sort_order(), limit).join(
        region_totals, "region"
    )
    share = money.safe_ratio("total_spend", "region_spend")
    return top_spenders.select(*spend.columns, "position", share.alias("spend_share"))


def revenue_concentration(
    spend: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with positive spend and assign ABC tiers by the cumulative spend share of those ranked higher."""
    rounded_spend = money.round_for_comparison("total_spend")
    part_names = ("units", "ticks", "rest")
    spend_parts = {
        name: F.zeroifnull(part)
        for name, part in zip(part_names, money.split_amount(rounded_spend))
    }
    paying_customers = (
        spend.where(rounded_spend > 0)
        .select("customer_id", "total_spend")
        .withColumns(spend_parts)
    )
    paying_customers, totals = checkpoint_with_metrics(
        paying_customers, **{name: F.zeroifnull(F.sum(name)) for name in part_names}
    )
    prefix_sums = {f"{name}_ahead": sum_before(name) for name in part_names}
    ranked = with_running_aggregates(
        paying_customers,
        [],
        spend_sort_order(),
        ahead=sum_before(F.lit(1)),
        **prefix_sums,
    )

    def is_prior_share_below(percent: int) -> Column:
        return (
            money.combine_amount_parts(
                *(
                    F.col(f"{name}_ahead") * 100 - totals[name] * percent
                    for name in part_names
                )
            )
            < 0
        )

    cumulative_spend = money.combine_amount_parts(
        *(F.col(f"{name}_ahead") + F.col(name) for name in part_names)
    )
    return ranked.select(
        "customer_id",
        "total_spend",
        (F.col("ahead") + 1).alias("position"),
        F.try_divide(
            cumulative_spend,
            money.combine_amount_parts(*(F.lit(totals[name]) for name in part_names)),
        ).alias("running_share"),
        F.when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
        .alias("tier"),
    )


def signups_per_month(customers: DataFrame) -> DataFrame:
    """Count signups per ``month``. Customers without a signup date are grouped under a null month."""
    return customers.groupBy(year_month("signup_date").alias("month")).agg(
        F.count("*").alias("num_signups")
    )


def rfm_values(orders: DataFrame) -> DataFrame:
    """Compute each buyer's ``recency_days`` (relative to the latest purchase overall), ``frequency`` and ``monetary``."""
    buyers = (
        purchases(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count("*").alias("frequency"),
            money.total("amount").alias("monetary"),
        )
    )
    buyers, reference_date = checkpoint_with_max_date(buyers, "last_day")
    return buyers.select(
        "customer_id",
        F.datediff(reference_date, "last_day").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on recency, frequency and spend, by the fraction of buyers ranking lower.

    Equal values get equal scores. Only each score's lower bound is computed, which avoids ranking individual buyers.
    """
    buyers = rfm_values(orders)
    measures = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": money.round_for_comparison("monetary"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "merit"
    )
    ranked = with_running_aggregates(
        unpivoted.groupBy("measure", "merit").count(),
        ["measure"],
        ["merit"],
        worse=sum_before("count"),
    )
    score = 1 + F.floor(F.col("worse") * levels / buyers.agg(F.count("*")).scalar())
    thresholds = (
        ranked.withColumn("score", score)
        .groupBy("measure", "score")
        .agg(F.min("merit"))
        .collect()
    )

    def assign_score(name: str) -> Column:
        qualifying_scores = (
            F.when(measures[name] >= threshold, level)
            for measure, level, threshold in thresholds
            if measure == name
        )
        return F.array_max(F.array(F.lit(1), *qualifying_scores))

    return buyers.withColumns({name: assign_score(name) for name in measures})
