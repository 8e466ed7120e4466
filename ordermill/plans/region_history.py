"""Customer region history (SCD Type 2) and point-in-time revenue attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.customers import standardize_customers
from ordermill.cleaning.orders import filter_completed_orders
from ordermill.functions import money
from ordermill.operators.ranking import dedupe_latest
from ordermill.operators.running import (
    as_of_join,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)


def extract_region_updates(
    customers_df: DataFrame, raw_messages_df: DataFrame
) -> DataFrame:
    """Return each customer's ``region`` records with their ``valid_from`` time, which is null for export rows.

    Messages for the same customer and timestamp are deduplicated, keeping the highest message id.
    """
    messages_df = standardize_customers(raw_messages_df).dropna(subset="customer_id")
    feed_df = dedupe_latest(messages_df, ["customer_id", "sent_at"], ["message_id"])
    feed_df = feed_df.select(
        "customer_id", "region", F.col("sent_at").alias("valid_from")
    )
    export_df = customers_df.select("customer_id", "region").dropna(
        subset="customer_id"
    )
    return feed_df.unionByName(export_df, allowMissingColumns=True)


def build_region_history(updates_df: DataFrame) -> DataFrame:
    """Build numbered versions of each customer's region, valid over the interval ``[valid_from, valid_to)``."""
    region_update = F.struct("valid_from", "region")
    with_previous_df = with_running_aggregates(
        updates_df, ["customer_id"], ["valid_from"], former=max_before(region_update)
    )
    changes_df = with_previous_df.where(
        F.col("former").isNull() | ~F.col("former.region").eqNullSafe(F.col("region"))
    )
    versions_df = with_running_aggregates(
        changes_df.drop("former"),
        ["customer_id"],
        ["valid_from"],
        earlier=sum_before(F.lit(1)),
        valid_to=min_after("valid_from"),
    )
    return versions_df.select(
        "customer_id",
        (F.col("earlier") + 1).alias("version"),
        "region",
        "valid_from",
        "valid_to",
    )


def revenue_by_region_as_of(
    latest_orders_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Aggregate completed orders and revenue by the customer's region at ``first_sent_at`` and by their current region.

    ``updates_df`` is the output of :func:`extract_region_updates` or :func:`build_region_history`. It is read twice.
    """
    orders_df = filter_completed_orders(latest_orders_df).select(
        "customer_id", "first_sent_at", "amount"
    )
    updates_df = updates_df.select("customer_id", "valid_from", "region")
    attributed_df = as_of_join(
        orders_df,
        updates_df,
        ["customer_id"],
        at="first_sent_at",
        valid_from="valid_from",
    )
    customer_totals_df = attributed_df.groupBy(
        "customer_id", F.col("region").alias("then")
    ).agg(F.count("*").alias("orders"), money.total("amount").alias("revenue"))
    current_regions_df = updates_df.groupBy("customer_id").agg(
        F.max(F.struct("valid_from", "region"))["region"].alias("now")
    )
    joined_df = customer_totals_df.join(current_regions_df, "customer_id", "left")
    unpivoted_df = joined_df.unpivot(
        ["orders", "revenue"], ["then", "now"], "role", "region"
    )

    aggregates = []
    for role in ("then", "now"):
        role_indicator = (F.col("role") == role).cast("int")
        aggregates.append(
            F.sum(F.col("orders") * role_indicator).alias(f"orders_{role}")
        )
        aggregates.append(
            money.total("revenue", times=role_indicator).alias(f"revenue_{role}")
        )
    return unpivoted_df.groupBy("region").agg(*aggregates)
