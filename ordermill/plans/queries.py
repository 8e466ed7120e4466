"""Batch jobs that read from a directory of input tables.

Jobs that persist data write to ``output``, which defaults to a new directory in the shared workspace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning import orders
from ordermill.operators.medians import MedianFill
from ordermill.plans import order_store, region_history, running_totals, upserts
from ordermill.quality.amounts import audit_imputation
from ordermill.shop import Shop
from ordermill.sources import filesystem
from ordermill.sources.stored_table import VersionedTable
from ordermill.sources.tables import write_table
from ordermill.sources.workspace import new_scratch_path, checkpoint_eagerly


def approx_median_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders with amounts imputed from approximate medians, and return a per-product imputation summary."""
    parsed_df = Shop(spark, data_dir).parsed_orders
    medians = MedianFill.approximate(parsed_df, "amount", by="product")
    write_table(
        medians.apply(parsed_df), output or new_scratch_path(spark, "orders_filled")
    )
    num_readable = (F.col("num_rows") - F.col("num_filled")).alias("num_readable")
    return audit_imputation(parsed_df, medians).select(
        "product", num_readable, "num_filled", "fill_amount"
    )


def store_orders_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned orders partitioned by month, overwrite only the latest month, and summarize the table."""
    path = output or new_scratch_path(spark, "orders_by_month")
    order_store.write_orders(Shop(spark, data_dir).orders, path)
    order_store.overwrite_month(
        order_store.read_orders(spark, path),
        path,
        order_store.get_latest_month(spark, path),
    )
    return order_store.summarize_by_month(order_store.read_orders(spark, path))


def merge_customer_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the customer feed into the customer table, and return each customer with its change type."""
    shop = Shop(spark, data_dir)
    table = upserts.open_customer_table(
        spark, output or new_scratch_path(spark, "customers"), lambda: shop.customers
    )
    before_df = table.read()
    upserts.merge_customers(table, shop.table("customer_feed"), table.version + 1)
    return upserts.classify_customer_changes(before_df, table.read())


def merge_order_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the order feed into the order table, and return each order with the id of its source message."""
    table = _merge_order_feed(
        Shop(spark, data_dir), output or new_scratch_path(spark, "orders")
    )
    return table.read().select(*schemas.CLEAN_ORDERS.names, "message_id")


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the order feed, refresh the stored monthly report, and compare it with the export-only baseline."""
    shop = Shop(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "restatement")
    table = _merge_order_feed(shop, filesystem.join(output_dir, "orders"))
    report = running_totals.open_monthly_report(
        spark, filesystem.join(output_dir, "monthly_revenue")
    )
    running_totals.refresh_monthly_report(report, table, shop.listings)
    return running_totals.diff_monthly_reports(report.read(0), report.read())


def customer_region_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the region history of every customer."""
    shop = Shop(spark, data_dir)
    updates_df = region_history.extract_region_updates(
        shop.customers, shop.table("customer_feed")
    )
    return write_table(
        region_history.build_region_history(updates_df),
        output or new_scratch_path(spark, "region_history"),
    )


def revenue_by_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order feed revenue by the customer's region at order time and by their current region."""
    shop = Shop(spark, data_dir)
    latest_orders_df = orders.clean_orders(
        upserts.get_latest_orders(shop.table("order_feed")), shop.medians
    )
    updates_df = checkpoint_eagerly(
        region_history.extract_region_updates(
            shop.customers, shop.table("customer_feed")
        )
    )
    return region_history.revenue_by_region_as_of(latest_orders_df, updates_df)


def _merge_order_feed(shop: Shop, path: str) -> VersionedTable:
    # Each run looks up orders once and already scans the export for medians, so sorting would cost more than it saves.
    table = upserts.open_order_table(shop.spark, path, lambda: shop.orders, sort=False)
    upserts.merge_orders(
        table,
        orders.clean_orders(shop.table("order_feed"), shop.medians),
        table.version + 1,
    )
    return table
