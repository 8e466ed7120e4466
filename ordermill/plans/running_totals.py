"""Stored reports that are updated incrementally from deltas instead of being recomputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.enrich import build_sales
from ordermill.functions import money
from ordermill.operators.lookup import Lookup
from ordermill.reports.revenue import monthly_totals
from ordermill.sources.stored_table import VersionedTable


def apply_deltas(
    table: VersionedTable, deltas_df: DataFrame, keys: Sequence[str], version: int
) -> None:
    """Add ``deltas_df`` to the stored totals, column by column, and drop groups whose ``num_rows`` reaches 0."""
    aggregates = (
        (
            money.total(field.name)
            if field.dataType == schemas.MONEY
            else F.sum(field.name)
        ).alias(field.name)
        for field in table.schema
        if field.name not in keys
    )
    totals_df = table.read().unionByName(deltas_df).groupBy(*keys).agg(*aggregates)
    table.replace(totals_df.where(F.col("num_rows") != 0), version)


def open_monthly_report(spark: SparkSession, path: str) -> VersionedTable:
    """Open the stored monthly revenue report. It counts each month's sales to detect when all have been retracted."""
    return VersionedTable(
        spark, path, schemas.schema(schemas.MONTHLY_REVENUE, num_rows=schemas.LONG)
    )


def refresh_monthly_report(
    report: VersionedTable, order_table: VersionedTable, listings: Lookup
) -> None:
    """Apply each unprocessed version of the order table to the report, processing only the changed orders."""
    for version in range(report.version + 1, order_table.version + 1):
        changes_df = (
            order_table.difference(version)
            if version
            else order_table.read(0).withColumn("sign", F.lit(1))
        )
        sales_df = build_sales(changes_df, listings).withColumn(
            "listings", F.col("listings") * F.col("sign")
        )
        apply_deltas(report, monthly_totals(sales_df), ["order_year_month"], version)


def diff_monthly_reports(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two monthly reports and label each month's ``change`` as added, removed, restated or unchanged."""
    old_revenue = F.col("revenue_before")
    new_revenue = F.col("revenue_after")
    change_type = (
        F.when(old_revenue.isNull(), "added")
        .when(new_revenue.isNull(), "removed")
        .when(
            money.round_for_comparison(old_revenue)
            != money.round_for_comparison(new_revenue),
            "restated",
        )
        .otherwise("unchanged")
    )
    before_df = before_df.select(
        "order_year_month", F.col("total_revenue").alias("revenue_before")
    )
    after_df = after_df.select(
        "order_year_month", F.col("total_revenue").alias("revenue_after")
    )
    return before_df.join(after_df, "order_year_month", "full").withColumn(
        "change", change_type
    )
