"""Cleaned orders stored as Parquet and partitioned by month, so each month can be read or overwritten independently."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.orders import completed_amount
from ordermill.functions import money
from ordermill.sources import filesystem
from ordermill.sources.tables import replace_partition, write_table

PARTITION_COLUMN = "order_year_month"
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_orders(orders: DataFrame, path: str) -> None:
    """Overwrite the whole table with ``orders``. Undated orders go to the null partition."""
    # Rebalance to avoid small files from scattered late rows, while still splitting a large month across tasks.
    write_table(
        orders.hint("rebalance", PARTITION_COLUMN),
        path,
        partition_by=[PARTITION_COLUMN],
    )


def overwrite_month(orders: DataFrame, path: str, month: str | None) -> None:
    """Overwrite one month's partition (``None`` for undated orders) with its rows in ``orders``, even if empty."""
    if month is not None and not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"A month is written YYYY-MM, not '{month}'")
    month_df = orders.where(F.col(PARTITION_COLUMN).eqNullSafe(month)).drop(
        PARTITION_COLUMN
    )
    replace_partition(
        month_df.hint("rebalance"),
        path,
        f"{PARTITION_COLUMN}={month or _NULL_PARTITION}",
    )


def get_latest_month(spark: SparkSession, path: str) -> str | None:
    """Return the latest month from the partition directory names, without reading any data."""
    partitions = (
        status.name.partition("=") for status in filesystem.list_status(spark, path)
    )
    return max(
        (
            month
            for name, _, month in partitions
            if name == PARTITION_COLUMN and month != _NULL_PARTITION
        ),
        default=None,
    )


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored orders. Filters on the month use partition pruning."""
    return spark.read.schema(schemas.CLEAN_ORDERS).parquet(str(path))


def summarize_by_month(orders: DataFrame) -> DataFrame:
    """Return the row count, distinct customer count and completed revenue for each month."""
    return orders.groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("customer_id").alias("num_customers"),
        money.total(completed_amount()).alias("completed_revenue"),
    )
