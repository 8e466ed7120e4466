"""Clean the order export. Orders are never deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.cells import COMPLETED, normalize_status
from ordermill.functions.dates import parse_order_date, year_month
from ordermill.functions.money import coerce_numeric
from ordermill.operators import columns
from ordermill.operators.medians import MedianFill, impute_median

ID_COLUMNS = ("order_id", "customer_id")


def require_order_columns(raw: DataFrame, source: str = "the orders") -> None:
    """Raise if ``order_date`` is missing, or if ``amount`` is present without the ``product`` needed to impute it."""
    columns.require_columns(
        raw,
        ["order_date", "product"] if "amount" in raw.columns else ["order_date"],
        source,
    )


def parse_order_columns(raw: DataFrame) -> DataFrame:
    """Parse amounts, dates and statuses, and add ``order_year_month``. Ids and products are not trimmed."""
    require_order_columns(raw)
    parsers = {
        "amount": coerce_numeric,
        "order_date": parse_order_date,
        "status": normalize_status,
    }
    parsed = columns.rewrite(
        columns.null_missing(raw, [*ID_COLUMNS, "product"]), parsers
    )
    return parsed.withColumn("order_year_month", year_month("order_date"))


def parse_orders(raw: DataFrame) -> DataFrame:
    """Parse the orders and drop rows whose ids are all null. Unparseable amounts are left null."""
    return columns.drop_all_null_keys(parse_order_columns(raw), ID_COLUMNS)


def compute_amount_medians(parsed: DataFrame) -> MedianFill:
    """Compute the per-product and overall median amounts for imputation, using orders of every status."""
    return MedianFill.exact(parsed, "amount", by="product")


def clean_orders(raw: DataFrame, medians: MedianFill | None = None) -> DataFrame:
    """Parse the orders and impute null amounts with ``medians``, which are computed from the input by default."""
    parsed = parse_orders(raw)
    if "amount" not in raw.columns:
        return parsed
    return (
        medians.apply(parsed)
        if medians
        else impute_median(parsed, "amount", by="product")
    )


def is_completed() -> Column:
    """Return whether a cleaned order is completed. Only completed orders count towards revenue."""
    return F.col("status") == COMPLETED


def completed_amount() -> Column:
    """Return the amount if the order is completed, otherwise null."""
    return F.when(is_completed(), F.col("amount"))


def filter_completed_orders(orders: DataFrame) -> DataFrame:
    """Return the completed orders."""
    return orders.where(is_completed())


def filter_dated_completed_orders(orders: DataFrame) -> DataFrame:
    """Return the completed orders with a non-null ``order_date``."""
    return columns.filter_not_null(filter_completed_orders(orders), "order_date")


def purchases(orders: DataFrame) -> DataFrame:
    """Return the completed orders with a date and a ``customer_id``, which need not exist in the customer table."""
    return filter_dated_completed_orders(orders).dropna(subset="customer_id")
