"""Audits of duplicate keys. Identical rows are pre-aggregated, so many copies of one row add no extra cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.orders import completed_amount
from ordermill.functions import money
from ordermill.functions.cells import STATUS_ALIASES, collect_matching_names
from ordermill.operators.lookup import Lookup
from ordermill.operators.medians import MedianFill
from ordermill.sources.workspace import checkpoint_eagerly

_CUSTOMER_VALUE_COLUMNS = ("name", "email", "region", "signup_date")


def find_customer_conflicts(standardized_df: DataFrame) -> DataFrame:
    """Return duplicate customer ids, their conflicting columns, and whether an undated row supersedes a dated one."""
    versions_df = standardized_df.groupBy(
        "customer_id", *_CUSTOMER_VALUE_COLUMNS
    ).count()
    conflict_checks = {
        name: _is_partially_null(name) | (F.min(name) != F.max(name))
        for name in _CUSTOMER_VALUE_COLUMNS
    }
    customers_df = versions_df.groupBy("customer_id").agg(
        F.sum("count").alias("num_rows"),
        F.count("*").alias("num_versions"),
        collect_matching_names(conflict_checks).alias("conflicts"),
        _is_partially_null("signup_date").alias("undated_wins"),
    )
    return customers_df.where(F.col("num_rows") > 1)


def find_duplicate_orders(parsed_df: DataFrame, medians: MedianFill) -> DataFrame:
    """Return duplicate order ids, each with its completed revenue in excess of its largest completed amount."""
    # Most ids are unique. Finding duplicates by id first keeps the wide rows of unique orders out of the aggregation.
    duplicate_ids_df = (
        parsed_df.groupBy("order_id")
        .agg(F.count("order_id").alias("count"))
        .where(F.col("count") > 1)
    )
    duplicates_df = medians.apply(
        checkpoint_eagerly(
            Lookup.of(duplicate_ids_df.select("order_id"), "order_id").attach(
                parsed_df, "left_semi"
            )
        )
    )

    version_columns = [
        "order_id",
        "customer_id",
        "product",
        money.round_for_comparison("amount"),
        "order_date",
        "status",
    ]
    versions_df = duplicates_df.groupBy(*version_columns).agg(
        F.count("*").alias("count"),
        money.total(completed_amount()).alias("revenue"),
        F.max(completed_amount()).alias("greatest"),
    )
    status_flags = {
        status: F.bool_or(F.col("status") == status)
        for status in sorted(STATUS_ALIASES)
    }
    return versions_df.groupBy("order_id").agg(
        F.sum("count").alias("num_rows"),
        F.count("*").alias("num_versions"),
        collect_matching_names(status_flags).alias("statuses"),
        money.difference(money.total("revenue"), F.zeroifnull(F.max("greatest"))).alias(
            "excess_revenue"
        ),
    )


def _is_partially_null(column: str) -> Column:
    return F.count(column).between(1, F.count("*") - 1)
