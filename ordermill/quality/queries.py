"""Data quality queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.cleaning.customers import LENIENT_RULES, standardize_customers
from ordermill.functions.dates import ALL_DATE_FORMATS
from ordermill.operators.series import stack
from ordermill.quality import amounts, duplicates, matching, quarantine
from ordermill.shop import Shop
from ordermill.sources.workspace import new_scratch_path


def amount_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per product, the median used to impute unparseable amounts and the resulting imputed revenue."""
    shop = Shop(spark, data_dir)
    return amounts.audit_imputation(shop.parsed_orders, shop.medians)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is an outlier relative to the product's median."""
    shop = Shop(spark, data_dir)
    return amounts.find_amount_outliers(shop.parsed_orders, shop.medians)


def customer_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with duplicate rows, and the fields on which those rows conflict."""
    return duplicates.find_customer_conflicts(
        standardize_customers(Shop(spark, data_dir).table("raw_customers"))
    )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids and the revenue they double-count."""
    shop = Shop(spark, data_dir)
    return duplicates.find_duplicate_orders(shop.parsed_orders, shop.medians)


def quarantine_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw orders to accepted and quarantine tables, and return the quarantined rows."""
    shop = Shop(spark, data_dir)
    raw_tables = map(shop.table, ("raw_orders", "raw_customers", "raw_products"))
    return quarantine.quarantine_orders(
        *raw_tables, output or new_scratch_path(spark, "sorted_orders")
    ).quarantined


def match_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog name for each unmatched product name."""
    shop = Shop(spark, data_dir)
    return matching.match_unlisted_products(shop.parsed_orders, shop.catalog)


def match_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely known customer for each unmatched customer id in the orders."""
    shop = Shop(spark, data_dir)
    return matching.match_unknown_customers(shop.orders, shop.customers)


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts in the same region whose names have an edit distance of at most 1."""
    return matching.find_near_duplicate_customers(Shop(spark, data_dir).customers)


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by shared email addresses."""
    return matching.resolve_identities(
        standardize_customers(Shop(spark, data_dir).table("raw_customers"))
    )
