"""Named queries that build cleaned tables or preview individual cleaning rules from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.cleaning import customers, enrich, orders, uploads
from ordermill.functions import cells, dates, money
from ordermill.operators import columns, medians, ranking
from ordermill.shop import Shop
from ordermill.sources.workspace import new_scratch_path


def clean_customers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate customers using the strict rules.

    These accept three date formats, prefer rows with a signup date, require a dot in emails and drop repeated headers.
    """
    return customers.clean_customers(
        Shop(spark, data_dir).table("raw_customers"), customers.STRICT_RULES
    )


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, completed orders, which count towards revenue."""
    return orders.filter_completed_orders(Shop(spark, data_dir).orders)


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the cleaned orders to customers."""
    shop = Shop(spark, data_dir)
    return enrich.join_customers(shop.orders, shop.customers, shop.hot_keys)


def orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the cleaned orders to all matching catalog listings."""
    shop = Shop(spark, data_dir)
    return enrich.join_products(shop.orders, shop.catalog, shop.hot_keys)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned orders with customer and catalog columns."""
    shop = Shop(spark, data_dir)
    return enrich.enrich_orders(
        shop.orders, shop.customers, shop.catalog, shop.hot_keys
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each uploaded file."""
    return uploads.validate_files(Shop(spark, data_dir).table("export_files"))


def load_order_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw records from valid order uploads, and write validation results for rejected files to ``output``."""
    return uploads.load_order_files(*_resolve_upload_inputs(spark, data_dir, output))


def clean_order_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each valid order upload separately, and write validation results for rejected files to ``output``."""
    return uploads.clean_order_files(*_resolve_upload_inputs(spark, data_dir, output))


def clean_customer_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each valid customer upload separately, and write validation results for rejected files to ``output``."""
    return uploads.clean_customer_files(
        *_resolve_upload_inputs(spark, data_dir, output)
    )


def recoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders that have at least one id, with missing values converted to null."""
    return columns.drop_all_null_keys(
        _read_export(spark, data_dir, "raw_orders"), orders.ID_COLUMNS
    )


def latest_customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest standardised feed message for each customer."""
    messages = customers.standardize_customers(
        Shop(spark, data_dir).table("customer_feed")
    )
    return ranking.dedupe_latest(messages, ["customer_id"], ["sent_at", "message_id"])


def preview_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed amount for each order."""
    raw = _read_export(spark, data_dir, "raw_orders")
    return raw.select(
        "order_id", "amount", money.coerce_numeric("amount").alias("cleaned")
    )


def preview_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for each order."""
    raw = _read_export(spark, data_dir, "raw_orders")
    return raw.select(
        "order_id", "order_date", dates.parse_order_date("order_date").alias("cleaned")
    )


def preview_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date and reporting month for each order."""
    return preview_order_dates(spark, data_dir).withColumn(
        "cleaned", dates.year_month("cleaned")
    )


def preview_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalised status for each order."""
    raw = _read_export(spark, data_dir, "raw_orders")
    return raw.select(
        "order_id", "status", cells.normalize_status("status").alias("cleaned")
    )


def preview_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalised email address for each customer row."""
    raw = _read_export(spark, data_dir, "raw_customers")
    return raw.select(
        "customer_id", "email", cells.normalize_email("email").alias("cleaned")
    )


def preview_email_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email address and its validity flag for each customer row."""
    return columns.flag_valid_email(
        _read_export(spark, data_dir, "raw_customers").select("customer_id", "email")
    )


def preview_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed signup date for each customer row."""
    raw = _read_export(spark, data_dir, "raw_customers")
    return raw.select(
        "customer_id",
        "signup_date",
        dates.parse_signup_date("signup_date").alias("cleaned"),
    )


def preview_trimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed name and region for each customer row."""
    raw = _read_export(spark, data_dir, "raw_customers").select(
        "customer_id", "name", "region"
    )
    return columns.trim_text(raw, ["name", "region"])


def preview_default_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed name and region for each customer row, defaulting missing regions to ``Unknown``."""
    return columns.fill_default(preview_trimmed_text(spark, data_dir), "region")


def preview_filled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and amount for each order with at least one id, imputing null amounts with a median."""
    parsed = Shop(spark, data_dir).parsed_orders.select("order_id", "product", "amount")
    return medians.impute_median(
        parsed.withColumn("filled", parsed["amount"].isNull()), "amount", by="product"
    )


def _read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return columns.null_missing(Shop(spark, data_dir).table(name))


def _resolve_upload_inputs(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, str]:
    return Shop(spark, data_dir).table("export_files"), output or new_scratch_path(
        spark, "refused_files"
    )
