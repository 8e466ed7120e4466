"""Join orders to customers and the product catalog.

All joins are left joins with exact, null-safe key matching, so unmatched orders are kept. The catalog is not
deduplicated, so an order counts once per listing of its product; ``quality.joins`` measures this fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import coerce_numeric
from ordermill.operators import columns
from ordermill.operators.lookup import HotKeys, Lookup


def read_catalog(raw_products: DataFrame) -> DataFrame:
    """Convert missing values to null and parse ``unit_price`` as a number. No other cleaning is applied."""
    columns.require_columns(raw_products, ["product_name"], source="the catalog")
    return columns.null_missing(
        columns.rewrite(raw_products, {"unit_price": coerce_numeric})
    )


def get_catalog_products(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null product names in the catalog as a ``product`` column."""
    return catalog.select(F.col("product_name").alias("product")).dropna().distinct()


def find_hot_order_keys(orders: DataFrame) -> HotKeys:
    """Find the skewed customer and product join keys once, for reuse across all order joins."""
    return HotKeys(orders, ["customer_id"], ["product"])


def join_customers(
    orders: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join orders to customers. Conflicting customer column names get the suffix ``_customer``."""
    return Lookup.of(
        _suffix_conflicting_columns(customers, orders, "customer_id", "_customer"),
        "customer_id",
    ).attach(orders, hot=hot_keys)


def join_products(
    orders: DataFrame, catalog: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join orders to all matching catalog listings. Conflicting catalog columns get the suffix ``_product``."""
    listings = _suffix_conflicting_columns(
        catalog.withColumn("_name", F.col("product_name")), orders, "_name", "_product"
    )
    return Lookup.of(listings.withColumnRenamed("_name", "product"), "product").attach(
        orders, hot=hot_keys
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join each order to its customer and to all matching catalog listings."""
    hot_keys = hot_keys or find_hot_order_keys(orders)
    return join_products(join_customers(orders, customers, hot_keys), catalog, hot_keys)


def build_region_lookup(customers: DataFrame) -> Lookup:
    """Build a ``customer_id`` to ``region`` lookup from the cleaned customers."""
    return Lookup.of(customers.select("customer_id", "region"), "customer_id")


def count_listings(catalog: DataFrame) -> Lookup:
    """Build a lookup, keyed by product, of the number of ``listings`` in each ``category``."""
    counts = catalog.groupBy(F.col("product_name").alias("product"), "category").agg(
        F.count("*").alias("listings")
    )
    return Lookup.of(counts, "product")


def build_sales(
    orders: DataFrame, listing_counts: Lookup, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the input for the revenue reports, with one row per order and ``category`` its product is listed in.

    ``listings`` is a weight: the number of :func:`join_products` rows that each row represents (1 for an unlisted
    product). Weighting gives the same totals as the full join without the fan-out from duplicate listings.
    """
    return listing_counts.attach(orders, hot=hot_keys).fillna({"listings": 1})


def _suffix_conflicting_columns(
    df: DataFrame, orders: DataFrame, join_key: str, suffix: str
) -> DataFrame:
    reserved_names = set(orders.columns) - {join_key}
    return df.withColumnsRenamed(
        {name: name + suffix for name in df.columns if name in reserved_names}
    )
