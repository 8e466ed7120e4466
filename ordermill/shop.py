"""Access to a retailer's input tables and the cleaned views that most queries start from."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.cleaning import enrich
from ordermill.cleaning.customers import clean_customers
from ordermill.cleaning.orders import compute_amount_medians, parse_orders
from ordermill.operators.columns import null_missing
from ordermill.operators.lookup import HotKeys, Lookup
from ordermill.operators.medians import MedianFill
from ordermill.session import run_concurrently
from ordermill.sources import tables


class Shop:
    """Provides access to the input tables in ``data_dir``, each stored as ``<name>.parquet``.

    Views are built lazily and memoized, so reports that use the same ``Shop`` share its medians and catalog counts.
    Create a new instance to pick up new data. ``files_per_batch`` limits the feed files read per micro-batch.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.files_per_batch = files_per_batch

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return tables.read_table(self.spark, self.data_dir, name)

    def feed(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        path = tables.table_path(self.data_dir, name)
        return tables.read_feed(
            self.spark, path, schemas.INPUT_TABLES[name], self.files_per_batch
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Cleaned customers, deduplicated to one row per customer."""
        return clean_customers(self.table("raw_customers"))

    @cached_property
    def regions(self) -> Lookup:
        """Customer-to-region lookup for joining to orders."""
        return enrich.build_region_lookup(self.customers).expecting(self.hot_keys)

    @cached_property
    def catalog(self) -> DataFrame:
        """Product catalog with numeric prices."""
        return enrich.read_catalog(self.table("raw_products"))

    @cached_property
    def listings(self) -> Lookup:
        """Lookup of catalog listing counts per product and category."""
        return enrich.count_listings(self.catalog)

    @cached_property
    def parsed_orders(self) -> DataFrame:
        """Cleaned orders before amount imputation. Saves a scan when imputed amounts are not needed."""
        return parse_orders(self.table("raw_orders"))

    @cached_property
    def hot_keys(self) -> HotKeys:
        """Skewed customer and product keys in the orders. Detection reads only the key columns."""
        return enrich.find_hot_order_keys(
            null_missing(self.table("raw_orders").select("customer_id", "product"))
        )

    @cached_property
    def medians(self) -> MedianFill:
        """Median order amounts, used to impute missing values."""
        return compute_amount_medians(self.parsed_orders)

    @cached_property
    def orders(self) -> DataFrame:
        """Cleaned orders with missing amounts imputed."""
        return self.medians.apply(self.parsed_orders, self.hot_keys)

    @cached_property
    def sales(self) -> DataFrame:
        """Cleaned orders enriched with their ``category`` and number of ``listings``."""
        return enrich.build_sales(
            *run_concurrently(self.spark, lambda: self.orders, lambda: self.listings),
            self.hot_keys
        )

    def sales_and_regions(self) -> list[DataFrame | Lookup]:
        """Build ``sales`` and ``regions``, the inputs of the regional reports, concurrently."""
        return run_concurrently(self.spark, lambda: self.sales, lambda: self.regions)
