"""Quarantine raw orders that cleaning would silently drop, impute, default or fail to match."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.enrich import find_hot_order_keys
from ordermill.functions.cells import (
    is_missing,
    is_unknown_status,
    collect_matching_names,
)
from ordermill.functions.dates import parse_order_date
from ordermill.functions.money import coerce_numeric
from ordermill.operators.lookup import Lookup
from ordermill.session import run_concurrently
from ordermill.sources import filesystem
from ordermill.sources.tables import write_table
from ordermill.sources.workspace import landing


class QuarantineResult(NamedTuple):
    """The accepted and quarantined output tables. Every raw row appears in exactly one of them."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_orders(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return every raw order unchanged, with a ``reasons`` array listing the validation checks it failed."""
    enriched = raw_orders
    hot_keys = find_hot_order_keys(raw_orders)
    known_keys = {
        "customer_id": raw_customers.select("customer_id"),
        "product": raw_products.select("product_name"),
    }
    for key, reference_df in known_keys.items():
        key_flags = (
            reference_df.toDF(key).distinct().withColumn(f"_known_{key}", F.lit(True))
        )
        enriched = Lookup.of(key_flags, key).attach(enriched, hot=hot_keys)
    failure_conditions = {
        "no_order_id": is_missing("order_id"),
        "no_customer_id": is_missing("customer_id"),
        "unknown_customer": ~is_missing("customer_id") & F.isnull("_known_customer_id"),
        "no_product": is_missing("product"),
        "unknown_product": ~is_missing("product") & F.isnull("_known_product"),
        "bad_amount": coerce_numeric("amount").isNull(),
        "bad_date": parse_order_date("order_date").isNull(),
        "bad_status": is_unknown_status("status"),
    }
    return enriched.select(
        *raw_orders.columns, collect_matching_names(failure_conditions).alias("reasons")
    )


def quarantine_orders(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    output_dir: str,
) -> QuarantineResult:
    """Write invalid orders and their reasons to ``output_dir/quarantine``, and the rest to ``output_dir/accepted``."""
    spark = raw_orders.sparkSession
    is_invalid = F.size("reasons") > 0
    with landing(spark) as materialize:
        validated = materialize(
            validate_orders(raw_orders, raw_customers, raw_products)
        )
        tables = {
            "accepted": validated.where(~is_invalid).drop("reasons"),
            "quarantine": validated.where(is_invalid),
        }
        writes = (
            partial(write_table, df, filesystem.join(output_dir, name))
            for name, df in tables.items()
        )
        return QuarantineResult(*run_concurrently(spark, *writes))
