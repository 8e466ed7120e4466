"""Upserts from the feeds into the stored customer and order tables, shared by batch and streaming jobs.

Conflicts on a key are resolved by row values, never by merge order. Late, duplicate and out-of-order messages
therefore all produce the same table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.customers import signup_precedence, standardize_customers
from ordermill.cleaning.orders import ID_COLUMNS
from ordermill.operators.columns import drop_all_null_keys, null_missing
from ordermill.operators.lookup import Lookup, join_null_safe
from ordermill.sources.stored_table import VersionedTable

# A message without an order id is treated as a separate order, keyed by `lone_message_id`.
ORDER_KEY = ("order_id", "lone_message_id")
MESSAGE_ORDER_COLUMNS = ("sent_at", "message_id")

# The envelope comes from the retained message and is null for export rows. `first_version` is when the key was inserted.
_LINEAGE_SCHEMA = schemas.schema(schemas.ENVELOPE, first_version=schemas.LONG)
_ORDER_TABLE_SCHEMA = schemas.schema(
    schemas.CLEAN_ORDERS, _LINEAGE_SCHEMA, lone_message_id=schemas.LONG
)
_CUSTOMER_TABLE_SCHEMA = schemas.schema(schemas.CLEAN_CUSTOMERS, _LINEAGE_SCHEMA)


def open_order_table(
    spark: SparkSession,
    path: str,
    load_export: Callable[[], DataFrame] | None = None,
    sort: bool = True,
) -> VersionedTable:
    """Open the order table at ``path``. If it is new, write the cleaned orders from ``load_export`` as version 0.

    ``sort`` orders them by key. This requires a full shuffle, which pays off only if many small batches look up orders.
    """
    return _initialize_if_new(
        VersionedTable(spark, path, _ORDER_TABLE_SCHEMA, ORDER_KEY), load_export, sort
    )


def open_customer_table(
    spark: SparkSession, path: str, load_export: Callable[[], DataFrame] | None = None
) -> VersionedTable:
    """Open the customer table at ``path``. If it is new, write the customers from ``load_export`` as version 0."""
    return _initialize_if_new(
        VersionedTable(spark, path, _CUSTOMER_TABLE_SCHEMA, ["customer_id"]),
        load_export,
    )


def with_order_key(messages_df: DataFrame) -> DataFrame:
    """Add ``lone_message_id``, the second column of :data:`ORDER_KEY`."""
    return messages_df.withColumn(
        "lone_message_id", F.when(F.col("order_id").isNull(), F.col("message_id"))
    )


def get_latest_orders(raw_messages_df: DataFrame) -> DataFrame:
    """Return the latest raw message per order, with ``first_sent_at`` and ``num_messages``. Also supports streaming."""
    identified_df = drop_all_null_keys(
        null_missing(raw_messages_df, ID_COLUMNS), ID_COLUMNS
    )
    value_columns = [
        name
        for name in raw_messages_df.columns
        if name not in (*ORDER_KEY, *MESSAGE_ORDER_COLUMNS)
    ]
    return (
        with_order_key(identified_df.dropDuplicates(["message_id"]))
        .groupBy(*ORDER_KEY)
        .agg(
            F.max(F.struct(*MESSAGE_ORDER_COLUMNS, *value_columns)).alias("latest"),
            F.min("sent_at").alias("first_sent_at"),
            F.count("*").alias("num_messages"),
        )
        .select(*ORDER_KEY, "latest.*", "first_sent_at", "num_messages")
    )


def merge_orders(
    table: VersionedTable, cleaned_messages_df: DataFrame, version: int
) -> None:
    """Upsert each order's latest message as its only row, unless the table already holds a later one."""
    _upsert_latest(
        table, with_order_key(cleaned_messages_df), MESSAGE_ORDER_COLUMNS, version
    )


def merge_customers(
    table: VersionedTable, raw_messages_df: DataFrame, version: int
) -> None:
    """Clean and upsert the messages, keeping each customer's latest row by signup date and then by message order."""
    _upsert_latest(
        table,
        standardize_customers(raw_messages_df),
        [*signup_precedence(), *MESSAGE_ORDER_COLUMNS],
        version,
    )


def classify_customer_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the customers in ``after_df``, labeling each ``change`` as inserted, updated or unchanged."""
    record = F.struct(*schemas.CLEAN_CUSTOMERS.names)
    previous_record = F.col("former")
    change_type = (
        F.when(previous_record.isNull(), "inserted")
        .when(previous_record.eqNullSafe(record), "unchanged")
        .otherwise("updated")
    )
    joined_df = join_null_safe(
        after_df,
        before_df.select("customer_id", record.alias("former")),
        ["customer_id"],
    )
    return joined_df.select(*schemas.CLEAN_CUSTOMERS.names, change_type.alias("change"))


def _initialize_if_new(
    table: VersionedTable,
    load_export: Callable[[], DataFrame] | None,
    sort: bool = True,
) -> VersionedTable:
    if load_export and table.version < 0:
        initial_df = load_export().withColumn("first_version", F.lit(0))
        table.replace(
            table.read().unionByName(initial_df, allowMissingColumns=True),
            version=0,
            sort=sort,
        )
    return table


def _upsert_latest(
    table: VersionedTable,
    updates_df: DataFrame,
    precedence: Sequence[Column | str],
    version: int,
) -> None:
    """Commit new keys and updates that supersede stored rows as ``version``. If there are none, do nothing."""
    if version <= table.version:
        return
    existing_df = table.rows_of(
        Lookup.of(updates_df.select(*table.keys).distinct(), *table.keys)
    )
    candidates_df = existing_df.unionByName(
        updates_df.withColumn("first_version", F.lit(version))
    )
    is_stored = (F.col("first_version") < version).alias("is_stored")
    value_columns = [
        name
        for name in table.schema.names
        if name not in (*table.keys, "first_version")
    ]
    latest_df = candidates_df.groupBy(*table.keys).agg(
        F.max_by(
            F.struct(*value_columns, is_stored), F.struct(*precedence, is_stored)
        ).alias("winner"),
        F.min("first_version").alias("first_version"),
    )
    changes = latest_df.select(*table.keys, "winner.*", "first_version").where(
        ~F.col("is_stored")
    )
    changes = Lookup.of(changes, *table.keys)
    if changes.measured["num_rows"]:
        table.upsert(
            changes.table,
            version,
            replaced=changes.select().attach(existing_df, "left_semi"),
            placed=True,
        )
