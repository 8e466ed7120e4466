"""Streaming jobs that store orders and monitor their data quality.

Unparseable amounts are imputed with medians from the order export, never with values from the feed, so a message is
cleaned the same way regardless of which batch it arrives in.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.orders import clean_orders
from ordermill.functions.cells import is_missing, is_unknown_status
from ordermill.functions.dates import parse_order_date, to_utc_date
from ordermill.functions.money import coerce_numeric
from ordermill.plans.upserts import ORDER_KEY, get_latest_orders
from ordermill.streaming.job import FeedJob

_CLEAN_MESSAGE_SCHEMA = schemas.schema(schemas.ENVELOPE, schemas.CLEAN_ORDERS)
_DAILY_COUNT_COLUMNS = (
    "num_deliveries",
    "num_messages",
    "num_without_ids",
    "num_bad_amounts",
    "num_bad_dates",
    "num_bad_statuses",
)


class CleanOrders(FeedJob):
    """Appends cleaned order messages to a table, deduplicating redeliveries however late they arrive."""

    def open_tables(self) -> None:
        self.medians = self.fixed_medians()
        self.messages = self.table("messages", _CLEAN_MESSAGE_SCHEMA)

    def stream(self) -> DataFrame:
        return self.shop.feed("order_feed").dropDuplicates(["message_id"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.messages.upsert(clean_orders(batch_df, self.medians), version)

    def result(self) -> DataFrame:
        return self.messages.read()


class CurrentOrders(FeedJob):
    """Upserts the latest message for each order, along with the order's earliest send time and message count."""

    output_mode = "update"

    def open_tables(self) -> None:
        self.medians = self.fixed_medians()
        extra_fields = {
            "first_sent_at": schemas.TIMESTAMP,
            "num_messages": schemas.LONG,
            "lone_message_id": schemas.LONG,
        }
        self.orders = self.table(
            "orders", schemas.schema(_CLEAN_MESSAGE_SCHEMA, **extra_fields), ORDER_KEY
        )

    def stream(self) -> DataFrame:
        return get_latest_orders(self.shop.feed("order_feed"))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.orders.upsert(clean_orders(batch_df, self.medians), version)

    def result(self) -> DataFrame:
        return self.orders.read().drop("lone_message_id")


class QualityMonitor(FeedJob):
    """Counts deliveries, distinct messages and failures of each data quality check, by UTC send date."""

    output_mode = "complete"

    def open_tables(self) -> None:
        self.days = self.table(
            "days",
            schemas.schema(
                day=schemas.DATE, **dict.fromkeys(_DAILY_COUNT_COLUMNS, schemas.LONG)
            ),
        )

    def stream(self) -> DataFrame:
        feed = self.shop.feed("order_feed").withColumn("day", to_utc_date("sent_at"))
        deliveries = feed.select("day", F.lit(True).alias("num_deliveries"))
        quality_flags = feed.select(
            "message_id",
            "day",
            F.lit(True).alias("num_messages"),
            (is_missing("order_id") & is_missing("customer_id")).alias(
                "num_without_ids"
            ),
            coerce_numeric("amount").isNull().alias("num_bad_amounts"),
            parse_order_date("order_date").isNull().alias("num_bad_dates"),
            is_unknown_status("status").alias("num_bad_statuses"),
        )
        all_flags = deliveries.unionByName(
            quality_flags.dropDuplicates(["message_id"]), allowMissingColumns=True
        )
        return all_flags.groupBy("day").agg(
            *(F.count_if(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.days.replace(batch_df.hint("rebalance"), version)

    def result(self) -> DataFrame:
        return self.days.read()
