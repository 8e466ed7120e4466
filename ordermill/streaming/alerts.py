"""Streaming jobs that track customer and order activity over time.

All jobs use event time rather than processing time, and late messages correct any results they invalidate.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ordermill import schemas
from ordermill.cleaning.orders import filter_dated_completed_orders, parse_orders
from ordermill.functions.cells import PENDING, normalize_status, null_if_missing
from ordermill.functions.dates import MICROS_PER_HOUR, parse_signup_date, to_utc_date
from ordermill.operators.columns import null_missing
from ordermill.operators.lookup import Lookup
from ordermill.operators.running import min_after, sum_before, with_running_aggregates
from ordermill.reports.churn import ACTIVE_DAYS
from ordermill.schemas import DATE, BOOLEAN, TIMESTAMP, LONG, STRING
from ordermill.sources.workspace import checkpoint_eagerly
from ordermill.streaming.job import FeedJob

WEEK_MICROS = 168 * MICROS_PER_HOUR
_MIN_EVENT_TIME = -(2**62)


class DeadlineJob(FeedJob):
    """Base class for alerts that are derived from a ``key``'s history and fire when event time reaches a deadline.

    The stream must contain the ``key`` column and an integer event time, ``at``. Each batch recomputes and writes
    alerts only for the keys it contains and the keys whose deadlines expire during it.
    """

    key: str
    alert_columns: StructType

    def open_tables(self) -> None:
        self.alerts = self.table("alerts", self.alert_columns, [self.key])
        self.deadlines = self.table(
            "deadlines", schemas.schema(**{self.key: STRING}, due=LONG), sorted_by="due"
        )
        self.clock = self.table("clock", schemas.schema(at=LONG))

    @abstractmethod
    def revisit(self, keys: Lookup, events: DataFrame, version: int) -> DataFrame:
        """Merge the events into the stored histories and return the alerts for ``keys``, each with its ``due`` time."""

    def apply(self, batch_df: DataFrame, version: int) -> None:
        previous_time = self.time(version - 1)
        due = F.col("due")
        self.clock.replace(
            batch_df.agg(F.greatest(F.max("at"), F.lit(previous_time)).alias("at")),
            version,
        )
        current_time = self.time(version)
        events = batch_df.dropna(subset=self.key)
        expired = self.deadlines.read(version - 1).where(
            (due > previous_time) & (due <= current_time)
        )
        keys = Lookup.of(
            events.select(self.key).union(expired.select(self.key)).distinct(), self.key
        )

        alerts = checkpoint_eagerly(self.revisit(keys, events, version))
        self.deadlines.upsert(
            alerts.where(due > current_time).hint("rebalance"), version
        )
        # When a key's last alert is retracted, write a tombstone (a row of nulls) to mask the stored alert.
        alerted_keys = (
            self.alerts.rows_of(keys, version - 1).select(self.key).distinct()
        )
        self.alerts.upsert(
            alerted_keys.join(alerts.where(due <= current_time), self.key, "full"),
            version,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().dropna(thresh=2)

    def time(self, version: int) -> int:
        """Return the maximum event time as of ``version``."""
        return max(
            (row.at for row in self.clock.read(version).dropna().collect()),
            default=_MIN_EVENT_TIME,
        )


class ChurnAlerts(DeadlineJob):
    """Alerts on customers who churned after the end of the order export, including their return date, if any.

    Later messages never retract a purchase, but a late purchase that closes an inactivity gap retracts that alert.
    """

    key = "customer_id"
    alert_columns = schemas.schema(
        customer_id=STRING, last_order_date=DATE, churned_on=DATE, returned_on=DATE
    )

    def open_tables(self) -> None:
        super().open_tables()
        # The array is bounded: each customer has at most one entry per calendar day.
        self.purchases = self.table(
            "purchases",
            schemas.schema(customer_id=STRING, days=ArrayType(DATE)),
            [self.key],
        )
        if self.deadlines.version < 0:
            # Any gap before a customer's last exported purchase closed before the export ended, so it can be ignored.
            latest = checkpoint_eagerly(
                _to_purchase_events(self.shop.parsed_orders)
                .groupBy(self.key)
                .agg(F.max("at").alias("at"))
            )
            self.clock.replace(latest.agg(F.max("at").alias("at")), version=0)
            self.purchases.replace(
                _collect_purchase_histories(latest.dropna()), version=0
            )
            self.deadlines.replace(self._gaps(self.purchases.read()), version=0)

    def stream(self) -> DataFrame:
        return _to_purchase_events(parse_orders(self.shop.feed("order_feed")))

    def revisit(self, keys: Lookup, events: DataFrame, version: int) -> DataFrame:
        grouped = (
            self.purchases.rows_of(keys, version - 1)
            .union(_collect_purchase_histories(events))
            .groupBy(self.key)
        )
        histories = checkpoint_eagerly(
            grouped.agg(
                F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias(
                    "days"
                )
            )
        )
        self.purchases.upsert(histories, version)
        return self._gaps(histories)

    def _gaps(self, histories: DataFrame) -> DataFrame:
        gaps = (
            histories.select(
                "*", F.posexplode("days").alias("place", "last_order_date")
            )
            .withColumn("churned_on", F.date_add("last_order_date", ACTIVE_DAYS + 1))
            .withColumns(
                {
                    "returned_on": F.get("days", F.col("place") + 1),
                    "due": F.unix_date("churned_on"),
                }
            )
        )
        is_retained = F.coalesce(
            F.col("returned_on") <= F.col("churned_on"), F.lit(False)
        )
        return gaps.where(~is_retained & (F.col("due") > self.time(0))).drop(
            "days", "place"
        )


class StalledOrders(DeadlineJob):
    """Alerts on orders pending for more than a week, whether since settled or still open at the latest event time."""

    key = "order_id"
    alert_columns = schemas.schema(
        order_id=STRING, opened_at=TIMESTAMP, settled_at=TIMESTAMP
    )

    def open_tables(self) -> None:
        super().open_tables()
        self.events = self.table(
            "events",
            schemas.schema(order_id=STRING, at=LONG, pending=BOOLEAN),
            [self.key],
        )

    def stream(self) -> DataFrame:
        return self.shop.feed("order_feed").select(
            null_if_missing("order_id").alias("order_id"),
            F.unix_micros("sent_at").alias("at"),
            (normalize_status("status") == PENDING).alias("pending"),
        )

    def revisit(self, keys: Lookup, events: DataFrame, version: int) -> DataFrame:
        event_time, is_pending, opened_at, settled_at = map(
            F.col, ("at", "pending", "opened", "settled")
        )
        events = self.events.rows_of(keys, version - 1).union(events)
        open_times = Lookup.of(
            events.groupBy(self.key).agg(
                F.min(F.when(is_pending, event_time)).alias("opened")
            ),
            self.key,
        )
        first_settled = F.min(
            F.when(~is_pending & (event_time >= opened_at), event_time)
        ).alias("settled")
        timelines = Lookup.of(
            open_times.attach(events).groupBy(self.key, opened_at).agg(first_settled),
            self.key,
        )

        # Late messages can only move the opened and settled times earlier, so events after them can be pruned.
        should_retain = F.coalesce(
            event_time <= F.when(is_pending, opened_at).otherwise(settled_at),
            F.lit(True),
        )
        self.events.upsert(
            timelines.attach(events).where(should_retain).distinct(), version
        )
        due = opened_at + WEEK_MICROS + 1
        timestamps = (
            F.timestamp_micros(name).alias(f"{name}_at")
            for name in ("opened", "settled")
        )
        return timelines.table.where(F.coalesce(settled_at, due) >= due).select(
            self.key, *timestamps, due.alias("due")
        )


class SignupOrders(FeedJob):
    """Counts the distinct orders that a customer sent in the week after each sign-up message.

    A sign-up is a customer message whose signup date is the UTC day on which it was sent. A stream-stream outer join
    would need a watermark, which drops late messages; instead both feeds are appended to one event table, and each
    batch recomputes the counts for the sign-ups it can affect.
    """

    def open_tables(self) -> None:
        # Sign-up events have a message_id and order events have an order_id; `at` is the event time in microseconds.
        event_schema = schemas.schema(
            customer_id=STRING, at=LONG, message_id=LONG, order_id=STRING
        )
        self.events = self.table("events", event_schema, sorted_by="at")
        signup_schema = schemas.schema(
            message_id=LONG,
            customer_id=STRING,
            signed_up_at=TIMESTAMP,
            num_orders=LONG,
            first_order_at=TIMESTAMP,
        )
        self.signups = self.table("signups", signup_schema, ["message_id"])

    def stream(self) -> DataFrame:
        event_time = F.unix_micros("sent_at").alias("at")
        signups = self.shop.feed("customer_feed").where(
            parse_signup_date("signup_date") == to_utc_date("sent_at")
        )
        signups = null_missing(
            signups.select("customer_id", event_time, "message_id")
        ).dropna()
        orders = null_missing(
            self.shop.feed("order_feed").select("customer_id", event_time, "order_id")
        ).dropna()
        return signups.unionByName(orders, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.events.upsert(batch_df, version)
        events = checkpoint_eagerly(self._events_around(batch_df))
        signups = events.select("customer_id", "at", "message_id").dropna().distinct()
        signup_customers = Lookup.of(
            signups.select("customer_id").distinct(), "customer_id"
        )
        orders = signup_customers.attach(
            events.select("customer_id", "at", "order_id").dropna(), "left_semi"
        )
        self.signups.upsert(orders_after_signup(signups, orders), version)

    def result(self) -> DataFrame:
        return self.signups.read()

    def _events_around(self, batch_df: DataFrame) -> DataFrame:
        """Return stored sign-ups whose one-week window may overlap the batch, and all order events in those windows."""
        event_time = F.col("at")
        bounds = batch_df.groupBy("customer_id").agg(
            (F.min(event_time) - WEEK_MICROS).alias("since"),
            F.max(event_time).alias("until"),
        )
        bounds = Lookup.of(bounds, "customer_id", earliest=F.min("since"))
        # A literal lower bound can be pushed down to the scan, which then skips files from old batches.
        events = bounds.attach(
            self.events.read().where(event_time >= F.lit(bounds.measured["earliest"])),
            "inner",
        )
        upper_bound = F.col("until") + F.when(F.col("order_id").isNull(), 0).otherwise(
            WEEK_MICROS
        )
        return events.where(event_time.between(F.col("since"), upper_bound)).drop(
            "since", "until"
        )


def orders_after_signup(
    signups: DataFrame, orders: DataFrame, window_micros: int = WEEK_MICROS
) -> DataFrame:
    """Count distinct orders with a message within ``window_micros`` after each sign-up, and find the first such time.

    Uses a sweep line to avoid a range join. Each order counts toward sign-ups in certain time intervals, so it emits +1
    at the start of each interval and -1 at the end. A sign-up's count is the running sum at its event time.
    """
    # An order's messages within one tumbling window of length window_micros form a single contiguous interval.
    windows = orders.groupBy(
        "customer_id", "order_id", F.floor(F.col("at") / window_micros)
    )
    windows = windows.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    previous_end = F.lag("last").over(
        Window.partitionBy("customer_id", "order_id").orderBy("first")
    )
    intervals = windows.withColumn(
        "begin", F.greatest(F.col("first") - window_micros, previous_end + 1)
    )
    deltas = intervals.select(
        "customer_id",
        F.stack(F.lit(2), "begin", F.lit(1), F.col("last") + 1, F.lit(-1)).alias(
            "at", "step"
        ),
    )
    deltas = deltas.groupBy("customer_id", "at").agg(F.sum("step").alias("step"))
    messages = orders.select(
        "customer_id", "at", F.col("at").alias("ordered_at")
    ).distinct()

    # Break timestamp ties as deltas, then sign-ups, then order messages, so a sign-up sees simultaneous orders.
    timeline = deltas.withColumn("turn", F.lit(0))
    for priority, df in enumerate((signups, messages), start=1):
        timeline = timeline.unionByName(
            df.withColumn("turn", F.lit(priority)), allowMissingColumns=True
        )
    sort_cols = ["at", "turn", "message_id"]
    timeline = with_running_aggregates(
        timeline,
        ["customer_id"],
        sort_cols,
        num_orders=sum_before("step"),
        next_at=min_after("ordered_at"),
    )
    return timeline.dropna(subset="message_id").select(
        "message_id",
        "customer_id",
        F.timestamp_micros("at").alias("signed_up_at"),
        "num_orders",
        F.when(F.col("num_orders") > 0, F.timestamp_micros("next_at")).alias(
            "first_order_at"
        ),
    )


def _to_purchase_events(parsed_orders: DataFrame) -> DataFrame:
    return filter_dated_completed_orders(parsed_orders).select(
        "customer_id", F.unix_date("order_date").alias("at")
    )


def _collect_purchase_histories(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        F.collect_set(F.date_from_unix_date("at")).alias("days")
    )
