"""Order status transition reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import MICROS_PER_HOUR
from ordermill.operators.running import max_before, with_running_aggregates


def status_transitions(messages: DataFrame) -> DataFrame:
    """Count status transitions between each order's consecutive cleaned messages, with mean and max elapsed hours.

    An order's first message has a null ``from_status``. Messages without an order id cannot be sequenced and are dropped.
    """
    events = (
        messages.select("order_id", "sent_at", "message_id", "status")
        .dropna(subset="order_id")
        .distinct()
    )
    event_struct = F.struct("sent_at", "message_id", "status")
    events = with_running_aggregates(
        events, ["order_id"], ["sent_at", "message_id"], former=max_before(event_struct)
    )
    elapsed_hours = (
        F.unix_micros("sent_at") - F.unix_micros("former.sent_at")
    ) / MICROS_PER_HOUR
    return events.groupBy(
        F.col("former.status").alias("from_status"), F.col("status").alias("to_status")
    ).agg(
        F.count("*").alias("num_messages"),
        F.avg(elapsed_hours).alias("mean_hours"),
        F.max(elapsed_hours).alias("max_hours"),
    )
