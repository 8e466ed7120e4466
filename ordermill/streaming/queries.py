"""Entry points that run each streaming job on a directory of input tables until all available data is processed.

Pass the same ``output`` directory again to resume from the last run's checkpoint. If it is omitted, the job starts from
scratch in a new directory under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.shop import Shop
from ordermill.sources.workspace import new_scratch_path
from ordermill.streaming import alerts, orders, reports
from ordermill.streaming.job import FeedJob


def stream_clean_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and store every order message exactly once."""
    return _run_streaming_job(orders.CleanOrders, spark, data_dir, output)


def stream_current_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current state of each order in the feed."""
    return _run_streaming_job(orders.CurrentOrders, spark, data_dir, output)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily counts of duplicate and invalid order messages."""
    return _run_streaming_job(orders.QualityMonitor, spark, data_dir, output)


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly revenue from completed orders, net of corrections and refunds."""
    return _run_streaming_job(reports.MonthlyRevenue, spark, data_dir, output)


def stream_daily_category_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return gross completed sales by day and category."""
    return _run_streaming_job(reports.DailyCategorySales, spark, data_dir, output)


def stream_regional_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return customer counts by region, updated as customers sign up and move."""
    return _run_streaming_job(reports.RegionalCustomers, spark, data_dir, output)


def stream_top_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten customers by spend across the order history and the feed."""
    return _run_streaming_job(reports.TopCustomers, spark, data_dir, output)


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return customers who went more than 90 days without a completed order, with their return date, if any."""
    return _run_streaming_job(alerts.ChurnAlerts, spark, data_dir, output)


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return orders that stayed pending for more than seven days."""
    return _run_streaming_job(alerts.StalledOrders, spark, data_dir, output)


def stream_signup_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sign-up with its order count over the following seven days."""
    return _run_streaming_job(alerts.SignupOrders, spark, data_dir, output)


def _run_streaming_job(
    job: type[FeedJob], spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return job(
        Shop(spark, data_dir), output or new_scratch_path(spark, job.__name__)
    ).catch_up()
