"""Order amount models. They take parsed orders, in which unparseable amounts are still null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.orders import purchases
from ordermill.functions.dates import month_number, month_number_to_date, year_month
from ordermill.models.holdout import Tested, mean_absolute_error
from ordermill.operators.columns import evaluate_once, filter_not_null
from ordermill.operators.fixed_effects import fit_period_effects
from ordermill.operators.lookup import HotKeys, Lookup
from ordermill.operators.medians import MedianFill, compute_exact_medians
from ordermill.reports.churn import ACTIVE_DAYS
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

# A product's median is biased by its customer mix, so the product factor is refitted after the customer factor.
_FACTOR_COLUMNS = ("year", "customer_id", "product")


def predict_amounts(parsed_orders: DataFrame, test_days: int = ACTIVE_DAYS) -> Tested:
    """Predict null amounts (``role`` fill) and the known amounts of the last ``test_days`` (``role`` test).

    An amount is modelled as the product's price times the customer's typical quantity times the year's price level.
    The factors are fitted sequentially as medians of the residuals, which makes them robust to missing decimal points
    and refunds entered as negative amounts. An unknown factor defaults to 1.

    The orders are scanned three times: to find the latest date, to aggregate the training counts, and to predict.
    """
    latest_day = F.lit(parsed_orders.agg(F.max(F.unix_date("order_date"))).first()[0])
    amount = F.col("amount")
    predicted = F.col("predicted_amount")
    role = F.when(amount.isNull(), "fill").when(
        latest_day - F.unix_date("order_date") <= test_days, "test"
    )
    orders = evaluate_once(parsed_orders, "amount", "order_date").withColumns(
        {"role": role, "year": F.year("order_date")}
    )
    is_training = F.col("role").isNull()

    counts = checkpoint_eagerly(
        orders.where(is_training).groupBy(*_FACTOR_COLUMNS, "amount").count()
    )
    hot_keys = HotKeys(counts, *([key] for key in _FACTOR_COLUMNS))
    medians = MedianFill.exact(counts, "amount", by="product", times="count")
    counts, predictions = (
        medians.offer(df, hot_keys)
        .drop("group_median")
        .withColumn("predicted_amount", F.col("fill"))
        for df in (counts, orders.where(~is_training))
    )
    for key in _FACTOR_COLUMNS:
        counts = checkpoint_eagerly(
            counts.where((amount > 0) & (predicted > 0)).drop("fill")
        )
        corrections, corrected = _compute_log_corrections(
            counts, key
        ), predicted * F.exp(F.zeroifnull("correction"))
        counts, predictions = (
            corrections.attach(df, hot=hot_keys)
            .withColumn("predicted_amount", corrected)
            .drop("correction")
            for df in (counts, predictions)
        )

    output_columns = [
        "order_id",
        "customer_id",
        "product",
        "order_date",
        "role",
        amount.alias("actual_amount"),
        predicted,
    ]
    result, metrics = checkpoint_with_metrics(
        predictions.select(*output_columns, "fill"),
        mean_absolute_error=mean_absolute_error("predicted_amount", "actual_amount"),
        mean_absolute_error_of_medians=mean_absolute_error("fill", "actual_amount"),
    )
    return Tested(result.drop("fill"), metrics)


def compute_like_for_like_index(parsed_orders: DataFrame) -> DataFrame:
    """Compute a monthly order value index for the same customer and product, with the earliest month as 100.

    The log amount is fitted by least squares with fixed effects for the customer-product pair and the month.
    ``value_index`` is null for months not connected to the earliest month through a chain of shared pairs.
    """
    observations = filter_not_null(purchases(parsed_orders), "amount").where(
        F.col("product").isNotNull() & (F.col("amount") > 0)
    )
    observations = observations.withColumns(
        {"period": month_number("order_date"), "value": F.log("amount")}
    )
    return fit_period_effects(observations, ["customer_id", "product"]).select(
        year_month(month_number_to_date(F.col("period"))).alias("order_year_month"),
        "num_rows",
        (100 * F.exp("effect")).alias("value_index"),
    )


def _compute_log_corrections(counts: DataFrame, key: str) -> Lookup:
    """Return the median log ratio of actual to predicted amount for each value of ``key``."""
    # Round to steps of 0.1% to keep cardinality low, so that most values are combined before the shuffle.
    log_residual = F.rint((F.log("amount") - F.log("predicted_amount")) * 1000) / 1000
    residuals = counts.dropna(subset=key).select(
        key, log_residual.alias("value"), "count"
    )
    return compute_exact_medians(residuals, [key]).select(
        F.col("median").alias("correction")
    )
