"""Audits of order amounts. They take parsed orders, in which unparseable amounts are still null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.orders import is_completed
from ordermill.functions import money
from ordermill.operators.medians import MedianFill


def audit_imputation(parsed_df: DataFrame, medians: MedianFill) -> DataFrame:
    """Report each product's number of imputed amounts, the median used, and the completed revenue from imputation."""
    is_missing = F.col("amount").isNull()
    product_counts_df = parsed_df.groupBy("product").agg(
        F.count("*").alias("num_rows"),
        F.count_if(is_missing).alias("num_filled"),
        F.count_if(is_missing & is_completed()).alias("num_earning"),
    )
    fill_value = F.col("fill")
    fill_source = (
        F.when(F.col("group_median").isNotNull(), "product")
        .when(fill_value.isNotNull(), "overall")
        .otherwise("none")
    )
    return medians.offer(product_counts_df).select(
        "product",
        "num_rows",
        "num_filled",
        fill_value.alias("fill_amount"),
        fill_source.alias("fill_source"),
        F.zeroifnull(fill_value * F.col("num_earning")).alias("filled_revenue"),
    )


def find_amount_outliers(
    parsed_df: DataFrame, medians: MedianFill, factor: int = 20, min_amounts: int = 10
) -> DataFrame:
    """Return orders whose parsed amount is more than ``factor`` times above or below their product's median.

    Only products with at least ``min_amounts`` non-null amounts and a positive median are checked.
    """
    eligible_medians = medians.per_group.where(
        (F.col("num_values") >= min_amounts) & (F.col("median") > 0)
    )
    orders_df = parsed_df.select(
        "order_id", "customer_id", "product", "amount", "order_date"
    )
    amount = F.col("amount")
    median = F.col("product_median")
    too_high = money.exceeds(amount, median * factor)
    too_low = money.exceeds(median, amount * factor)
    direction = F.when(too_high, "high").when(too_low, "low")
    joined_df = eligible_medians.select(F.col("median").alias("product_median")).attach(
        orders_df, "inner"
    )
    return joined_df.withColumn("direction", direction).dropna(subset="direction")
