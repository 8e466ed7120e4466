"""Entry points that run the models on a directory of input tables and log their test and baseline metrics."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import (
    amounts,
    anomalies,
    buyers,
    categories,
    forecast,
    recommender,
)
from ordermill.reports.revenue import daily_regional_revenue
from ordermill.shop import Shop


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's churn probability for the last quarter from earlier orders."""
    return buyers.predict_churn(Shop(spark, data_dir).parsed_orders).logged(
        "churn model"
    )


def predict_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted and actual spend in the last quarter."""
    return buyers.predict_spend(Shop(spark, data_dir).orders).logged("spend model")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return buyers.segment_customers(Shop(spark, data_dir).orders).logged(
        "buyer segments"
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per buyer and flag those purchased in the last quarter."""
    shop = Shop(spark, data_dir)
    return recommender.recommend_products(shop.parsed_orders, shop.catalog).logged(
        "recommender"
    )


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecast and actual revenue for the last three months."""
    return forecast.forecast_category_revenue(Shop(spark, data_dir).sales).logged(
        "revenue forecast"
    )


def learned_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unparseable order amounts, and predict amounts for the last 90 days as a test set."""
    return amounts.predict_amounts(Shop(spark, data_dir).parsed_orders).logged(
        "amount model"
    )


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly order value index that controls for changes in customer and product mix."""
    return amounts.compute_like_for_like_index(Shop(spark, data_dir).parsed_orders)


def classify_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product name, using a classifier trained on catalog names."""
    shop = Shop(spark, data_dir)
    return categories.classify_products(shop.parsed_orders, shop.catalog).logged(
        "category model"
    )


def detect_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's actual and expected daily revenue, flagging spikes, drops and outages."""
    shop = Shop(spark, data_dir)
    return anomalies.detect_revenue_anomalies(
        daily_regional_revenue(*shop.sales_and_regions())
    )
