"""Next-quarter churn and spend prediction, and customer segmentation.

To avoid leakage from the test quarter, the predictors are trained on point-in-time snapshots: features are computed as
of earlier dates, and labels come from the quarter following each date.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.models.holdout import (
    QUARTER_DAYS,
    Tested,
    mean_absolute_error,
    with_days_before_cutoff,
)
from ordermill.operators.medians import compute_exact_medians
from ordermill.reports.churn import aggregate_daily_purchases
from ordermill.reports.customers import rfm_values
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

YEAR_DAYS = 4 * QUARTER_DAYS
# In days before the cutoff: the latest fully observed quarter, and the same season as the test quarter a year earlier.
_TRAINING_LAGS = (QUARTER_DAYS, YEAR_DAYS)


def build_buyer_snapshots(
    orders: DataFrame, lags: Sequence[int] = (0, *_TRAINING_LAGS)
) -> DataFrame:
    """Return each buyer's features as of ``lag`` days before the cutoff, and the next quarter's ``actual_spend``."""
    # Repartition by customer first; otherwise partial aggregation keeps a buffer for nearly every input row.
    daily_purchases = with_days_before_cutoff(
        aggregate_daily_purchases(orders), "day"
    ).repartition("customer_id")
    daily_purchases = daily_purchases.withColumn("lag", F.explode(F.lit(list(lags))))
    age = F.col("age") - F.col("lag")
    in_history = age >= 0
    in_next_quarter = age.between(-QUARTER_DAYS, -1)

    def count_purchases(in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.col("num_purchases")).otherwise(0))

    def sum_spend(in_period: Column) -> Column:
        return money.total(F.when(in_period, F.col("revenue")))

    snapshots = daily_purchases.groupBy("customer_id", "lag").agg(
        F.min(F.when(in_history, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        count_purchases(in_history).alias("purchases"),
        count_purchases(in_history & (age < QUARTER_DAYS)).alias("quarter_purchases"),
        count_purchases(in_history & (age < YEAR_DAYS)).alias("year_purchases"),
        sum_spend(in_history).alias("spend"),
        sum_spend(in_history & (age < QUARTER_DAYS)).alias("previous_spend"),
        sum_spend(in_next_quarter).alias("actual_spend"),
        (count_purchases(in_next_quarter) == 0).alias("churned"),
    )
    return snapshots.dropna(subset="recency_days")


def predict_churn(orders: DataFrame) -> Tested:
    """Predict each buyer's ``churn_probability`` for the quarter after the cutoff using logistic regression."""
    recency = F.col("recency_days")
    label = F.col("label")
    is_training = F.col("lag") > 0
    examples = build_buyer_snapshots(orders).select(
        "customer_id", "lag", recency, "churned", _churn_features()
    )
    examples = examples.withColumn("label", F.col("churned").cast("double"))
    examples, training_metrics = checkpoint_with_metrics(
        examples, churn_rate=F.avg(F.when(is_training, label))
    )
    examples = examples.withColumn("features", array_to_vector("features"))

    buyers = examples.where(~is_training)
    if 0 < (training_metrics["churn_rate"] or 0) < 1:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-3
        )
        buyers = regression.fit(examples.where(is_training)).transform(buyers)
    else:
        # With no training data or only one class, fall back to a heuristic: churn risk grows with inactivity.
        buyers = buyers.withColumn("prediction", recency / (recency + QUARTER_DAYS))

    buyers, metrics = checkpoint_with_metrics(
        buyers.select(
            "customer_id",
            recency,
            "churned",
            F.col("prediction").alias("churn_probability"),
            label,
        ),
        mean_squared_error=F.avg((F.col("churn_probability") - label) ** 2),
        mean_squared_error_of_best_constant=F.var_pop(label),
    )
    if metrics["mean_squared_error_of_best_constant"]:
        metrics["area_under_roc"] = _area_under_roc(buyers, "churn_probability")
        metrics["area_under_roc_of_recency"] = _area_under_roc(buyers, "recency_days")
    return Tested(buyers.drop("label"), metrics)


def predict_spend(orders: DataFrame) -> Tested:
    """Return each buyer's ``predicted_spend`` for the quarter after the cutoff.

    The prediction is the buyer's baseline quarterly spend times a factor learned per recency and frequency band. The
    factor is a median weighted by baseline spend, which minimizes the absolute error.
    """
    baseline_spend = F.col("usual")
    bands = {
        "frequency_band": F.least(
            F.floor(F.log2(1 + F.col("year_purchases"))), F.lit(7)
        ),
        "recency_band": F.least(
            F.floor(F.log2(1 + F.col("recency_days") / 15)), F.lit(4)
        ),
    }
    # Add half a quarter to the tenure so that a first order placed yesterday is not extrapolated to daily purchases.
    quarterly_rate = (
        F.greatest("spend", F.lit(0.0))
        * QUARTER_DAYS
        / (F.col("tenure_days") + QUARTER_DAYS / 2)
    )
    snapshots = build_buyer_snapshots(orders).withColumns(
        {**bands, "usual": quarterly_rate}
    )
    snapshots = checkpoint_eagerly(
        snapshots.select(
            "customer_id",
            "lag",
            "previous_spend",
            "actual_spend",
            baseline_spend,
            *bands,
        )
    )

    # Use whole cents as weights so that their sums do not depend on row order.
    weight_cents = F.greatest(F.rint(baseline_spend * 100), F.lit(1.0))
    outcomes = snapshots.where((F.col("lag") > 0) & (baseline_spend > 0))
    outcomes = outcomes.select(
        *bands,
        (F.col("actual_spend") / baseline_spend).alias("value"),
        weight_cents.alias("count"),
    )
    buyers = compute_exact_medians(outcomes, list(bands)).attach(
        snapshots.where(F.col("lag") == 0)
    )
    factor = F.coalesce(F.col("median"), (F.col("previous_spend") > 0).cast("double"))
    predicted = F.greatest(baseline_spend * factor, F.lit(0.0)).alias("predicted_spend")
    return Tested(
        *checkpoint_with_metrics(
            buyers.select("customer_id", "previous_spend", "actual_spend", predicted),
            mean_absolute_error=mean_absolute_error("predicted_spend", "actual_spend"),
            mean_absolute_error_of_zero=mean_absolute_error(F.lit(0), "actual_spend"),
            mean_absolute_error_of_previous_spend=mean_absolute_error(
                "previous_spend", "actual_spend"
            ),
        )
    )


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> Tested:
    """Cluster buyers with k-means on standardized, log-transformed recency, frequency and spend.

    The metrics report the size and geometric mean feature values of each ``segment``.
    """
    buyers = rfm_values(orders)
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    }
    scaled_features = _standardize_features(buyers, list(log_features.values()))
    if scaled_features:
        features_df = buyers.withColumn(
            "features", array_to_vector(F.array(*scaled_features))
        )
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=2e-3, predictionCol="segment"
        )
        buyers = k_means.fit(features_df).transform(features_df).drop("features")
    else:
        buyers = buyers.withColumn("segment", F.lit(0))

    geometric_means = (
        F.expm1(F.avg(feature)).alias(name) for name, feature in log_features.items()
    )
    profiles = (
        buyers.groupBy("segment")
        .agg(F.struct(F.count("*").alias("size"), *geometric_means))
        .collect()
    )
    return Tested(
        buyers,
        {
            f"segment {segment}": profile.asDict()
            for segment, profile in sorted(profiles)
        },
    )


def _churn_features() -> Column:
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    missed_purchases = recency * F.col("purchases") / (tenure - recency + QUARTER_DAYS)
    count_features = (
        recency,
        tenure,
        "purchases",
        "quarter_purchases",
        "year_purchases",
        missed_purchases,
    )
    return F.array(recency / YEAR_DAYS, *map(F.log1p, count_features)).alias("features")


def _area_under_roc(labelled_df: DataFrame, score_column: str) -> float:
    predictions = labelled_df.select(
        F.col(score_column).cast("double").alias("rawPrediction"), "label"
    )
    return BinaryClassificationEvaluator().evaluate(predictions)


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance, dropping any that are constant."""
    stat_exprs = (
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    )
    stats = df.agg(*stat_exprs).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
