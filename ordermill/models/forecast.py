"""Forecast monthly revenue per category."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.orders import filter_completed_orders
from ordermill.functions import money
from ordermill.functions.dates import month_number, month_number_to_date, year_month
from ordermill.models.holdout import Tested, mean_absolute_error
from ordermill.reports.revenue import sum_revenue
from ordermill.sources.workspace import checkpoint_with_metrics

_MONTHS_PER_YEAR = 12
_TREND_DAMPING = 0.8
# Log-space variances: the prior for yearly growth and monthly seasonality, and the search grid for the noise.
_PRIOR_VARIANCE = 0.2**2
_NOISE_VARIANCES = np.logspace(-9, 0, 37)


def forecast_category_revenue(sales: DataFrame, horizon: int = 3) -> Tested:
    """Forecast each category's last ``horizon`` months from earlier months, alongside the ``actual_revenue``.

    A category's level is its own average over the last training year. Trend and seasonality are fitted on all
    categories combined, because a single category is too noisy to estimate them.
    """
    categorised_sales = filter_completed_orders(sales).dropna(subset="category")
    monthly_df = categorised_sales.groupBy(
        "category", month_number("order_date").alias("month")
    )
    monthly_df, stats = checkpoint_with_metrics(
        monthly_df.agg(sum_revenue().alias("revenue")), latest=F.max("month")
    )
    test_start = (stats["latest"] or 0) - horizon + 1
    month = F.col("month")

    monthly_totals = dict(
        monthly_df.where(month < test_start)
        .groupBy(month)
        .agg(money.total("revenue"))
        .collect()
    )
    history = np.array(
        [
            monthly_totals.get(m, 0.0)
            for m in range(min(monthly_totals, default=test_start), test_start)
        ]
    )
    seasonal_fit = fit_seasonal_forecast(history, horizon)

    def sum_revenue_between(first_month: int, last_month: int) -> Column:
        return money.total(
            F.when(month.between(first_month, last_month), F.col("revenue"))
        )

    level = sum_revenue_between(
        test_start - _MONTHS_PER_YEAR, test_start - 1
    ) / F.least(test_start - F.min(month), F.lit(_MONTHS_PER_YEAR))
    category_df = monthly_df.groupBy("category").agg(
        F.when(F.min(month) < test_start, level).alias("level"),
        sum_revenue_between(test_start - 1, test_start - 1).alias("last_revenue"),
        F.array(
            *(
                sum_revenue_between(m, m)
                for m in range(test_start, test_start + horizon)
            )
        ).alias("actual"),
    )
    horizon_df = category_df.dropna(subset="level").select(
        "*", F.posexplode("actual").alias("step", "actual_revenue")
    )
    forecast = F.greatest(
        F.col("level") * F.get(F.lit(seasonal_fit.factors), "step"), F.lit(0.0)
    )
    forecast_df, metrics = checkpoint_with_metrics(
        horizon_df.select(
            "category",
            year_month(month_number_to_date(F.col("step") + test_start)).alias(
                "order_year_month"
            ),
            "actual_revenue",
            forecast.alias("forecast_revenue"),
            "last_revenue",
        ),
        mean_absolute_error=mean_absolute_error("forecast_revenue", "actual_revenue"),
        mean_absolute_error_of_last_month=mean_absolute_error(
            "last_revenue", "actual_revenue"
        ),
    )
    return Tested(
        forecast_df.drop("last_revenue"),
        {**metrics, "months_fitted": len(monthly_totals), **seasonal_fit._asdict()},
    )


class SeasonalForecast(NamedTuple):
    """Monthly forecasts as multiples of the last year's monthly mean, with the fitted seasonality and growth."""

    factors: list[float]
    seasons: list[float]
    yearly_growth: float


def fit_seasonal_forecast(history: np.ndarray, horizon: int) -> SeasonalForecast:
    """Fit log monthly revenue with a level, a trend (damped when forecasting) and a seasonal term per calendar month.

    Trend and seasonality are shrunk towards zero, more strongly for shorter or noisier histories. The noise variance
    maximises the marginal likelihood. Months far below the level, such as those from outlier dates, are down-weighted.
    """
    level = np.maximum(history[-_MONTHS_PER_YEAR:], 0).sum() / max(
        len(history[-_MONTHS_PER_YEAR:]), 1
    )
    if level == 0:
        return SeasonalForecast([1.0] * horizon, [1.0] * horizon, 0.0)
    past_steps = np.flatnonzero(history > 0) - len(history)
    future_steps = np.arange(horizon)
    weights = np.minimum(history[past_steps] / level, 1)
    design = (
        np.column_stack(
            [
                np.ones(len(past_steps)),
                past_steps / _MONTHS_PER_YEAR,
                np.eye(_MONTHS_PER_YEAR)[past_steps % _MONTHS_PER_YEAR],
            ]
        )
        * weights[:, None]
    )
    log_revenue = (np.log(history[past_steps]) - np.log(level)) * weights
    prior_precision = np.diag([0] + [1 / _PRIOR_VARIANCE] * (_MONTHS_PER_YEAR + 1))

    def fit_ridge(noise_variance: float) -> tuple[float, np.ndarray]:
        precision = design.T @ design / noise_variance + prior_precision
        coefs = np.linalg.solve(precision, design.T @ log_revenue / noise_variance)
        loss = (
            (log_revenue - design @ coefs) ** 2
        ).sum() / noise_variance + coefs @ prior_precision @ coefs
        return (
            loss
            + weights.sum() * np.log(noise_variance)
            + np.linalg.slogdet(precision)[1],
            coefs,
        )

    _, (intercept, growth, *month_effects) = min(
        map(fit_ridge, _NOISE_VARIANCES), key=lambda fit: fit[0]
    )
    seasonality = np.array(month_effects)[future_steps % _MONTHS_PER_YEAR]
    # Damp the trend from the midpoint of the last year onwards.
    midpoint = -(min(len(history), _MONTHS_PER_YEAR) + 1) / 2
    factors = np.exp(
        intercept
        + growth
        * (midpoint + _TREND_DAMPING * (future_steps - midpoint))
        / _MONTHS_PER_YEAR
        + seasonality
    )
    return SeasonalForecast(
        factors.tolist(), np.exp(seasonality).tolist(), float(np.expm1(growth))
    )
