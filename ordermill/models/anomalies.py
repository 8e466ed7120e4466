"""Detect days on which a region's revenue deviates strongly from its trend, seasonality and weekday pattern.

A global model is first fitted to the totals of all regions. Each region is then fitted with that model as its prior, so
that high-volume regions follow their own data while low-volume or new regions shrink towards the global pattern.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.session import register_pickle_by_value
from ordermill.sources.workspace import checkpoint_eagerly

register_pickle_by_value(__name__)

_DAYS_PER_YEAR = 365.25
_NUM_HARMONICS = 3
_NUM_TERMS = 2 + 7 + 2 * _NUM_HARMONICS
_NUM_ITERATIONS = 30
_CLIP_THRESHOLD = 3.0
# Prior standard deviation of each coefficient, on the log scale.
_PRIOR_SPREAD = 0.4
# Converts the 80th percentile of absolute residuals to a standard deviation. The median would be 0 in sparse regions.
_SPREAD_PERCENTILE = 80
_SPREAD_FACTOR = 1 / 1.2816
# A gap in sales is a trading pause if it exceeds both _PAUSE_DAYS and _PAUSE_GAPS times the median gap. A run between
# pauses is discarded as an outlier if it has fewer than _STRAY_SHARE times as many days with sales as the longest run.
_PAUSE_DAYS = 90
_PAUSE_GAPS = 20
_STRAY_SHARE = 0.05
# Anscombe's offset of 3/8 keeps a day without sales from looking extreme when the expected count is small.
_MEASURES = {"revenue": ("revenue", 0), "sales": ("num_sales", 3 / 8)}

_SCORED_SCHEMA = (
    "region string, day date, revenue double, num_sales long, "
    "expected_revenue double, revenue_score double, expected_sales double, sales_score double"
)


def detect_revenue_anomalies(
    daily_sales: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return the expected values, deviation scores and ``anomaly`` type, if any, for each region and day.

    Scores are in standard deviations. The sales count is a much clearer signal of demand than revenue, and
    distinguishes a ``spike``, such as a promotion, from ``large_orders``, which is often a mistyped amount. A ``drop``
    with no sales is an ``outage``. A day far outside the region's trading period, often a mistyped date, is
    ``isolated``: it has no expected values and is excluded from the fit.

    ``daily_sales`` has one row of ``region``, ``day``, ``revenue`` and ``num_sales`` per day with sales. Missing
    trading days are filled in. The size of each region's group, and of the collected totals, is therefore bounded by
    the number of calendar days regardless of order volume.
    """
    daily_sales = checkpoint_eagerly(
        daily_sales.select("region", "day", "revenue", "num_sales")
    )
    totals = daily_sales.groupBy("day").agg(
        money.total("revenue").alias("revenue"), F.sum("num_sales").alias("num_sales")
    )
    totals = totals.toArrow()
    global_trading_days = infer_trading_days(_to_epoch_days(totals))
    priors = {
        name: _fit_robust_regression(
            global_trading_days,
            _reindex_by_day(totals, column, global_trading_days),
            offset,
            np.zeros(_NUM_TERMS),
        ).terms
        for name, (column, offset) in _MEASURES.items()
    }
    scored = daily_sales.groupBy("region").applyInArrow(
        lambda sales: _score_region(sales, global_trading_days, priors), _SCORED_SCHEMA
    )

    revenue_score = F.col("revenue_score")
    sales_score = F.col("sales_score")
    is_drop = (F.least(revenue_score, sales_score) < -threshold) & (revenue_score < 0)
    anomaly = (
        F.when(revenue_score.isNull(), "isolated")
        .when((sales_score > threshold) & (revenue_score > 0), "spike")
        .when(revenue_score > threshold, "large_orders")
        .when(is_drop & (F.col("num_sales") == 0), "outage")
        .when(is_drop, "drop")
    )
    return scored.withColumns({"is_anomaly": anomaly.isNotNull(), "anomaly": anomaly})


def infer_trading_days(sale_days: np.ndarray) -> np.ndarray:
    """Split ``sale_days`` into runs at long gaps, drop very short runs, and return every day the rest span."""
    days = np.sort(sale_days)
    if len(days) < 2:
        return days
    gaps = np.diff(days)
    max_gap = np.clip(
        _PAUSE_GAPS * np.median(gaps), _PAUSE_DAYS, _PAUSE_GAPS * _PAUSE_DAYS
    )
    runs = np.split(days, np.flatnonzero(gaps > max_gap) + 1)
    min_run_length = _STRAY_SHARE * max(map(len, runs))
    return np.concatenate(
        [
            np.arange(run[0], run[-1] + 1, dtype=days.dtype)
            for run in runs
            if len(run) >= min_run_length
        ]
    )


class _RegressionFit(NamedTuple):
    expected: np.ndarray
    scores: np.ndarray
    terms: np.ndarray


def _score_region(
    sales: pa.Table, global_trading_days: np.ndarray, priors: dict[str, np.ndarray]
) -> pa.Table:
    trading_days = np.intersect1d(
        infer_trading_days(np.intersect1d(_to_epoch_days(sales), global_trading_days)),
        global_trading_days,
    )
    days = np.union1d(trading_days, _to_epoch_days(sales))
    is_isolated = ~np.isin(days, trading_days)
    columns = {
        "region": pa.repeat(sales["region"][0], len(days)),
        "day": pa.array(days, pa.date32()),
    }
    columns |= {
        column: _reindex_by_day(sales, column, days) for column, _ in _MEASURES.values()
    }
    for name, (column, offset) in _MEASURES.items():
        fit = _fit_robust_regression(
            trading_days, columns[column][~is_isolated], offset, priors[name]
        )
        for output_column, values in (
            (f"expected_{name}", fit.expected),
            (f"{name}_score", fit.scores),
        ):
            columns[output_column] = pa.array(values).take(
                pa.array(np.searchsorted(trading_days, days), mask=is_isolated)
            )
    return pa.table(columns)


def _to_epoch_days(sales: pa.Table) -> np.ndarray:
    return sales["day"].cast(pa.int32()).to_numpy()


def _reindex_by_day(sales: pa.Table, column: str, days: np.ndarray) -> np.ndarray:
    """Return the values of ``column`` aligned to ``days``, filling missing days with 0."""
    observed = sales[column].to_numpy()
    _, day_indices, row_indices = np.intersect1d(
        days, _to_epoch_days(sales), return_indices=True
    )
    values = np.zeros(len(days), observed.dtype)
    values[day_indices] = observed[row_indices]
    return values


def _fit_robust_regression(
    days: np.ndarray, values: np.ndarray, offset: float, prior: np.ndarray
) -> _RegressionFit:
    """Fit a log-linear regression, iteratively clipping outliers and shrinking the coefficients towards ``prior``.

    Residuals are computed on the square-root scale, which approximately stabilizes the variance of a sum of orders.
    The larger the residual spread, the more weight the prior gets.
    """
    values = np.maximum(values, 0.0)
    if not values.any():
        return _RegressionFit(values, values, prior)
    design = _build_design_matrix(days)
    sqrt_values = np.sqrt(values + offset)
    # Floor the spread so that, with sparse or very regular sales, one ordinary order or a 1% change is not an outlier.
    sqrt_nonzero = sqrt_values[values > 0]
    min_spread = np.median(sqrt_nonzero) * max(
        0.01, 0.5 * (1 - len(sqrt_nonzero) / len(sqrt_values))
    )
    baseline = np.median(values[values > 0]) * len(sqrt_nonzero) / len(sqrt_values)
    expected = np.full(len(values), baseline)

    for _ in range(_NUM_ITERATIONS):
        residuals = sqrt_values - np.sqrt(expected + offset)
        centre = np.median(residuals)
        spread = max(
            np.percentile(np.abs(residuals - centre), _SPREAD_PERCENTILE)
            * _SPREAD_FACTOR,
            min_spread,
        )
        clipped = np.sqrt(expected + offset) + np.clip(
            residuals,
            centre - _CLIP_THRESHOLD * spread,
            centre + _CLIP_THRESHOLD * spread,
        )
        working_response = np.log(expected) + np.minimum(
            np.maximum(clipped**2 - offset, 0) / expected - 1, 50
        )
        weighted_design = design.T * expected
        penalty = np.diag([0] + [(2 * spread / _PRIOR_SPREAD) ** 2] * (_NUM_TERMS - 1))
        coefficients = np.linalg.solve(
            weighted_design @ design + penalty,
            weighted_design @ working_response + penalty @ prior,
        )
        expected = np.exp(
            np.clip(
                design @ coefficients, np.log(baseline * 1e-4), np.log(values.max())
            )
        )
    return _RegressionFit(
        expected,
        (sqrt_values - np.sqrt(expected + offset) - centre) / spread,
        coefficients,
    )


def _build_design_matrix(days: np.ndarray) -> np.ndarray:
    """Build the columns for the intercept, linear trend, weekday indicators and yearly Fourier terms."""
    years = days / _DAYS_PER_YEAR
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * years)
        for harmonic in range(1, _NUM_HARMONICS + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    return np.column_stack(
        [
            np.ones(len(days)),
            years - years.mean(),
            *(days % 7 == n for n in range(7)),
            *fourier_terms,
        ]
    )
