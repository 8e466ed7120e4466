"""Per-group minimum covariance determinant (MCD) estimation in Spark SQL.

Follows Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (Technometrics
1999), with deterministic initial estimates. Each concentration step (C-step) refits to the points nearest the previous
fit, which lowers the determinant. As in the regularised variant of Boudt et al. (2020), the identity matrix is added
to every covariance, so a feature that is constant for most points does not give the other points infinite distances.

Each step takes one scan. Points are pre-aggregated into narrow distance buckets ("shells"), so only a group's bucket
totals are shuffled to a single task. Input points have a ``group`` column and features ``x0``, ``x1``, ..., scaled so
that a difference of 1 is negligible.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.lookup import HotKeys, Lookup
from ordermill.operators.ranking import top_n_per_group

_SHELLS_PER_LOG_UNIT = 32
# A fit has converged once a step reduces its log-determinant by less than this.
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    shape, x = dof / 2, value / 2
    terms = range(int(2 * x) + 100)
    return (
        sum(
            math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
            for n in terms
        )
        if x > 0
        else 0.0
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustEstimator:
    """Fits the ``support`` fraction of each group with the lowest covariance determinant, over ``dimensions`` features.

    Each fit is a row with ``group``, ``size``, the means ``m0``, ... and the Cholesky factor ``l0_0``, ``l1_0``, ...
    """

    def __init__(self, dimensions: int, support: float = 0.75, max_steps: int = 20):
        if not 0.5 <= support <= 1:
            raise ValueError("The support must be from one half to all")
        self._axes = range(dimensions)
        self._pairs = [(i, j) for i in self._axes for j in range(i + 1)]
        self._sums = {"n": "1", **{f"s{i}": f"x{i}" for i in self._axes}}
        self._sums |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        self._parameters = [
            *(f"m{i}" for i in self._axes),
            *(f"l{i}_{j}" for i, j in self._pairs),
        ]
        self._support = support
        self._max_steps = max_steps

    def fit(self, points_df: DataFrame) -> Lookup:
        """Return the fit for each group. ``points_df`` is scanned once per step, so cache or checkpoint it first."""
        hot_keys = HotKeys(points_df, ["group"])
        fits = Lookup.of(self._starts(points_df), "group")
        for _ in range(self._max_steps):
            max_improvement = F.max(F.col("former_log_det") - F.col("log_det"))
            fits = Lookup.of(
                self._concentrated(fits.attach(points_df, "inner", hot_keys)),
                "group",
                progress=max_improvement,
            )
            if (fits.measured["progress"] or 0) < _CONVERGENCE_TOLERANCE:
                break

        # Reweighting step: the best subset underestimates the group's spread, so refit to all inliers under that fit.
        best_fits_df = top_n_per_group(
            fits.table, ["group"], ["log_det", "start"], 1
        ).select("group", "size", *self._parameters)
        cutoff = chi_square_quantile(
            _REWEIGHTING_QUANTILE, len(self._axes)
        ) * self._consistency(self._support)
        distances_df = self.with_distance(
            Lookup.of(best_fits_df, "group").attach(points_df, "inner", hot_keys)
        )
        inlier_sums = (
            f"sum(if(distance2 <= {cutoff}, {term}, 0)) AS {name}"
            for name, term in self._sums.items()
        )
        inlier_sums = distances_df.groupBy("group", "size").agg(
            *map(F.expr, inlier_sums)
        )
        return Lookup.of(
            self._factorised(
                inlier_sums, ["group", "size"], self._consistency(_REWEIGHTING_QUANTILE)
            ),
            "group",
        )

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Replace the fit parameters joined to each point with its squared Mahalanobis distance, ``distance2``."""
        whitened_exprs = (
            f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} AS z{i}"
            for i in self._axes
        )
        distance_expr = " + ".join(f"z{i} * z{i}" for i in self._axes)
        passthrough_cols = [name for name in df.columns if name not in self._parameters]
        return df.selectExpr("*", *whitened_exprs).select(
            *passthrough_cols, F.expr(distance_expr).alias("distance2")
        )

    def _starts(self, points_df: DataFrame) -> DataFrame:
        """Return two initial estimates per group: the classical fit, and the medians with identity covariance."""
        sum_exprs = (f"sum({term}) AS {name}" for name, term in self._sums.items())
        median_cols = [f"median{i}" for i in self._axes]
        median_aggs = (F.median(f"x{i}").alias(median_cols[i]) for i in self._axes)
        group_stats_df = points_df.groupBy("group").agg(
            *map(F.expr, sum_exprs), *median_aggs
        )
        classical_df = self._factorised(
            group_stats_df.withColumn("size", F.col("n")),
            ["group", "size", *median_cols],
        )
        spherical_params = [*median_cols, *(f"{int(i == j)}D" for i, j in self._pairs)]
        param_exprs = (
            f"if(start = 0, {name}, {spherical}) AS {name}"
            for name, spherical in zip(self._parameters, spherical_params)
        )
        starts_df = classical_df.withColumn("start", F.explode(F.lit([0, 1])))
        return starts_df.selectExpr(
            "group", "start", "size", "double('inf') AS log_det", *param_exprs
        )

    def _concentrated(self, df: DataFrame) -> DataFrame:
        """Run one C-step, refitting to the nearest points. The bucket at the support cutoff gets a fractional weight."""
        fit_keys = ["group", "start", "size", "former_log_det"]
        bucket = F.floor(F.log1p("distance2") * _SHELLS_PER_LOG_UNIT).alias("shell")
        distances_df = self.with_distance(df).withColumn(
            "former_log_det", F.col("log_det")
        )
        buckets_df = distances_df.groupBy(*fit_keys, bucket).agg(
            *(F.expr(f"sum({term}) AS {name}") for name, term in self._sums.items())
        )
        preceding_count = F.sum("n").over(
            Window.partitionBy("group", "start").orderBy("shell")
        ) - F.col("n")
        weight = F.least(
            (F.ceil(F.col("size") * self._support) - preceding_count) / F.col("n"),
            F.lit(1.0),
        )
        support_df = buckets_df.withColumn("share", weight).where("share > 0")
        sums_df = support_df.groupBy(*fit_keys).agg(
            *(F.expr(f"sum(share * {name}) AS {name}") for name in self._sums)
        )
        return self._factorised(sums_df, fit_keys).withColumn(
            "log_det", sum(2 * F.log(f"l{i}_{i}") for i in self._axes)
        )

    def _factorised(
        self, sums_df: DataFrame, passthrough_cols: list[str], scale: float = 1.0
    ) -> DataFrame:
        """Compute the means and the Cholesky factor of ``scale * covariance + I`` from the aggregated sums."""
        param_exprs = [f"s{i} / n AS m{i}" for i in self._axes]
        for i, j in self._pairs:
            cross_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            residual = f"{scale}D * (s{i}_{j} / n - m{i} * m{j}){cross_terms}"
            param_exprs.append(
                f"sqrt(1 + {residual}) AS l{i}_{j}"
                if i == j
                else f"({residual}) / l{j}_{j} AS l{i}_{j}"
            )
        return sums_df.selectExpr(*passthrough_cols, *param_exprs)

    def _consistency(self, fraction: float) -> float:
        """Return the consistency factor: the covariance of normal data relative to that of its central ``fraction``."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, len(self._axes)), len(self._axes) + 2
        )
