"""Two-way (unit and period) fixed effects regression, solved exactly in a single pass over the data.

There may be billions of units but only a few periods. Demeaning within each unit removes the unit effects and leaves
one small normal equation per period. Executors aggregate these equations; only they, never the data, are collected and
solved on the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import register_pickle_by_value
from ordermill.sources.workspace import checkpoint_eagerly

register_pickle_by_value(__name__)

_TERMS_SCHEMA = "period int, other int, weight double, target double, num_rows long"


def fit_period_effects(observations: DataFrame, unit_cols: Sequence[str]) -> DataFrame:
    """Return each integer ``period``, its ``num_rows`` and its ``effect`` on ``value`` relative to the earliest period.

    The effect is null for periods that are not connected to the earliest period through shared units.
    """
    unit_periods = observations.groupBy(*unit_cols, "period").agg(
        F.count("*").alias("count"), F.sum("value").alias("total")
    )
    units = unit_periods.groupBy(*unit_cols).agg(
        F.collect_list(F.struct("period", "count", "total")).alias("cells")
    )
    terms = (
        units.select("cells")
        .mapInArrow(_compute_equation_terms, _TERMS_SCHEMA)
        .groupBy("period", "other")
    )
    equations = checkpoint_eagerly(
        terms.agg(
            *(F.sum(name).alias(name) for name in ("weight", "target", "num_rows"))
        )
    )

    effects = observations.sparkSession.createDataFrame(
        _solve_normal_equations(equations.toArrow())
    )
    periods = equations.where(F.col("period") == F.col("other")).select(
        "period", "num_rows"
    )
    return periods.join(effects, "period", "left")


def _compute_equation_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's normal equation terms. Diagonal terms carry the period's right-hand side and row count."""
    for batch in batches:
        unit_idx = batch.column("cells").value_parent_indices().to_numpy()
        period, count, total = (
            field.to_numpy() for field in batch.column("cells").flatten().flatten()
        )
        periods, period_idx = np.unique(period, return_inverse=True)

        counts = np.zeros((batch.num_rows, len(periods)))
        counts[unit_idx, period_idx] = count
        unit_counts = counts.sum(axis=1)
        period_counts = counts.sum(axis=0)
        unit_means = np.bincount(unit_idx, total) / unit_counts
        overlap = counts.T @ (counts / unit_counts[:, None])
        rhs = np.bincount(period_idx, total - count * unit_means[unit_idx])

        rows, columns = np.nonzero(overlap)
        is_diagonal = rows == columns
        yield pa.record_batch(
            {
                "period": periods[rows],
                "other": periods[columns],
                "weight": period_counts[rows] * is_diagonal - overlap[rows, columns],
                "target": rhs[rows] * is_diagonal,
                "num_rows": (period_counts[rows] * is_diagonal).astype(np.int64),
            }
        )


def _solve_normal_equations(equations: pa.Table) -> pa.Table:
    period, other_period, weight, rhs = (
        equations[name].to_numpy() for name in ("period", "other", "weight", "target")
    )
    connected = np.unique(period)[:1]
    while len(reachable := np.unique(other_period[np.isin(period, connected)])) > len(
        connected
    ):
        connected = reachable

    is_connected = np.isin(period, connected)
    rows = np.searchsorted(connected, period[is_connected])
    columns = np.searchsorted(connected, other_period[is_connected])
    matrix = np.zeros((len(connected), len(connected)))
    matrix[rows, columns] = weight[is_connected]
    effects = np.zeros(len(connected))
    effects[1:] = np.linalg.solve(
        matrix[1:, 1:], np.bincount(rows, rhs[is_connected])[1:]
    )
    return pa.table({"period": connected, "effect": effects})
