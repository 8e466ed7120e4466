"""Helpers for aggregated tables: filling calendar gaps, joining metrics and unioning results."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_calendar(
    totals_df: DataFrame, period: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the missing periods between each group's first and last period, filling numeric columns with 0.

    ``period`` is a date or month number column. ``totals_df`` is read twice, so checkpoint it if it is expensive.
    """
    periods_df = totals_df.groupBy(*keys).agg(
        F.sequence(F.min(period), F.max(period)).alias(period)
    )
    return (
        periods_df.withColumn(period, F.explode(period))
        .join(totals_df, [*keys, period], "left")
        .fillna(0)
    )


def align_metrics(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join metric tables on ``key``, dropping null keys and filling missing metrics with 0."""
    keyed_dfs = (df.dropna(subset=key) for df in dfs)
    return reduce(lambda left, right: left.join(right, key, "full"), keyed_dfs).fillna(
        0
    )


def stack(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the tables, prepending ``label_column`` with the name of each row's source table."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias(label_column), "*")
            for name, df in tables.items()
        ),
    )
