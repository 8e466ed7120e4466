"""Exact medians that never collect a group's values in one task, and median imputation.

Spark's ``median`` keeps every distinct value of a group in one task's memory. This module counts values in narrow,
ordered bins and combines only each group's bin counts. If the median falls in a bin with several distinct values,
only that bin is subdivided until the median is resolved, at the cost of one extra scan of the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.operators.columns import evaluate_once, filter_not_null
from ordermill.operators.lookup import HotKeys, Lookup
from ordermill.sources.workspace import checkpoint_eagerly

# Bins per factor of e in the first pass (cent resolution below 2,600), and per subdivided bin in later passes.
NUM_BINS = 2**18


def compute_exact_medians(
    counts_df: DataFrame,
    keys: Sequence[str],
    num_bins: int = NUM_BINS,
    **metrics: Column
) -> Lookup:
    """Compute each group's ``median`` and ``num_values`` from rows of ``keys``, a finite ``value`` and its ``count``.

    ``metrics`` are aggregates over the result, as in :meth:`Lookup.of`.
    """
    value = F.col("value")
    log_bin = F.signum(value) * F.floor(F.log1p(F.abs(value)) * num_bins)
    group_window = _bin_order_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    medians_df = _locate_medians(
        _aggregate_bins(counts_df, keys, log_bin),
        keys,
        F.lit(0),
        F.sum("count").over(group_window),
    )

    while True:
        is_unresolved = F.col("median").isNull()
        medians = Lookup.of(
            medians_df, *keys, unsettled=F.count_if(is_unresolved), **metrics
        )
        if not medians.measured["unsettled"]:
            return medians.select("median", "num_values")
        low, high = F.col("low"), F.col("high")
        in_range_df = checkpoint_eagerly(
            medians.where(is_unresolved)
            .attach(counts_df, "inner")
            .where(value.between(low, high))
        )
        counts_df = in_range_df.select(*counts_df.columns)
        sub_bins_df = _aggregate_bins(
            in_range_df,
            [*keys, "skipped", "num_values"],
            F.floor((value - low) / (high - low) * num_bins),
        )
        refined_df = _locate_medians(
            sub_bins_df, keys, F.col("skipped"), F.col("num_values")
        )
        medians_df = medians.table.where(~is_unresolved).unionByName(refined_df)


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each non-null value of ``column`` per group, as input for :func:`compute_exact_medians`."""
    return (
        filter_not_null(df, column).groupBy(*keys, F.col(column).alias("value")).count()
    )


@dataclass(frozen=True)
class MedianFill:
    """Medians computed from one table, used to impute nulls in that table or another.

    ``medians`` has one row per group with non-null values. The row with a null key holds the overall median.
    """

    column: str
    by: str
    medians: Lookup

    @classmethod
    def exact(
        cls, df: DataFrame, column: str, by: str, times: str | None = None
    ) -> "MedianFill":
        """Compute exact group and overall medians in one scan. ``times`` names an optional frequency weight column."""
        if times:
            counts_df = df.dropna(subset=column).select(
                by, F.col(column).alias("value"), F.col(times).alias("count")
            )
        else:
            counts_df = value_counts(df, [by], column)
        return cls(
            column,
            by,
            compute_exact_medians(
                _add_overall_group(counts_df, by), [by], overall=_overall_median(by)
            ),
        )

    @classmethod
    def restored(cls, medians_df: DataFrame, column: str, by: str) -> "MedianFill":
        """Create an instance from a table of previously computed medians."""
        return cls(column, by, Lookup.of(medians_df, by, overall=_overall_median(by)))

    @classmethod
    def approximate(
        cls, df: DataFrame, column: str, by: str, rank_error: float = 0.001
    ) -> "MedianFill":
        """Estimate medians with mergeable sketches, whose size does not grow with the number of distinct values."""
        median = F.percentile_approx(column, 0.5, round(1 / rank_error))
        grouped = _add_overall_group(
            filter_not_null(df.select(by, column), column), by
        ).groupBy(by)
        return cls.restored(
            grouped.agg(median.alias("median"), F.count(column).alias("num_values")),
            column,
            by,
        )

    @property
    def per_group(self) -> Lookup:
        """The ``median`` and ``num_values`` of each group, excluding the overall row."""
        return self.medians.where(F.col(self.by).isNotNull())

    @property
    def overall(self) -> float | None:
        """The median of all values."""
        return self.medians.measured["overall"]

    def offer(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Add ``group_median`` and ``fill``, which is the group median with the overall median as a fallback."""
        joined_df = self.per_group.select(F.col("median").alias("group_median")).attach(
            df, hot=hot_keys
        )
        return joined_df.withColumn(
            "fill", F.coalesce("group_median", F.lit(self.overall))
        )

    def apply(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Impute the column's nulls. If the medians are too large to broadcast, only rows with a null are shuffled."""
        if self.medians.is_broadcast:
            return self._filled(df, hot_keys)
        df = evaluate_once(df, self.column)
        is_missing = F.col(self.column).isNull()
        return df.where(~is_missing).unionByName(
            self._filled(df.where(is_missing), hot_keys)
        )

    def _filled(self, df: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
        joined_df = self.per_group.select(F.col("median").alias("_median")).attach(
            df, hot=hot_keys
        )
        return joined_df.withColumn(
            self.column, F.coalesce(self.column, "_median", F.lit(self.overall))
        ).drop("_median")


def impute_median(df: DataFrame, column: str, by: str) -> DataFrame:
    """Fill nulls with the exact median of the row's group, falling back to the overall median."""
    return MedianFill.exact(df, column, by).apply(df)


def _add_overall_group(df: DataFrame, by: str) -> DataFrame:
    """Emit each row once for its own group, if it has one, and once for the null group that represents all rows."""
    return df.withColumn(by, F.explode(F.array_distinct(F.array(by, F.lit(None)))))


def _overall_median(by: str) -> Column:
    return F.max(F.when(F.col(by).isNull(), F.col("median")))


def _aggregate_bins(
    counts_df: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return counts_df.groupBy(*keys, bin_expr.alias("bin")).agg(
        F.sum("count").alias("count"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def _bin_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("bin")


def _locate_medians(
    bins_df: DataFrame, keys: Sequence[str], num_skipped: Column, num_values: Column
) -> DataFrame:
    """Return each group's ``median`` if the bins determine it, otherwise its bounds ``low`` and ``high``.

    ``num_skipped`` of the group's ``num_values`` lie below the given bins. The output column ``skipped`` counts the
    values below ``low``.
    """
    cumulative_window = _bin_order_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bins_df = bins_df.withColumns(
        {
            "through": num_skipped + F.sum("count").over(cumulative_window),
            "num_values": num_values,
        }
    )
    cumulative_count = F.col("through")
    group_size = F.col("num_values")
    preceding_count = cumulative_count - F.col("count")
    # Either one bin holds both middle values, or they are the last value of one bin and the first of the next.
    middle_value = (
        F.when(cumulative_count * 2 == group_size, F.col("greatest"))
        .when(
            (preceding_count * 2 == group_size) | (F.col("least") == F.col("greatest")),
            F.col("least"),
        )
        .alias("middle")
    )
    median_bins_df = bins_df.where(
        (preceding_count * 2 <= group_size) & (cumulative_count * 2 >= group_size)
    ).select("*", middle_value)
    lower, upper = F.min("middle"), F.max("middle")
    return median_bins_df.groupBy(*keys).agg(
        F.when(lower == upper, lower)
        .when(lower < upper, money.total(F.col("middle") / 2))
        .alias("median"),
        F.max(group_size).alias("num_values"),
        F.min(preceding_count).alias("skipped"),
        F.min("least").alias("low"),
        F.max("greatest").alias("high"),
    )
