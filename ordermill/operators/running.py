"""Running aggregates, row numbers and as-of joins over ordered groups of any size.

A window sorts each group, or the whole table if there are no keys, in a single task. This module range-partitions the
rows into slices of similar size, runs windows within each slice, and uses one summary row per slice to propagate
aggregates across slice boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.lookup import join_null_safe
from ordermill.session import get_shuffle_partitions
from ordermill.sources.workspace import checkpoint_eagerly

_SLICE, _WHOLE_TABLE = "_slice", "_whole_table"


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly before or after each row, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        """Aggregate ``value`` over a window. Look-ahead aggregates reverse the sort order to run in linear time."""
        order_by = (
            [F.desc(column) for column in order_by] if self.looks_ahead else order_by
        )
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum over the group's preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum non-null value over the group's preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum non-null value over the group's following rows. Requires plain, ascending sort columns."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, grouped by ``keys`` and sorted by ``order_by``.

    Rows that tie in ``order_by`` share a slice, so end it with a tiebreaker column.
    """
    helper_columns = {_SLICE: F.spark_partition_id(), _WHOLE_TABLE: F.lit(True)}
    sliced_df = checkpoint_eagerly(
        rows.repartitionByRange(*keys, *order_by).withColumns(helper_columns)
    )
    # Without keys the table is one group. As for any group, its summaries go to one task, but only one row per slice.
    keys = keys or [_WHOLE_TABLE]
    slice_keys = [*keys, _SLICE]

    summaries_df = sliced_df.groupBy(*slice_keys).agg(
        *(
            agg.aggregate(agg.value).alias(f"_{name}")
            for name, agg in aggregates.items()
        )
    )
    carry_df = summaries_df.select(
        *slice_keys,
        F.count("*").over(Window.partitionBy(*keys)).alias("_pieces"),
        *(
            agg.over(f"_{name}", keys, [_SLICE]).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    # Only a slice's first and last groups can cross a boundary, so this has at most two rows per shuffle partition.
    carry_df = F.broadcast(carry_df.where(F.col("_pieces") > 1).drop("_pieces"))

    # Partition directly by slice id. Hash partitioning would put several slices in one task and leave others empty.
    repartitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), _SLICE
    )
    local_df = repartitioned_df.withColumns(
        {
            name: agg.over(agg.value, slice_keys, order_by)
            for name, agg in aggregates.items()
        }
    )
    merged_columns = (
        agg.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return join_null_safe(local_df, carry_df, slice_keys).select(
        *rows.columns, *merged_columns
    )


def with_running_total(
    rows: DataFrame, order_by: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` sorted by ``order_by``, including the current row."""
    return with_running_aggregates(
        rows, [], order_by, **{name: sum_before(value)}
    ).withColumn(name, F.col(name) + value)


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a global row number sorted by ``order_by``, starting at 1."""
    return with_running_total(rows, order_by, F.lit(1), name)


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from: str,
) -> DataFrame:
    """Join each fact to the value columns of its key's latest version with ``valid_from`` no later than ``at``.

    A null ``valid_from`` means no lower bound. Facts and versions are unioned into one timeline instead of being joined
    pairwise, so the cost per key is the sum of their row counts rather than the product.
    """
    value_columns = [
        name for name in versions_df.columns if name not in (*keys, valid_from)
    ]
    changes_df = versions_df.select(
        *keys,
        F.col(valid_from).alias(at),
        F.struct(valid_from, *value_columns).alias("_version"),
    )
    # Versions have a null `_fact`, so they sort before facts with the same timestamp.
    timeline_df = facts_df.withColumn(
        "_fact", F.xxhash64(*facts_df.columns)
    ).unionByName(changes_df, allowMissingColumns=True)
    timeline_df = with_running_aggregates(
        timeline_df, keys, [at, "_fact"], _current=max_before("_version")
    )
    return timeline_df.where(F.col("_fact").isNotNull()).select(
        *facts_df.columns, *(f"_current.{name}" for name in value_columns)
    )
