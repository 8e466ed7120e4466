"""Dashboard helpers to filter, search, sort, chart, format and serialise reports."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.cells import collect_matching_names
from ordermill.operators.running import (
    sum_before,
    with_row_number,
    with_running_aggregates,
)


def filter_month_range(
    monthly: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Keep rows with ``order_year_month`` between ``start`` and ``end`` (``YYYY-MM``, inclusive, both optional)."""
    return monthly.where(_in_month_range(start, end))


def split_month_ranges(
    monthly: DataFrame, ranges: Mapping[str, tuple[str | None, str | None]]
) -> DataFrame:
    """Apply several named ranges in one pass, returning one row per ``range_name`` and month in that range."""
    matching_ranges = collect_matching_names(
        {name: _in_month_range(*bounds) for name, bounds in ranges.items()}
    )
    return monthly.select(F.explode(matching_ranges).alias("range_name"), "*")


def chart_series(
    report: DataFrame, label_col: str, value_col: str = "total_revenue"
) -> DataFrame:
    """Return a ``label`` and ``value`` for each row, with its axis ``position`` in ascending label order."""
    points = report.select(
        F.col(label_col).alias("label"), F.col(value_col).alias("value")
    )
    return with_row_number(points, ["label"]).select("position", "label", "value")


def search_customers(
    df: DataFrame, terms: Sequence[str], columns: Sequence[str] = ("name", "region")
) -> DataFrame:
    """Search ``columns`` for case-insensitive literal substrings, returning one row per ``term`` and matching row."""
    search_cols = [F.lower(F.nullif(name, F.lit(""))) for name in columns]
    match_conditions = {
        term: reduce(or_, (col.contains(F.lower(F.lit(term))) for col in search_cols))
        for term in terms
    }
    return df.select(
        F.explode(collect_matching_names(match_conditions)).alias("term"), "*"
    )


def sort_table(
    df: DataFrame, key: str, ascending: bool = True, ties: Sequence[Column] = ()
) -> DataFrame:
    """Sort by one column, ordering strings by Unicode collation and numbers by value, with nulls last."""
    return df.orderBy(_apply_sort_direction(_sort_key(df, key), ascending), *ties)


def add_sort_positions(
    df: DataFrame, sorts: Mapping[str, tuple[str, bool]], ties: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based position under several sort orders, using the same ordering as :func:`sort_table`.

    ``sorts`` maps each output column to ``(key, ascending)``. Rows must be distinct, and ``ties`` must break all ties.
    The input is replicated once per sort order and ranked in a single distributed pass.
    """
    sort_name = F.col("_sort")
    replicated = df.withColumn("_sort", F.explode(F.lit(list(sorts))))
    sort_cols = [
        _apply_sort_direction(F.when(sort_name == name, _sort_key(df, key)), ascending)
        for name, (key, ascending) in sorts.items()
    ]
    ranked = with_running_aggregates(
        replicated, ["_sort"], [*sort_cols, *ties], _ahead=sum_before(F.lit(1))
    )
    positions = (
        F.max(F.when(sort_name == name, F.col("_ahead") + 1)).alias(name)
        for name in sorts
    )
    return ranked.groupBy(*df.columns).agg(*positions)


def format_report(report: DataFrame) -> DataFrame:
    """Format all cells for display: money with two decimals, booleans as Yes or No, nulls as empty strings or zero."""
    return report.select(
        *(_format_cell(name, dtype).alias(name) for name, dtype in report.dtypes)
    )


def to_table_cells(
    report: DataFrame, item_col: str, display_cols: Sequence[str]
) -> DataFrame:
    """Return each row's ``item`` and an array of its formatted ``cells``."""
    return format_report(report).select(
        F.col(item_col).alias("item"), F.array(*display_cols).alias("cells")
    )


def to_json_records(report: DataFrame) -> DataFrame:
    """Return each row's first column as ``item`` and the full row as a JSON ``record`` with explicit nulls."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return report.select(F.col(report.columns[0]).alias("item"), record.alias("record"))


def _in_month_range(start: str | None, end: str | None) -> Column:
    month = F.col("order_year_month")
    return (month >= start if start else F.lit(True)) & (
        month <= end if end else F.lit(True)
    )


def _sort_key(df: DataFrame, key: str) -> Column:
    dtype = dict(df.dtypes)[key]
    if dtype == "string":
        return F.collate(key, "UNICODE")
    return money.round_for_comparison(key) if dtype == "double" else F.col(key)


def _apply_sort_direction(col: Column, ascending: bool) -> Column:
    return col.asc_nulls_last() if ascending else col.desc_nulls_last()


def _format_cell(name: str, dtype: str) -> Column:
    if dtype == "double":
        return money.as_text(name)
    if dtype == "boolean":
        return F.when(F.col(name), "Yes").otherwise("No")
    return F.coalesce(
        F.col(name).cast("string"), F.lit("0" if dtype in ("int", "bigint") else "")
    )
