"""Row-level cleaning transforms. Export schemas vary, so a transform is a no-op when its column is missing."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.errors import MissingColumnError
from ordermill.functions.cells import (
    MISSING_MARKERS,
    as_column,
    is_email,
    null_if_missing,
    strip,
)


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnError`` for the first of ``required_columns`` that is missing from the DataFrame."""
    for name in required_columns:
        if name not in rows.columns:
            raise MissingColumnError(
                f"Required column '{name}' is absent from {source}"
            )


def rewrite(
    rows: DataFrame, rules: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each rule to the column it is keyed by, skipping missing columns."""
    existing_columns = set(rows.columns)
    updates = {
        name: rule(as_column(name))
        for name, rule in rules.items()
        if name in existing_columns
    }
    return rows.withColumns(updates) if updates else rows


def null_missing(
    rows: DataFrame,
    columns: Iterable[str] | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers in string columns, and NaN in floating-point columns, with null."""
    rules_by_type = {
        "string": lambda col: null_if_missing(col, markers),
        "double": _null_if_nan,
        "float": _null_if_nan,
    }
    selected = set(rows.columns if columns is None else columns)
    return rewrite(
        rows,
        {
            name: rules_by_type[dtype]
            for name, dtype in rows.dtypes
            if name in selected and dtype in rules_by_type
        },
    )


def trim_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing whitespace from the columns, preserving case and inner spaces."""
    return rewrite(rows, dict.fromkeys(columns, strip))


def fill_default(rows: DataFrame, column: str, default: str = "Unknown") -> DataFrame:
    """Replace nulls and the string ``nan``, which is how exporters serialise null, with ``default``."""
    return rewrite(
        rows, {column: lambda col: F.when(col != "nan", col).otherwise(default)}
    )


def flag_valid_email(
    rows: DataFrame, column: str = "email", require_dot: bool = False
) -> DataFrame:
    """Add ``is_valid_email``, which is false for every row if the column is missing."""
    return rows.withColumn(
        "is_valid_email",
        is_email(column, require_dot) if column in rows.columns else F.lit(False),
    )


def drop_all_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows in which every key is null. This is a no-op if any key column is missing."""
    return (
        rows.dropna(how="all", subset=list(keys))
        if set(keys) <= set(rows.columns)
        else rows
    )


def drop_repeated_header(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop header rows left by concatenating exports, i.e. rows whose values equal their column names."""
    header_matches = [
        as_column(name).cast("string").eqNullSafe(name)
        for name in columns
        if name in rows.columns
    ]
    return rows.where(~reduce(and_, header_matches)) if header_matches else rows


def evaluate_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Add a predicate pushdown barrier so that expensive columns are evaluated only once. The data is unchanged.

    Spark pushes down a filter on a computed column by inlining its expression. That parses each value twice and can
    grow the generated code beyond the JVM's compilation limit. Such filters cannot be pushed through a generator.
    """
    return reduce(
        lambda df, name: df.withColumn(name, F.explode(F.array(name))), columns, rows
    )


def filter_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive column, such as a parsed one, is not null, evaluating it only once."""
    return evaluate_once(rows, column).where(F.col(column).isNotNull())


def _null_if_nan(number: Column) -> Column:
    return F.when(~F.isnan(number), number)
