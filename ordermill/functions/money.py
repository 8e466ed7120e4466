"""Parse, sum, compare and format monetary amounts.

Amounts are decimal values stored as doubles. Summing doubles directly would make totals depend on partitioning, and
could rank customers with equal spend differently. These functions use fixed-point arithmetic on whole numbers of
*ticks* (ten-thousandths) instead, which doubles add exactly and several times faster than Spark's wide decimals.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.cells import as_column

DECIMALS = 4
_TICKS_PER_UNIT = 10.0**DECIMALS
_MAX_EXACT_AMOUNT = 1e15

_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def coerce_numeric(cell: Column | str) -> Column:
    """Parse the trimmed value as a double. Return null if it is not a finite decimal number.

    A plain cast is too permissive: it accepts ``12d``, ``0x1p3`` and ``Infinity``. It is safe for strings that start
    with 1 to 9 and end in a digit, so only the few remaining values need regex validation.
    """
    cell = as_column(cell).cast("string")
    is_safe_to_cast = (
        (cell >= "1")
        & (cell < ":")
        & F.contains(F.lit("0123456789"), F.substring(cell, -1, 1))
    )
    text = F.when(is_safe_to_cast, cell).when(
        cell.rlike(_NUMBER_PATTERN), F.regexp_extract(cell, _NUMBER_PATTERN, 1)
    )
    # Modulo infinity leaves finite values unchanged and turns overflowed (infinite) values into NaN.
    return F.nanvl(text.try_cast("double") % float("inf"), F.lit(None))


def total(
    amount: Column | str,
    times: Column | str | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Sum the amounts as an aggregate or window function, optionally weighted by ``times``. Return 0 if there are none.

    Whole units and ticks are summed separately, so amounts with up to four decimal places give the exact decimal total
    regardless of row order. Extra decimal places and very large amounts are still included, summed as plain doubles.
    """
    parts = (
        split_amount(amount)
        if times is None
        else (part * as_column(times) for part in split_amount(amount))
    )
    return combine_amount_parts(
        *(
            F.zeroifnull(F.sum(part).over(over) if over else F.sum(part))
            for part in parts
        )
    )


def split_amount(amount: Column | str) -> tuple[Column, Column, Column]:
    """Split an amount into whole units, ticks and a remainder.

    If its magnitude is at least ``_MAX_EXACT_AMOUNT``, units and ticks are null and the remainder is the full amount.
    """
    amount = as_column(amount)
    units = F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, F.rint(amount))
    ticks = F.rint((amount - units) * _TICKS_PER_UNIT)
    return (
        units,
        ticks,
        F.coalesce(
            amount - (units * _TICKS_PER_UNIT + ticks) / _TICKS_PER_UNIT, amount
        ),
    )


def combine_amount_parts(units: Column, ticks: Column, remainder: Column) -> Column:
    """Reconstruct an amount from the summed components of :func:`split_amount`."""
    return (units * _TICKS_PER_UNIT + ticks) / _TICKS_PER_UNIT + remainder


def difference(amount: Column, other: Column) -> Column:
    """Return ``amount - other``, avoiding floating-point error when both have at most four decimal places."""
    return F.coalesce(
        (_to_exact_ticks(amount) - _to_exact_ticks(other)) / _TICKS_PER_UNIT,
        amount - other,
    )


def safe_ratio(
    numerator: Column | str, denominator: Column | str, default: float | None = 0.0
) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise ``default``.

    Amounts are divided in ticks to limit floating-point error, so 3.015 / 3 gives 1.005 rather than slightly less.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    quotient = F.coalesce(
        _to_exact_ticks(numerator) / (denominator * _TICKS_PER_UNIT),
        numerator / denominator,
    )
    return F.when(denominator > 0, quotient).otherwise(default)


def round_for_comparison(amount: Column | str) -> Column:
    """Round an amount to the precision used for ranking and equality checks."""
    return F.round(amount, DECIMALS)


def exceeds(amount: Column, limit: Column) -> Column:
    """Return whether ``amount`` exceeds ``limit``, with a relative tolerance for rounding error from multiplication."""
    return amount - limit > F.abs(limit) * 1e-15


def as_text(amount: Column | str) -> Column:
    """Format an amount with two decimal places, rounding half away from zero.

    The result has no thousands separator or negative zero. Null is formatted as ``0.00``.
    """
    return F.format_string(
        "%.2f", F.round(F.coalesce(as_column(amount), F.lit(0.0)), 2)
    )


def _to_exact_ticks(amount: Column) -> Column:
    """Convert an amount to ticks, or return null if that would lose precision."""
    ticks = F.rint(amount * _TICKS_PER_UNIT)
    return F.when(ticks / _TICKS_PER_UNIT == amount, ticks)
