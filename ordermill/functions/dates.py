"""Date parsing and calendar helpers that do not depend on the session time zone."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.cells import as_column, first_match

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Years have four digits and start at 0001; months and days may be zero-padded.
_DATE_PART_PATTERNS = {"y": "(?!0000)[0-9]{4}", "m": "[0-9]{1,2}", "d": "[0-9]{1,2}"}
_TIME_OF_DAY_PATTERN = (
    r"[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
)


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by its separator and the order of its year, month and day fields.

    If ``time_of_day`` is set, a trailing time such as 10:30 or 10:30:00.5 after a space or a T is accepted and ignored.
    """

    name: str
    fields: str
    separator: str
    time_of_day: bool = False

    @property
    def pattern(self) -> str:
        """The regular expression for this format, with one capture group per field."""
        day = rf"\{self.separator}".join(
            f"({_DATE_PART_PATTERNS[field]})" for field in self.fields
        )
        return f"{day}(?:{_TIME_OF_DAY_PATTERN})?" if self.time_of_day else day

    def matches(self, cell: Column) -> Column:
        """Return whether the trimmed value matches this format. Does not check that it is a valid calendar date."""
        return cell.rlike(_build_padded_pattern(self.pattern))

    def read_in_full(self, cell: Column) -> tuple[Column, Column]:
        """Return a ``(condition, value)`` pair for parsing the fixed-width variant of this format.

        The condition requires all eight digits and no surrounding whitespace. The value is a ``YYYY-MM-DD`` string.
        """
        widths = [4 if field == "y" else 2 for field in self.fields]
        regex = rf"\{self.separator}".join(
            _DATE_PART_PATTERNS["y"] if width == 4 else "[0-9][0-9]" for width in widths
        )
        if (self.fields, self.separator) == ("ymd", "-"):
            return cell.rlike(rf"^{regex}\z"), cell
        starts = accumulate((width + 1 for width in widths), initial=1)
        parts = {
            field: F.substring(cell, start, width)
            for field, start, width in zip(self.fields, starts, widths)
        }
        return cell.rlike(rf"^{regex}\z"), F.concat_ws(
            "-", parts["y"], parts["m"], parts["d"]
        )


YEAR_FIRST = DateFormat("year_first", "ymd", "-")
DAY_FIRST = DateFormat("day_first", "dmy", "/")
MONTH_FIRST = DateFormat("month_first", "mdy", "-")
ALL_DATE_FORMATS = (YEAR_FIRST, DAY_FIRST, MONTH_FIRST)


def parse_date(cell: Column | str, forms: Sequence[DateFormat]) -> Column:
    """Parse the trimmed value using the first matching format in ``forms``. Return null if it is not a valid date.

    Formats are checked by regex before casting, because Spark's date parsers throw and catch an exception for every
    mismatch. Fixed-width dates, the common case, are sliced by position; only the rest need ``regexp_replace``.
    """
    cell = as_column(cell).cast("string")
    fast_path = first_match([fmt.read_in_full(cell) for fmt in forms])

    combined_pattern = _build_padded_pattern("|".join(fmt.pattern for fmt in forms))
    # Capture groups of non-matching formats are empty, so each field can concatenate its group from every format.
    ymd_replacement = "-".join(
        "".join(
            f"${3 * i + fmt.fields.index(field) + 1}" for i, fmt in enumerate(forms)
        )
        for field in "ymd"
    )
    return fast_path.when(
        cell.rlike(combined_pattern),
        F.regexp_replace(cell, combined_pattern, ymd_replacement),
    ).try_cast("date")


def parse_order_date(cell: Column | str) -> Column:
    """Parse an order date in YYYY-M-D, D/M/YYYY or M-D-YYYY format."""
    return parse_date(cell, ALL_DATE_FORMATS)


def parse_signup_date(
    cell: Column | str, forms: Sequence[DateFormat] = (YEAR_FIRST,)
) -> Column:
    """Parse a signup date. Only YYYY-M-D is accepted by default."""
    return parse_date(cell, forms)


def year_month(day: Column | str) -> Column:
    """Format a date as a ``YYYY-MM`` key."""
    return F.date_format(day, "yyyy-MM")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the month. Grouping by this and formatting afterwards is cheaper than formatting each row."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so that subtracting two values counts calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def month_number_to_date(number: Column) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return F.make_date(
        F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def _build_padded_pattern(pattern: str) -> str:
    return rf"(?U)^\s*+(?:{pattern})\s*+\z"
