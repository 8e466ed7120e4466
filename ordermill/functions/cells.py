"""Column expressions for detecting missing or blank values and normalising text, emails and order statuses."""

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers written by spreadsheets and dataframe tools. Matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode White_Space property; `\s` matches the same set under the `(?U)` flag.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

COMPLETED = "completed"
PENDING = "pending"
CANCELLED = "cancelled"
REFUNDED = "refunded"

# Accepted aliases for each canonical order status.
STATUS_ALIASES = {
    COMPLETED: ("done", "complete", "completed"),
    PENDING: ("pending", "in_progress", "in progress"),
    CANCELLED: ("cancelled", "canceled"),
    REFUNDED: ("refunded", "refund"),
}


def as_column(cell: Column | str) -> Column:
    """Convert a name to a ``Column`` if needed, quoting it so dots in CSV headers are not parsed as struct access."""
    return F.col("`" + cell.replace("`", "``") + "`") if isinstance(cell, str) else cell


def first_match(cases: Sequence[tuple[Column, Column | str]]) -> Column:
    """Build a ``CASE WHEN`` expression from ``(condition, value)`` pairs, evaluated in order."""
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))


def collect_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    # Avoid `array_compact`: it has no codegen support, so Spark would evaluate all the conditions in interpreted mode.
    names = (
        F.when(condition, name).otherwise("\0")
        for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "\0")


def null_if_missing(
    cell: Column | str, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    cell = as_column(cell)
    if not markers:
        return cell
    # Splitting a single literal, which Spark constant-folds, is much faster than building one literal per marker.
    marker_array = F.split(F.lit("\n".join(markers)), "\n")
    exceeds_marker_length = F.octet_length(cell) > max(
        len(marker.encode()) for marker in markers
    )
    return F.when(exceeds_marker_length | ~F.array_contains(marker_array, cell), cell)


def is_missing(cell: Column | str) -> Column:
    """Return whether the value is null or a missing-value marker. Never returns null."""
    return null_if_missing(cell).isNull()


def is_blank(cell: Column | str) -> Column:
    """Return whether the value is non-empty and all whitespace. Blank values are not considered missing."""
    return as_column(cell).rlike(r"(?U)^\s++\z")


def strip(cell: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(as_column(cell), F.lit(WHITESPACE))


def normalize_text(cell: Column | str) -> Column:
    """Trim and lowercase text so that comparisons ignore case and surrounding whitespace."""
    return F.lower(strip(cell))


def normalize_email(cell: Column | str) -> Column:
    """Trim and lowercase an email address for storage and comparison."""
    return normalize_text(cell)


def is_email(address: Column | str, require_dot: bool = False) -> Column:
    """Return whether the address contains an ``@`` and, if ``require_dot`` is set, a dot. Never returns null."""
    address = as_column(address)
    has_at_sign = address.isNotNull() & address.contains("@")
    return has_at_sign & address.contains(".") if require_dot else has_at_sign


def normalize_status(
    cell: Column | str,
    spellings: Mapping[str, Sequence[str]] = STATUS_ALIASES,
    default: str | None = PENDING,
) -> Column:
    """Map an alias to its canonical status, or to ``default``. Ignores surrounding whitespace and ASCII case."""
    cell = as_column(cell).cast("string")
    patterns = {
        status: "|".join(map(re.escape, aliases))
        for status, aliases in spellings.items()
    }
    cases = [
        (cell.rlike(rf"^(?U:\s*+)(?i:{pattern})(?U:\s*+)\z"), status)
        for status, pattern in patterns.items()
    ]
    # Fast path: nearly all values are trimmed and lowercase, capitalised or uppercase, so a map lookup skips the regex.
    status_by_alias = {
        convert_case(alias): status
        for convert_case in (str.lower, str.capitalize, str.upper)
        for status, aliases in spellings.items()
        for alias in aliases
    }
    lookup = F.from_json(F.lit(json.dumps(status_by_alias)), "map<string, string>")
    return F.coalesce(
        F.try_element_at(lookup, cell), first_match(cases).otherwise(default)
    )


def is_unknown_status(cell: Column | str) -> Column:
    """Return whether the value matches no status alias, in which case cleaning defaults it to pending."""
    return normalize_status(cell, default=None).isNull()
