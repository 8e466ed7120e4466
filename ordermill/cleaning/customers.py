"""Standardise and deduplicate the customer export."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.cells import as_column, normalize_email
from ordermill.functions.dates import (
    ALL_DATE_FORMATS,
    YEAR_FIRST,
    DateFormat,
    parse_signup_date,
)
from ordermill.operators import columns
from ordermill.operators.ranking import dedupe_latest


@dataclass(frozen=True)
class CustomerRules:
    """Configuration for customer cleaning. The standard reports depend on the lenient defaults."""

    date_forms: Sequence[DateFormat] = (YEAR_FIRST,)
    drop_repeated_header: bool = False
    blank_region_is_unknown: bool = False
    email_needs_dot: bool = False
    prefer_dated: bool = False

    def with_times_of_day(self) -> "CustomerRules":
        """Return a copy of these rules that accepts an optional time after the signup date."""
        return replace(
            self,
            date_forms=tuple(replace(fmt, time_of_day=True) for fmt in self.date_forms),
        )


LENIENT_RULES = CustomerRules()
STRICT_RULES = CustomerRules(
    date_forms=ALL_DATE_FORMATS,
    drop_repeated_header=True,
    blank_region_is_unknown=True,
    email_needs_dot=True,
    prefer_dated=True,
)


def standardize_customers(
    raw: DataFrame, rules: CustomerRules = LENIENT_RULES
) -> DataFrame:
    """Standardise customer fields and add ``is_valid_email``. Extra columns pass through; ids are not trimmed."""
    if rules.drop_repeated_header:
        raw = columns.drop_repeated_header(raw, schemas.RAW_CUSTOMERS.names)
    parsers = {
        "email": normalize_email,
        "signup_date": lambda cell: parse_signup_date(cell, rules.date_forms),
    }
    customers = (
        raw.transform(columns.null_missing, ["customer_id", "email", "region"])
        .transform(columns.trim_text, ["name", "region"])
        .transform(columns.fill_default, "region")
        .transform(columns.rewrite, parsers)
        # Trimming can leave an empty string or a missing-value marker, which downstream readers would treat as null.
        .transform(columns.null_missing, ["name", "email", "region"])
        .transform(columns.flag_valid_email, require_dot=rules.email_needs_dot)
    )
    return (
        columns.fill_default(customers, "region")
        if rules.blank_region_is_unknown
        else customers
    )


def signup_precedence(rules: CustomerRules = LENIENT_RULES) -> list[Column]:
    """Return the sort keys for picking a customer's latest row. Lenient rules treat a null date as the latest."""
    signup_date = F.col("signup_date")
    return [signup_date] if rules.prefer_dated else [signup_date.isNull(), signup_date]


def clean_customers(
    raw: DataFrame, rules: CustomerRules = LENIENT_RULES, arrival: str | None = None
) -> DataFrame:
    """Standardise the rows and keep the latest record for each ``customer_id``.

    Ties are broken by the highest value in the optional ``arrival`` ordering column, then by the highest name, email,
    region and remaining columns, so the result is deterministic regardless of row order or partitioning.
    """
    customers = standardize_customers(raw, rules)
    if "customer_id" not in raw.columns:
        return customers
    date_sort_keys = signup_precedence(rules) if "signup_date" in raw.columns else []
    tiebreakers = dict.fromkeys([arrival, "name", "email", "region", *raw.columns])
    return dedupe_latest(
        customers,
        ["customer_id"],
        date_sort_keys
        + [as_column(name) for name in tiebreakers if name in raw.columns],
    )
