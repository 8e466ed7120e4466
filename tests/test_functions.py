"""Tests for column expressions, using synthetic values at the boundaries of each rule."""

import itertools
import random
import sys
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import cells, dates, money
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient_casts"])
def check(spark, request):
    """Assert that a column function maps each key of a dict to its value, with ANSI mode on and off."""

    def assert_mapping(column_fn, expected, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"cell {data_type}"
        )
        assert dict(df.select("cell", column_fn(F.col("cell"))).collect()) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_missing_markers_match_exactly(check):
    non_markers = [" ", " NA", "na", "Null", "N/A ", "0", "NAN"]
    check(
        cells.null_if_missing,
        {
            **dict.fromkeys([*cells.MISSING_MARKERS, None]),
            **dict(zip(non_markers, non_markers)),
        },
    )
    check(
        lambda col: cells.null_if_missing(col, ["?", "keine Angabe ä"]),
        {"?": None, "keine Angabe ä": None, "NA": "NA"},
    )


def test_whitespace_follows_unicode_definition(check):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(cells.WHITESPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )
    check(
        cells.strip,
        {
            **{f"{space}a{space}b{space}": f"a{space}b" for space in cells.WHITESPACE},
            "\u200b": "\u200b",
        },
    )
    check(
        cells.is_blank,
        {
            **dict.fromkeys(cells.WHITESPACE, True),
            "": False,
            " a": False,
            "\u200b": False,
        },
    )


def test_status_normalization(check):
    expected = {
        "done": "completed",
        "Complete": "completed",
        "\u3000cOmPlEtEd\n": "completed",
        "CANCELED": "cancelled",
        " cancelled": "cancelled",
        "Refund": "refunded",
        "refunded": "refunded",
        "In Progress": "pending",
        "completed!": "pending",
        "undone": "pending",
        "": "pending",
        None: "pending",
    }
    check(cells.normalize_status, expected)
    check(
        cells.is_unknown_status,
        {"in_progress": False, " Pending": False, "in  progress": True, None: True},
    )
    check(
        lambda col: cells.normalize_status(col, {"sent": ["a.b"]}, "?"),
        {" A.b": "sent", "axb": "?"},
    )


def test_email_normalization_and_validation(check):
    check(
        cells.normalize_email, {" ÉVA@Example.Test\t": "éva@example.test", None: None}
    )
    check(
        cells.is_email,
        {"a@b": True, "@": True, "a.b": False, "a＠b": False, None: False},
    )
    check(
        lambda col: cells.is_email(col, require_dot=True),
        {"a@b": False, "a.a@b": True, None: False},
    )


def test_parse_order_date(check):
    valid_dates = {
        "2023-01-01": date(2023, 1, 1),
        "01/02/2023": date(2023, 2, 1),
        "03-15-2023": date(2023, 3, 15),
        "2024-2-29": date(2024, 2, 29),
        "\xa09/3/2024\n": date(2024, 3, 9),
        "9-3-2024": date(2024, 9, 3),
        "0001-01-01": date.min,
        "31/12/9999": date.max,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "15-03-2023",
        "03/15/2023",
        "2023/01/01",
        "1/2/23",
        "2023-01",
        "20230101",
        "0000-01-01",
        "2023-01-01 10:00:00",
        "2023-01-01T",
        "+2023-01-01",
        "2023-001-01",
        "٢٠٢٣-٠١-٠١",
    ]
    check(dates.parse_order_date, {**valid_dates, **dict.fromkeys(invalid_dates)})


def test_parse_order_date_matches_strptime(check):
    def parse_with_strptime(text):
        for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y"):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                pass

    date_parts = ["0", "00", "2", "02", "12", "13", "29", "31", "1900", "2000"]
    date_strings = [
        sep.join(fields)
        for sep in "-/"
        for fields in itertools.product(date_parts, repeat=3)
    ]
    check(
        dates.parse_order_date,
        {text: parse_with_strptime(text) for text in date_strings},
    )


def test_signup_dates_are_year_first_only(check):
    check(
        dates.parse_signup_date,
        {" 2023-1-15 ": date(2023, 1, 15), "15/02/2023": None, "03-10-2023": None},
    )


def test_calendar_helpers(spark, check):
    check(
        dates.year_month,
        {date(2023, 12, 31): "2023-12", date(987, 1, 1): "0987-01", None: None},
        "date",
    )
    check(
        lambda day: dates.month_number_to_date(dates.month_number(day) + 1),
        {date(2023, 12, 31): date(2024, 1, 1)},
        "date",
    )
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
        for year in (1969, 2024)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        rows = (
            spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp")
            .select(dates.to_utc_date("at"))
            .collect()
        )
    assert [day for (day,) in rows] == [ts.date() for ts in timestamps]


def test_coerce_numeric(check):
    valid_amounts = {
        "12.50": 12.5,
        "-5": -5.0,
        "5.": 5.0,
        ".5": 0.5,
        "+1E2": 100.0,
        "99e-2": 0.99,
        "\u20037\t": 7.0,
        "007": 7.0,
    }
    invalid_amounts = [
        None,
        "",
        " ",
        ".",
        "-",
        "12d",
        "2f",
        "0x1p3",
        "1e999",
        "Infinity",
        "NaN",
        "$9",
        "9,5",
        "1.2.3",
        "1 2",
        "1\x01",
        "1٢",
    ]
    check(money.coerce_numeric, {**valid_amounts, **dict.fromkeys(invalid_amounts)})
    check(
        money.coerce_numeric, {1e-7: 1e-7, 2.5e20: 2.5e20, float("inf"): None}, "double"
    )


def test_money_as_text(check):
    expected = {
        1.005: "1.01",
        -1.005: "-1.01",
        0.5: "0.50",
        -0.004: "0.00",
        12345678901.0: "12345678901.00",
        None: "0.00",
    }
    check(money.as_text, expected, "double")


def test_safe_ratio_is_exact_and_handles_invalid_denominators(check):
    check(
        lambda count: money.safe_ratio(F.lit(3.015), count),
        {3: 1.005, 0: 0.0, -1: 0.0, None: 0.0},
        "long",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_matches_decimal_sum(spark, partitions):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**9), 10**10)) / 10**4 for _ in range(5000)]
    df = spark.createDataFrame(
        [(float(amount), 3) for amount in amounts], "amount double, times int"
    )
    totals = (
        df.repartition(partitions)
        .agg(money.total("amount"), money.total("amount", "times"))
        .first()
    )
    assert tuple(totals) == (float(sum(amounts)), float(3 * sum(amounts)))


def test_total_handles_extreme_magnitudes(spark):
    groups = {
        "tiny": [1e-9, 2e-9],
        "huge": [1e306, 1e306],
        "none": [None],
        "cancelling": [0.1, 0.2, -0.3],
    }
    df = spark.createDataFrame(
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, amount double",
    )
    totals = dict(df.groupBy("name").agg(money.total("amount")).collect())
    assert totals == {
        "tiny": pytest.approx(3e-9, rel=1e-12),
        "huge": 2e306,
        "none": 0.0,
        "cancelling": 0.0,
    }
