"""Unit tests for individual cleaning and join rules. Names and addresses are synthetic."""

from datetime import date

import pytest

from ordermill import schemas
from ordermill.cleaning import enrich
from ordermill.cleaning.customers import STRICT_RULES, clean_customers
from ordermill.cleaning.orders import clean_orders
from ordermill.errors import MissingColumnError
from tests.support import assert_rows


@pytest.fixture
def awkward_customers(spark):
    rows = [
        ("1", "Dated", "a@b", " ", "2023-10-05"),
        ("1", "Undated", "a@b", " ", "soon"),
        ("2", " NA ", " NULL ", "NA", "15/02/2023"),
        (None, "Abe", "NA", " nan ", "2023-01-01"),
        ("null", "Zed", " NA ", " N/A ", "2023-1-1"),
        tuple(schemas.RAW_CUSTOMERS.names),
    ]
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


def test_lenient_customer_rules(awkward_customers):
    expected = [
        ("1", "Undated", "a@b", None, None, True),
        ("2", None, None, "Unknown", None, False),
        (None, "Zed", "na", None, date(2023, 1, 1), False),
        ("customer_id", "name", "email", "region", None, False),
    ]
    assert_rows(clean_customers(awkward_customers), expected)


def test_strict_customer_rules(awkward_customers):
    expected = [
        ("1", "Dated", "a@b", "Unknown", date(2023, 10, 5), False),
        ("2", None, None, "Unknown", date(2023, 2, 15), False),
        (None, "Zed", "na", "Unknown", date(2023, 1, 1), False),
    ]
    assert_rows(clean_customers(awkward_customers, STRICT_RULES), expected)


def test_customer_rules_for_missing_columns_are_skipped(spark):
    raw_df = spark.createDataFrame(
        [("1", " Zed", 1), ("1", "Abe ", 2)],
        "customer_id string, name string, line int",
    )
    assert_rows(clean_customers(raw_df), [("1", "Zed", 1, False)])
    assert_rows(clean_customers(raw_df, arrival="line"), [("1", "Abe", 2, False)])
    assert_rows(
        clean_customers(raw_df.select("name")), [("Zed", False), ("Abe", False)]
    )


def test_typed_orders_impute_missing_amounts_with_product_median(spark):
    raw_df = spark.createDataFrame(
        [
            (1, 5, "Mug", 10.0, "2023-01-01", "done"),
            (2, 5, "Mug", float("nan"), "2/1/2023", "?"),
            (3, 5, "Mug", 30.0, "x", "Refund"),
        ],
        "order_id long, customer_id long, product string, amount double, order_date string, status string",
    )
    expected = [
        (1, 5, "Mug", 10.0, date(2023, 1, 1), "completed", "2023-01"),
        (2, 5, "Mug", 20.0, date(2023, 1, 2), "pending", "2023-01"),
        (3, 5, "Mug", 30.0, None, "refunded", None),
    ]
    assert_rows(clean_orders(raw_df), expected)


def test_rows_without_any_id_are_dropped_before_computing_medians(spark):
    rows = [
        ("NA", None, "Mug", "900", None, None),
        (None, " ", "Mug", "4", None, None),
        ("1", None, "Mug", "tbd", None, None),
    ]
    cleaned_df = clean_orders(spark.createDataFrame(rows, schemas.RAW_ORDERS))
    assert_rows(
        cleaned_df.select("order_id", "customer_id", "amount"),
        [(None, " ", 4.0), ("1", None, 4.0)],
    )


def test_order_rules_for_missing_columns_are_skipped(spark):
    raw_df = spark.createDataFrame(
        [(None, "2023-01-01")], "order_id string, order_date string"
    )
    assert_rows(clean_orders(raw_df), [(None, date(2023, 1, 1), "2023-01")])


@pytest.mark.parametrize("absent", ["order_date", "product"])
def test_missing_required_order_column_is_named_in_error(spark, absent):
    with pytest.raises(MissingColumnError, match=absent):
        clean_orders(spark.createDataFrame([], schemas.RAW_ORDERS).drop(absent))


def test_joins_are_null_safe_fan_out_on_duplicate_keys_and_suffix_conflicting_columns(
    spark,
):
    orders_df = spark.createDataFrame(
        [(None, "Mug", "o1"), ("9", None, "o2")],
        "customer_id string, product string, note string",
    )
    customers_df = spark.createDataFrame(
        [(None, "c")], "customer_id string, note string"
    )
    catalog_df = spark.createDataFrame(
        [("Mug", "p"), ("Mug", "p"), ("mug", "q")], "product_name string, note string"
    )
    enriched_df = enrich.enrich_orders(orders_df, customers_df, catalog_df)
    assert enriched_df.columns == [
        "customer_id",
        "product",
        "note",
        "note_customer",
        "product_name",
        "note_product",
    ]
    assert_rows(
        enriched_df,
        [(None, "Mug", "o1", "c", "Mug", "p")] * 2
        + [("9", None, "o2", None, None, None)],
    )
