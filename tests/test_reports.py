"""Tests for the boundary conditions of report rules. All names are synthetic."""

import json
from datetime import date, timedelta

from ordermill import schemas
from ordermill.quality.queries import amount_outliers
from ordermill.reports import churn, customers, dashboard, queries
from tests.support import assert_rows, write_shop

TODAY = date(2024, 12, 31)


def make_orders_df(spark, rows):
    """Build a DataFrame of cleaned orders from ``(customer_id, amount, age in days, status)`` tuples."""
    order_rows = [
        ("1", customer_id, "Mug", amount, TODAY - timedelta(age), status, None)
        for customer_id, amount, age, status in rows
    ]
    return spark.createDataFrame(order_rows, schemas.CLEAN_ORDERS)


def test_customer_is_active_at_exactly_90_days(spark):
    rows = [
        (None, 1.0, 0, "completed"),
        ("90", 1.0, 90, "completed"),
        ("91", 1.0, 91, "completed"),
    ]
    orders_df = make_orders_df(spark, [*rows, ("waiting", 1.0, -5, "pending")])
    customers_df = spark.createDataFrame(
        [("90",), ("91",), ("waiting",), (None,)], "customer_id string"
    )
    flagged_df = churn.flag_churn(customers_df, orders_df).drop("last_order_date")
    assert_rows(
        flagged_df,
        [
            ("90", 90, False),
            ("91", 91, True),
            ("waiting", None, True),
            (None, None, True),
        ],
    )
    assert_rows(churn.active_customers(orders_df), [("90",)])
    assert_rows(
        churn.active_customers(orders_df, days=5, as_of=TODAY - timedelta(91)),
        [("91",)],
    )
    historical_df = churn.flag_churn(
        customers_df, orders_df, as_of=TODAY - timedelta(91)
    )
    assert_rows(
        historical_df.where("NOT churned").select("customer_id", "days_inactive"),
        [("91", 0)],
    )


def test_top_customers_breaks_exact_spend_ties_by_customer_id(spark, tmp_path):
    # In double precision, 0.1 + 0.2 is greater than 0.3.
    amounts_by_customer = {
        str(customer_id): ["0.3"] if customer_id >= 100 else ["0.1", "0.2"]
        for customer_id in range(97, 109)
    }
    data_dir = write_shop(
        tmp_path,
        raw_orders=[
            ("1", customer_id, "Mug", amount, "?", "done")
            for customer_id, amounts in amounts_by_customer.items()
            for amount in amounts
        ],
        raw_customers=[
            (customer_id, "Abe", None, "North", None)
            for customer_id in amounts_by_customer
        ],
    )
    expected = [
        (str(customer_id), "Abe", "North", 0.3, True)
        for customer_id in (*range(100, 109), 97)
    ]
    assert [
        tuple(row) for row in queries.top_customers(spark, data_dir).collect()
    ] == expected


def test_rfm_scores_skip_levels_after_large_tie(spark):
    order_counts = {**dict.fromkeys("abcdef", 1), "g": 2, "h": 2, "i": 3, "j": 4}
    orders_df = make_orders_df(
        spark,
        [
            (customer_id, 5.0, 0, "completed")
            for customer_id, n in order_counts.items()
            for _ in range(n)
        ],
    )
    scores_df = (
        customers.rfm_scores(orders_df)
        .select("frequency", "r_score", "f_score", "m_score")
        .distinct()
    )
    assert_rows(scores_df, [(1, 1, 1, 1), (2, 1, 4, 4), (3, 1, 5, 5), (4, 1, 5, 5)])


def test_tiers_change_at_exactly_80_and_95_percent(spark):
    spend = [
        ("a", 0.7),
        ("b", 0.1),
        ("c", 0.1),
        ("d", 0.05),
        ("e", 0.05),
        ("f", 0.0),
        ("g", -1.0),
    ]
    ranked_df = customers.revenue_concentration(
        spark.createDataFrame(spend, "customer_id string, total_spend double")
    )
    assert_rows(ranked_df.select("position", "tier"), enumerate("AABBC", start=1))


def test_amount_equal_to_threshold_is_not_an_outlier(spark, tmp_path):
    amounts = ["1.13"] * 6 + ["22.6", "22.61", "0.0565", "0.0564"]
    data_dir = write_shop(
        tmp_path,
        raw_orders=[("1", None, "Mug", amount, None, None) for amount in amounts],
    )
    assert_rows(
        amount_outliers(spark, data_dir).select("amount", "direction"),
        [(22.61, "high"), (0.0564, "low")],
    )


def test_month_range_bounds_are_inclusive_and_optional(spark):
    months_df = spark.createDataFrame(
        [("2023-12",), ("2024-01",), ("2024-02",)], "order_year_month string"
    )
    assert_rows(
        dashboard.filter_month_range(months_df, "2024-01", "2024-01"), [("2024-01",)]
    )
    assert_rows(dashboard.filter_month_range(months_df, "", "2023-12"), [("2023-12",)])
    assert dashboard.filter_month_range(months_df).count() == 3


def test_search_matches_literal_text_within_a_single_column(spark):
    df = spark.createDataFrame(
        [("Ana%", "Île"), ("", None)], "name string, region string"
    )
    matches_df = dashboard.search_customers(
        df, ["", "%", "ÎL", "ile", "a_a", "%î", " ana"]
    )
    assert_rows(matches_df, [(term, "Ana%", "Île") for term in ("", "%", "ÎL")])


def test_text_sorts_by_unicode_collation_with_nulls_last(spark):
    names = ["a b", "ab", "emil", "Emil", "émil", "Zoe"]
    df = spark.createDataFrame(
        [(None,), *((name,) for name in sorted(names))], "name string"
    )
    for ascending, expected in ((True, names), (False, names[::-1])):
        assert [
            row.name for row in dashboard.sort_table(df, "name", ascending).collect()
        ] == [*expected, None]


def test_null_handling_in_formatted_and_json_output(spark):
    report_df = spark.createDataFrame(
        [('a"\n', None, None, None, None)],
        "k string, t string, n long, x double, f boolean",
    )
    assert_rows(dashboard.format_report(report_df), [('a"\n', "", "0", "0.00", "No")])
    record = dashboard.to_json_records(report_df).first().record
    assert json.loads(record) == {
        "k": 'a"\n',
        "t": None,
        "n": None,
        "x": None,
        "f": None,
    }
