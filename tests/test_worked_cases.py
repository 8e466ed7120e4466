"""Query tests on small inputs with hand-computed results. All names and invalid values are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest

from ordermill.registry import QUERIES
from tests.support import add_rows, assert_rows, write_shop

DAY = date(2025, 1, 1)


def at(hours: float, microseconds: int = 0) -> datetime:
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
        hours=hours, microseconds=microseconds
    )


def make_order(
    order_id="1", buyer="c", product="Mug", amount="10", day="2025-01-01", status="done"
) -> tuple:
    return order_id, buyer, product, amount, day, status


def make_customer(customer_id="c", region="Bay", day="2025-01-01", email=None) -> tuple:
    return customer_id, "Abe", email, region, day


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Later calls append rows, and streaming jobs resume from their checkpoints."""
    shop = write_shop(tmp_path)

    def run_query(name, **tables):
        for table, rows in tables.items():
            add_rows(tmp_path, table, rows)
        return QUERIES[name](
            spark, shop, *([str(tmp_path / name)] if name.startswith("stream_") else [])
        )

    return run_query


def test_latest_customer_messages_handles_ties_and_null_ids(run):
    messages = [
        (9, 1, "c", "Old"),
        (2, 5, "c", "Tied"),
        (3, 5, "c", "New"),
        (4, 2, None, "Lost"),
        (5, 3, "NULL", "Last"),
    ]
    feed = [
        (message_id, at(hour), *make_customer(customer_id, region))
        for message_id, hour, customer_id, region in messages
    ]
    latest_df = run("latest_customer_messages", customer_feed=feed * 2)
    assert_rows(
        latest_df.select("message_id", "customer_id", "region"),
        [(3, "c", "New"), (5, None, "Last")],
    )


def test_every_customer_gets_a_churn_flag(run):
    customers = [
        make_customer("c", email="c@example.test"),
        make_customer("d"),
        make_customer(None),
    ]
    contacts_df = run(
        "customer_contacts", raw_customers=customers, raw_orders=[make_order(buyer="d")]
    )
    assert_rows(
        contacts_df.select("customer_id", "churned"),
        [("c", True), ("d", False), (None, True)],
    )


def test_revenue_concentration_ranks_very_large_amounts(run):
    orders = [make_order(buyer="c", amount="1e30"), make_order(buyer="d")]
    ranked_df = run(
        "revenue_concentration",
        raw_customers=[make_customer("c"), make_customer("d")],
        raw_orders=orders,
    )
    assert_rows(ranked_df, [("c", 1e30, 1, 1.0, "A"), ("d", 10.0, 2, 1.0, "C")])


def test_activity_spell_ends_only_when_gap_exceeds_91_days(run):
    orders = [
        make_order(day=day)
        for day in ("2024-01-01", "2024-01-01", "2024-04-01", "2024-07-02")
    ]
    expected = [
        ("c", 1, date(2024, 1, 1), date(2024, 4, 1), 3, 30.0),
        ("c", 2, *[date(2024, 7, 2)] * 2, 1, 10.0),
    ]
    assert_rows(
        run("customer_activity_spells", raw_orders=[*orders, make_order(buyer=None)]),
        expected,
    )


def test_monthly_churn_flow(run):
    # 31 January is 90 days before the end of April; 30 January is 91 days before.
    purchases = [
        ("c", "2024-01-31"),
        ("d", "2024-01-30"),
        ("d", "2024-05-02"),
        (None, "2024-09-01"),
    ]
    expected = [
        ("2024-01", date(2024, 1, 31), 2, 2, 0, 0, 0),
        ("2024-02", date(2024, 2, 29), 2, 0, 2, 0, 0),
        ("2024-03", date(2024, 3, 31), 2, 0, 2, 0, 0),
        ("2024-04", date(2024, 4, 30), 1, 0, 1, 0, 1),
        ("2024-05", date(2024, 5, 2), 1, 0, 0, 1, 1),
    ]
    assert_rows(
        run(
            "monthly_churn_flow",
            raw_orders=[make_order(buyer=buyer, day=day) for buyer, day in purchases],
        ),
        expected,
    )


def test_rolling_revenue_windows_span_calendar_days(run):
    orders = [make_order(), make_order(amount="1", day=str(DAY + timedelta(90)))]
    expected = [
        ("Bay", DAY + timedelta(n), 10.0 * (n == 0), 10.0 * (n < 7), 10.0)
        for n in range(90)
    ]
    rolling_df = run(
        "rolling_regional_revenue", raw_customers=[make_customer()], raw_orders=orders
    )
    assert_rows(rolling_df, [*expected, ("Bay", DAY + timedelta(90), 1.0, 1.0, 1.0)])


def test_revenue_cube_distinguishes_subtotals_from_nulls(run):
    orders = [make_order(), make_order(None, product="Rug", amount="5", day="?")]
    cube_df = run(
        "revenue_cube",
        raw_customers=[make_customer()],
        raw_products=[("1", "Mug", "Cups", "1")],
        raw_orders=orders,
    )
    cells = [
        *[(0, "2025-01", "Cups", 10.0, 1, 1), (0, None, None, 5.0, 0, 1)],
        *[(1, "2025-01", None, 10.0, 1, 1), (1, None, None, 5.0, 0, 1)],
        *[
            (4, None, "Cups", 10.0, 1, 1),
            (4, None, None, 5.0, 0, 1),
            (5, None, None, 15.0, 1, 1),
        ],
    ]
    regions = {0: "Bay", 2: None}
    assert_rows(
        cube_df,
        [
            (level + n, month, regions[n], *rest)
            for level, month, *rest in cells
            for n in regions
        ],
    )


def test_region_history_handles_tied_timestamps_and_return_to_previous_region(run):
    messages = [
        (1, 1, "Bay"),
        (3, 2, "Hill"),
        (2, 2, "Ignored"),
        (4, 3, " "),
        (5, 4, "\t"),
        (6, 5, "Bay"),
    ]
    feed = [
        (message_id, at(hour), *make_customer(region=region))
        for message_id, hour, region in messages
    ]
    versions = [
        (1, "Bay", None, at(2)),
        (2, "Hill", at(2), at(3)),
        (3, None, at(3), at(5)),
        (4, "Bay", at(5), None),
    ]
    history_df = run(
        "customer_region_history",
        raw_customers=[make_customer(), make_customer(None)],
        customer_feed=feed,
    )
    assert_rows(history_df, [("c", *version) for version in versions])


def test_quarantine_lists_all_validation_errors_in_order(run):
    missing_row = ("NA", "", None, "NaN", "N/A", "null")
    blank_row = (" ",) * 6
    parse_errors = ["bad_amount", "bad_date", "bad_status"]
    dimensions = {
        "raw_customers": [make_customer()] * 2,
        "raw_products": [("1", "Mug", None, None)] * 2,
    }
    expected = [
        (*missing_row, ["no_order_id", "no_customer_id", "no_product", *parse_errors])
    ]
    expected += [
        (*blank_row, ["unknown_customer", "unknown_product", *parse_errors])
    ] * 2
    assert_rows(
        run(
            "quarantine_orders",
            raw_orders=[make_order(), missing_row, blank_row, blank_row],
            **dimensions
        ),
        expected,
    )


def test_product_is_dormant_after_90_days(run):
    products = [
        ("1", "Mug", None, "4"),
        ("2", "Mug", None, "5"),
        ("3", "Rug", None, "0"),
        ("4", "Jug", None, "ask"),
    ]
    orders = [
        make_order(day="2024-10-03"),
        make_order(amount="15", day="?"),
        make_order(product="Rug", day="2024-10-02"),
    ]
    expected = [
        ("Mug", 5.0, 2, 25.0, 12.5, 2.5, date(2024, 10, 3), False),
        ("Rug", 0.0, 1, 10.0, 10.0, None, date(2024, 10, 2), True),
        ("Jug", None, 0, 0.0, None, None, None, True),
    ]
    assert_rows(
        run(
            "catalog_performance",
            raw_products=products,
            raw_orders=[*orders, make_order(product="Other")],
        ),
        expected,
    )


def test_frequent_itemsets_require_min_support_of_ten_buyers(run):
    buyer_counts = {"Mug": 20, "Rug": 10, "Jug": 9, "Unlisted": 25}
    orders = [
        make_order(buyer=str(n), product=product)
        for product, count in buyer_counts.items()
        for n in range(count)
    ]
    products = [("1", product, None, None) for product in ("Mug", "Rug", "Jug")]
    itemsets_df = run(
        "frequent_product_sets", raw_products=products, raw_orders=orders * 2
    )
    assert_rows(itemsets_df, [(["Mug", "Rug"], 2, 10, 0.5)])


def test_mistyped_customer_ids_are_matched(run):
    orders = [make_order(buyer=raw_id) for raw_id in ("7", "7.0", "7.0", " 7", "70")]
    matched_df = run(
        "match_unknown_customers", raw_customers=[make_customer("7")], raw_orders=orders
    )
    assert_rows(
        matched_df, [("7.0", 2, 20.0, "7"), (" 7", 1, 10.0, "7"), ("70", 1, 10.0, None)]
    )


def test_order_feed_handles_tied_duplicate_and_late_messages(run):
    feed = [
        (5, at(24, -1), *make_order(amount="?")),
        (4, at(24, -1), *make_order(status="refund")),
        (6, at(24), *make_order(None, day="2025-02-01")),
        (7, at(24), *make_order(None, "NA", day="soon", status="lost")),
    ]
    export = {
        "raw_orders": [make_order(amount="3"), make_order(amount="4")],
        "raw_products": [("1", "Mug", "Cups", "1")] * 2,
    }
    assert_rows(
        run("stream_monthly_revenue", order_feed=feed, **export),
        [("2025-01", 7.0), ("2025-02", 20.0)],
    )

    late_messages = [feed[0], (9, at(1, -1), *make_order(status="pending"))]
    cleaned_df = run("stream_clean_orders", order_feed=late_messages).select(
        "message_id", "amount"
    )
    assert_rows(cleaned_df, [(4, 10.0), (5, 3.5), (6, 10.0), (9, 10.0)])
    current_df = run("stream_current_orders").select(
        "message_id", "status", "first_sent_at", "num_messages"
    )
    assert_rows(
        current_df, [(5, "completed", at(1, -1), 3), (6, "completed", at(24), 1)]
    )
    daily_sales = [
        (DAY, "Cups", 7.0, 3.5, 2),
        (DAY + timedelta(1), "Cups", 20.0, 10.0, 0),
    ]
    assert_rows(run("stream_daily_category_sales"), daily_sales)
    assert_rows(
        run("stream_quality_monitor"),
        [(DAY, 4, 3, 0, 1, 0, 0), (DAY + timedelta(1), 2, 2, 1, 0, 1, 1)],
    )
    transitions = [
        (None, "pending", 1, None, None),
        ("pending", "refunded", 1, 23, 23),
        ("refunded", "completed", 1, 0, 0),
    ]
    assert_rows(run("order_status_transitions"), transitions)
    assert_rows(
        run(
            "stream_monthly_revenue",
            order_feed=[(1, at(30), *make_order(status="refund"))],
        ),
        [("2025-02", 20.0)],
    )


def test_refund_retracts_spend_and_latest_purchase(run):
    orders = [
        make_order("1", "c", day="2024-10-02"),
        make_order("2", "c"),
        make_order("3", "d", amount="15"),
    ]
    top_customers_df = run(
        "stream_top_customers",
        raw_customers=[make_customer("c"), make_customer("d")],
        raw_orders=orders,
    )
    assert_rows(
        top_customers_df,
        [("c", "Abe", "Bay", 20.0, False), ("d", "Abe", "Bay", 15.0, False)],
    )
    top_customers_df = run(
        "stream_top_customers",
        order_feed=[(1, at(0), *make_order("2", status="refund"))],
    )
    assert_rows(
        top_customers_df,
        [("c", "Abe", "Bay", 10.0, True), ("d", "Abe", "Bay", 15.0, False)],
    )


def test_region_is_dropped_when_its_last_customer_leaves(run):
    updates = [
        make_customer(region="Hill"),
        make_customer(region="Old", day="2020-01-01"),
        make_customer("d", "Hill", email="d@x.test"),
    ]
    feed = [
        (n, at(n), *row)
        for n, row in enumerate([*updates, make_customer(None, "Nowhere")])
    ]
    assert_rows(
        run(
            "stream_regional_customers",
            raw_customers=[make_customer()],
            customer_feed=feed,
        ),
        [("Hill", 2, 1, 1)],
    )


def test_order_is_stalled_strictly_after_168_hours(run):
    pending_messages = [
        (n, at(0), *make_order(str(n), status="pending")) for n in (1, 2)
    ]
    assert_rows(
        run(
            "stream_stalled_orders",
            order_feed=[*pending_messages, (3, at(168), *make_order("1"))],
        ),
        [],
    )
    assert_rows(
        run("stream_stalled_orders", order_feed=[(4, at(168, 1), *make_order(None))]),
        [("2", at(0), None)],
    )
    assert_rows(
        run("stream_stalled_orders", order_feed=[(5, at(200), *make_order("2"))]),
        [("2", at(0), at(200))],
    )
    late_messages = [
        (6, at(0), *make_order("2")),
        (7, at(0, -1), *make_order("1", status="?")),
    ]
    assert_rows(
        run("stream_stalled_orders", order_feed=late_messages),
        [("1", at(0, -1), at(168))],
    )


def test_churn_alert_fires_on_day_91_and_is_retracted_by_late_purchase(run):
    def make_purchase_feed(message_id, buyer, day_offset):
        return [
            (
                message_id,
                at(0),
                *make_order(buyer=buyer, day=str(DAY + timedelta(day_offset))),
            )
        ]

    alert = ("c", DAY, DAY + timedelta(91))
    assert_rows(
        run(
            "stream_churn_alerts",
            raw_orders=[make_order()],
            order_feed=make_purchase_feed(1, None, 90),
        ),
        [],
    )
    assert_rows(
        run("stream_churn_alerts", order_feed=make_purchase_feed(2, None, 91)),
        [(*alert, None)],
    )
    assert_rows(
        run("stream_churn_alerts", order_feed=make_purchase_feed(3, "c", 92)),
        [(*alert, DAY + timedelta(92))],
    )
    assert_rows(
        run("stream_churn_alerts", order_feed=make_purchase_feed(4, "c", 91)), []
    )


def test_signup_orders_window_includes_both_boundaries(run):
    order_times = [
        ("early", at(5, -1)),
        ("first", at(5)),
        ("first", at(9)),
        ("last", at(173)),
        ("late", at(173, 1)),
    ]
    orders = [
        (n, sent_at, *make_order(order_id))
        for n, (order_id, sent_at) in enumerate([*order_times, (None, at(6))])
    ]
    signups = [
        (1, at(5), *make_customer()),
        (2, at(5), *make_customer("d")),
        (3, at(24), *make_customer()),
    ]
    signup_orders_df = run(
        "stream_signup_orders", customer_feed=signups, order_feed=orders
    )
    assert_rows(signup_orders_df, [(1, "c", at(5), 2, at(5)), (2, "d", at(5), 0, None)])
