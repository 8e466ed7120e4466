"""Tests for the physical plan properties that keep the main reports fast on large inputs."""

import re

import pytest

from ordermill.cleaning.enrich import enrich_orders
from ordermill.registry import QUERIES
from ordermill.reports import churn, customers, products, revenue
from ordermill.shop import Shop
from tests.support import track_rows_read, settings

JVM_HUGE_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return Shop(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_orders_are_cleaned_and_enriched_without_a_shuffle(shop, plan_of):
    plan = plan_of(enrich_orders(shop.orders, shop.customers, shop.catalog))
    assert "Exchange hashpartitioning" not in plan and plan.count("FileScan") == 1


def test_lookup_above_broadcast_threshold_uses_salted_join(shop, plan_of, as_if_large):
    assert re.search(
        r"SortMergeJoin .*customer_id.*_salt",
        plan_of(shop.regions.attach(shop.parsed_orders)),
    )


def test_imputation_above_broadcast_threshold_shuffles_only_null_amounts(
    shop, plan_of, as_if_large
):
    non_null_branch, null_branch = plan_of(
        shop.medians.apply(shop.parsed_orders)
    ).split("SortMergeJoin")
    assert (
        "Filter isnotnull(amount" in non_null_branch
        and "Exchange" not in non_null_branch
    )
    assert "Filter isnull(amount" in null_branch


def test_report_uses_partial_aggregation_and_column_pruning(shop, plan_of):
    plan = plan_of(revenue.category_performance(shop.sales), "formatted")
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan
    assert "order_date" not in plan


def test_duplicate_customers_are_dropped_before_the_shuffle(shop, plan_of):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plan_of(shop.customers),
    )


def test_global_rankings_avoid_unpartitioned_windows(shop, plan_of):
    spend_df = customers.customer_spend(shop.sales, shop.customers)
    for report_df in (
        customers.revenue_concentration(spend_df),
        churn.rolling_active_customers(shop.orders),
    ):
        plan = plan_of(report_df)
        assert "Window" in plan and not re.search(
            r"Window.*\n.*Sort.*\n.*Exchange SinglePartition", plan
        )


def test_scans_stay_in_jit_compilable_jvm_code(spark, shop, plan_of):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for report_df in (
            enrich_orders(shop.orders, shop.customers, shop.catalog),
            revenue.monthly_revenue(shop.sales),
            revenue.revenue_cube(shop.sales, shop.regions),
            products.top_products_by_category(shop.sales),
            churn.recent_orders(shop.orders),
            churn.sessionize_purchases(shop.orders),
        ):
            assert not re.search(
                "Python|CartesianProduct|NestedLoop", plan_of(report_df)
            )
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(report_df, "codegen")
            )
            assert max(map(int, method_sizes)) < JVM_HUGE_METHOD_LIMIT


@pytest.mark.parametrize(
    "name, broadcasts, scans",
    [("enrich_orders", False, 4), ("learned_amount_imputation", False, 3)],
)
def test_queries_avoid_redundant_order_scans(
    spark, data_root, tmp_path, request, name, broadcasts, scans
):
    shop = Shop(spark, str(data_root / "sf0.01"))
    if not broadcasts:
        request.getfixturevalue("as_if_large")
    with track_rows_read(spark, tmp_path) as get_rows_read:
        QUERIES[name](spark, shop.data_dir).toArrow()
    assert get_rows_read() // shop.table("raw_orders").count() == scans
