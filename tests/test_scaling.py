"""Tests that shuffle volume, task memory and input file sizes stay small as tables grow. All data is synthetic."""

import pytest
from pyspark.sql.functions import input_file_name

from ordermill.models.buyers import build_buyer_snapshots
from ordermill.operators.key_filter import split_by_keys
from ordermill.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from ordermill.registry import QUERIES
from ordermill.reports.revenue import revenue_cube
from ordermill.shop import Shop
from ordermill.sources import csv_files
from ordermill.sql_definitions import build_definition_sql
from tests.support import (
    assert_rows,
    assert_matches_arrow_table,
    track_peak_task_memory,
    rows_of,
    track_rows_shuffled,
    run_sql,
    settings,
    write_shop,
)

NUM_ORDERS = 40_000


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Create a shop where every customer orders on 200 days and the feed refunds or corrects one order in forty."""
    days = [f"2024-{month}-{day}" for month in range(1, 11) for day in range(1, 21)]
    orders = [
        (str(n), str(n % 200), "Mug", str(1 + n % 7), days[n // 200], "done")
        for n in range(NUM_ORDERS)
    ]
    feed = [
        (n, 0, *orders[n][:3], "9", days[0], ("refund", "done")[n % 2])
        for n in range(0, 39_000, 39)
    ]
    customers = [(str(n), "Abe", None, "Bay", None) for n in range(200)]
    return write_shop(
        tmp_path_factory.mktemp("shop"),
        raw_orders=orders,
        order_feed=feed,
        raw_customers=customers,
    )


@pytest.fixture
def shuffles_per_order(spark, shop, tmp_path):
    """Verify a query's result with too many updated keys to broadcast, and return the rows shuffled per order."""

    def measure_shuffle(query_name):
        with settings(
            spark,
            {
                BROADCAST_LIMIT_SETTING: "20000",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            with track_rows_shuffled(spark, tmp_path) as rows_shuffled:
                assert_matches_arrow_table(
                    QUERIES[query_name](spark, shop),
                    run_sql(shop, build_definition_sql(query_name)),
                )
        return rows_shuffled() / NUM_ORDERS

    return measure_shuffle


@pytest.mark.parametrize("max_bytes, most_candidates", [(10**6, 2_200), (-1, 20_000)])
def test_key_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, max_bytes, most_candidates
):
    df = spark.range(20_000).selectExpr(
        "string(nullif(id, 0)) AS a", "nullif(id % 3, 0) AS b", "id"
    )
    candidates_df, unmatched_df = split_by_keys(
        df, df.where("id % 10 = 0").drop("id"), 2_000, max_bytes
    )
    assert (
        unmatched_df.where("id % 10 = 0").isEmpty()
        and candidates_df.count() <= most_candidates
    )
    assert_rows(candidates_df.union(unmatched_df), rows_of(df))


def test_key_filter_matches_keys_of_different_types(spark):
    candidates_df, _ = split_by_keys(
        spark.range(9), spark.range(3).selectExpr("int(id) AS id"), 3, 10**6
    )
    assert candidates_df.where("id < 3").count() == 3


def test_large_merge_shuffles_unchanged_orders_only_on_write(shuffles_per_order):
    assert shuffles_per_order("merge_order_updates") < 1.5


def test_revenue_cube_counts_distinct_buyers_within_memory_limit(spark, tmp_path):
    sales_df = spark.range(0, 600_000, 1, 8).selectExpr(
        "string(id) AS order_id",
        "string(id) AS customer_id",
        "date'2024-01-01' AS order_date",
        "'completed' AS status",
        "'Cups' AS category",
        "2D AS amount",
        "1L AS listings",
    )
    region_lookup = Lookup.of(
        spark.range(0).selectExpr("string(id) AS customer_id", "'Bay' AS region"),
        "customer_id",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), track_peak_task_memory(
        spark, tmp_path
    ) as peak_memory:
        cube_df = revenue_cube(sales_df, region_lookup).select(
            "rolled_up", "total_revenue", "num_orders", "num_buyers"
        )
        assert_rows(
            cube_df, [(level, 1_200_000.0, 600_000, 600_000) for level in range(8)]
        )
    assert peak_memory() < 450e6


def test_daily_spend_is_not_reshuffled_on_write(shuffles_per_order):
    assert shuffles_per_order("stream_top_customers") < 5


def rows_per_file(spark, path):
    return sorted(
        row["count"]
        for row in csv_files.load_csv(spark, path)
        .groupBy(input_file_name())
        .count()
        .collect()
    )


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    df = spark.range(0, 250_010, 1, 1).selectExpr(
        "string(id) AS id", "'two\\nlines' AS note"
    )
    csv_files.write_csv(df, tmp_path)
    assert rows_per_file(spark, tmp_path) == [10, 250_000]
    assert df.exceptAll(csv_files.load_csv(spark, tmp_path)).isEmpty()
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        csv_files.write_csv(df.limit(5), tmp_path)
    assert rows_per_file(spark, tmp_path) == [2, 3]


def test_buyer_snapshots_aggregate_per_buyer_not_per_purchase_day(
    spark, shop, tmp_path
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        snapshots_df = build_buyer_snapshots(
            Shop(spark, shop).parsed_orders, lags=(0, 30, 60)
        )
    with track_rows_shuffled(spark, tmp_path) as rows_shuffled:
        assert snapshots_df.toArrow().num_rows == 3 * 200
    assert rows_shuffled() <= NUM_ORDERS
