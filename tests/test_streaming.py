"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries and failure points."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from ordermill.registry import QUERIES
from ordermill.shop import Shop
from ordermill.sql_definitions import build_definition_sql
from ordermill.streaming.orders import CurrentOrders, QualityMonitor
from ordermill.streaming.reports import TopCustomers
from tests.messy_shop import generate_messy_tables
from tests.support import (
    add_rows,
    assert_matches_arrow_table,
    track_rows_read,
    run_sql,
    run_with_commit_failures,
    write_shop,
)

FEEDS = ("order_feed", "customer_feed")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_handles_late_and_duplicate_messages_across_runs_with_failures(
    spark, tmp_path, name
):
    tables = generate_messy_tables(seed=11)
    shop_dir = tmp_path / "shop"
    shop = write_shop(
        shop_dir,
        **{table: rows for table, rows in tables.items() if table not in FEEDS},
    )

    def run_job():
        return QUERIES[name](spark, shop, str(tmp_path / "job"))

    for batch_index in range(3):
        for feed in FEEDS:
            # The last batch is small so that it leaves most keys unchanged.
            add_rows(
                shop_dir,
                feed,
                [tables[feed][:-30:2], tables[feed][1:-30:2], tables[feed][-30:]][
                    batch_index
                ],
            )
        result_df = run_with_commit_failures(run_job) if batch_index == 1 else run_job()
        assert_matches_arrow_table(result_df, run_sql(shop, build_definition_sql(name)))
    assert_matches_arrow_table(run_job(), run_sql(shop, build_definition_sql(name)))


@pytest.mark.parametrize(
    "name", ["stream_top_customers", "stream_regional_customers", "stream_churn_alerts"]
)
def test_recovers_from_failures_while_bootstrapping_from_export(spark, tmp_path, name):
    shop = write_shop(tmp_path / "shop", **generate_messy_tables(seed=12))
    result_df = run_with_commit_failures(
        lambda: QUERIES[name](spark, shop, str(tmp_path / "job"))
    )
    assert_matches_arrow_table(result_df, run_sql(shop, build_definition_sql(name)))


def test_running_job_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    shop = write_shop(tmp_path / "shop")
    original_conf = spark.conf.getAll
    job = QualityMonitor(Shop(spark, shop), str(tmp_path / "job"))
    streaming_query = job.start(processingTime="100 milliseconds")
    try:
        for part in range(2):
            add_rows(
                tmp_path / "shop",
                "order_feed",
                generate_messy_tables()["order_feed"][part::2],
            )
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_arrow_table(
        job.result(), run_sql(shop, build_definition_sql("stream_quality_monitor"))
    )
    assert spark.conf.getAll == original_conf


def test_backlog_is_processed_in_batches_including_files_with_old_mtimes(
    spark, tmp_path
):
    tables = generate_messy_tables()
    shop = write_shop(
        tmp_path / "shop",
        raw_orders=tables["raw_orders"],
        order_feed=tables["order_feed"][::3],
    )
    job = CurrentOrders(Shop(spark, shop, files_per_batch=1), str(tmp_path / "job"))
    job.catch_up()
    for part in (1, 2):
        os.utime(
            add_rows(tmp_path / "shop", "order_feed", tables["order_feed"][part::3]),
            (part, part),
        )
    assert_matches_arrow_table(
        job.catch_up(), run_sql(shop, build_definition_sql("stream_current_orders"))
    )
    assert job.orders.version == 3


@pytest.mark.parametrize(
    "name",
    [
        "top_customers",
        "monthly_revenue",
        "regional_customers",
        "stalled_orders",
        "churn_alerts",
    ],
)
def test_small_batch_reads_few_state_rows_and_skips_export(
    spark, data_root, tmp_path, name
):
    name = f"stream_{name}"
    shop_dir = tmp_path / "shop"
    latest_messages = {}
    shop = write_shop(shop_dir)
    for table in ("raw_orders", "raw_customers", "raw_products"):
        shutil.copyfile(
            data_root / "sf0.1" / f"{table}.parquet",
            shop_dir / f"{table}.parquet" / "all.parquet",
        )
    for feed in FEEDS:
        messages = pq.read_table(data_root / "sf0.1" / f"{feed}.parquet")
        pq.write_table(messages[:-5], shop_dir / f"{feed}.parquet" / "earlier.parquet")
        latest_messages[feed] = messages[-5:]
    QUERIES[name](spark, shop, str(tmp_path / "job"))

    for feed, messages in latest_messages.items():
        pq.write_table(messages, shop_dir / f"{feed}.parquet" / "latest.parquet")
    expected = run_sql(shop, build_definition_sql(name))
    # Corrupt the export so that any attempt to read it fails.
    (shop_dir / "raw_orders.parquet" / "all.parquet").write_bytes(b"PAR1")
    with track_rows_read(spark, tmp_path) as rows_read:
        QUERIES[name](spark, shop, str(tmp_path / "job"))
    assert rows_read() < 20_000
    assert_matches_arrow_table(
        QUERIES[name](spark, shop, str(tmp_path / "job")), expected
    )


def test_lower_ranked_customers_are_promoted_when_top_candidates_are_refunded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(TopCustomers, "kept", 12)
    orders = [
        (str(n), str(n), "Mug", str(100 - n // 2), "2024-12-01", "done")
        for n in range(20)
    ]
    customers = [(str(n), "Abe", None, "Bay", None) for n in range(20)]
    shop = write_shop(tmp_path, raw_orders=orders, raw_customers=customers)
    for refunded_ids in (range(2), range(2, 5)):
        add_rows(
            tmp_path,
            "order_feed",
            [(n, 0, *orders[n][:-1], "refund") for n in refunded_ids],
        )
        result_df = TopCustomers(Shop(spark, shop), str(tmp_path / "job")).catch_up()
        assert_matches_arrow_table(
            result_df, run_sql(shop, build_definition_sql("stream_top_customers"))
        )
