"""Tests for versioned tables, the month-partitioned order store and batch merges."""

import random
import re
from unittest import mock

import pytest

from ordermill import schemas
from ordermill.operators.lookup import Lookup
from ordermill.plans import order_store, queries
from ordermill.registry import QUERIES
from ordermill.shop import Shop
from ordermill.sources import filesystem, workspace
from ordermill.sources.stored_table import VersionedTable
from ordermill.sources.tables import SUPERSEDED_DIR, write_table
from ordermill.sql_definitions import build_definition_sql
from tests.messy_shop import generate_messy_tables
from tests.support import (
    assert_rows,
    assert_matches_arrow_table,
    rows_of,
    track_rows_read,
    run_sql,
    settings,
    run_with_commit_failures,
    write_shop,
)

SCHEMA = schemas.schema(key=schemas.STRING, value=schemas.LONG)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("shop"), **generate_messy_tables())


def test_upserts_match_dict_semantics_across_merges_and_reopening(spark, tmp_path):
    rng, expected_states = random.Random(2), [{}]
    for version in range(7):
        table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
        changes = dict.fromkeys(rng.sample(["a", "b", "c", "d", " ", None], 3), version)
        table.upsert(spark.createDataFrame(list(changes.items()), SCHEMA), version)
        retractions = [
            (key, value, -1)
            for key, value in expected_states[-1].items()
            if key in changes
        ]
        assert_rows(
            table.difference(version),
            [(key, version, 1) for key in changes] + retractions,
        )
        expected_states.append({**expected_states[-1], **changes})
        assert_rows(table.read(), expected_states[-1].items())
    assert_rows(table.read(1), expected_states[2].items())
    referenced_files = table.read().inputFiles() + table.read(5).inputFiles()
    assert len(table.superseded()) == 5
    assert not any(
        directory in file
        for directory in table.superseded()
        for file in referenced_files
    )


def test_small_upserts_do_not_scan_or_rewrite_large_table(spark, tmp_path):
    def make_range_df(*bounds):
        return spark.range(*bounds).selectExpr(
            "string(id) AS key", f"{len(bounds)}L AS value"
        )

    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_range_df(200_000), version=0)
    with track_rows_read(spark, tmp_path) as rows_read:
        for version in range(1, 7):
            table.upsert(make_range_df(version, version + 1), version)
        matched_df = table.rows_of(Lookup.of(make_range_df(5, 9), "key"))
        assert_rows(matched_df, [("5", 2), ("6", 2), ("7", 1), ("8", 1)])
    assert rows_read() < 10_000


def test_replayed_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1, 1):
        table.upsert(spark.createDataFrame([("a", version)], SCHEMA), version)
    assert_rows(table.read(), [("a", 0), ("a", 1)])


def test_customer_merge_is_idempotent(spark, shop, tmp_path):
    first_run_df = run_with_commit_failures(
        lambda: queries.merge_customer_updates(spark, shop, str(tmp_path))
    )
    assert_matches_arrow_table(
        first_run_df, run_sql(shop, build_definition_sql("merge_customer_updates"))
    )
    rerun_df = queries.merge_customer_updates(spark, shop, str(tmp_path))
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in rows_of(first_run_df)])


def test_overwrite_month_leaves_other_partitions_unchanged(spark, shop, tmp_path):
    orders_df = Shop(spark, shop).orders
    order_store.write_orders(orders_df, tmp_path)
    assert_matches_arrow_table(
        order_store.read_orders(spark, tmp_path), orders_df.toArrow()
    )

    files_before = set(tmp_path.glob("*/part-*"))
    corrected_df = orders_df.where(
        "order_year_month IS DISTINCT FROM '2024-06' OR status = 'completed'"
    )
    order_store.overwrite_month(corrected_df, tmp_path, "2024-06")
    assert {
        file.parent.name for file in files_before ^ set(tmp_path.glob("*/part-*"))
    } == {"order_year_month=2024-06"}
    assert_matches_arrow_table(
        order_store.read_orders(spark, tmp_path), corrected_df.toArrow()
    )


def test_overwrite_month_prunes_partitions_and_accepts_empty_input(
    spark, shop, tmp_path, capsys
):
    order_store.write_orders(Shop(spark, shop).orders, tmp_path)
    stored_df = order_store.read_orders(spark, tmp_path)
    with mock.patch.object(
        order_store, "replace_partition", lambda df, *_: df.explain("formatted")
    ):
        order_store.overwrite_month(stored_df, tmp_path, "2024-06")
    assert re.search(
        r"PartitionFilters: \[.*order_year_month.*2024-06", capsys.readouterr().out
    )

    other_months = stored_df.where("order_year_month <> '2024-06'").toArrow()
    for month in ("2024-06", None):
        order_store.overwrite_month(stored_df.limit(0), tmp_path, month)
    assert_matches_arrow_table(order_store.read_orders(spark, tmp_path), other_months)


@pytest.mark.parametrize(
    "name", ["store_orders_by_month", "quarantine_orders", "customer_region_history"]
)
def test_job_can_rerun_over_its_own_partially_written_output(
    spark, shop, tmp_path, name
):
    QUERIES[name](spark, shop, str(tmp_path))
    written_files = sorted(tmp_path.rglob("part-*"))
    # Truncate a file to simulate an interrupted write.
    written_files[0].write_bytes(b"PAR1")
    assert_matches_arrow_table(
        QUERIES[name](spark, shop, str(tmp_path)),
        run_sql(shop, build_definition_sql(name)),
    )
    assert {file.name for file in written_files} <= {
        file.name for file in tmp_path.rglob(f"{SUPERSEDED_DIR}/**/part-*")
    }


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(3), tmp_path)
    assert [file.name for file in tmp_path.iterdir()] == ["precious.txt"]


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}):
            assert workspace.new_scratch_path(spark, "x").startswith(str(tmp_path))
            workspace.checkpoint_eagerly(spark.range(3))
            assert list(tmp_path.glob("*/rdd-*"))


def test_landing_context_deletes_only_its_own_temp_tables(spark):
    retained_df = workspace.materialize_as_parquet(spark.range(3), "lasting")
    with workspace.landing(spark) as materialize:
        temp_files = materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(filesystem.exists(spark, file) for file in temp_files)
    assert retained_df.count() == 3
