import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.sharding import find_splitters, shard_documents, write_shards
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, edge_case_rows, table
from tests.support import assert_rows


def shard_sizes(rows) -> dict[int, int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_query_assigns_all_documents_to_balanced_shards(
    spark, sample_dir, sample_texts
):
    rows = queries.shard_assignments(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(24), sum(sizes.values()) / 24),
        abs=max(r.size for r in rows),
    )


def test_splits_large_duplicate_group_and_keeps_small_groups_together(spark):
    id_col = F.col("id")
    text = F.when(id_col < 10_000, "the same").otherwise(
        F.repeat(F.floor(id_col / 4).cast("string"), 2)
    )
    docs_df = spark.range(30_000).select(id_col.alias("doc_id"), text.alias("text"))
    rows = shard_documents(
        docs_df, num_shards=7, tolerance=0.002, task_bytes=20_000
    ).collect()
    sizes = shard_sizes(rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(7), sum(sizes.values()) / 7), rel=0.004
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "the same"
    ]
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    assert (
        rows
        == shard_documents(
            docs_df.repartition(3), num_shards=7, tolerance=0.002, task_bytes=20_000
        ).collect()
    )


def test_splitters_have_exact_counts_and_snap_to_nearest_key_boundary(spark):
    sizes_df = spark.createDataFrame(
        [(0, 10), (1, 10), (1, 10), (2**40, 100), (2**63 - 2, 10)],
        "key long, size long",
    )
    splitters = find_splitters(sizes_df, [(4, 0), (12, 0), (70, 0), (90, 0), (139, 0)])
    assert [(splitter.rows, splitter.size) for splitter in splitters] == [
        (0, 0),
        (1, 10),
        (3, 30),
        (4, 130),
        (5, 140),
    ]


@pytest.mark.parametrize("num_shards", [1, 24])
def test_handles_edge_case_rows(spark, tmp_path, num_shards):
    written_df = write_shards(
        table(spark, edge_case_rows(), [*CONFLICTING_COLUMN_NAMES, "size", "shard"]),
        str(tmp_path / "shards"),
        num_shards,
    )
    expected = [
        (doc_id, text, "mine", len((text or "").encode()) + 8)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows(written_df.select("doc_id", "text", "key", "size"), expected)
    assert set(shard_sizes(written_df.collect())) <= set(range(num_shards))
    assert shard_documents(table(spark, []), num_shards).isEmpty()


def test_splits_large_group_of_identical_rows(spark):
    docs_df = spark.range(45_000).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "string(doc_id) AS text"
    )
    rows = shard_documents(docs_df, num_shards=9).collect()
    sizes = shard_sizes(rows)
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, docs_df.collect()))
    assert sizes == pytest.approx(
        dict.fromkeys(range(9), sum(sizes.values()) / 9), rel=0.01
    )


def test_shards_follow_order_by_column(spark):
    sort_keys = [None, -(2**63) + 1, *(n**3 for n in range(-500, 500)), 2**63 - 1]
    docs_df = spark.createDataFrame(
        [(7, "same", key) for key in sort_keys[::-1]],
        "doc_id long, text string, key long",
    )
    rows = shard_documents(docs_df, num_shards=4, order_by="key").collect()
    assert [row.key for row in rows] == sort_keys
    assert shard_sizes(rows) == pytest.approx(
        dict.fromkeys(range(4), 12 * len(sort_keys) / 4), rel=0.01
    )
