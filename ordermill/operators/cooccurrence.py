"""Count the groups shared by each pair of items, using a tiled sparse matrix product.

A self-join would expand a group of k items into k squared rows. Instead, items are indexed and split into blocks. Each
group is stored as one short array per block, and each task accumulates its shard of the groups into a dense tile of
block-by-block counts. A group produces one row per tile it touches rather than one per pair, and even a group that
contains every item is distributed across all tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

BLOCK_SIZE = 1024
_STRIPE_SIZE = 256
_ENTRIES_PER_TASK = 2_000_000
_LINKS_SCHEMA = "item long, block long, partners array<long>, shared array<long>"


def count_cooccurrences(
    memberships: DataFrame, num_items: int, num_members: int, at_least: int
) -> DataFrame:
    """Return each ``item``, its ``partners`` that co-occur in ``at_least`` or more groups, and the ``shared`` counts.

    ``memberships`` has ``num_members`` distinct (``group``, ``item``) rows, with item IDs in ``[0, num_items)``.
    The result has one row per item and block of partners, with partners sorted by descending count and then by ID.
    """
    group_blocks = memberships.groupBy(
        "group", F.floor(F.col("item") / BLOCK_SIZE).alias("block")
    ).agg(F.collect_list((F.col("item") % BLOCK_SIZE).cast("short")).alias("offsets"))
    tiles = group_blocks.toDF("group", "row_block", "rows").join(
        group_blocks.toDF("group", "block", "columns"), "group"
    )

    num_blocks = max(math.ceil(num_items / BLOCK_SIZE), 1)
    num_shards = max(math.ceil(num_members / num_blocks / _ENTRIES_PER_TASK), 1)
    tiles = tiles.withColumn(
        "share", F.pmod(F.xxhash64("group"), F.lit(num_shards))
    ).drop("group")

    # Counting costs far more than the input size suggests, so assign shards round-robin and avoid partition coalescing.
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    shard_id = (F.col("row_block") * num_blocks + F.col("block")) * num_shards + F.col(
        "share"
    )
    tiles = tiles.withColumn(
        "task", (shard_id % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    partial_counts = tiles.groupBy("row_block", "block", "share", "task").applyInArrow(
        _count_tile, _LINKS_SCHEMA
    )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _merge_stripe(key[0].as_py(), key[1].as_py(), batches, at_least)

    stripes = partial_counts.withColumn(
        "stripe", F.floor(F.col("item") / _STRIPE_SIZE)
    ).groupBy("stripe", "block")
    return stripes.applyInArrow(merge_counts, _LINKS_SCHEMA).drop("block")


def _count_tile(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate a tile's co-occurrence counts for one shard of groups, one matrix row at a time."""
    counts = np.zeros((BLOCK_SIZE, BLOCK_SIZE), dtype=np.int64)
    for batch in batches:
        rows = batch.column("rows")
        columns = batch.column("columns")
        row_items = rows.flatten().to_numpy()
        column_items = columns.flatten().to_numpy()
        sizes = columns.value_lengths().to_numpy().astype(np.int64)
        offsets = np.cumsum(sizes) - sizes

        sort_order = np.argsort(row_items, kind="stable")
        items, item_starts = np.unique(row_items[sort_order], return_index=True)
        for item, groups in zip(
            items,
            np.split(
                rows.value_parent_indices().to_numpy()[sort_order], item_starts[1:]
            ),
        ):
            group_sizes = sizes[groups]
            indices = np.repeat(
                offsets[groups] - (np.cumsum(group_sizes) - group_sizes), group_sizes
            ) + np.arange(group_sizes.sum())
            counts[item] += np.bincount(column_items[indices], minlength=BLOCK_SIZE)
    yield _to_link_batch(
        counts,
        *np.nonzero(counts),
        first_item=key[0].as_py() * BLOCK_SIZE,
        block=key[1].as_py(),
    )


def _merge_stripe(
    stripe: int, block: int, batches: Iterator[pa.RecordBatch], at_least: int
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts for a stripe of tile rows, dropping self-pairs and counts below ``at_least``."""
    first_item = stripe * _STRIPE_SIZE
    first_partner = block * BLOCK_SIZE
    counts = np.zeros((_STRIPE_SIZE, BLOCK_SIZE), dtype=np.int64)
    for batch in batches:
        partners = batch.column("partners")
        rows = (
            batch.column("item").to_numpy()[partners.value_parent_indices().to_numpy()]
            - first_item
        )
        columns = partners.flatten().to_numpy() - first_partner
        np.add.at(
            counts.reshape(-1),
            rows * BLOCK_SIZE + columns,
            batch.column("shared").flatten().to_numpy(),
        )

    rows, columns = np.nonzero(counts >= at_least)
    sort_order = np.lexsort((-counts[rows, columns], rows))
    sort_order = sort_order[(rows + first_item != columns + first_partner)[sort_order]]
    yield _to_link_batch(
        counts, rows[sort_order], columns[sort_order], first_item, block
    )


def _to_link_batch(
    counts: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    first_item: int,
    block: int,
) -> pa.RecordBatch:
    """Convert the selected entries of ``counts`` to one record per matrix row. Entries must be sorted by row."""
    items, item_starts = np.unique(rows, return_index=True)
    offsets = np.append(item_starts, len(rows)).astype(np.int32)
    return pa.record_batch(
        {
            "item": items + first_item,
            "block": np.full(len(items), block, dtype=np.int64),
            "partners": pa.ListArray.from_arrays(offsets, columns + block * BLOCK_SIZE),
            "shared": pa.ListArray.from_arrays(offsets, counts[rows, columns]),
        }
    )
