"""Partition a corpus into shards of nearly equal byte size using histogram sort.

Follows Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (ICPP 1993). Exact cumulative byte counts are
computed for candidate boundaries using only keys and sizes, and the candidates are refined until each splitter is
within tolerance of its target. The documents themselves are then shuffled only once.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.cells import as_column
from ordermill.llm.documents import (
    MEGABYTE,
    pack_rows,
    pack_with_tiebreaker,
    unpack_rows,
    text_or_empty,
)
from ordermill.session import get_shuffle_partitions
from ordermill.sources.tables import write_table
from ordermill.sources.workspace import checkpoint_with_metrics

ROW_OVERHEAD_BYTES = 8
_KEY_BITS, _ID_BITS = 63, 23
_PROBES_PER_SCAN = 2**15


class Splitter(NamedTuple):
    """A range partition boundary, with the exact ``rows`` and ``size`` of all documents below ``key``."""

    key: int
    rows: int
    size: int


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    order_by: str | None = None,
    tolerance: float = 0.005,
    task_bytes: int = 128 * MEGABYTE,
    seed: int = 0,
) -> DataFrame:
    """Return the documents with their ``size``, sorted by ``shard`` and ``slot`` (both consecutive from 0).

    A document's size is the UTF-8 byte length of its text (0 for null) plus 8. Each shard boundary is within
    ``tolerance`` times the mean shard size of its ideal position, or else at the nearest gap between two keys. A large
    shard is sorted by several tasks of about ``task_bytes`` each.

    The sort key is the integer column ``order_by``, such as the ``shuffle_key`` of a mix, with nulls first. It defaults
    to a seeded hash of text and then id, so identical texts and duplicate rows are adjacent and are split across shards
    only where keeping them together would exceed the tolerance.

    Shards may be empty if there are few documents or one is larger than a shard. The three output columns overwrite
    existing columns of the same names. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = _with_sort_key(docs, order_by, seed)
    sizes_df, metrics = checkpoint_with_metrics(
        keyed_df.select("key", "size"), total=F.sum("size")
    )
    total_bytes = metrics["total"] or 0

    tasks_per_shard = max(
        math.ceil(
            max(total_bytes / task_bytes, get_shuffle_partitions(docs.sparkSession))
            / num_shards
        ),
        1,
    )
    num_tasks = num_shards * tasks_per_shard
    # Boundaries within a shard only balance load across tasks, so they can be approximate.
    max_error = {
        True: tolerance * total_bytes / num_shards,
        False: total_bytes / num_tasks / 10,
    }
    targets = (
        [
            (total_bytes * n / num_tasks, max_error[n % tasks_per_shard == 0])
            for n in range(1, num_tasks)
        ]
        if total_bytes
        else []
    )
    splitters = _clamp_splitters(
        [Splitter(0, 0, 0), *find_splitters(sizes_df, targets)], tasks_per_shard
    )

    task = F.col("task")
    assigned_df = keyed_df.withColumn(
        "task",
        _find_floor_index([splitter.key for splitter in splitters], F.col("key")),
    )
    slot_offsets = _long_array_literal(
        [
            splitter.rows - splitters[n - n % tasks_per_shard].rows
            for n, splitter in enumerate(splitters)
        ]
    )
    row_index = (
        F.row_number().over(Window.partitionBy(task).orderBy("key", "order")) - 1
    )
    shard_columns = {
        "shard": F.floor(task / tasks_per_shard).cast("int"),
        "slot": F.get(slot_offsets, task) + row_index,
    }
    return unpack_rows(
        assigned_df.repartitionById(num_tasks, task).withColumns(shard_columns),
        "size",
        "shard",
        "slot",
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, order_by: str | None = None
) -> DataFrame:
    """Write the result of :func:`shard_documents` as Parquet, partitioned by shard, and return the written table."""
    return write_table(
        shard_documents(docs, num_shards, order_by), path, partition_by=["shard"]
    )


def find_splitters(
    sizes_df: DataFrame, targets: list[tuple[float, float]]
) -> list[Splitter]:
    """For each ``(target_bytes, max_error)`` pair, find a splitter with that many bytes below it, within the error.

    ``sizes_df`` has a non-negative ``key`` and a positive ``size``. Each scan builds histograms of the key ranges that
    still have unresolved targets, and narrows each target to one bin of its range. Only the histograms are collected to
    the driver, and their size depends on the number of targets rather than the number of rows.
    """
    resolved: dict[int, Splitter] = {}
    # A pending range covers all keys with the same bits above `shift`. It has a start splitter and unresolved targets.
    shift = _KEY_BITS
    starts = {0: Splitter(0, 0, 0)}
    pending = {0: list(range(len(targets)))}
    while len(resolved) < len(targets):
        bin_shift = max(
            shift - max((_PROBES_PER_SCAN // len(pending)).bit_length() - 1, 2), 0
        )
        histograms = _probe_key_ranges(sizes_df, list(pending), shift, bin_shift)
        prev_pending = pending
        prev_starts = starts
        starts = {}
        pending = defaultdict(list)
        shift = bin_shift
        for prefix, target_ids in prev_pending.items():
            bins = histograms[prefix]
            bounds = [prev_starts[prefix]]
            for key_bin in bins:
                bounds.append(
                    Splitter(
                        key_bin.greatest + 1,
                        bounds[-1].rows + key_bin.rows,
                        bounds[-1].size + key_bin.size,
                    )
                )
            for target_id in target_ids:
                target_bytes, max_error = targets[target_id]
                bin_index = (
                    min(
                        bisect_right(
                            bounds, target_bytes, key=lambda bound: bound.size
                        ),
                        len(bins),
                    )
                    - 1
                )
                nearest = min(
                    bounds[bin_index : bin_index + 2],
                    key=lambda bound: abs(bound.size - target_bytes),
                )
                if (
                    abs(nearest.size - target_bytes) <= max_error
                    or bins[bin_index].least == bins[bin_index].greatest
                ):
                    resolved[target_id] = nearest
                else:
                    starts[bins[bin_index].least >> shift] = bounds[bin_index]
                    pending[bins[bin_index].least >> shift].append(target_id)
    return [resolved[target_id] for target_id in range(len(targets))]


def _with_sort_key(docs: DataFrame, order_by: str | None, seed: int) -> DataFrame:
    """Pack each document into ``row`` and add its ``size`` and non-negative sort ``key``."""
    if order_by:
        packed_df = pack_rows(
            docs,
            "text",
            F.coalesce(as_column(order_by).cast("long"), F.lit(-(2**63))).alias(
                "order"
            ),
        )
        key = F.shiftright("order", 2) + 2**61
    else:
        packed_df = pack_with_tiebreaker(docs, "doc_id", "text").withColumn(
            "order", F.col("doc_id")
        )
        text_bits = F.shiftleft(
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), text_or_empty()), _ID_BITS + 1
            ),
            _ID_BITS,
        )
        key = text_bits + F.xxhash64(F.lit(seed), "doc_id", "mark").bitwiseAND(
            2**_ID_BITS - 1
        )
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    return packed_df.select("row", "order", key.alias("key"), size.alias("size"))


def _probe_key_ranges(
    sizes_df: DataFrame, prefixes: list[int], shift: int, bin_shift: int
) -> dict[int, list]:
    """Return a histogram per key range: the row count, size and min/max key of each non-empty bin, in key order."""
    ranges_df = sizes_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(_long_array_literal(prefixes)).alias("prefix")
    )
    in_range_df = sizes_df.join(
        F.broadcast(ranges_df),
        F.shiftright("key", shift) == F.col("prefix"),
        "left_semi",
    )
    key_bounds = F.min("key").alias("least"), F.max("key").alias("greatest")
    totals = F.count("*").alias("rows"), F.sum("size").alias("size")
    bins_df = in_range_df.groupBy(F.shiftright("key", bin_shift)).agg(
        *key_bounds, *totals
    )
    histograms = defaultdict(list)
    for key_bin in sorted(bins_df.collect()):
        histograms[key_bin.least >> shift].append(key_bin)
    return histograms


def _clamp_splitters(splitters: list[Splitter], tasks_per_shard: int) -> list[Splitter]:
    """Sort the splitters, clamping the approximate ones within each shard to that shard's boundaries."""
    shard_bounds = sorted(splitters[::tasks_per_shard])
    clamped = []
    for offset, lower, upper in zip(
        range(0, len(splitters), tasks_per_shard),
        shard_bounds,
        [*shard_bounds[1:], max(splitters)],
    ):
        clamped += [
            lower,
            *sorted(
                min(max(lower, inner), upper)
                for inner in splitters[offset + 1 : offset + tasks_per_shard]
            ),
        ]
    return clamped


def _find_floor_index(bounds: list[int], key: Column) -> Column:
    """Binary search the sorted bounds for the index of the last one that does not exceed the key."""
    bounds_array = _long_array_literal(bounds)
    strides = F.lit([2**n for n in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds_array, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _long_array_literal(values: list[int]) -> Column:
    """Build a constant array from one JSON string parsed at planning time, much faster than a literal per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
