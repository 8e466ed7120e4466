"""Exact top-k inner product search, implemented as a Voronoi kNN join.

The join follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (VLDB 2012). Its bounds
require a distance metric, so all vectors are first projected onto a common sphere: each candidate gets an extra
component that pads it to the maximum norm, and each query is scaled to that norm. A smaller distance then means a
higher score. Floating-point distances are used only for pruning, with a margin; scores and ranks are exact integers.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import (
    split_by_budget,
    sample_by_hash,
    map_column,
    lengths_to_offsets,
)
from ordermill.operators.ranking import top_n_per_group
from ordermill.session import get_shuffle_partitions
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

# Limits the number of collected cell summaries, and limits the broadcast routing table to MAX_PIVOTS ** 2 rows.
MAX_PIVOTS = 1024
# Well above the rounding error of any distance on the unit sphere.
_MARGIN = 1e-5
_SCORES_AT_ONCE = 2**21
_MAX_SPLIT_FACTOR = 16
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(
    vectors: DataFrame, column: str = "embedding", scale: int = 256
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component x quantised to floor(scale * x).

    A null or non-finite component becomes null, which excludes its vector from searches.
    """

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x * scale))

    return vectors.select(
        "vec_id",
        F.transform(F.col(column).cast("array<double>"), quantise_component).alias(
            "vector"
        ),
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 32_768
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Duplicate ids keep their
    maximum vector, and short vectors are zero-padded. If either input is empty, so is the result. Raises
    ``OverflowError`` if a score might not fit in 64 bits.

    Each query group receives only the candidates that its bounds cannot prune, and per-cell bounds then prune further.
    A task processes about ``block_rows`` rows of each side at a time, so a skewed cell is spread over many tasks.
    Uniformly distributed high-dimensional vectors cannot be pruned, so all pairs are scored.
    """
    spark = queries.sparkSession
    (queries, query_stats), (candidates, candidate_stats) = _filter_valid_vectors(
        queries
    ), _filter_valid_vectors(candidates)
    if not query_stats["rows"] or not candidate_stats["rows"]:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if query_stats["length"] * candidate_stats["length"] >= 2.0**62:
        raise OverflowError(
            "The vectors are too long for their inner products to fit 64 bits"
        )

    projection = _UnitSphereProjection(
        max(query_stats["width"], candidate_stats["width"]),
        candidate_stats["length"] or 1.0,
    )
    sample_df = sample_by_hash(
        candidates,
        "vec_id",
        min(MAX_PIVOTS, math.isqrt(candidate_stats["rows"])),
        out_of=candidate_stats["rows"],
    )
    pivots = np.unique(
        projection.candidates(sample_df.toArrow()["vector"].combine_chunks()), axis=0
    )
    queries = _assign_cells(queries, projection.queries, pivots)
    candidates = _assign_cells(candidates, projection.candidates, pivots)

    # Use k + 1 because a query's own row may be among its nearest neighbours.
    plan = plan_routes(
        pivots,
        _summarize_cells(queries, pivots, 1),
        _summarize_cells(candidates, pivots, k + 1),
        block_rows,
    )
    tiles = _cogroup_tiles(queries, candidates, plan, block_rows)

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            query_block, candidate_block, plan, projection.width, k + 1
        )

    hits_df = tiles.applyInArrow(search_tile, _HITS_SCHEMA).where("query_id != vec_id")
    top_k_df = top_n_per_group(
        hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, rank="rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class CellSummary:
    """Per-cell statistics: the row count, the maximum distance to the pivot, and the smallest distances to it."""

    rows: np.ndarray
    radius: np.ndarray
    nearest: np.ndarray


@dataclass(frozen=True)
class RoutingPlan:
    """The query ``cells`` of each group, with its query count and an upper bound on its candidate count.

    Queries in cell ``q`` need the candidates in cell ``c`` that are at least ``least_distance[q, c]`` from their pivot.
    """

    cells: list[np.ndarray]
    least_distance: np.ndarray
    num_queries: np.ndarray
    num_candidates: np.ndarray


def plan_routes(
    pivots: np.ndarray, asked: CellSummary, offered: CellSummary, block_rows: int
) -> RoutingPlan:
    """Group neighbouring query cells and prune each group's candidates using the triangle inequality.

    ``asked`` summarises the query cells and ``offered`` the candidate cells.
    """
    pivot_distances = _pairwise_distances(pivots, pivots)
    k = offered.nearest.shape[1]
    # Every query in a cell has at least k candidates within `search_radius`, so none farther away can be in its top k.
    kth_distance = [
        np.partition((row[:, None] + offered.nearest).ravel(), k - 1)[k - 1]
        for row in pivot_distances
    ]
    search_radius = asked.radius + kth_distance + _MARGIN
    lower_bounds = pivot_distances - (asked.radius + search_radius)[:, None]
    # A candidate is no closer to the query's pivot than to its own, so it lies beyond their bisecting hyperplane.
    lower_bounds[
        (pivot_distances / 2 > (asked.radius + search_radius)[:, None])
        | (lower_bounds > offered.radius)
        | (offered.rows == 0)
    ] = np.inf

    cell_order = _order_by_nearest_neighbour(
        np.flatnonzero(asked.rows), pivot_distances
    )
    cell_groups = [
        cell_order[start:stop]
        for start, stop in split_by_budget(asked.rows[cell_order], block_rows)
    ]
    num_candidates = np.array(
        [
            offered.rows[(lower_bounds[cells] < np.inf).any(axis=0)].sum()
            for cells in cell_groups
        ]
    )
    num_queries = np.array([asked.rows[cells].sum() for cells in cell_groups])
    return RoutingPlan(cell_groups, lower_bounds, num_queries, num_candidates)


@dataclass(frozen=True)
class _UnitSphereProjection:
    """Projects vectors of up to ``width`` components onto the unit sphere; ``length`` is the maximum candidate norm."""

    width: int
    length: float

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_matrix(vectors, self.width) / self.length
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def queries(self, vectors: pa.Array) -> np.ndarray:
        padded = _to_matrix(vectors, self.width + 1).astype(float)
        return padded / np.maximum(np.linalg.norm(padded, axis=1, keepdims=True), 1)


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    deduped_df = (
        vectors.where(~F.exists("vector", F.isnull))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    metric_exprs = {
        "rows": F.count("*"),
        "width": F.max(F.size("vector")),
        "length": F.max("length"),
    }
    checkpointed_df, metrics = checkpoint_with_metrics(
        deduped_df.withColumn("length", norm), **metric_exprs
    )
    return checkpointed_df.drop("length"), metrics


def _assign_cells(vectors: DataFrame, place, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot's ``cell`` and the ``distance`` to it, after projecting each vector with ``place``."""

    def assign_batch(batch: pa.Array) -> list:
        distances = _pairwise_distances(place(batch), pivots)
        return [batch, distances.argmin(axis=1), distances.min(axis=1)]

    return checkpoint_eagerly(
        map_column(
            vectors,
            "vector",
            lambda: assign_batch,
            "vector array<long>, cell int, distance double",
        )
    )


def _summarize_cells(vectors: DataFrame, pivots: np.ndarray, k: int) -> CellSummary:
    stats_df = vectors.groupBy("cell").agg(F.count("*"), F.max("distance"))
    nearest_df = top_n_per_group(
        vectors.select("cell", "distance"), ["cell"], ["distance"], k
    )
    nearest_df = nearest_df.groupBy("cell").agg(F.collect_list("distance"))
    summary = CellSummary(
        np.zeros(len(pivots), int),
        np.zeros(len(pivots)),
        np.full((len(pivots), k), np.inf),
    )
    for cell, num_rows, radius, nearest in stats_df.join(nearest_df, "cell").collect():
        (
            summary.rows[cell],
            summary.radius[cell],
            summary.nearest[cell, : len(nearest)],
        ) = (num_rows, radius, nearest)
    return summary


def _order_by_nearest_neighbour(
    cells: np.ndarray, pivot_distances: np.ndarray
) -> np.ndarray:
    """Order the cells greedily, following each with the nearest unvisited cell."""
    ordered, unvisited = [cells[0]], list(cells[1:])
    while unvisited:
        ordered.append(unvisited.pop(pivot_distances[ordered[-1], unvisited].argmin()))
    return np.array(ordered)


def _cogroup_tiles(
    queries: DataFrame, candidates: DataFrame, plan: RoutingPlan, block_rows: int
):
    """Cogroup every block of a group's queries with every block of the candidates routed to that group."""
    spark = queries.sparkSession
    num_tasks = get_shuffle_partitions(spark)
    query_blocks = np.maximum(np.round(plan.num_queries / block_rows), 1).astype(int)
    # Smaller blocks improve parallelism, but each emits its own hits for every query, so enforce a minimum size.
    block_sizes = np.clip(
        plan.num_candidates * query_blocks.sum() / num_tasks,
        block_rows / _MAX_SPLIT_FACTOR,
        block_rows,
    )
    candidate_blocks = np.ceil(plan.num_candidates / block_sizes).astype(int)
    tile_offsets = lengths_to_offsets(query_blocks * candidate_blocks)[:-1]

    def broadcast_table(**columns: np.ndarray) -> DataFrame:
        return F.broadcast(spark.createDataFrame(pa.table(columns)))

    group_ids = np.arange(len(plan.cells))
    groups_df = broadcast_table(
        group=group_ids,
        first_tile=tile_offsets,
        query_blocks=query_blocks,
        candidate_blocks=candidate_blocks,
    )
    cell_groups_df = broadcast_table(
        cell=np.concatenate(plan.cells),
        group=group_ids.repeat(list(map(len, plan.cells))),
    )
    lower_bounds = np.array(
        [plan.least_distance[cells].min(axis=0) for cells in plan.cells]
    )
    group, cell = np.nonzero(lower_bounds < np.inf)
    routes_df = broadcast_table(
        cell=cell, group=group, least_distance=lower_bounds[group, cell]
    )

    def partition_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        df = df.join(groups_df, "group").withColumn(
            block_col, F.pmod(F.hash("vec_id"), F.col(f"{block_col}s"))
        )
        df = df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)),
        )
        tile = F.expr("first_tile + query_block * candidate_blocks + candidate_block")
        task = (tile % num_tasks).cast("int")
        df = df.select(
            task.alias("task"),
            tile.alias("tile"),
            "vec_id",
            "vector",
            "cell",
            "distance",
        )
        return df.repartitionById(num_tasks, "task").groupBy("task", "tile")

    routed_candidates_df = candidates.join(routes_df, "cell").where(
        "distance >= least_distance"
    )
    grouped_queries = partition_by_tile(
        queries.join(cell_groups_df, "cell"), "query_block", "candidate_block"
    )
    return grouped_queries.cogroup(
        partition_by_tile(routed_candidates_df, "candidate_block", "query_block")
    )


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, plan: RoutingPlan, width: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` hits, scoring batches of neighbouring queries against their unpruned candidates."""
    cell_positions = pc.index_in(
        queries["cell"], pa.array(np.concatenate(plan.cells), pa.int32())
    )
    queries, candidates = queries.take(
        pc.sort_indices(cell_positions)
    ), candidates.sort_by("vec_id")
    query_matrix, candidate_matrix = (
        _to_matrix(side["vector"].combine_chunks(), width)
        for side in (queries, candidates)
    )
    query_ids, query_cells = (queries[name].to_numpy() for name in ("vec_id", "cell"))
    vec_ids, cells, distances = (
        candidates[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )
    # Matrix multiplication is much faster on doubles than on integers, and exact while all partial sums are < 2 ** 53.
    if (
        width
        * int(np.abs(query_matrix).max(initial=0))
        * int(np.abs(candidate_matrix).max(initial=0))
        < 2**53
    ):
        query_matrix = query_matrix.astype(float)
        candidate_matrix = candidate_matrix.astype(float)

    hits = [np.empty((3, 0), np.int64)]
    for start, stop in split_by_budget(
        np.full(len(query_matrix), len(candidate_matrix)), _SCORES_AT_ONCE
    ):
        candidate_mask = (
            distances
            >= plan.least_distance[np.unique(query_cells[start:stop])].min(axis=0)[
                cells
            ]
        )
        scores = (
            query_matrix[start:stop]
            @ (
                candidate_matrix
                if candidate_mask.all()
                else candidate_matrix[candidate_mask]
            ).T
        )
        row, column = np.nonzero(_top_k_mask(scores, k))
        hits.append(
            np.array(
                [
                    query_ids[start + row],
                    vec_ids[candidate_mask][column],
                    scores[row, column].astype(np.int64),
                ]
            )
        )
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
