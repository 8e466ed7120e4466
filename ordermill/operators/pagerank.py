"""Weighted PageRank on an undirected graph."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.lookup import Lookup
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics


def pagerank(
    items_df: DataFrame,
    links_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute ``num_links`` and ``score`` for each ``item``, with a relative error of at most ``tolerance``.

    ``links_df`` is an adjacency list with every link in both directions, as rows of ``item`` and bounded arrays of
    ``partners`` and ``weights``. An isolated item distributes its score evenly across all items.
    """
    links_df = checkpoint_eagerly(links_df)
    degrees = links_df.select("item", _explode_links()).groupBy("item")
    degrees = degrees.agg(
        F.count("*").alias("num_links"), F.sum("weight").alias("strength")
    )
    nodes_df, node_counts = checkpoint_with_metrics(
        items_df.select("item").join(degrees, "item", "left").fillna(0),
        items=F.count("*"),
        isolated=F.count_if(F.col("num_links") == 0),
    )
    # The score every item receives from teleportation and from isolated items. Isolated items receive nothing else.
    base_score = (1 - damping) / (
        (node_counts["items"] - damping * node_counts["isolated"]) or 1
    )

    linked_df = nodes_df.where(F.col("num_links") > 0).select("item", "strength")
    scores_df = _solve_conjugate_gradient(
        linked_df, links_df, damping, tolerance
    ).select("item", (F.col("score") * base_score).alias("score"))
    return (
        nodes_df.select("item", "num_links")
        .join(scores_df, "item", "left")
        .fillna({"score": base_score})
    )


def _solve_conjugate_gradient(
    nodes_df: DataFrame, links_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``score = 1 + damping * received`` by conjugate gradients, with one pass over the links per iteration.

    For an undirected graph the system is symmetric in ``rate = score / strength``, so this converges faster than power
    iteration. The Chronopoulos and Gear (1989) variant computes all of an iteration's inner products in one reduction.
    """
    strength = F.col("strength")
    rate = F.col("rate")
    residual = F.col("residual")
    scaled_residual = residual / strength
    zero = F.lit(0.0)
    state = Lookup.of(
        nodes_df.withColumns(
            {"rate": zero, "residual": F.lit(1.0), "course": zero, "effect": zero}
        ),
        "item",
    )
    state_columns = [name for name in state.table.columns if name != "item"]
    prev_error, step_size = math.inf, 1.0
    while True:
        messages_df = (
            state.select(scaled_residual.alias("step"))
            .attach(links_df, "inner")
            .select("step", _explode_links())
        )
        messages_df = messages_df.select(
            F.col("partner").alias("item"),
            (F.col("step") * F.col("weight")).alias("received"),
        )
        aggregated_df = (
            messages_df.unionByName(state.table, allowMissingColumns=True)
            .groupBy("item")
            .agg(
                *(F.max(name).alias(name) for name in state_columns),
                (F.max(residual) - damping * F.sum("received")).alias("step_effect"),
            )
        )
        inner_products = {
            "error": F.sum(residual * scaled_residual),
            "curvature": F.sum(F.col("step_effect") * scaled_residual),
        }
        state = Lookup.of(
            aggregated_df,
            "item",
            worst=F.zeroifnull(F.max(F.abs(residual))),
            **inner_products,
        )
        if state.measured["worst"] <= tolerance:
            return state.table.select("item", (rate * strength).alias("score"))

        error = state.measured["error"]
        beta = error / prev_error
        prev_error = error
        step_size = error / (state.measured["curvature"] - beta * error / step_size)
        direction = scaled_residual + beta * F.col("course")
        matvec = F.col("step_effect") + beta * F.col("effect")
        state = state.select(
            strength,
            (rate + step_size * direction).alias("rate"),
            (residual - step_size * matvec).alias("residual"),
            direction.alias("course"),
            matvec.alias("effect"),
        )


def _explode_links() -> Column:
    return F.inline(F.arrays_zip("partners", "weights")).alias("partner", "weight")
