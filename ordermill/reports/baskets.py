"""Market basket analysis over each customer's full purchase history.

All customer ids are included, even unknown ones, regardless of basket size. Only catalog products are considered.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.enrich import get_catalog_products
from ordermill.cleaning.orders import filter_completed_orders
from ordermill.operators.cooccurrence import count_cooccurrences
from ordermill.operators.lookup import Lookup
from ordermill.operators.pagerank import pagerank
from ordermill.operators.ranking import top_n_per_group
from ordermill.operators.running import sum_before, with_running_aggregates
from ordermill.session import get_shuffle_partitions
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

MIN_SHARED_BUYERS = 3


def get_customer_product_pairs(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and ``product`` pairs from completed orders of catalog products."""
    customer_products = (
        filter_completed_orders(orders).select("customer_id", "product").dropna()
    )
    return (
        Lookup.of(get_catalog_products(catalog), "product")
        .attach(customer_products, "left_semi")
        .distinct()
    )


def product_affinity(
    customer_products: DataFrame,
    limit: int = 5,
    min_shared_buyers: int = MIN_SHARED_BUYERS,
) -> DataFrame:
    """Return each product's top co-purchased products by shared buyers, with confidence and lift."""
    customer_products, products, adjacency = _build_copurchase_graph(
        customer_products, min_shared_buyers
    )
    # Each adjacency row is sorted best first, so only its first `limit` entries can be in the product's top N.
    candidates = F.arrays_zip(
        F.slice("partners", 1, limit), F.slice("shared", 1, limit)
    )
    pairs = adjacency.select(
        "item", F.inline(candidates).alias("other_item", "shared_buyers")
    )
    top_pairs = top_n_per_group(
        pairs, ["item"], [F.desc("shared_buyers"), "other_item"], limit
    )

    other_products = products.select(
        *(F.col(name).alias(f"other_{name}") for name in products.columns)
    )
    confidence = F.col("shared_buyers") / F.col("buyers")
    total_buyers = customer_products.agg(F.count_distinct("customer_id")).scalar()
    return (
        top_pairs.join(products, "item")
        .join(other_products, "other_item")
        .select(
            "product",
            "position",
            "other_product",
            "shared_buyers",
            confidence.alias("confidence"),
            (confidence * total_buyers / F.col("other_buyers")).alias("lift"),
        )
    )


def product_centrality(
    customer_products: DataFrame, min_shared_buyers: int = MIN_SHARED_BUYERS
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared buyers."""
    _, products, adjacency = _build_copurchase_graph(
        customer_products, min_shared_buyers
    )
    scores = pagerank(products, adjacency.withColumnRenamed("shared", "weights"))
    return products.join(scores, "item").select("product", "num_links", "score")


def frequent_product_sets(
    customer_products: DataFrame, min_support: float = 0.01, min_buyers: int = 10
) -> DataFrame:
    """Find all itemsets of two or more products that meet both the ``min_support`` and ``min_buyers`` thresholds."""
    customer_products = checkpoint_eagerly(customer_products)
    total_buyers = customer_products.select("customer_id").distinct().count()
    min_count = max(min_buyers, math.ceil(Fraction(str(min_support)) * total_buyers))

    # Few products can reach the support threshold, so pruning the rest bounds basket size even for the largest account.
    frequent_products = (
        customer_products.groupBy("product")
        .count()
        .where(F.col("count") >= min_count)
        .select("product")
    )
    baskets = (
        Lookup.of(frequent_products, "product")
        .attach(customer_products, "left_semi")
        .groupBy("customer_id")
    )
    baskets = (
        baskets.agg(F.collect_list("product").alias("items"))
        .where(F.size("items") > 1)
        .select("items")
    )
    baskets, metrics = checkpoint_with_metrics(baskets, baskets=F.count("*"))

    if metrics["baskets"] < min_count:
        itemsets = customer_products.sparkSession.createDataFrame(
            [], "items array<string>, freq long"
        )
    else:
        # FPGrowth uses ceil(minSupport * basket count) as its threshold; subtracting 0.5 makes that exactly min_count.
        adjusted_support = (min_count - 0.5) / metrics["baskets"]
        fp_growth = FPGrowth(
            minSupport=adjusted_support,
            numPartitions=get_shuffle_partitions(customer_products.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.where(F.size("items") > 1).select(
        F.sort_array("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("num_buyers"),
        (F.col("freq") / total_buyers).alias("support"),
    )


def _build_copurchase_graph(
    customer_products: DataFrame, min_shared_buyers: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the checkpointed input, the products with ``buyers`` and a name-ordered ``item`` index, and adjacency lists."""
    customer_products, metrics = checkpoint_with_metrics(
        customer_products, rows=F.count("*")
    )
    products = customer_products.groupBy("product").agg(F.count("*").alias("buyers"))
    products = Lookup.of(
        with_running_aggregates(products, [], ["product"], item=sum_before(F.lit(1))),
        "product",
    )
    basket_items = (
        products.select("item")
        .attach(customer_products, "inner")
        .select(F.col("customer_id").alias("group"), "item")
    )
    return (
        customer_products,
        products.table,
        count_cooccurrences(
            basket_items, products.table.count(), metrics["rows"], min_shared_buyers
        ),
    )
