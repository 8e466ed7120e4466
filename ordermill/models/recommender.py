"""Recommend products that a buyer has not purchased yet.

A buyer is modelled as choosing a category by personal preference, then a product within it by overall popularity.
Preferences are the buyer's category shares, shrunk towards the global shares by a Dirichlet prior whose strength is
estimated from the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.orders import purchases
from ordermill.models.holdout import Tested, with_days_before_cutoff
from ordermill.operators.lookup import Lookup
from ordermill.operators.ranking import top_n_per_group
from ordermill.operators.running import sum_before, with_running_aggregates
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

# Key of the overall bestseller list. It is a missing-value marker, so it cannot collide with a category name.
_OVERALL_LIST_KEY = "N/A"
_UNCATEGORISED_LIST_KEY = ""


def recommend_products(orders: DataFrame, catalog: DataFrame, limit: int = 5) -> Tested:
    """Return the top ``limit`` new products per buyer as of the cutoff, flagging later purchases as a ``hit``.

    The model's ranking equals the popularity ranking within a category, and across all categories a buyer has never
    purchased from. The exact top products are therefore among the first unpurchased entries on the bestseller lists of
    the buyer's own categories and on the overall list, so no other buyer-product pair needs to be scored.
    """
    history = purchases(orders).groupBy("customer_id", "product")
    history = with_days_before_cutoff(
        history.agg(
            F.min("order_date").alias("first"), F.max("order_date").alias("last")
        ),
        "last",
    )
    test_df = history.where(F.col("age") < 0).select(
        "customer_id", "product", F.lit(True).alias("hit")
    )
    train_df = history.where(F.col("age") + F.datediff("last", "first") >= 0).select(
        "customer_id", "product"
    )

    bestsellers = _build_bestseller_lists(train_df, catalog)
    profiles = checkpoint_eagerly(_build_buyer_profiles(train_df, bestsellers, limit))
    prior_strength = _estimate_prior_strength(
        profiles.where(F.col("list") != _OVERALL_LIST_KEY)
    )

    # A product can appear on two lists. The aggregation that deduplicates it also attaches the test set's hit label.
    candidates = (
        _generate_candidates(profiles, bestsellers, prior_strength)
        .unionByName(test_df, allowMissingColumns=True)
        .groupBy("customer_id", "product")
        .agg(*(F.max(name).alias(name) for name in ("score", "bestseller", "hit")))
        .dropna(subset="score")
        .fillna({"hit": False})
    )
    bestseller_hits = F.count_if(F.col("bestseller") & F.col("hit"))
    candidates, baseline_metrics = checkpoint_with_metrics(
        candidates, hits_of_bestsellers=bestseller_hits
    )
    top_candidates = top_n_per_group(
        candidates, ["customer_id"], [F.desc("score"), "product"], limit
    )
    recommendations, metrics = checkpoint_with_metrics(
        top_candidates.select("customer_id", "position", "product", "hit"),
        hits=F.count_if("hit"),
    )
    return Tested(
        recommendations,
        {**metrics, **baseline_metrics, "prior_strength": prior_strength},
    )


def _build_bestseller_lists(train_df: DataFrame, catalog: DataFrame) -> Lookup:
    """Rank products on the overall and per-category ``list`` (zero-based ``place``), adding the category ``share``."""
    category = F.coalesce(F.min("category"), F.lit(_UNCATEGORISED_LIST_KEY)).alias(
        "category"
    )
    categories = catalog.groupBy(F.col("product_name").alias("product")).agg(category)
    products = (
        train_df.groupBy("product")
        .agg(F.count("*").alias("buyers"))
        .join(categories, "product")
    )
    products, metrics = checkpoint_with_metrics(products, purchases=F.sum("buyers"))
    shares = products.groupBy("category").agg(
        (F.sum("buyers") / (metrics["purchases"] or 1)).alias("share")
    )
    entries = products.join(shares, "category").withColumn(
        "list", F.explode(F.array("category", F.lit(_OVERALL_LIST_KEY)))
    )
    ranked_df = with_running_aggregates(
        entries, ["list"], [F.desc("buyers"), "product"], place=sum_before(F.lit(1))
    )
    return Lookup.of(
        ranked_df.withColumn("place", F.col("place").cast("int")).drop("category"),
        "product",
    )


def _build_buyer_profiles(
    train_df: DataFrame, bestsellers: Lookup, limit: int
) -> DataFrame:
    """Per buyer and list, count the products ``bought`` and find the first ``limit`` unpurchased ranks (``free``)."""
    # Each collected rank is a distinct product, so the array is bounded by the catalog size, not the order volume.
    purchased_df = (
        bestsellers.select("list", "place", "share")
        .attach(train_df, "inner")
        .groupBy("customer_id", "list")
    )
    purchased_df = purchased_df.agg(
        F.collect_list("place").alias("places"), F.max("share").alias("share")
    )
    unpurchased_ranks = F.slice(
        F.array_except(F.sequence(F.lit(0), F.size("places") + limit - 1), "places"),
        1,
        limit,
    )
    return purchased_df.select(
        "customer_id",
        "list",
        "share",
        F.size("places").alias("bought"),
        unpurchased_ranks.alias("free"),
    )


def _generate_candidates(
    profiles: DataFrame, bestsellers: Lookup, prior_strength: float
) -> DataFrame:
    """Score the products at each buyer's unpurchased ranks, flagging those that come from the overall list."""
    candidate_ranks = profiles.select(
        "customer_id", "list", "bought", F.explode("free").alias("place")
    )
    is_bestseller = F.col("list") == _OVERALL_LIST_KEY
    affinity = prior_strength + F.when(is_bestseller, 0).otherwise(
        F.col("bought") / F.col("share")
    )
    products = bestsellers.keyed_by("list", "place").attach(candidate_ranks, "inner")
    return products.select(
        "customer_id",
        "product",
        (F.col("buyers") * affinity).alias("score"),
        is_bestseller.alias("bestseller"),
    )


def _estimate_prior_strength(profiles: DataFrame) -> float:
    """Estimate the prior's pseudo-count from how often two purchases by one buyer share a category, versus chance."""
    num_purchases = F.col("bought")
    buyer_rates = profiles.groupBy("customer_id").agg(
        F.try_divide(
            F.sum(num_purchases * (num_purchases - 1.0)),
            F.sum(num_purchases) * (F.sum(num_purchases) - 1.0),
        ).alias("alike"),
        (F.sum(num_purchases * F.col("share")) / F.sum(num_purchases)).alias("chance"),
    )
    observed_rate, expected_rate = (
        buyer_rates.dropna().agg(F.avg("alike"), F.avg("chance")).first()
    )
    if observed_rate is None:
        return 1.0
    return round(
        max((1 - observed_rate) / max(observed_rate - expected_rate, 1e-3), 0.1), 3
    )
