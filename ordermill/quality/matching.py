"""Fuzzy matching and entity resolution for product and customer records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.cleaning.enrich import get_catalog_products
from ordermill.cleaning.orders import completed_amount
from ordermill.functions import money
from ordermill.functions.cells import normalize_text, is_email, strip
from ordermill.operators.components import connected_components
from ordermill.operators.edit_distance import fuzzy_join, fuzzy_self_join
from ordermill.operators.lookup import Lookup
from ordermill.operators.ranking import top_n_per_group
from ordermill.session import get_shuffle_partitions
from ordermill.sources.workspace import checkpoint_eagerly

_ACCOUNTS_PER_BATCH = 200


def match_unlisted_products(
    orders: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest catalog name within ``max_edits``, if any, for each ordered product not in the catalog.

    Names are trimmed and lowercased before comparison. Ties are broken by ascending catalog name.
    """
    catalog_products = get_catalog_products(catalog)
    order_counts = (
        orders.dropna(subset="product")
        .groupBy("product")
        .agg(F.count("*").alias("num_rows"))
    )
    unlisted = checkpoint_eagerly(
        order_counts.join(catalog_products, "product", "left_anti").withColumn(
            "text", normalize_text("product")
        )
    )
    catalog_names = checkpoint_eagerly(
        catalog_products.groupBy(normalize_text("product").alias("other")).agg(
            F.min("product").alias("suggested_name")
        )
    )

    matches = fuzzy_join(
        unlisted.select("text"),
        catalog_names.select(F.col("other").alias("text")),
        max_edits,
    )
    best_matches = top_n_per_group(
        matches.join(catalog_names, "other"),
        ["text"],
        ["distance", "suggested_name"],
        1,
    )
    return unlisted.join(best_matches, "text", "left").select(
        "product", "num_rows", "suggested_name", "distance"
    )


def match_unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Suggest a known customer id, if any, for each id in ``orders`` that is missing from ``customers``.

    Spreadsheets pad ids and turn ``7`` into ``7.0``, so ids are compared after stripping whitespace and any ``.0``
    suffix. Ties are broken by ascending id.
    """
    known_ids = checkpoint_eagerly(customers.select("customer_id").dropna())
    order_totals = orders.dropna(subset="customer_id").groupBy("customer_id")
    order_totals = order_totals.agg(
        F.count("*").alias("num_rows"),
        money.total(completed_amount()).alias("completed_revenue"),
    )
    normalized_id = F.regexp_replace(strip("customer_id"), r"\.0+\z", "").alias("bare")
    suggestions = (
        known_ids.groupBy(normalized_id)
        .agg(F.min("customer_id").alias("suggested_id"))
        .where(F.col("bare") != "")
    )
    return (
        order_totals.join(known_ids, "customer_id", "left_anti")
        .select("*", normalized_id)
        .join(suggestions, "bare", "left")
        .drop("bare")
    )


def find_near_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find pairs of accounts in the same region whose lowercased names have an edit distance of at most 1.

    Matching runs once per distinct name. Accounts with the same name are hashed into batches of bounded size, and
    batch pairs are distributed across partitions, so a very common name does not skew the output onto one task.
    """
    name_keys = ["region", "text"]
    valid_customers = customers.dropna(subset=["customer_id", "name", "region"])
    accounts = checkpoint_eagerly(
        valid_customers.select(
            "customer_id", "email", "region", F.lower("name").alias("text")
        )
    )
    name_counts = checkpoint_eagerly(accounts.groupBy(*name_keys).count())
    hot_names = Lookup.of(
        name_counts.where(F.col("count") > _ACCOUNTS_PER_BATCH), *name_keys
    )
    num_batches = F.ceil(F.coalesce("count", F.lit(1)) / _ACCOUNTS_PER_BATCH)
    batches = hot_names.attach(accounts).groupBy(
        *name_keys, F.pmod(F.xxhash64("customer_id"), num_batches).alias("batch")
    )
    batches = batches.agg(
        F.collect_list(F.struct("customer_id", "email")).alias("accounts")
    )

    def join_account_batches(df: DataFrame) -> DataFrame:
        exploded = hot_names.attach(df).withColumn(
            "batch", F.explode(F.sequence(F.lit(0), num_batches - 1))
        )
        return exploded.drop("count").join(batches, [*name_keys, "batch"])

    exact_matches = name_counts.where(F.col("count") > 1).select(
        *name_keys, F.col("text").alias("other"), F.lit(0).alias("distance")
    )
    left_batches = join_account_batches(
        fuzzy_self_join(name_counts, 1, within=["region"]).unionByName(exact_matches)
    )
    left_batches = left_batches.repartition(
        get_shuffle_partitions(customers.sparkSession), *name_keys, "other", "batch"
    )
    swapped_cols = F.col("other").alias("text"), F.col("accounts").alias(
        "other_accounts"
    )
    batch_pairs = join_account_batches(
        left_batches.select("region", "distance", *swapped_cols)
    )

    pairs = batch_pairs.withColumn("a", F.explode("accounts")).withColumn(
        "b", F.explode("other_accounts")
    )
    ids = F.col("a.customer_id"), F.col("b.customer_id")
    return pairs.where((F.col("distance") > 0) | (ids[0] < ids[1])).select(
        F.least(*ids).alias("customer_id_a"),
        F.greatest(*ids).alias("customer_id_b"),
        "region",
        "distance",
        F.coalesce(F.col("a.email") == F.col("b.email"), F.lit(False)).alias(
            "same_email"
        ),
    )


def resolve_identities(standardized_customers: DataFrame) -> DataFrame:
    """Group customer ids that are linked, directly or transitively, by shared email addresses.

    Expects all standardised rows, including superseded ones. Each account is linked only to the smallest customer id
    with the same address, so the edge count grows linearly with the number of accounts sharing it.
    """
    accounts = checkpoint_eagerly(
        standardized_customers.select("customer_id", "email").dropna(
            subset="customer_id"
        )
    )
    valid_emails = accounts.where(is_email("email", require_dot=True))
    id_bounds = valid_emails.groupBy("email").agg(
        F.min("customer_id").alias("other"), F.max("customer_id").alias("last")
    )
    shared_emails = Lookup.of(
        id_bounds.where(F.col("other") < F.col("last")).drop("last"), "email"
    )
    edges = shared_emails.attach(valid_emails, "inner").select(
        F.col("customer_id").alias("node"), "other"
    )

    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = Lookup.of(
        components.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id"
    )
    all_customers = (
        accounts.select("customer_id")
        .distinct()
        .join(group_sizes.attach(components), "customer_id", "left")
    )
    return all_customers.withColumn(
        "group_id", F.coalesce("group_id", "customer_id")
    ).fillna({"group_size": 1})
