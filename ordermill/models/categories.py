"""Classify products into categories based on the words in their names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import cells
from ordermill.models.holdout import Tested
from ordermill.operators.lookup import Lookup
from ordermill.operators.ranking import top_n_per_group
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

NUM_FOLDS = 10
_SMOOTHING = 1.0
_WORD_PATTERN = r"(?U)\w+"
# Sentinel token added to every name, so that its counts equal the category sizes.
_PRIOR_TOKEN = ""


def classify_products(orders: DataFrame, catalog: DataFrame) -> Tested:
    """Return a naive Bayes ``predicted_category``, and any known category, for each product in the catalog or orders.

    Labelled names are split into cross-validation folds, and each is predicted by a model trained on the other folds,
    so the reported accuracy is out-of-sample. Names that differ only in case or padding share a fold. If only one name
    is labelled, it gets no prediction.
    """
    names = _ensure_multiple_folds(
        checkpoint_eagerly(_prepare_product_names(orders, catalog))
    )
    known_category = F.col("known_category")
    tokens = names.select(
        "product",
        "fold",
        known_category.alias("category"),
        F.explode("words").alias("word"),
    )
    counts = checkpoint_eagerly(_count_out_of_fold(tokens.dropna(subset="category")))
    category_share = F.col("count") / F.sum("count").over(Window.partitionBy("fold"))
    priors = counts.where(F.col("word") == _PRIOR_TOKEN).select(
        "fold", "category", category_share.alias("prior")
    )

    scored_tokens = Lookup.of(
        _compute_word_log_likelihoods(counts, priors), "fold", "word"
    ).attach(tokens.drop("category"), "inner")
    scores = scored_tokens.groupBy("product", "category").agg(
        F.round(F.sum("evidence"), 9).alias("score")
    )
    predictions = top_n_per_group(scores, ["product"], [F.desc("score"), "category"], 1)

    majority_class = (
        priors.where(F.col("fold") == NUM_FOLDS)
        .orderBy(F.desc("prior"), "category")
        .first()
    )
    result, metrics = checkpoint_with_metrics(
        names.join(predictions, "product", "left").select(
            "product", known_category, F.col("category").alias("predicted_category")
        ),
        accuracy=F.avg((known_category == F.col("predicted_category")).cast("int")),
    )
    return Tested(
        result,
        {
            **metrics,
            "accuracy_of_commonest_category": (
                majority_class.prior if majority_class else None
            ),
        },
    )


def _prepare_product_names(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct product name with its ``known_category``, ``words`` and ``fold``."""
    catalog_names = catalog.select(F.col("product_name").alias("product"), "category")
    names = catalog_names.unionByName(
        orders.select("product"), allowMissingColumns=True
    ).dropna(subset="product")
    names = names.groupBy("product").agg(F.min("category").alias("known_category"))
    normalized_name = cells.normalize_text("product")
    # Unlabelled names go in an extra fold, whose model is trained on all labelled names.
    fold = F.when(
        F.col("known_category").isNotNull(),
        F.pmod(F.hash(normalized_name), F.lit(NUM_FOLDS)),
    ).otherwise(NUM_FOLDS)
    words = F.array_union(
        F.regexp_extract_all(normalized_name, F.lit(_WORD_PATTERN), 0),
        F.lit([_PRIOR_TOKEN]),
    )
    return names.withColumns({"fold": fold, "words": words})


def _ensure_multiple_folds(names: DataFrame) -> DataFrame:
    """If all labelled names share a fold, leaving no training data for it, move the first name to the next fold."""
    fold = F.col("fold")
    first_product, is_single_fold = (
        names.where(fold < NUM_FOLDS)
        .agg(F.min("product"), F.min(fold) == F.max(fold))
        .first()
    )
    reassigned_fold = F.when(
        F.col("product") == first_product, (fold + 1) % NUM_FOLDS
    ).otherwise(fold)
    return names.withColumn("fold", reassigned_fold) if is_single_fold else names


def _compute_word_log_likelihoods(counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each word's contribution to a category's log-probability.

    A word penalizes all categories it never occurs in equally, so only observed word-category pairs need a row.
    """
    prior = F.col("prior")
    word_log_likelihood = F.log1p(F.col("count") / (_SMOOTHING * prior))
    evidence = F.when(F.col("word") == _PRIOR_TOKEN, F.log(prior)).otherwise(
        word_log_likelihood
    )
    return counts.join(priors, ["fold", "category"]).select(
        "fold", "word", "category", evidence.alias("evidence")
    )


def _count_out_of_fold(tokens: DataFrame) -> DataFrame:
    """For each ``fold``, count the names in the other folds by ``word`` and ``category``."""
    out_of_fold_counts = F.array(
        *(F.count_if(F.col("fold") != held_out) for held_out in range(NUM_FOLDS + 1))
    )
    counts = tokens.groupBy("word", "category").agg(out_of_fold_counts.alias("outside"))
    return counts.select(
        "word", "category", F.posexplode("outside").alias("fold", "count")
    ).where(F.col("count") > 0)
