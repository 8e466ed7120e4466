import math
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ordermill.llm.mixing import mix_sources, poisson_quantile
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, edge_case_rows, table


@pytest.fixture(scope="module")
def docs(spark):
    """Create 20,000 10-byte web documents, 1,000 50-byte book documents and ten 10-byte ones with a null source."""
    source = F.when(F.col("id") < 20_000, "web").when(F.col("id") < 21_000, "books")
    text = F.repeat(F.lit("x"), F.when(source == "books", 49).otherwise(9))
    return spark.range(21_010).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def get_source_sizes(mixed_df) -> dict:
    return dict(mixed_df.groupBy("source").agg(F.sum(F.length("text") + 1)).collect())


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, u)
        for mean in (0.0, 0.01, 1.0, 4.5, 16.0)
        for u in (0.0, 0.1, 0.5, 0.9, 0.999999)
    ]
    df = spark.createDataFrame(cases, "mean double, u double")
    for mean, u, count in df.select(
        "*", poisson_quantile(F.col("mean"), F.col("u"))
    ).collect():
        pmf = (math.exp(-mean) * mean**k / math.factorial(k) for k in range(64))
        assert count == sum(p <= u for p in accumulate(pmf))


def test_poisson_sampling_matches_source_weights(docs):
    mixed_df = mix_sources(
        docs, {"web": 2, "books": 3, None: 1, "absent": 9}, epochs=1.2
    )
    assert get_source_sizes(mixed_df) == pytest.approx(
        {"web": 100_040, "books": 150_060, None: 50_020}, rel=0.06
    )
    copies_by_id = Counter(
        mixed_df.where("source = 'web'").toArrow()["doc_id"].to_pylist()
    )
    counts = [copies_by_id[doc_id] for doc_id in range(20_000)]
    assert (statistics.mean(counts), statistics.variance(counts)) == pytest.approx(
        (0.5, 0.5), rel=0.05
    )
    assert (
        mixed_df.groupBy("doc_id")
        .agg((F.max("copy") + 1 == F.count("*")).alias("whole"))
        .where("NOT whole")
        .isEmpty()
    )


def test_weights_default_to_sqrt_of_size_and_unlisted_sources_are_dropped(docs):
    sizes = get_source_sizes(mix_sources(docs))
    assert sizes["web"] / sizes["books"] == pytest.approx(2, rel=0.08)
    assert set(get_source_sizes(mix_sources(docs, {"books": 1}))) == {"books"}


def test_shuffle_order_is_deterministic_regardless_of_partitioning(docs, as_if_large):
    mixed_table = mix_sources(docs).toArrow()
    keys = mixed_table["shuffle_key"].to_pylist()
    ids = mixed_table["doc_id"].to_pylist()
    assert (
        keys == sorted(keys)
        and abs(statistics.correlation(ids, range(len(ids)))) < 0.03
    )
    assert mix_sources(docs.repartition(5)).toArrow()["doc_id"].to_pylist() == ids
    assert mix_sources(docs, seed=1).toArrow()["doc_id"].to_pylist() != ids


def test_handles_edge_case_rows(spark):
    docs_df = table(
        spark, edge_case_rows(), [*CONFLICTING_COLUMN_NAMES, "rate", "copy"]
    )
    mixed_df = mix_sources(docs_df, exponent=1, epochs=15, annotate=False)
    assert mixed_df.columns == docs_df.columns and set(mixed_df.collect()) == set(
        docs_df.collect()
    )
    assert mix_sources(docs_df).dtypes[-3:] == [
        ("rate", "double"),
        ("copy", "bigint"),
        ("shuffle_key", "bigint"),
    ]
    assert (
        mix_sources(docs_df, {}).isEmpty() and mix_sources(table(spark, [])).isEmpty()
    )
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"web": -1})


def test_duplicate_rows_are_sampled_independently_without_partition_skew(spark):
    docs_df = spark.range(45_000).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "'same' AS text", "'web' AS source"
    )
    duplicates_df = (
        mix_sources(docs_df)
        .withColumn("task", F.spark_partition_id())
        .where("doc_id IS NULL")
    )
    assert dict(duplicates_df.groupBy("task").count().collect()) == pytest.approx(
        dict.fromkeys(range(8), 15_000 / 8), rel=0.1
    )
