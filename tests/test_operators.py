"""Test the generic operators against brute force, using random rows with hot keys, nulls and duplicates."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.operators import cooccurrence
from ordermill.operators.components import connected_components
from ordermill.operators.edit_distance import fuzzy_join, fuzzy_self_join
from ordermill.operators.fixed_effects import fit_period_effects
from ordermill.operators.lookup import HotKeys, Lookup
from ordermill.operators.medians import (
    compute_exact_medians,
    impute_median,
    value_counts,
)
from ordermill.operators.pagerank import pagerank
from ordermill.operators.running import (
    as_of_join,
    max_before,
    min_after,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from ordermill.operators.sampling import stratified_sample
from ordermill.operators.series import align_metrics
from tests import brute_force
from tests.support import assert_rows, rows_of, settings


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(spark, chance, either_size, how):
    facts = [
        (
            chance.choice(["hot", "hot", None, "unknown", str(chance.randrange(50))]),
            n % 3,
        )
        for n in range(2000)
    ]
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "c"),
        *((str(n), "d") for n in range(30)),
    ]
    matches = {
        key: [value for lookup_key, value in lookup_rows if lookup_key == key]
        for key, _ in facts
    }
    expected = {
        "left": [
            (*fact, value) for fact in facts for value in matches[fact[0]] or [None]
        ],
        "inner": [(*fact, value) for fact in facts for value in matches[fact[0]]],
        "left_semi": [fact for fact in facts if matches[fact[0]]],
        "left_anti": [fact for fact in facts if not matches[fact[0]]],
    }
    lookup = Lookup.of(
        spark.createDataFrame(lookup_rows, "key string, value string"), "key"
    )
    assert_rows(
        lookup.attach(spark.createDataFrame(facts, "key string, n int"), how),
        expected[how],
    )


@pytest.mark.parametrize("input_partitions, identical", [(1, False), (256, True)])
def test_large_lookup_keeps_partitions_below_twice_median_size(
    spark, as_if_large, input_partitions, identical
):
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, -1).otherwise(F.col("id"))
    detail = F.lit(0) if identical else F.col("id")
    facts_df = spark.range(0, 120_000, numPartitions=input_partitions).select(
        key.alias("key"), detail.alias("detail")
    )
    lookup = Lookup.of(
        spark.range(-1, 1000).select(
            F.col("id").alias("key"), F.lit("x").alias("value")
        ),
        "key",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        joined_df = lookup.attach(facts_df).withColumn("task", F.spark_partition_id())
        partition_sizes = Counter(joined_df.toArrow()["task"].to_pylist()).values()
    assert len(partition_sizes) == 64 and max(partition_sizes) < 2 * statistics.median(
        partition_sizes
    )


def test_single_sample_detects_hot_keys_for_multiple_joins(spark):
    df = spark.range(80_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS a", "if(id % 3 = 0, null, string(id)) AS b"
    )
    hot_keys = HotKeys(df, ["a"], ["b"])
    assert [row.a for row in hot_keys.salts(["a"]).collect()] == [-1]
    assert [row.b for row in hot_keys.salts(["b"]).collect()] == [None]


@pytest.mark.parametrize("bins", [4, 2**18])
def test_medians_are_exact_for_closely_spaced_values(spark, chance, bins):
    groups = {
        "one": [3.0],
        "two": [-5.01, 5.02],
        "copies": [7.0] * 40 + [9.0] * 40,
        "crowded": [1000 + chance.randrange(500) * 1e-9 for _ in range(300)],
        "adjacent": [1.0, np.nextafter(1.0, 2).item(), np.nextafter(1.0, 0).item()],
        "vast": [-1e300, -1e-300, 0.0, 1e-300, 1e300, 1.5e308, 1.7e308],
        None: [chance.gauss(0, 50) for _ in range(201)],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    counts_df = value_counts(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    actual = {
        key: (median, size)
        for key, median, size in compute_exact_medians(
            counts_df, ["key"], bins
        ).table.collect()
    }
    assert actual == {
        key: (pytest.approx(statistics.median(xs), rel=1e-13, abs=0), len(xs))
        for key, xs in groups.items()
    }
    assert (actual["two"][0], actual["adjacent"][0]) == (0.005, 1.0)


def test_imputation_falls_back_to_global_median(spark):
    rows = [
        ("a", 10.0),
        ("a", None),
        ("a", 30.0),
        ("b", None),
        (None, 100.0),
        (None, None),
    ]
    imputed_df = impute_median(
        spark.createDataFrame(rows, "group string, x double"), "x", by="group"
    )
    assert_rows(
        imputed_df,
        [
            ("a", 10.0),
            ("a", 20.0),
            ("a", 30.0),
            ("b", 30.0),
            (None, 100.0),
            (None, 30.0),
        ],
    )


def test_running_aggregates_carry_across_partitions(spark, chance, either_size):
    rows = [
        (
            chance.choice(["hot"] * 6 + [None, "a", "z"]),
            ts,
            chance.choice([None, *range(99)]),
        )
        for ts in range(600)
    ]
    expected = []
    for key, ts, value in rows:
        preceding = [
            x
            for other_key, other_ts, x in rows
            if other_key == key and other_ts < ts and x is not None
        ]
        following = [
            x
            for other_key, other_ts, x in rows
            if other_key == key and other_ts > ts and x is not None
        ]
        expected.append(
            (
                key,
                ts,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    df = spark.createDataFrame(rows, "key string, at int, x int")
    assert_rows(
        with_running_aggregates(
            df, ["key"], ["at"], s=sum_before("x"), g=max_before("x"), l=min_after("x")
        ),
        expected,
    )


def test_row_numbering_avoids_single_partition(spark, as_if_large):
    ranked_df = with_row_number(spark.range(5000), [F.desc("id")])
    assert_rows(ranked_df, [(i, 5000 - i) for i in range(5000)])
    assert largest_partition_fraction(ranked_df.where(F.col("position") > 0)) < 0.2


def test_as_of_join(spark, either_size):
    versions = [
        ("a", None, "first"),
        ("a", 5, None),
        ("a", 9, "third"),
        ("b", 5, "only"),
    ]
    facts = [
        ("a", 4),
        ("a", 5),
        ("a", 9),
        ("a", 9),
        ("b", 4),
        ("b", 6),
        ("c", 1),
        (None, 1),
    ]
    joined_df = as_of_join(
        spark.createDataFrame(facts, "key string, at int"),
        spark.createDataFrame(versions, "key string, since int, value string"),
        ["key"],
        at="at",
        valid_from="since",
    )
    expected_values = ["first", None, "third", "third", None, "only", None, None]
    assert_rows(
        joined_df, [(*fact, value) for fact, value in zip(facts, expected_values)]
    )


def test_aligned_metrics_cover_every_key(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 9)], "key string, n int"
    )
    right_df = spark.createDataFrame([("b", 0.5), ("c", 1.5)], "key string, x double")
    assert_rows(
        align_metrics([left_df, right_df], "key"),
        [("a", 1, 0.0), ("b", 2, 0.5), ("c", 0, 1.5)],
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_joins_find_all_pairs_within_max_edits(spark, chance, max_edits):
    def mutate(text):
        pos = chance.randrange(len(text) + 1)
        return (
            text[:pos]
            + chance.choice(["", "a", "🌿"])
            + text[pos + chance.randrange(2) :]
        )

    originals = [
        "".join(chance.choices("abcé🌿", k=length))
        for length in (0, 1, 2, 3, 5, 6, 7, 11, 12, 13, 25, 40)
    ]
    texts = sorted(
        {
            text
            for original in originals
            for _ in range(14)
            for text in (mutate(original), mutate(mutate(original)))
        }
    )
    candidates = [
        (a, b) for a in texts for b in texts if abs(len(a) - len(b)) <= max_edits
    ]
    expected = [
        (a, b, distance)
        for a, b in candidates
        if (distance := brute_force.edit_distance(a, b)) <= max_edits
    ]

    df = spark.createDataFrame([(text,) for text in texts * 2], "text string")
    assert_rows(fuzzy_join(df, df, max_edits), expected)
    assert_rows(
        fuzzy_self_join(df, max_edits),
        [(a, b, d) for a, b, d in expected if (len(a), a) > (len(b), b)],
    )


def test_fuzzy_self_join_does_not_truncate_long_strings(spark):
    prefix = "note " * 20_000
    df = spark.createDataFrame(
        [(prefix + suffix,) for suffix in ("ab", "ac", "xyz")], "text string"
    )
    assert_rows(fuzzy_self_join(df, 1), [(prefix + "ac", prefix + "ab", 1)])


def test_connected_components_on_chains_hubs_and_random_edges(
    spark, chance, either_size
):
    shuffled_nodes = chance.sample(range(1000, 1100), 100)
    edges = [
        *itertools.pairwise(range(700)),
        *itertools.pairwise(shuffled_nodes),
        *((2500, n) for n in range(2000, 2400)),
    ]
    edges += [
        (chance.randrange(3000, 3200), chance.randrange(3200, 3400)) for _ in range(200)
    ] * 2
    components_df = connected_components(
        spark.createDataFrame([*edges, (9, 9), (9999, 9999)], "node int, other int")
    )
    assert_rows(components_df, brute_force.components(edges).items())


def test_cooccurrence_counts_across_blocks_and_shards(spark, chance):
    num_items = 2 * cooccurrence.BLOCK_SIZE + 10
    items = [
        0,
        cooccurrence.BLOCK_SIZE - 1,
        cooccurrence.BLOCK_SIZE,
        num_items - 1,
        *chance.sample(range(1, 1000), 20),
        *range(1500, 1520),
    ]
    baskets = [items] + [
        chance.sample(items, chance.randrange(1, 9)) for _ in range(150)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )

    members_df = spark.createDataFrame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "group int, item long",
    )
    adjacency_rows = cooccurrence.count_cooccurrences(
        members_df, num_items, num_members=20_000_000, at_least=3
    ).collect()
    actual = [
        ((row.item, neighbor), count)
        for row in adjacency_rows
        for neighbor, count in zip(row.partners, row.shared)
    ]
    assert sorted(actual) == sorted(
        (pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    for row in adjacency_rows:
        sort_keys = [
            (-count, neighbor) for neighbor, count in zip(row.partners, row.shared)
        ]
        assert sort_keys == sorted(sort_keys)


def test_pagerank_matches_brute_force(spark, chance):
    weights = np.zeros((16, 16), dtype=int)
    # A dense cluster, a star whose scores would oscillate under plain power iteration, and two isolated nodes.
    for src, dst in [
        *itertools.combinations(range(9), 2),
        (9, 10),
        (9, 11),
        (9, 12),
        (12, 13),
    ]:
        weights[src, dst] = weights[dst, src] = chance.randrange(1, 40)
    adjacency_rows = [
        (item, np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for item, row in enumerate(weights)
        if row.any()
    ]
    ranked_df = pagerank(
        spark.range(16).toDF("item"),
        spark.createDataFrame(
            adjacency_rows, "item long, partners array<long>, weights array<long>"
        ),
    )
    assert_rows(
        ranked_df,
        zip(
            range(16),
            np.count_nonzero(weights, axis=1).tolist(),
            brute_force.pagerank(weights).tolist(),
        ),
    )


def test_period_effects_match_dummy_variable_regression(spark, chance):
    rows = [
        (chance.randrange(25), chance.choice([3, 4, 6, 9]), chance.random())
        for _ in range(120)
    ]
    design_matrix = [
        [unit == u for u in range(25)] + [period == p for p in (4, 6, 9)]
        for unit, period, _ in rows
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, dtype=float), [value for *_, value in rows], rcond=None
    )[0]
    rows += [(98, 5, 1.0), (98, 7, 2.0), (99, 12, 1.0)]
    expected_effects = {3: 0.0, **dict(zip((4, 6, 9), coefficients[-3:].tolist()))}

    effects_df = fit_period_effects(
        spark.createDataFrame(rows, "unit int, period int, value double"), ["unit"]
    )
    assert_rows(
        effects_df,
        [
            (period, n, expected_effects.get(period))
            for period, n in Counter(row[1] for row in rows).items()
        ],
    )


def test_stratified_sample_has_exact_size_is_deterministic_and_respects_frequency_weights(
    spark, either_size
):
    rows = [("big", n, 1) for n in range(3000)] + [
        ("big", None, 27_000),
        ("small", 1, 2),
        ("small", 1, 1),
    ]
    df = spark.createDataFrame(rows, "stratum string, value int, copies long")

    def draw_sample(input_df, seed=0):
        return rows_of(
            stratified_sample(
                input_df, "stratum", lambda size: F.ceil(size / 10), "copies", seed
            )
        )

    sample = draw_sample(df)
    assert Counter((stratum, num_rows) for stratum, _, num_rows in sample) == {
        ("big", 30_000): 3000,
        ("small", 3): 1,
    }
    unit_weight_values = [
        value for stratum, value, _ in sample if stratum == "big" and value is not None
    ]
    assert (
        len(unit_weight_values)
        == len(set(unit_weight_values))
        == pytest.approx(300, abs=70)
    )
    assert draw_sample(df.repartition(5)) == sample != draw_sample(df, seed=1)


def test_stratified_sample_is_unchanged_when_prefilter_keeps_too_few_rows(
    spark, monkeypatch
):
    df = spark.range(500).withColumn("stratum", F.col("id") % 2)
    expected = rows_of(stratified_sample(df, "stratum", lambda size: size / 5))
    monkeypatch.setattr("ordermill.operators.sampling._MARGIN", -3)
    assert_rows(stratified_sample(df, "stratum", lambda size: size / 5), expected)
