import math
from unittest import mock

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries, top_k
from ordermill.llm.top_k import quantise, top_k_search
from tests.support import assert_rows, assert_matches_arrow_table


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.withColumns(
        {name: F.lit("mine") for name in ("score", "cell", "rank", "distance")}
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(map(math.prod, zip(query, x))), vec_id)
            for vec_id, x in candidate_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return results


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_matches_arrow_table(queries.nearest_embeddings(spark, sample_dir), expected)


def make_clustered_embeddings() -> list[tuple]:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return list(
        enumerate(
            (centres.repeat(150, axis=0) + rng.normal(size=(1800, 8)) * 4)
            .astype(int)
            .tolist()
        )
    )


def test_per_cell_bounds_do_not_prune_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_SCORES_AT_ONCE", 1)
    rows = make_clustered_embeddings()
    assert_rows(
        top_k_search(vectors(spark, rows[::9]), vectors(spark, rows), k=4),
        brute_force_top_k(rows[::9], rows, 4),
    )


def test_clustered_search_is_exact_and_prunes_candidates(spark):
    rows = make_clustered_embeddings()
    with mock.patch.object(
        top_k, "plan_routes", wraps=top_k.plan_routes
    ) as plan_routes_spy:
        result_df = top_k_search(
            vectors(spark, rows[::9]), vectors(spark, rows), k=4, block_rows=40
        )
    assert_rows(result_df, brute_force_top_k(rows[::9], rows, 4))
    routes = top_k.plan_routes(*plan_routes_spy.call_args.args)
    assert len(routes.cells) > 2 and routes.num_candidates.mean() < 0.6 * len(rows)


@pytest.mark.parametrize("scale", [1, 2**27 + 1])
def test_handles_ties_zero_vectors_unequal_lengths_and_many_duplicates(spark, scale):
    rng = np.random.default_rng(2)
    random_vectors = [
        (rng.integers(-3, 4, rng.integers(0, 4)) * scale).tolist() for _ in range(200)
    ]
    rows = list(
        enumerate([[0, 0, 0], *random_vectors, *[[scale, 2 * scale, -scale]] * 150])
    )
    result_df = top_k_search(
        vectors(spark, rows[::3]), vectors(spark, rows), k=5, block_rows=25
    )
    assert_rows(result_df, brute_force_top_k(rows[::3], rows, 5))


def test_handles_invalid_rows_duplicates_and_fewer_candidates_than_k(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (3, None),
        (4, [1.0, None]),
    ]
    rows += [(5, [math.nan, 1.0]), (6, [1.0, -math.inf])]
    quantised_df = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert_rows(
        top_k_search(quantised_df, quantised_df, k=5),
        [(1, 1, 2, 128 * 256 - 256), (2, 1, 1, 128 * 256 - 256)],
    )
    assert_rows(top_k_search(quantised_df, vectors(spark, []), k=5), [])


def test_raises_on_score_overflow(spark):
    large_values_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k_search(large_values_df, large_values_df, k=1)
