import zlib
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.boosted_trees import BoostingParams, fit_forest
from ordermill.llm.quality_classifier import score_quality, compute_text_statistics
from tests.llm.corpus import make_labels_df, edge_case_rows, prose, table


def test_forest_learns_feature_interaction_and_predictions_match_tree_traversal():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    forest = fit_forest(features[:2000], labels[:2000], BoostingParams(feature_share=1))
    scores = forest.predict(features[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.97

    for row, score in zip(features[2000:2020], scores):
        log_odds = forest.base
        for feature, threshold, value in zip(
            forest.feature, forest.threshold, forest.value
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (1 if row[feature[node]] <= threshold[node] else 2)
            log_odds += value[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_computes_statistics_for_short_text():
    actual = compute_text_statistics("Go go go 1.\n\nGo go go 1.\n$")
    expected = {
        "words_per_line": 3,
        "capitals": 2 / 12,
        "stuttered_words": 2 / 9,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert set(compute_text_statistics("").values()) == {0}


def test_held_out_accuracy(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir).join(
        queries.read(spark, sample_dir, "labels"), "doc_id", "left"
    )
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )
    training_ids = {
        row.doc_id
        for row in queries.QUALITY.training_labels(spark, sample_dir).collect()
    }
    assert training_ids == {
        row.doc_id for row in rows if row.quality is not None and not row.held_out
    }


def test_handles_edge_case_rows(spark):
    texts = [
        prose(seed).upper() if seed % 2 else prose(seed) for seed in range(100, 200)
    ]
    rows = [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(texts, start=100)
    ] + edge_case_rows()
    labels_df = make_labels_df(spark, [None] * 100 + [1, 0] * 40)
    scored = score_quality(table(spark, rows), labels_df.union(labels_df)).collect()
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and len({r.score for r in scored if r.doc_id in (5, 6)}) == 1
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scored
        if row.doc_id in range(180, 200)
    )


def test_handles_empty_labels_and_empty_documents(spark):
    assert {
        row.score
        for row in score_quality(
            table(spark, edge_case_rows()), make_labels_df(spark, [])
        ).collect()
    } == {0.5}
    assert score_quality(table(spark, []), make_labels_df(spark, [1, 0])).count() == 0
