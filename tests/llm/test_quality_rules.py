import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.documents import select_with_identity
from ordermill.llm.quality_rules import apply_quality_rules, compute_text_counts
from ordermill.llm.robust import RobustEstimator, chi_square_quantile
from ordermill.sources.workspace import checkpoint_eagerly
from tests.llm.corpus import make_documents_df, edge_case_rows, prose, table
from tests.support import assert_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "a", "\n", "\n", " ", "\r", "#", "🙂", "\u00a0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)), None, None)
        for doc_id in range(100, 500)
    ] + edge_case_rows()
    # Enough distinct trigrams to cause collisions in the 32-bit key used for the initial sort.
    rows.append((20, " ".join(map(str, range(200_000))), None, None))
    counts_df = compute_text_counts(select_with_identity(table(spark, rows))).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows(
        counts_df,
        [(doc_id, *reference_counts(text or "")) for doc_id, text, *_ in rows],
    )


def test_query_keeps_prose_and_rejects_low_quality_text(
    spark, sample_dir, sample_texts
):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: reference_counts(text) for doc_id, text in sample_texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    quality_by_id = dict(
        queries.read(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in rows
            if quality_by_id.get(row.doc_id) == label and not row.base_failed
        ]
        assert np.mean(is_correct) > 0.97


def test_thresholds_edge_case_rows_and_per_source_baseline(spark):
    def make_symbol_heavy_text(seed):
        return prose(seed).replace(" ", "** ")

    def make_repetitive_text(num_repeats, num_other_words):
        return " ".join(["again"] * num_repeats + [prose(1, num_other_words)])

    rows = [(doc_id, prose(doc_id), "en", "web") for doc_id in range(100, 160)]
    rows += [
        (doc_id, make_symbol_heavy_text(doc_id), "en", "markup")
        for doc_id in range(200, 240)
    ]
    rows += [
        (doc_id, make_symbol_heavy_text(0), "en", "web") for doc_id in range(300, 500)
    ]
    boundary_texts = [
        prose(1, 49),
        prose(1, 50),
        make_repetitive_text(50, 50),
        make_repetitive_text(51, 50),
    ]
    rows += [
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate(boundary_texts, start=20)
    ] + edge_case_rows()
    results = apply_quality_rules(table(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    assert {row.doc_id for row in results if row.base_failed} == {
        20,
        23,
        1,
        2,
        3,
        10,
        11,
        2**40,
    }
    kept_ids = {row.doc_id for row in results if row.kept}
    assert kept_ids - {22} == {
        *range(100, 160),
        *range(200, 240),
        21,
        None,
        5,
        6,
        7,
        -9,
    }


def test_distinct_texts_with_equal_counts_all_contribute_to_baseline(spark):
    def make_shuffled_text(seed):
        words = prose(seed % 10).split()
        return " ".join(random.Random(seed).sample(words, len(words)))

    # Synthetic low-quality texts: 10% of the corpus, but most of its distinct count vectors.
    low_quality_texts = [prose(seed).replace(" ", "** ") for seed in range(40)]
    results = apply_quality_rules(
        make_documents_df(
            spark, [*map(make_shuffled_text, range(360)), *low_quality_texts]
        )
    ).collect()
    assert not any(row.base_failed for row in results)
    assert {row.doc_id for row in results if row.kept} == set(range(360))


def test_estimator_is_robust_to_20_percent_outliers(spark, as_if_large):
    rng = np.random.default_rng(0)
    covariance = np.array([[100, 90], [90, 100]])
    inliers = rng.multivariate_normal([0, 0], covariance, 4000)
    # These are multivariate outliers: neither coordinate is extreme on its own.
    points = np.concatenate(
        [inliers, rng.normal([18, -18], 1, (1000, 2)), inliers + 500]
    )
    points_df = checkpoint_eagerly(
        spark.createDataFrame(
            pa.table([np.arange(9000) // 5000, *points.T], names=["group", "x0", "x1"])
        )
    )
    estimator = RobustEstimator(dimensions=2)
    fits = estimator.fit(points_df)
    for fit in fits.table.collect():
        cholesky_factor = np.array([[fit.l0_0, 0], [fit.l1_0, fit.l1_1]])
        assert (fit.m0, fit.m1) == pytest.approx([500 * fit.group] * 2, abs=1)
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            covariance, rel=0.15
        )
    distances_df = estimator.with_distance(fits.attach(points_df))
    assert (
        1000
        <= distances_df.where(f"distance2 > {chi_square_quantile(0.999, 2)}").count()
        < 1020
    )


def test_chi_square_quantiles():
    quantiles = [chi_square_quantile(0.95, dof) for dof in (1, 2, 5)]
    assert quantiles == pytest.approx([3.8415, 5.9915, 11.0705], 1e-4)
