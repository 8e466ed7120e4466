import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.block_max import BlockMaxIndex
from ordermill.llm.toxicity import STEM_LENGTHS, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    edge_case_rows,
    prose,
    table,
)

# Synthetic insults for testing.
INSULTS = ["zorgl", "blurx", "fwump", "qwarf", "yechh"]


def make_toxic_text(seed: int) -> str:
    return " ".join([prose(seed), *random.Random(seed).choices(INSULTS, k=4)])


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else prose(seed)
        for seed in range(100, 300)
    ]
    return (
        texts,
        make_documents_df(spark, texts),
        make_labels_df(spark, [int(seed % 5 == 0) for seed in range(100, 300)]),
    )


def test_index_returns_exact_top_k_and_skips_postings():
    rng = np.random.default_rng(0)
    # Multiples of 1/8 sum exactly in floating point and produce frequent ties.
    matrix = rng.integers(1, 9, (4000, 30)) / 8 * (rng.random((4000, 30)) < 0.1)
    matrix[np.arange(4000), np.arange(4000) * 30 // 4000] += 3
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(rows, terms, matrix[rows, terms], num_terms=31)
    total_postings = 0
    for _ in range(200):
        query_terms = np.sort(rng.choice(30, rng.integers(1, 5), replace=False))
        weights = rng.integers(1, 9, len(query_terms)) / 8
        scores = matrix[:, query_terms] @ weights
        expected_rows = np.argsort(-scores, kind="stable")[:10]
        actual_rows, actual_scores = index.search(query_terms, weights, 10)
        assert (
            actual_rows.tolist() == expected_rows.tolist()
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )
        total_postings += np.count_nonzero(matrix[:, query_terms])
    assert index.postings_read < total_postings / 2
    assert len(index.search(np.array([30]), np.array([1.0]), 10)[0]) == 0


def test_held_out_documents_are_classified_with_calibrated_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    toxic, predicted, score = np.array(
        scores_df.where("held_out").select("toxic", "predicted", "score").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9
    assert (
        abs(score.mean() - toxic.mean()) < 0.02 and ((score - toxic) ** 2).mean() < 0.02
    )


def test_evidence_matches_brute_force_nearest_neighbours(spark, examples):
    texts, docs_df, labels_df = examples
    scored = {
        row.doc_id: row
        for row in score_toxicity(docs_df, docs_df, labels_df, neighbours=5).collect()
    }
    doc_freqs = Counter(term for row in scored.values() for term in row.terms)

    def compute_tfidf(text):
        words = re.findall("[a-z]+", text.lower())
        word_forms = [
            (word, *(word[:size] + "*" for size in STEM_LENGTHS if size <= len(word)))
            for word in words
        ]
        counts = Counter(
            term for forms in word_forms for term in forms if term in doc_freqs
        )
        weights = {
            t: math.sqrt(n) * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[t])))
            for t, n in counts.items()
        }
        return weights, sum(not counts.keys() & forms for forms in word_forms)

    vectorised = [compute_tfidf(text) for text in texts]
    for doc_id, (query, num_oov_words) in enumerate(vectorised):
        norm = math.hypot(*query.values(), math.sqrt(num_oov_words))
        dot_products = (
            (sum(w * query.get(t, 0) for t, w in example.items()), example)
            for example, _ in vectorised
        )
        cosines = sorted(
            dot / norm / math.hypot(*example.values())
            for dot, example in dot_products
            if dot
        )[::-1]
        assert [
            neighbour.similarity for neighbour in scored[doc_id].evidence
        ] == pytest.approx(cosines[:5])
    assert set(INSULTS) <= set(doc_freqs)


def test_scores_edge_case_rows_and_full_text_of_long_documents(spark, examples):
    _, docs_df, labels_df = examples
    toxic_suffix_text = prose(1, 5000) + " ZORGL, blurx!" * 60
    single_insult_text = prose(1, 5000) + " zorgl"
    rows = [
        *edge_case_rows(),
        *[(20, make_toxic_text(1), None, None)] * 2,
        (21, toxic_suffix_text, "", ""),
        (22, single_insult_text, "", ""),
    ]
    scored = score_toxicity(table(spark, rows), docs_df, labels_df).collect()
    assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
    assert sorted(row.doc_id for row in scored if not 0 <= row.score < 0.3) == [
        20,
        20,
        21,
    ]
    assert score_toxicity(table(spark, []), docs_df, labels_df).count() == 0


def test_near_duplicates_of_toxic_examples_are_matched_on_full_vocabulary(
    spark, examples
):
    # Synthetic insults, each too rare to be selected as a discriminative term.
    rare_insult_text = prose(1) + " snarg"
    diluted_text = prose(2, 3000) + " glomp zorgl"
    texts = [*examples[0], rare_insult_text, diluted_text]
    labels_df = make_labels_df(
        spark, [*(int(doc_id % 5 == 0) for doc_id in range(200)), 1, 1]
    )
    duplicates = [
        (rare_insult_text, 200),
        (rare_insult_text, 200),
        (rare_insult_text.upper() + " unheard of", 200),
        (rare_insult_text[40:], 200),
        (diluted_text, 201),
    ]
    # The last text is a toxic example with its insults removed.
    benign_texts = [prose(3), prose(1, 60), prose(4, 3000), prose(100)]
    docs_df = make_documents_df(
        spark, [*(text for text, _ in duplicates), *benign_texts]
    )
    scored = (
        score_toxicity(docs_df, make_documents_df(spark, texts), labels_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.3 for row in scored] == [True] * len(duplicates) + [
        False
    ] * len(benign_texts)
    assert not scored[0].terms and scored[0].score == scored[1].score

    doc_freqs = Counter(
        word for text in texts for word in set(re.findall("[a-z]+", text.lower()))
    )

    def compute_normalised_tfidf(text):
        counts = Counter(re.findall("[a-z]+", text.lower()))
        weights = {
            w: math.sqrt(n) * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[w])))
            for w, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {word: weight / norm for word, weight in weights.items()}

    for row, (text, example_id) in zip(scored, duplicates):
        example_vector = compute_normalised_tfidf(texts[example_id])
        cosine = sum(
            weight * example_vector.get(word, 0)
            for word, weight in compute_normalised_tfidf(text).items()
        )
        assert [tuple(neighbour) for neighbour in row.evidence] == [
            (example_id, 1, pytest.approx(cosine))
        ]


def test_keeps_all_discriminative_terms(spark):
    # Synthetic insults, too short to have stems.
    insults = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnpqrstv", repeat=3)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *(" ".join([prose(seed), *insults]) for seed in range(10)),
            *map(prose, range(10, 50)),
        ],
    )
    scored_df = score_toxicity(
        docs_df, docs_df, make_labels_df(spark, [1] * 10 + [0] * 40)
    )
    assert len(set(insults) - set(scored_df.where("doc_id = 0").first().terms)) == 0


@pytest.mark.parametrize("labels", [[], [1, 1, None]])
def test_flags_nothing_without_examples_of_both_classes(spark, labels):
    docs_df = make_documents_df(spark, [make_toxic_text(1), make_toxic_text(2), None])
    scored = score_toxicity(docs_df, docs_df, make_labels_df(spark, labels)).collect()
    assert len(scored) == 3 and all(
        row.score < 0.3 and not row.evidence for row in scored
    )
