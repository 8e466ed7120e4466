"""Toxicity scoring with a k-nearest-neighbour classifier that also returns the neighbours as evidence.

Toxic text consists mostly of ordinary words, so similarity over all words would measure topic and language. As is
usual in kNN text classification, examples are therefore vectorized over discriminative terms selected using the labels.
A query vector has one extra dimension for all its other words, so that an incidental match in a long text yields a low
similarity. Terms are TF-IDF weighted, using the square root of the count and the IDF over the whole corpus.

Some toxic examples have too few discriminative terms to be matched this way. Every text is therefore also compared with
the toxic examples over the full vocabulary to detect exact and near duplicates.
"""

import math
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermill.llm.block_max import BlockMaxIndex
from ordermill.llm.documents import (
    IDENTITY_COLUMNS,
    sample_labelled_examples,
    select_with_identity,
    tokenize_lowercase,
    map_column,
    lengths_to_offsets,
    concat_ranges,
)
from ordermill.sources.workspace import checkpoint_eagerly

# Prefix lengths for stemming. A word also counts as its most discriminative stem, whose "*" matches any inflection.
STEM_LENGTHS = (4, 5, 7)
# One of this many folds is held out of a calibration model, whose predictions on that fold calibrate the scores.
_CALIBRATION_FOLDS = 4
# Minimum ratio of a discriminative term's rate in toxic texts to its rate in clean texts.
_MIN_RISK_RATIO = 5.0
# Pseudo-counts added to the votes, so that a text without close neighbours is classified as clean.
_PRIOR_TOXIC, _PRIOR_CLEAN = 0.01, 0.4
# Minimum full-vocabulary cosine similarity for near duplicates. Lower values can come from a shared topic and language.
_NEAR_DUPLICATE_COSINE = 0.9

_COUNTS_SCHEMA = "terms: array<long>, counts: array<long>, other_words: long"
_EVIDENCE_SCHEMA = "array<struct<doc_id: long, label: int, similarity: double>>"
_SCORES_SCHEMA = f"score double, evidence {_EVIDENCE_SCHEMA}, terms array<string>"
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "label": pa.int32(), "similarity": pa.float64()}
)


def score_toxicity(
    docs: DataFrame,
    labelled_docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 30_000,
) -> DataFrame:
    """Return one row per document with its identity columns, toxicity probability ``score`` and supporting evidence.

    ``evidence`` lists the nearest examples, most similar first, and ``terms`` the discriminative terms in the text.
    ``labels`` maps ``doc_id`` values of ``labelled_docs`` to a ``label``, 1 for toxic. At most ``max_examples``
    deduplicated examples are sampled, which bounds the size of the indexes sent to tasks.

    If a text scores below 0.5 but is an exact or near duplicate of toxic examples, those examples become its evidence
    and the highest similarity becomes its score. Any other text without a discriminative term, including a null or
    empty one, gets no neighbours and the lowest score. The same applies to all texts unless both classes have examples.
    Identical texts get identical scores, and ties between examples are broken by content. Duplicate rows and rows with
    null ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    examples = sample_labelled_examples(
        select_with_identity(labelled_docs), labels, max_examples
    )
    examples = examples.withColumn(
        "held_back", F.col("text_hash") % _CALIBRATION_FOLDS == 0
    )
    term_counts, class_sizes = _count_terms_by_class(examples)
    terms, calibration_mask = _select_discriminative_terms(term_counts, class_sizes)
    toxic = examples.where((F.col("label") == 1) & F.lit(class_sizes.clean > 0))
    toxic_index = _ToxicExampleIndex(
        toxic, terms, term_counts, class_sizes.toxic + class_sizes.clean
    )
    vectors = checkpoint_eagerly(
        _vectorize_with_near_duplicates(
            select_with_identity(docs), terms, toxic_index, neighbours
        )
    )
    idf = _compute_idf(vectors, len(terms))

    vectorized_examples = _Examples.of(_vectorize_texts(examples, terms).toArrow())
    slope, intercept = _calibrate(
        vectorized_examples, idf * calibration_mask, neighbours
    )
    classifier = _KnnClassifier(vectorized_examples, idf, neighbours)
    term_names = terms.to_numpy(zero_copy_only=False)

    def score_batch(batch: pa.Array) -> list[list]:
        predictions = [
            (vector.terms, *classifier.vote(vector))
            for vector in _to_sparse_vectors(batch)
        ]
        scores = _sigmoid(
            slope * np.array([log_ratio for _, log_ratio, _ in predictions]) + intercept
        )
        evidence = [nearest for _, _, nearest in predictions]
        near_duplicates = batch.field("originals")
        for row in np.flatnonzero(
            (scores < 0.5) & (pc.list_value_length(near_duplicates).to_numpy() > 0)
        ):
            evidence[row] = [
                tuple(duplicate.values()) for duplicate in near_duplicates[row].as_py()
            ]
            scores[row] = evidence[row][0][-1]
        return [
            scores,
            evidence,
            [term_names[term_ids].tolist() for term_ids, _, _ in predictions],
        ]

    return map_column(vectors, "vector", lambda: score_batch, _SCORES_SCHEMA).select(
        *IDENTITY_COLUMNS, "score", "evidence", "terms"
    )


class _SparseVector(NamedTuple):
    """A text's term ids (``terms``), their ``counts``, and its out-of-vocabulary word count (``other_words``)."""

    terms: np.ndarray
    counts: np.ndarray
    other_words: int


@dataclass(frozen=True)
class _Examples:
    ids: np.ndarray
    labels: np.ndarray
    held_back: np.ndarray
    vectors: list[_SparseVector]

    @classmethod
    def of(cls, table: pa.Table) -> "_Examples":
        table = table.sort_by("text_hash")
        columns = (table[name].to_numpy() for name in ("doc_id", "label", "held_back"))
        return cls(*columns, _to_sparse_vectors(table["vector"].combine_chunks()))

    def take(self, rows: list[int]) -> "_Examples":
        return _Examples(
            self.ids[rows],
            self.labels[rows],
            self.held_back[rows],
            [self.vectors[row] for row in rows],
        )


class _KnnClassifier:
    """Similarity-weighted kNN classifier over indexed examples. Terms with an ``idf`` of 0 are ignored."""

    def __init__(self, examples: _Examples, idf: np.ndarray, size: int):
        self._idf, self._size = idf, size
        unit_vectors = {
            row: self._unit(terms, counts)
            for row, (terms, counts, _) in enumerate(examples.vectors)
        }
        unit_vectors = {
            row: vector for row, vector in unit_vectors.items() if len(vector[0])
        }
        # Put examples with the same top-weighted term in the same blocks to keep the other blocks' upper bounds low.
        order = sorted(
            unit_vectors,
            key=lambda row: (
                unit_vectors[row][0][unit_vectors[row][1].argmax()],
                -unit_vectors[row][1].max(),
            ),
        )
        self._ids = examples.ids[order]
        self._labels = examples.labels[order]
        rows = np.arange(len(order)).repeat(
            [len(unit_vectors[row][0]) for row in order]
        )
        terms, weights = (
            np.concatenate([[], *(unit_vectors[row][part] for row in order)])
            for part in (0, 1)
        )
        self._index = BlockMaxIndex(rows, terms.astype(int), weights, len(idf))

    def vote(self, vector: _SparseVector) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the log ratio of toxic to clean votes, and the neighbours. Votes are weighted by cubed similarity."""
        if not len(vector.terms):
            return np.log(_PRIOR_TOXIC / _PRIOR_CLEAN), []
        rows, similarities = self._index.search(*self._unit(*vector), self._size)
        clean_votes, toxic_votes = np.bincount(
            self._labels[rows], similarities**3, minlength=2
        )
        nearest = zip(
            self._ids[rows].tolist(), self._labels[rows].tolist(), similarities.tolist()
        )
        return np.log(
            (toxic_votes + _PRIOR_TOXIC) / (clean_votes + _PRIOR_CLEAN)
        ), list(nearest)

    def _unit(
        self, terms: np.ndarray, counts: np.ndarray, other_words: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return term ids and L2-normalized weights. Every text has out-of-vocabulary words, so their IDF is 1."""
        weights = np.sqrt(counts) * self._idf[terms]
        return terms[weights > 0], weights[weights > 0] / (
            np.sqrt(weights @ weights + other_words) or 1
        )


class _ToxicExampleIndex:
    """Near-duplicate index of the ``toxic`` examples over the full vocabulary, with IDF computed from all examples.

    Uses prefix filtering: a text missing more than ``1 - _NEAR_DUPLICATE_COSINE ** 2`` of an example's squared weights
    cannot reach the cosine threshold. An example's rarest words are enough to prune nearly all texts, so only those are
    indexed, without causing false negatives.
    """

    def __init__(
        self,
        toxic: DataFrame,
        terms: pa.Array,
        term_counts: DataFrame,
        num_examples: int,
    ):
        doc_freqs = (
            term_counts.where(~F.col("term").endswith("*"))
            .selectExpr("term", "toxic + clean AS texts")
            .toArrow()
        )
        doc_freqs = doc_freqs.sort_by([("texts", "ascending"), ("term", "ascending")])
        self.vocabulary = vocabulary = doc_freqs["term"].combine_chunks()
        # The last entry is the IDF of an out-of-vocabulary word.
        self._idf = 1 + np.log(
            (1 + num_examples) / (1 + np.append(doc_freqs["texts"].to_numpy(), 0))
        )

        def vectorize_batch(batch: pa.Array) -> list[pa.StructArray]:
            tokenized = _TokenizedBatch(batch)
            return [tokenized.over_terms(terms), tokenized.over_words(vocabulary)]

        output_schema = (
            f"telling struct<{_COUNTS_SCHEMA}>, whole struct<{_COUNTS_SCHEMA}>"
        )
        table = (
            map_column(toxic, "text", lambda: vectorize_batch, output_schema)
            .where("size(whole.terms) > 0")
            .toArrow()
        )
        table = table.sort_by("text_hash")
        term_vectors, word_vectors = (
            _to_sparse_vectors(table[name].combine_chunks())
            for name in ("telling", "whole")
        )
        self._ids = table["doc_id"].to_pylist()
        self._telling = [vector.terms for vector in term_vectors]
        self._lengths = np.array([len(vector.terms) for vector in word_vectors], int)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        unit_vectors = [self._unit(vector) for vector in word_vectors]
        self._words = np.concatenate(
            [[], *(vector.terms for vector in word_vectors)]
        ).astype(np.int32)
        self._weights = np.concatenate([[], *unit_vectors])

        max_missing_weight = 1 - _NEAR_DUPLICATE_COSINE**2 + 1e-9
        prefix_lengths = np.array(
            [
                np.searchsorted(np.cumsum(weights[:-1] ** 2), 2 * max_missing_weight)
                + 1
                for weights in unit_vectors
            ],
            int,
        )
        prefix_indices = concat_ranges(self._starts, prefix_lengths)
        rows = np.arange(len(unit_vectors)).repeat(prefix_lengths)
        order = np.argsort(self._words[prefix_indices], kind="stable")
        self._rows, self._squares = (
            rows[order],
            self._weights[prefix_indices[order]] ** 2,
        )
        self._first = np.searchsorted(
            self._words[prefix_indices[order]], np.arange(len(self._idf))
        ).astype(np.int32)
        self._needed = (
            np.bincount(self._rows, self._squares, len(unit_vectors))
            - max_missing_weight
        )

    def copied_by(
        self, word_vector: _SparseVector, term_vector: _SparseVector, limit: int
    ) -> list[tuple[int, int, float]]:
        """Return near-duplicate examples whose discriminative terms all occur in the text, most similar first."""
        posting_starts = self._first[word_vector.terms]
        postings = concat_ranges(
            posting_starts, self._first[word_vector.terms + 1] - posting_starts
        )
        overlap = np.bincount(
            self._rows[postings], self._squares[postings], len(self._needed)
        )
        candidates = np.flatnonzero(overlap >= self._needed)
        if not len(candidates):
            return []
        entries = concat_ranges(self._starts[candidates], self._lengths[candidates])
        positions = np.searchsorted(word_vector.terms[:-1], self._words[entries])
        products = (
            (word_vector.terms[positions] == self._words[entries])
            * self._unit(word_vector)[positions]
            * self._weights[entries]
        )
        cosines = np.add.reduceat(
            products, lengths_to_offsets(self._lengths[candidates])[:-1]
        ).clip(max=1)
        above_threshold = np.argsort(-cosines, kind="stable")[
            : np.count_nonzero(cosines >= _NEAR_DUPLICATE_COSINE)
        ]
        matches = (
            i
            for i in above_threshold
            if np.isin(self._telling[candidates[i]], term_vector.terms).all()
        )
        return [
            (self._ids[candidates[i]], 1, float(cosines[i]))
            for i in islice(matches, limit)
        ]

    def _unit(self, vector: _SparseVector) -> np.ndarray:
        weights = np.sqrt(vector.counts) * self._idf[vector.terms]
        return weights / np.sqrt(
            (weights**2).sum() + vector.other_words * self._idf[-1] ** 2
        )


class _TokenizedBatch:
    """A tokenized batch of texts that can be converted to count vectors."""

    def __init__(self, texts: pa.Array):
        words, self._owners = tokenize_lowercase(texts)
        self._coded = words.dictionary_encode()
        self._num_texts = len(texts)

    def over_terms(self, terms: pa.Array) -> pa.StructArray:
        """Return count vectors over ``terms``, which are words and stems sorted by descending significance."""
        word_ids, *stem_ids = (
            pc.index_in(forms, terms)
            for forms in _expand_with_stems(self._coded.dictionary)
        )
        return self._vectors(word_ids, pc.min_element_wise(*stem_ids))

    def over_words(self, vocabulary: pa.Array) -> pa.StructArray:
        """Return count vectors over unstemmed words."""
        return self._vectors(pc.index_in(self._coded.dictionary, vocabulary))

    def _vectors(self, *id_mappings: pa.Array) -> pa.StructArray:
        term_ids = np.array(
            [mapping.fill_null(-1).take(self._coded.indices) for mapping in id_mappings]
        )
        oov_counts = np.bincount(
            self._owners[(term_ids < 0).all(axis=0)], minlength=self._num_texts
        )
        return pa.StructArray.from_arrays(
            [
                *_count_term_frequencies(term_ids, self._owners, self._num_texts),
                oov_counts,
            ],
            _SparseVector._fields,
        )


def _count_terms_by_class(examples: DataFrame) -> tuple[DataFrame, Row]:
    """Return each term's document frequency per class, and the number of examples per class."""
    is_toxic = F.col("label") == 1
    is_training = ~F.col("held_back")
    classes = {
        "toxic": is_toxic,
        "clean": ~is_toxic,
        "tried_toxic": is_training & is_toxic,
        "tried_clean": is_training & ~is_toxic,
    }
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in classes.items()
    ]
    class_sizes = examples.agg(*count_exprs).first()

    example_terms = map_column(
        examples.select("label", "held_back", "text"),
        "text",
        lambda: _extract_terms,
        "terms array<string>",
    )
    return (
        checkpoint_eagerly(
            example_terms.withColumn("term", F.explode("terms"))
            .groupBy("term")
            .agg(*count_exprs)
        ),
        class_sizes,
    )


def _select_discriminative_terms(
    term_counts: DataFrame, class_sizes: Row
) -> tuple[pa.Array, np.ndarray]:
    """Return terms indicating toxicity, most significant first, and a mask of those that qualify without the holdout."""
    significance = _term_significance(
        F.col("toxic"), class_sizes.toxic, F.col("clean"), class_sizes.clean
    )
    training_significance = _term_significance(
        F.col("tried_toxic"),
        class_sizes.tried_toxic,
        F.col("tried_clean"),
        class_sizes.tried_clean,
    )
    ranked = term_counts.where(significance > 0).orderBy(F.desc(significance), "term")
    selected = ranked.select(
        "term", (training_significance > 0).alias("in_trial")
    ).toArrow()
    return selected["term"].combine_chunks(), selected["in_trial"].to_numpy()


def _term_significance(
    toxic: Column, total_toxic: int, clean: Column, total_clean: int
) -> Column:
    """Score a term's association with toxicity from its per-class document frequencies; positive if discriminative.

    The score is the log-likelihood ratio minus the log of the number of texts, as more texts give more chance matches.
    """
    if not total_toxic or not total_clean:
        return toxic * 0.0

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            F.zeroifnull(count * F.log(count / total)) for count in (hits, total - hits)
        )

    penalty = math.log(total_toxic + total_clean)
    llr = (
        log_likelihood(toxic, total_toxic)
        + log_likelihood(clean, total_clean)
        - log_likelihood(toxic + clean, total_toxic + total_clean)
    )
    return F.when(
        toxic / total_toxic >= _MIN_RISK_RATIO * clean / total_clean, llr - penalty
    ).otherwise(0.0)


def _expand_with_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words followed by one array of stems per stem length, with nulls where a word is too short."""
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "*", "")
        for size in STEM_LENGTHS
    )
    lengths = pc.utf8_length(words).to_numpy()
    return [
        words,
        *(
            pc.if_else(lengths >= size, stem, None)
            for size, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


def _count_term_frequencies(
    term_ids: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> list[pa.ListArray]:
    """Return each text's distinct term ids and counts. Each row of ``term_ids`` has one id per token, or -1 if none."""
    num_terms = term_ids.max(initial=0) + 1
    flat_indices, counts = np.unique(
        (text_indices * num_terms + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = lengths_to_offsets(
        np.bincount(flat_indices // num_terms, minlength=num_texts)
    )
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (flat_indices % num_terms, counts)
    ]


def _extract_terms(texts: pa.Array) -> list[pa.Array]:
    words, text_indices = tokenize_lowercase(texts)
    encoded_words = words.dictionary_encode()
    terms = pa.concat_arrays(
        _expand_with_stems(encoded_words.dictionary)
    ).dictionary_encode()
    term_ids = terms.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    distinct_ids, _ = _count_term_frequencies(
        term_ids[:, encoded_words.indices.to_numpy()], text_indices, len(texts)
    )
    return [
        pa.ListArray.from_arrays(
            distinct_ids.offsets, terms.dictionary.take(distinct_ids.values)
        )
    ]


def _vectorize_texts(texts: DataFrame, terms: pa.Array) -> DataFrame:
    """Replace ``text`` with its count ``vector`` over ``terms``, which are sorted by descending significance."""

    def vectorize_batch(batch: pa.Array) -> list[pa.StructArray]:
        return [_TokenizedBatch(batch).over_terms(terms)]

    return map_column(
        texts, "text", lambda: vectorize_batch, f"vector struct<{_COUNTS_SCHEMA}>"
    )


def _vectorize_with_near_duplicates(
    texts: DataFrame, terms: pa.Array, toxic_index: _ToxicExampleIndex, limit: int
) -> DataFrame:
    """Vectorize like :func:`_vectorize_texts`, adding each text's closest near duplicates from ``toxic_index``."""

    def vectorize_batch(batch: pa.Array) -> list[pa.StructArray]:
        tokenized = _TokenizedBatch(batch)
        word_vectors = tokenized.over_words(toxic_index.vocabulary)
        term_vectors = tokenized.over_terms(terms)
        near_duplicates = [
            toxic_index.copied_by(*pair, limit)
            for pair in zip(
                _to_sparse_vectors(word_vectors), _to_sparse_vectors(term_vectors)
            )
        ]
        fields = [
            *term_vectors.flatten(),
            pa.array(near_duplicates, pa.list_(_NEIGHBOUR_TYPE)),
        ]
        return [
            pa.StructArray.from_arrays(fields, [*_SparseVector._fields, "originals"])
        ]

    return map_column(
        texts,
        "text",
        lambda: vectorize_batch,
        f"vector struct<{_COUNTS_SCHEMA}, originals: {_EVIDENCE_SCHEMA}>",
    )


def _to_sparse_vectors(vectors: pa.StructArray) -> list[_SparseVector]:
    terms, counts, other_words, *_ = vectors.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(terms).to_numpy()).tolist()
    terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
    rows = zip(map(slice, offsets, offsets[1:]), other_words.to_pylist())
    return [
        _SparseVector(terms[row_slice], counts[row_slice], oov_count)
        for row_slice, oov_count in rows
    ]


def _compute_idf(vectors: DataFrame, num_terms: int) -> np.ndarray:
    # The last term id represents out-of-vocabulary words. Every document gets it, so its frequency is the corpus size.
    terms = vectors.select(
        F.explode(F.array_append("vector.terms", F.lit(num_terms).cast("long"))).alias(
            "term"
        )
    )
    doc_freqs = np.zeros(num_terms + 1)
    for term, count in terms.groupBy("term").count().collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _calibrate(examples: _Examples, idf: np.ndarray, neighbours: int) -> np.ndarray:
    """Fit the Platt scaling slope and intercept that convert a log vote ratio to log odds.

    They are fitted to predictions on held-out examples. A prior regularizes them towards 1 and 0, so that with few
    examples the score is simply the toxic share of the votes.
    """
    classifier = _KnnClassifier(
        examples.take(np.flatnonzero(~examples.held_back).tolist()), idf, neighbours
    )
    holdout = examples.take(np.flatnonzero(examples.held_back).tolist())
    features = np.array(
        [(classifier.vote(vector)[0], 1) for vector in holdout.vectors]
    ).reshape(-1, 2)
    prior_mean = np.array([1.0, 0.0])
    prior_precision = np.diag([4.0, 1.0])
    coefficients = prior_mean.copy()
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - holdout.labels) + prior_precision @ (
            coefficients - prior_mean
        )
        step = np.linalg.solve(
            (features.T * scores * (1 - scores)) @ features + prior_precision, gradient
        )
        coefficients -= step / (1 + 4 * np.abs(step).max())
    return coefficients


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
