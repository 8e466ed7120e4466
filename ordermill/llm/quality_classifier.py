"""Document quality scoring with boosted trees over language-agnostic text statistics."""

import math
import unicodedata
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.boosted_trees import BoostingParams, Forest, fit_forest
from ordermill.llm.documents import (
    sample_labelled_examples,
    select_with_identity,
    map_column,
)
from ordermill.sources.workspace import checkpoint_eagerly

# Sentence-ending punctuation in Latin and East Asian scripts.
_SENTENCE_TERMINATORS = (".", "?", "!", "。", "？", "！")


def compute_text_statistics(text: str) -> dict[str, float]:
    """Compute length, character, repetition and layout features. Ratios with a zero denominator are 0."""
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    category_counts = Counter()
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), return_counts=True
    )
    for code_point, count in zip(code_points.tolist(), counts.tolist()):
        category_counts[unicodedata.category(chr(code_point))] += count

    def count_category(prefix: str) -> int:
        return sum(
            count
            for category, count in category_counts.items()
            if category.startswith(prefix)
        )

    num_words = len(words) or 1
    num_lines = len(lines) or 1
    num_characters = len(text) or 1
    return {
        "log_words": math.log1p(len(words)),
        "words_per_line": len(words) / num_lines,
        "mean_word_length": sum(
            length * count for length, count in length_counts.items()
        )
        / num_words,
        "single_character_words": length_counts[1] / num_words,
        "short_words": (length_counts[2] + length_counts[3]) / num_words,
        "letters": count_category("L") / num_characters,
        "capitals": count_category("Lu") / (count_category("L") or 1),
        "digits": count_category("N") / num_characters,
        "punctuation": count_category("P") / num_characters,
        "symbols": count_category("S") / num_characters,
        "control_characters": (count_category("C") - text.count("\n")) / num_characters,
        "distinct_words": len(word_counts) / num_words,
        "commonest_word": max(word_counts.values(), default=0) / num_words,
        "stuttered_words": sum(map(eq, words, words[1:])) / num_words,
        "repeated_pairs": (num_words - 1 - len(set(zip(words, words[1:])))) / num_words,
        "repeated_lines": (len(lines) - len(set(lines))) / num_lines,
        "finished_lines": sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines)
        / num_lines,
    }


STATISTIC_NAMES = tuple(compute_text_statistics(""))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's identity columns and a ``statistics`` array in :data:`STATISTIC_NAMES` order."""

    def compute_batch(texts: pa.Array) -> list[list]:
        return [
            [list(compute_text_statistics(text).values()) for text in texts.to_pylist()]
        ]

    return map_column(
        select_with_identity(docs),
        "text",
        lambda: compute_batch,
        "statistics array<double>",
    )


def fit_quality_model(
    statistics_df: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train boosted trees on at most ``max_examples`` labelled documents. A ``label`` of 1 means good quality."""
    examples = (
        sample_labelled_examples(statistics_df, labels, max_examples)
        .toArrow()
        .sort_by("text_hash")
    )
    return fit_forest(
        _to_feature_matrix(examples["statistics"].combine_chunks()),
        examples["label"].to_numpy(),
        boosting,
    )


def apply_quality_model(statistics_df: DataFrame, model: Forest) -> DataFrame:
    """Replace ``statistics`` with ``score``, the predicted probability that the document is of good quality."""
    return map_column(
        statistics_df,
        "statistics",
        lambda: lambda batch: [model.predict(_to_feature_matrix(batch))],
        "score double",
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train on at most ``max_examples`` labelled documents and return each document's identity columns and ``score``.

    Each text is read once, without truncation. Null and empty texts have all-zero statistics and are scored normally,
    and identical texts get identical scores. With no labels, every score is 0.5. Training examples are deduplicated.
    Duplicate rows and rows with null ids are preserved. Other columns are ignored. Empty input gives an empty result.
    """
    statistics_df = checkpoint_eagerly(compute_document_statistics(docs))
    return apply_quality_model(
        statistics_df, fit_quality_model(statistics_df, labels, max_examples, boosting)
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
