"""Detect license notices in documents, regardless of line wrapping, punctuation, case or minor rewording.

Each template is reduced to a few fingerprints by winnowing (Schleimer et al., "Winnowing: Local Algorithms for Document
Fingerprinting", SIGMOD 2003). Every word trigram of a document is looked up in an inverted index of these fingerprints,
so any run of ``GRAM + WINDOW - 1`` words shared with a template is guaranteed to hit, as is a shorter template that
appears in full. Each hit gives the template's offset in the document, which seeds a banded alignment on that diagonal.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermill.llm.documents import (
    IDENTITY_COLUMNS,
    select_with_identity,
    tokenize_lowercase,
    map_column,
)
from ordermill.llm.license_templates import TEMPLATES

GRAM, WINDOW = 3, 3
_MATCH, _EDIT = 2, -1
_LEAST_BAND, _WORDS_PER_BAND = 2, 5
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = (
    "matches array<struct<license: string, coverage: double, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    least_coverage: float = 0.8,
) -> DataFrame:
    """Return one row per document with its identity columns, sorted ``licenses``, and ``matches`` in text order.

    Each match has a ``license``, the ``coverage`` of its template's words, and a zero-based ``[start, end)`` span in
    code points. ``templates`` are (license, template text) pairs, in which braces mark phrases that must match exactly.
    When matches mostly overlap, the one with the best alignment score is kept, with ties going to the earlier template.

    Null and empty texts have no matches, and long texts are scanned in full. Duplicate rows and rows with null ids are
    preserved, other columns are ignored, and empty input gives an empty result. No shuffle is required.
    """
    index = TemplateIndex(templates, least_coverage)
    scanned = map_column(
        select_with_identity(docs),
        "text",
        lambda: lambda texts: [index.scan(texts)],
        _MATCHES_SCHEMA,
    )
    return scanned.select(
        *IDENTITY_COLUMNS,
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


class Alignment(NamedTuple):
    """A local alignment: its score, the number of matching words, and its ``[start, stop)`` word range in the text."""

    score: int
    agreed: int
    start: int
    stop: int


def align(template: list[int], text: list[int], diagonal: int, band: int) -> Alignment:
    """Return the best banded Smith-Waterman alignment of ``template`` against ``text``.

    Template word ``i`` stays within ``band`` of text word ``diagonal + i``. Each cell stores its alignment's start
    position and match count, so no traceback matrix is needed.
    """
    empty_cell = (0, 0, 0)
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row = {}
        for j in range(
            max(diagonal + i - band, 0), min(diagonal + i + band + 1, len(text))
        ):
            score, num_matched, start = prev_row.get(j - 1, (0, 0, j))
            if text[j] == word:
                row[j] = (score + _MATCH, num_matched + 1, start)
                if score + _MATCH > best.score:
                    best = Alignment(*row[j], j + 1)
            else:
                score, num_matched, start = max(
                    (score, num_matched, start),
                    prev_row.get(j, empty_cell),
                    row.get(j - 1, empty_cell),
                )
                if score + _EDIT > 0:
                    row[j] = (score + _EDIT, num_matched, start)
        prev_row = row
    return best


def winnow(hashes: np.ndarray, window: int = WINDOW) -> list[int]:
    """Return the position of each window's rightmost minimum hash. Input shorter than ``window`` is one window."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    ).tolist()


class _Template(NamedTuple):
    license: str
    words: list[int]
    required: list[list[int]]


class TemplateIndex:
    """Templates encoded as word ids, with an inverted index from fingerprint to ``(template, position)`` postings."""

    def __init__(self, templates: Iterable[tuple[str, str]], least_coverage: float):
        templates = list(templates)
        self._least_coverage = least_coverage
        self._vocabulary = tokenize_lowercase(
            pa.array([text for _, text in templates], pa.string())
        )[0].unique()
        # Out-of-vocabulary words get id -1, which indexes the sentinel hash at the end.
        hashes = [
            xxh64_intdigest(word.encode()) for word in self._vocabulary.to_pylist()
        ]
        self._word_hashes = np.array([*hashes, 1], np.uint64)
        self._templates = []
        self._postings = defaultdict(list)
        for template_id, (name, text) in enumerate(templates):
            word_ids = self._read(text)[0]
            if len(word_ids) < GRAM:
                raise ValueError(f"A template of {name} has fewer than {GRAM} words")
            required_phrases = [
                self._read(phrase)[0].tolist()
                for phrase in re.findall(r"\{(.*?)\}", text)
            ]
            self._templates.append(_Template(name, word_ids.tolist(), required_phrases))
            ngrams = self._grams(word_ids)
            for pos in winnow(ngrams):
                self._postings[int(ngrams[pos])].append((template_id, pos))
        self._fingerprints = pa.array(list(self._postings), pa.uint64())

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the matches for each text. Only texts with a fingerprint hit are processed individually."""
        words, text_indices = tokenize_lowercase(texts)
        candidates = set(
            text_indices[self._hits(self._grams(self._numbers(words)))].tolist()
        )
        return [
            self._matches(texts[row].as_py()) if row in candidates else []
            for row in range(len(texts))
        ]

    def _matches(self, text: str) -> list[tuple]:
        word_ids, spans = self._read(text)
        ngrams = self._grams(word_ids)
        words = word_ids.tolist()
        seeds = {
            (template_id, hit - pos)
            for hit in self._hits(ngrams)
            for template_id, pos in self._postings[int(ngrams[hit])]
        }
        accepted = []
        for template_id, diagonal in sorted(seeds):
            template = self._templates[template_id]
            alignment = align(
                template.words,
                words,
                diagonal,
                max(_LEAST_BAND, len(template.words) // _WORDS_PER_BAND),
            )
            coverage, passage = (
                alignment.agreed / len(template.words),
                words[alignment.start : alignment.stop],
            )
            if coverage >= self._least_coverage and all(
                _contains_phrase(passage, phrase) for phrase in template.required
            ):
                accepted.append((alignment, template.license, coverage))

        matches = []
        is_matched = np.zeros(len(words), bool)
        for alignment, name, coverage in sorted(
            accepted, key=lambda match: -match[0].score
        ):
            if is_matched[alignment.start : alignment.stop].mean() < 0.5:
                is_matched[alignment.start : alignment.stop] = True
                matches.append(
                    (
                        name,
                        coverage,
                        spans[alignment.start][0],
                        spans[alignment.stop - 1][1],
                    )
                )
        return sorted(matches, key=lambda match: match[2:])

    def _read(self, text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Tokenize ``text`` and return each word's id and character span."""
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        return (
            self._numbers(
                pc.utf8_lower(
                    pa.array([text[start:end] for start, end in spans], pa.string())
                )
            ),
            spans,
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()

    def _grams(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the hash of the ``GRAM``-word n-gram starting at each position."""
        hashes = self._word_hashes[word_ids]
        ngrams = np.zeros(max(len(word_ids) - GRAM + 1, 0), np.uint64)
        for offset in range(GRAM):
            ngrams = (ngrams ^ hashes[offset : offset + len(ngrams)]) * _HASH_MULTIPLIER
        return ngrams

    def _hits(self, ngrams: np.ndarray) -> list[int]:
        return pc.indices_nonzero(pc.is_in(ngrams, self._fingerprints)).to_pylist()


def _contains_phrase(passage: list[int], phrase: list[int]) -> bool:
    return any(passage[i : i + len(phrase)] == phrase for i in range(len(passage)))
