"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

Pieces never cross a word boundary, so each task segments only the distinct words that are not in its cache. Sorting
those words is equivalent to a depth-first traversal of their trie. The search keeps the forward scores of the current
path and, for the next word, computes only the scores after the common prefix.

In a unigram model, the transition score is the piece's log probability. BPE scores are merge ranks, and maximising
their sum does not reproduce the merge algorithm. However, BPE yields the unique segmentation in which every adjacent
pair of pieces, encoded in isolation, gives the same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Scoring transitions 0 for such pairs and -inf otherwise lets the same search return exactly the model's ids.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermill.llm.documents import (
    BatchFunction,
    map_column,
    lengths_to_offsets,
    pack_rows,
    unpack_rows,
    text_or_empty,
)

# SentencePiece's replacement for a space, which marks the start of a word.
SPACE_MARKER = "▁"
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_STEPS = 1_000_000
_REMEMBERED_IDS = 3_000_000
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids`` and a ``round_trips`` flag that is true if decoding restores the text.

    No BOS or EOS token is added. A round trip fails only when the model itself is lossy: it normalises the text, meets
    an out-of-vocabulary character without byte fallback, or reads a literal U+2581 as a space.

    Null and empty texts produce no pieces, and long texts are not truncated. Ties between segmentations go to the one
    with the longer last piece. All rows and other columns are preserved, but existing columns with the output names
    are overwritten. Empty input gives an empty result. Raises ``ValueError`` if the search cannot reproduce the model.
    """
    model_proto = Path(model_path).read_bytes()
    Encoder(model_proto).check()

    def make_batch_fn() -> BatchFunction:
        encoder = Encoder(model_proto)
        decoder = Decoder(model_proto)
        return lambda texts: [
            ids := encoder.encode(texts),
            pc.equal(decoder.decode(ids), texts),
        ]

    return _convert_column(
        docs,
        "text",
        text_or_empty(),
        make_batch_fn,
        "piece_ids array<int>, round_trips boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``piece_ids`` with the decoded ``text``, overwriting any existing ``text`` column.

    A null or empty list decodes to an empty string. Control pieces produce no output, null and out-of-range ids are
    treated as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    model_proto = Path(model_path).read_bytes()

    def make_batch_fn() -> BatchFunction:
        decoder = Decoder(model_proto)
        return lambda ids: [decoder.decode(ids)]

    return _convert_column(
        encoded_df,
        "piece_ids",
        F.coalesce(F.col("piece_ids"), F.array()),
        make_batch_fn,
        "text string",
    )


def _convert_column(
    df: DataFrame,
    name: str,
    value: Column,
    make_batch_fn: Callable[[], BatchFunction],
    schema: str,
) -> DataFrame:
    """Replace column ``name`` with the output columns in ``schema``, computed from ``value``."""
    packed_df = pack_rows(df, value.alias(name)).withColumn(
        "row", F.col("row").withField(name, F.lit(0))
    )
    converted_df = map_column(packed_df, name, make_batch_fn, schema)
    return unpack_rows(converted_df, *converted_df.columns[1:]).drop(name)


class _MemoDict(dict):
    """A dict that computes and caches missing values. Unlike ``functools.cache``, a hit needs no Python call."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class _MergeState(NamedTuple):
    """An intermediate BPE state: the first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_merit: float


class Encoder:
    """Encodes texts as piece ids, relying on SentencePiece only to load the vocabulary and normalise text."""

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        self._ids, self._byte_ids = {}, {}
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                self._byte_ids[_parse_byte_piece(piece)] = piece_id
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                self._ids[piece] = piece_id
        self._scores = dict(
            zip(self._ids, processor.get_score(list(self._ids.values())))
        )
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in self._ids for end in range(len(piece))
        }
        self._marked_word = _build_word_pattern(self._ids)
        self._is_unigram = _is_unigram(processor)
        self._endings, self._histories = _MemoDict(self._pieces_ending), _MemoDict(
            self._merge_history
        )
        self._num_steps = 0
        self._forget_words()

    def check(self) -> None:
        """Raise ``ValueError`` if any piece spans words or its text encodes differently than in SentencePiece."""
        texts = [piece.replace(SPACE_MARKER, " ") for piece in self._ids]
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        if spans_words or self.encode(
            pa.array(texts)
        ).to_pylist() != self._model.encode(texts, num_threads=1):
            raise ValueError(
                "Only plain unigram and BPE models whose pieces stay within words are supported"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text."""
        if self._num_steps > _REMEMBERED_STEPS:
            self._endings.clear()
            self._num_steps = 0
        if len(self._segmented.values) > _REMEMBERED_IDS:
            self._forget_words()
        word_to_index = self._numbers
        word_indices = []
        text_offsets = [0]
        for text in texts:
            word_indices += map(
                word_to_index.__getitem__,
                self._marked_word.findall(self._model.normalize(text.as_py())),
            )
            text_offsets.append(len(word_indices))

        new_words = pa.array(
            list(islice(word_to_index, len(self._segmented), None)), pa.large_string()
        )
        order = pc.sort_indices(new_words)
        segmented = pa.array(
            self.segment(new_words.take(order).to_numpy(False)),
            self._segmented.type,
            size=len(order),
        )
        self._segmented = pa.concat_arrays(
            [self._segmented, segmented.take(pc.sort_indices(order))]
        )
        ids_by_word = self._segmented.take(pa.array(word_indices, pa.int32()))
        encoded = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )
        return (
            encoded
            if self._byte_ids
            else _collapse_unknown_runs(encoded, self._model.unk_id())
        )

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word (including its space markers). Sorted input maximises prefix reuse."""
        # Viterbi state for a prefix: (best score, last piece, that piece's ids reversed, backpointer to the state
        # before that piece, longest suffix that could still be extended into a piece).
        root = (0.0, "", (), None, "")
        path = [root]
        prev_word = ""
        suffix_cache = self._endings
        neg_inf = -math.inf
        for word in words:
            prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            state, prev_word = path[-1], word
            for char in word[prefix_len:]:
                suffix, candidates = suffix_cache[state[4] + char]
                best_score = neg_inf
                for offset, piece, ids, transition_scores in candidates:
                    prev_state = path[offset]
                    score = prev_state[0] + transition_scores[prev_state[1]]
                    if score > best_score:
                        best_score = score
                        state = (score, piece, ids, prev_state, suffix)
                        if not score:
                            break
                path.append(state)
            reversed_ids = []
            while state is not root:
                reversed_ids += state[2]
                state = state[3]
            yield reversed_ids[::-1]

    def _forget_words(self) -> None:
        """Reset the word cache, which indexes words and stores their piece ids in first-seen order."""
        self._numbers, self._segmented = defaultdict(count().__next__), pa.array(
            [], pa.list_(pa.int32())
        )

    def _pieces_ending(self, text: str) -> tuple[str, tuple]:
        """Return the longest suffix extendable into a piece, and the pieces that end ``text``, longest first."""
        suffix, candidates = self._endings[text[1:]] if len(text) > 1 else ("", ())
        if text in self._ids:
            ids = (self._ids[text],)
        elif len(text) > 1:
            return text if text in self._prefixes else suffix, candidates
        else:
            ids = (
                tuple(map(self._byte_ids.get, text.encode()[::-1]))
                if self._byte_ids
                else (self._model.unk_id(),)
            )
        transition_scores = _MemoDict(lambda prev_piece: self._step(prev_piece, text))
        return text if text in self._prefixes else suffix, (
            (-len(text), text, ids, transition_scores),
            *candidates,
        )

    def _step(self, prev_piece: str, piece: str) -> float:
        """Return the transition score from ``prev_piece`` (empty at the start of a word) to ``piece``."""
        self._num_steps += 1
        if self._is_unigram:
            return self._scores.get(piece, self._unknown_score)
        is_valid = (
            self._stay_apart(prev_piece, piece)
            if prev_piece
            else self._histories[piece][-1].first == piece
        )
        return 0.0 if is_valid else -math.inf

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE splits ``left + right`` into this pair. Sides merge independently unless a cross merge wins."""
        left_history = iter(self._histories[left])
        right_history = iter(self._histories[right])
        left_state = next(left_history)
        right_state = next(right_history)
        while True:
            cross_score = self._scores.get(
                left_state.last + right_state.first, -math.inf
            )
            if (
                cross_score > left_state.next_merit
                and cross_score >= right_state.next_merit
            ):
                return False
            if right_state.next_merit > left_state.next_merit:
                right_state = next(right_history)
            elif left_state.next_merit > -math.inf:
                left_state = next(left_history)
            else:
                return left_state.last == left and right_state.first == right

    def _merge_history(self, text: str) -> list[_MergeState]:
        """Return each state of standard BPE, which repeatedly merges the best adjacent pair (leftmost on ties)."""
        symbols, history = list(text), []
        while True:
            pair_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-math.inf)
            history.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return history
            merge_index = pair_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)


class Decoder:
    """Decodes lists of piece ids with a vectorised lookup of each piece's bytes."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._size = len(processor)
        self._unknown = processor.unk_id()
        dummy_prefix = (
            SPACE_MARKER if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )
        inner_forms, leading_forms = [], []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(self._size)))
        ):
            if processor.is_byte(piece_id):
                forms = [bytes([_parse_byte_piece(piece)])] * 2
            elif processor.is_control(piece_id) or piece_id == self._unknown:
                forms = [processor.decode([piece_id]).encode()] * 2
            else:
                forms = [
                    text.replace(SPACE_MARKER, " ").encode()
                    for text in (piece, piece.removeprefix(dummy_prefix))
                ]
            inner_forms.append(forms[0])
            leading_forms.append(forms[1])
        self._spellings = pa.array(inner_forms + leading_forms, pa.binary())
        self._is_visible = np.array(list(map(bool, inner_forms)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text of each list of ids."""
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        is_visible = self._is_visible[ids]
        # Decode each text's first visible piece without the dummy prefix space added during encoding.
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            if start < stop:
                ids[start + is_visible[start:stop].argmax()] += self._size
        # Split at control pieces so that the bytes on either side do not combine into one character.
        run_offsets = np.union1d(offsets, np.flatnonzero(~is_visible))
        runs = _decode_utf8(
            pc.binary_join(
                pa.ListArray.from_arrays(run_offsets, self._spellings.take(ids)),
                pa.scalar(b""),
            )
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(run_offsets, offsets), runs), ""
        )


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex for any space markers plus a run of one character class (e.g. a script). No piece mixes classes."""
    char_classes: dict[str, frozenset] = {}
    for piece in (piece.lstrip(SPACE_MARKER) for piece in pieces):
        if len(piece) > 1 and not char_classes.get(piece[0], frozenset()).issuperset(
            piece
        ):
            merged_class = frozenset(piece).union(
                *(char_classes.get(char, ()) for char in piece)
            )
            char_classes.update(dict.fromkeys(merged_class, merged_class))
    run_patterns = (
        f"[{re.escape(''.join(chars))}]+|"
        for chars in sorted(set(char_classes.values()), key=len, reverse=True)
    )
    return re.compile(f"{SPACE_MARKER}*(?:{''.join(run_patterns)}.)", re.DOTALL)


def _decode_utf8(encoded: pa.Array) -> pa.Array:
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (text.decode(errors="surrogateescape") for text in encoded.to_pylist())
        return pa.array([text.translate(_ESCAPED_BYTES) for text in texts])


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model. The processor does not expose its model type, but only unigram supports n-best encoding."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _collapse_unknown_runs(id_lists: pa.ListArray, unk_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids within each list into one."""
    ids = id_lists.flatten().to_numpy()
    parent_indices = pc.list_parent_indices(id_lists).to_numpy()
    keep_mask = (
        (ids != unk_id)
        | (np.diff(ids, prepend=-1) != 0)
        | (np.diff(parent_indices, prepend=-1) != 0)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(
            np.bincount(parent_indices[keep_mask], minlength=len(id_lists))
        ),
        ids[keep_mask],
    )
