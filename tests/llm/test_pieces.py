import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ordermill.llm import queries
from ordermill.llm.pieces import Decoder, Encoder, decode_pieces, encode_pieces
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, edge_case_rows, prose, table
from tests.support import assert_rows

NORMAL, UNKNOWN, CONTROL = 1, 2, 3


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a tiny synthetic SentencePiece unigram model in protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    entries = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    return b"".join(encode_field(1, entry) for entry in entries) + encode_field(
        3, encode_field(1, b"identity")
    )


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_query_matches_sentencepiece_and_round_trips(
    spark, sample_dir, sample_texts, library
):
    expected = [
        (doc_id, ids := library.encode(text), True, len(ids))
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(queries.sentence_pieces(spark, sample_dir), expected)


def test_encoder_matches_sentencepiece_on_arbitrary_text(model_path, library):
    encoder = Encoder(Path(model_path).read_bytes())
    fragments = (
        st.sampled_from(
            [
                " ",
                "    ",
                "\n",
                "\r",
                "▁",
                "a",
                "aa",
                "the",
                "ing",
                "=",
                "..",
                "<s>",
                "é",
            ]
        )
        | st.text()
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(fragments, max_size=20).map("".join), max_size=4))
    def assert_encodings_match(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            library.encode(text) for text in texts
        ]

    assert_encodings_match()


def test_unigram_model_picks_best_segmentation_and_merges_consecutive_unknowns():
    rng = random.Random(0)
    words = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)]
    pieces = ["▁", *"abc", *words[:40], *("▁" + word for word in words[40:])]
    model = build_unigram_model({piece: -rng.randint(4, 24) / 4 for piece in pieces})
    texts = ["".join(rng.choices("aaabbbccc  xé", k=40)) for _ in range(300)]
    Encoder(model).check()
    assert Encoder(model).encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)


def test_rejects_model_with_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="within words"):
        Encoder(build_unigram_model({"▁": -1, "a": -1, "a▁a": -1})).check()


def test_decoder_matches_sentencepiece_on_arbitrary_ids(model_path, library):
    rng = random.Random(1)
    decoder = Decoder(Path(model_path).read_bytes())
    id_lists = [
        [rng.randrange(rng.choice([3, 262, 32_000])) for _ in range(size % 7)]
        for size in range(700)
    ]
    assert decoder.decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]
    assert decoder.decode(pa.array([[None, -1, 32_000]])).to_pylist() == [
        library.decode([0, 0, 0])
    ]


def test_edge_case_rows_round_trip_through_encode_and_decode(
    spark, model_path, library
):
    rows = [*edge_case_rows(), (12, "a literal ▁ comes back as a space", "en", "web")]
    encoded_df = encode_pieces(
        table(spark, rows, [*CONFLICTING_COLUMN_NAMES, "piece_ids"]), model_path
    )
    expected = [
        (doc_id, library.encode(text or ""), doc_id != 12) for doc_id, text, *_ in rows
    ]
    assert_rows(encoded_df.select("doc_id", "piece_ids", "round_trips"), expected)
    decoded_df = decode_pieces(encoded_df, model_path).select(
        "doc_id", "text", "lang", "row", "`a.b`"
    )
    assert_rows(
        decoded_df,
        [
            (doc_id, (text or "").replace("▁", " "), lang, "mine", "mine")
            for doc_id, text, lang, _ in rows
        ],
    )


def test_handles_null_ids_and_empty_input(spark, model_path):
    assert_rows(
        decode_pieces(
            spark.sql("SELECT 1 AS n, CAST(null AS array<int>) AS piece_ids"),
            model_path,
        ),
        [(1, "")],
    )
    assert_rows(
        decode_pieces(encode_pieces(table(spark, []), model_path), model_path), []
    )


def test_handles_single_column_input_and_invalid_utf8(spark, model_path):
    # The text is deliberately truncated in the middle of a multi-byte character.
    encoded_df = encode_pieces(
        spark.sql("SELECT string(x'61C3') AS text"), model_path
    ).select("piece_ids")
    assert_rows(decode_pieces(encoded_df, model_path), [("a\ufffd",)])


def test_word_cache_eviction_between_batches_preserves_encoding(
    model_path, library, monkeypatch
):
    monkeypatch.setattr("ordermill.llm.pieces._REMEMBERED_IDS", 500)
    encoder = Encoder(Path(model_path).read_bytes())
    for text in map(prose, range(8)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text)]
