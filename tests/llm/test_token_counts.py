import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.functions.cells import WHITESPACE
from ordermill.llm import queries
from ordermill.llm.token_counts import TokenCountCache, TokenizerFile, count_tokens
from tests.llm.corpus import make_documents_df, edge_case_rows, table
from tests.support import assert_rows


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def byte_bpe():
    return queries.get_tokenizer_path(queries.BYTE_BPE)


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts, byte_bpe):
    reference_counter = make_reference_token_counter(byte_bpe)
    expected = [
        (doc_id, len(text.encode()), n := reference_counter(text), n > 1024)
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(queries.token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counter_matches_reference_tokenizer_for_any_whitespace(name):
    path = queries.get_tokenizer_path(name)
    counter = TokenizerFile.read(path).counter()
    reference_counter = make_reference_token_counter(path)
    fragments = [
        *WHITESPACE,
        " ",
        "  ",
        "\x1c",
        "\u180e",
        "\u200b",
        "'s",
        "'",
        "!",
        "7",
        "the",
        "é",
        "<|endoftext|>",
    ]

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.sampled_from(fragments), max_size=14).map("".join))
    def assert_counts_match(text):
        assert counter(pa.array([text])) == [[reference_counter(text)]]

    assert_counts_match()


def test_edge_case_rows_without_broadcast_joins(spark, tmp_path, byte_bpe, as_if_large):
    reference_counter = make_reference_token_counter(byte_bpe)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_rows(
        count_tokens(table(spark, edge_case_rows()), byte_bpe, str(tmp_path)), expected
    )
    assert_rows(count_tokens(table(spark, []), byte_bpe, str(tmp_path / "unused")), [])


def test_encodes_only_distinct_cache_misses_and_isolates_tokenizer_versions(
    spark, tmp_path, byte_bpe
):
    cache = TokenCountCache(spark, str(tmp_path), TokenizerFile.read(byte_bpe).version)
    # Seed the cache with a deliberately wrong count to detect whether its text is re-encoded.
    cache.append(spark.sql("SELECT unhex(sha2('one', 256)) AS digest, 99L AS n_tokens"))
    docs_df = make_documents_df(spark, ["one", "one two", "one two", None, ""])
    docs_df = docs_df.union(docs_df.where("doc_id = 1"))
    for _ in range(2):
        counts_df = count_tokens(docs_df, byte_bpe, str(tmp_path))
        assert_rows(
            counts_df,
            [(0, 3, 99), (1, 7, 2), (1, 7, 2), (2, 7, 2), (3, 0, 0), (4, 0, 0)],
        )
        assert cache.read().count() == 3
    sentencepiece_counts_df = count_tokens(
        docs_df, queries.get_tokenizer_path(queries.PIECE_MODEL), str(tmp_path)
    )
    assert sentencepiece_counts_df.where("doc_id = 0").first().n_tokens == 1
