"""Cached token counting, so each distinct text is encoded only once across duplicates and corpus versions."""

import hashlib
import json
import re
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.functions.cells import WHITESPACE
from ordermill.llm.documents import BatchFunction, map_column, text_or_empty
from ordermill.operators.lookup import HotKeys, Lookup
from ordermill.sources import filesystem
from ordermill.sources.workspace import checkpoint_eagerly

# A word with its leading whitespace. The byte-level split pattern never merges across, or looks past, these boundaries.
_SPACED_WORD_PATTERN = re.compile(f"[{WHITESPACE}]+[^{WHITESPACE}]*|[^{WHITESPACE}]+")
_REMEMBERED_CHARACTERS = 6_000_000
_WORDS_PER_CALL = 1024


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) file, sent to executors so they need no local copy."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a local file."""
        return cls(
            "sentencepiece" if str(path).endswith(".model") else "tokenizers",
            Path(path).read_bytes(),
        )

    @property
    def version(self) -> str:
        """A digest of everything besides the text that affects a count: the file, the library and its version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)} ".encode() + self.content
        ).hexdigest()

    def counter(self) -> BatchFunction:
        """Return a batch function that counts tokens without truncation, padding or added special tokens."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                [len(processor.encode(text)) for text in texts.to_pylist()]
            ]
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The model's internal word cache outlives the model, so it would leak memory in a worker reused across tasks.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        if _supports_per_word_counting(tokenizer):
            return _CachedTokenCounter(tokenizer)
        return lambda texts: [
            [
                len(tokenizer.encode(text, add_special_tokens=False))
                for text in texts.to_pylist()
            ]
        ]


class TokenCountCache:
    """A Parquet table of ``digest`` and ``n_tokens``, partitioned by tokenizer version.

    The table is append-only with one writer at a time, and each row is valid independently of the others. An
    interrupted job therefore cannot leave incorrect counts, and duplicate digests are harmless.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, version: str):
        self.spark = spark
        self.path = filesystem.join(cache_dir, f"tokenizer={version}")

    def read(self) -> DataFrame:
        """Read the cached counts for this tokenizer version."""
        if not filesystem.exists(self.spark, self.path):
            return self.spark.sql(
                "SELECT binary(null) AS digest, bigint(null) AS n_tokens WHERE false"
            )
        return self.spark.read.schema("digest binary, n_tokens long").parquet(self.path)

    def append(self, counts_df: DataFrame) -> None:
        """Append new counts, rebalancing partitions to avoid small files."""
        counts_df.hint("rebalance").write.parquet(self.path, mode="append")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Texts are looked up in ``cache_dir`` by SHA-256 digest. Cache misses are deduplicated, encoded and appended to the
    cache; cache hits and duplicate texts are never sent to Python workers. Null text is treated as empty, with zero
    tokens. No other normalisation is applied, because it would change the count of a byte-level tokenizer.

    Long texts are not truncated. Duplicate rows and rows with null ids are preserved, and other columns are ignored.
    Empty input returns an empty result.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer.version)
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests_df = checkpoint_eagerly(
        texts_df.select(
            "doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    hot_keys = HotKeys(digests_df, ["doc_id", "digest"], ["digest"])

    docs_by_digest = digests_df.groupBy("digest", "doc_id").count().groupBy("digest")
    distinct = docs_by_digest.agg(
        F.min(F.struct("doc_id", "count")).alias("first")
    ).select("digest", "first.*")
    distinct = Lookup.of(distinct, "digest")
    counts_df = checkpoint_eagerly(
        distinct.select()
        .attach(cache.read(), "left_semi", hot_keys)
        .dropDuplicates(["digest"])
    )
    misses = Lookup.of(
        distinct.table.join(counts_df, "digest", "left_anti"),
        "doc_id",
        "digest",
        most=F.max("count"),
    )
    if misses.measured["num_rows"]:
        uncached_df = (
            misses.where(F.col("count") == 1)
            .select()
            .attach(texts_df, "left_semi", hot_keys)
        )
        if misses.measured["most"] > 1:
            uncached_df = uncached_df.union(
                misses.where(F.col("count") > 1)
                .select()
                .attach(texts_df, "left_semi", hot_keys)
                .distinct()
            )
        new_counts_df = checkpoint_eagerly(
            map_column(
                uncached_df.select("digest", "text"),
                "text",
                tokenizer.counter,
                "n_tokens long",
            )
        )
        cache.append(new_counts_df)
        counts_df = counts_df.union(new_counts_df)
    return (
        Lookup.of(counts_df, "digest")
        .attach(digests_df, hot=hot_keys)
        .select("doc_id", "n_bytes", "n_tokens")
    )


class _CachedTokenCounter:
    """Sums per-word token counts, encoding only the words missing from a bounded in-memory cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, int] = {}
        self._num_characters = 0

    def __call__(self, texts: pa.Array) -> list[list[int]]:
        return [[self._count(text) for text in texts.to_pylist()]]

    def _count(self, text: str) -> int:
        if self._num_characters > _REMEMBERED_CHARACTERS:
            self._known, self._num_characters = {}, 0
        words = _SPACED_WORD_PATTERN.findall(text)
        uncached_words = list(set(words).difference(self._known))
        self._num_characters += sum(map(len, uncached_words))
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            batch = uncached_words[start : start + _WORDS_PER_CALL]
            word_ids = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).word_ids
            self._known.update(
                zip(batch, np.bincount(word_ids, minlength=len(batch)).tolist())
            )
        return sum(map(self._known.__getitem__, words))


def _supports_per_word_counting(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level tokenizer whose added tokens neither contain nor strip whitespace."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_plain_byte_level = (
        config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    matches_whitespace = any(
        token.lstrip or token.rstrip or set(token.content) & set(WHITESPACE)
        for token in added_tokens
    )
    return (
        is_plain_byte_level and tokenizer.normalizer is None and not matches_whitespace
    )
