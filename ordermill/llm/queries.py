"""Entry points that run the corpus operators with production settings on a directory of input tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset of
the documents, and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.licenses import scan_licenses
from ordermill.llm.mixing import mix_sources
from ordermill.llm.pieces import encode_pieces
from ordermill.llm.quality_classifier import score_quality
from ordermill.llm.quality_rules import apply_quality_rules
from ordermill.llm.sharding import shard_documents
from ordermill.llm.simhash import find_near_duplicate_groups
from ordermill.llm.token_counts import count_tokens
from ordermill.llm.top_k import quantise, top_k_search
from ordermill.llm.toxicity import score_toxicity
from ordermill.sources.tables import table_path
from ordermill.sources.workspace import new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
QUERY_STRIDE, NEIGHBOURS = 50, 5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
NUM_SHARDS = 24


class LabelConfig(NamedTuple):
    """Classifier settings: the label column, the number of folds, the held-out fold and the decision threshold."""

    column: str
    folds: int
    test_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return a boolean column that is true for documents in the test fold."""
        return (
            F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.test_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training folds."""
        labels = read(spark, data_dir, "labels").where(~self.held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))

    def report(self, scores_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each document's held-out flag, score and predicted label, plus ``extra_cols``."""
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scores_df.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted, *extra_cols
        )


TOXICITY = LabelConfig("toxic", folds=4, test_fold=2, threshold=0.3)
QUALITY = LabelConfig("quality", folds=3, test_fold=1, threshold=0.5)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet without transforming it."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. Reuse ``cache_dir`` to avoid recomputation."""
    cache_dir = cache_dir or new_scratch_path(spark, "token_counts")
    counts_df = count_tokens(
        read(spark, data_dir, "documents"), get_tokenizer_path(BYTE_BPE), cache_dir
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of every 50th embedding by quantised inner product, excluding self-matches."""
    vectors_df = quantise(read(spark, data_dir, "embeddings"))
    return top_k_search(
        vectors_df.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors_df, NEIGHBOURS
    )


# DuckDB SQL equivalent of `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % {QUERY_STRIDE} = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, with the labelled examples and terms that explain it."""
    docs = read(spark, data_dir, "documents")
    return TOXICITY.report(
        score_toxicity(docs, docs, TOXICITY.training_labels(spark, data_dir)),
        "evidence",
        "terms",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is of good quality."""
    return QUALITY.report(
        score_quality(
            read(spark, data_dir, "documents"), QUALITY.training_labels(spark, data_dir)
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, piece count and round-trip flag."""
    encoded_df = encode_pieces(
        read(spark, data_dir, "documents").select("doc_id", "text"),
        get_tokenizer_path(PIECE_MODEL),
    )
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the location of each match."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results_df = apply_quality_rules(read(spark, data_dir, "documents"))
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_capitals", "distance"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by bytes, with a checksum of its text after sharding."""
    return shard_documents(
        read(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
