"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Null text is treated as empty; null ids, languages and
sources are treated as regular values; long texts are not truncated; and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.documents import exclude_documents
from ordermill.llm.mixing import mix_sources
from ordermill.llm.pieces import encode_pieces
from ordermill.llm.quality_rules import apply_quality_rules
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.toxicity import score_toxicity
from ordermill.session import build_session
from ordermill.sources import filesystem
from ordermill.sources.outputs import compute_fingerprint
from ordermill.sources.tables import table_path, write_table
from ordermill.sources.workspace import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, short, repetitive and outlier documents. Duplicate rows are kept or dropped together."""
    return exclude_documents(docs, apply_quality_rules(docs).where(~F.col("kept")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, using the labelled examples in ``sf_dir``.

    Empty texts are kept. Duplicate rows are kept or dropped together.
    """
    training_docs = queries.read(spark, sf_dir, "documents")
    labels = queries.TOXICITY.training_labels(spark, sf_dir)
    return exclude_documents(
        docs,
        score_toxicity(docs, training_docs, labels).where(
            F.col("score") >= queries.TOXICITY.threshold
        ),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size. Upsampled rows keep their id."""
    return mix_sources(docs, annotate=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``piece_ids`` and add ``round_trips``, true if decoding restores the text."""
    return encode_pieces(docs, queries.get_tokenizer_path(queries.PIECE_MODEL))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a subdirectory of ``output`` named after the stage. ``output`` defaults to a new
    directory in the shared workspace. Rerunning with the same ``output`` skips completed stages whose inputs are
    unchanged.
    """
    output = output or new_scratch_path(spark, "corpus")
    input_path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = filesystem.join(output, name)
        marker_path = filesystem.join(
            stage_path,
            "_FINISHED-"
            + compute_fingerprint(spark, [input_path, table_path(sf_dir, "labels")]),
        )
        if not filesystem.exists(spark, marker_path):
            write_table(
                stage(spark, spark.read.parquet(input_path), sf_dir), stage_path
            )
            filesystem.touch(spark, marker_path)
        input_path = stage_path
    return spark.read.parquet(input_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument(
        "output",
        help="folder for the result of each stage; reuse it to continue a stopped run",
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output)
