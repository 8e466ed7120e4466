from pyspark.sql import functions as F

from ordermill.llm.documents import (
    sample_by_hash,
    sample_labelled_examples,
    select_with_identity,
    pack_with_tiebreaker,
)
from tests.llm.corpus import make_labels_df
from tests.support import assert_rows, rows_of


def test_sample_by_hash_selects_smallest_hashes(spark):
    df = spark.range(50_000)
    assert sample_by_hash(df, "id", 70, out_of=50_000).collect() == df.orderBy(
        F.xxhash64("id")
    ).take(70)


def test_labelled_sample_respects_limit_with_duplicate_ids(spark):
    docs_df = spark.range(3000).selectExpr(
        "id % 2 AS doc_id", "string(id div 6) AS text"
    )
    examples = sample_labelled_examples(
        select_with_identity(docs_df), make_labels_df(spark, [0, 1]), limit=40
    ).collect()
    assert len({row.text for row in examples}) == len(examples) == 40
    assert {(row.doc_id, row.label) for row in examples} == {(1, 1)}


def test_tiebreaker_distinguishes_duplicates_regardless_of_partitioning(spark):
    docs_df = spark.range(40).selectExpr(
        "nullif(id div 10, 3) AS doc_id", "map('odd', id % 2) AS details"
    )
    packed_df = pack_with_tiebreaker(docs_df).select(
        "row.doc_id", "row.details.odd", "mark"
    )
    assert len({row.mark for row in packed_df.collect()}) == 40
    assert_rows(
        pack_with_tiebreaker(docs_df.repartition(3)).select(
            "row.doc_id", "row.details.odd", "mark"
        ),
        rows_of(packed_df),
    )
