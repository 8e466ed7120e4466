from collections import Counter

import pytest

import corpus_pipeline
from ordermill.llm import queries
from ordermill.llm.pieces import decode_pieces
from ordermill.sources.workspace import materialize_as_parquet
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, edge_case_rows, table


def run_stages(spark, docs_df, data_dir):
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir), name)
        yield docs_df.collect()


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, sample_texts):
    results = list(
        run_stages(spark, queries.read(spark, sample_dir, "documents"), sample_dir)
    )
    high_quality, non_toxic, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert (
        set(sample_texts)
        > set(high_quality)
        > set(non_toxic)
        > set(deduplicated)
        >= set(mixed)
        and mixed == encoded
    )

    labels = queries.read(spark, sample_dir, "labels").collect()
    long_enough_ids = {
        doc_id for doc_id, text in sample_texts.items() if len(text.split()) > 49
    }
    clean_ids = {
        row.doc_id for row in labels if row.quality and not row.toxic
    } & long_enough_ids
    toxic_ids = {row.doc_id for row in labels if row.toxic} & set(high_quality)
    assert not any(row.doc_id in high_quality for row in labels if not row.quality)
    assert len(clean_ids & set(non_toxic)) > 0.98 * len(clean_ids) and len(
        toxic_ids & set(non_toxic)
    ) < 0.35 * len(toxic_ids)
    assert len({sample_texts[doc_id] for doc_id in deduplicated}) == len(deduplicated)
    assert (
        mixed.total() == pytest.approx(len(deduplicated), rel=0.15)
        and max(mixed.values()) > 1
    )
    assert all(row.round_trips for row in results[-1])


def test_output_token_ids_decode_to_input_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, data_dir),
        queries.get_tokenizer_path(queries.PIECE_MODEL),
    )
    docs_df = queries.read(spark, data_dir, "documents")
    assert (
        set()
        < set(decoded_df.select(*docs_df.columns).collect())
        < set(docs_df.collect())
    )


@pytest.mark.parametrize(
    "rows, survivors",
    [(edge_case_rows(), [None, 5, 7, 7, -9]), ([], [])],
    ids=["odd", "empty"],
)
def test_handles_edge_case_rows_and_empty_input(spark, sample_dir, rows, survivors):
    docs_df = table(
        spark, rows, [*CONFLICTING_COLUMN_NAMES, "kept", "rate", "copy", "piece_ids"]
    )
    _, _, deduplicated, mixed, encoded = run_stages(spark, docs_df, sample_dir)
    assert Counter(row.doc_id for row in deduplicated) == Counter(survivors)
    assert set(mixed) <= set(deduplicated) and len(encoded) == len(mixed)


def test_run_resumes_after_interruption_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_spy_stage(name):
        def stage(_spark, docs_df, _data_dir):
            calls.append(name)
            if len(calls) == 2:
                raise InterruptedError
            return docs_df

        return name, stage

    def run():
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy_stage("first"), make_spy_stage("second")]
    )
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(InterruptedError):
        run()
    assert run() == run() == 0 and calls == ["first", "second", "second"]
    table(spark, edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert run() == len(edge_case_rows()) and calls[3:] == ["first", "second"]
