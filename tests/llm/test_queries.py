"""Run every built-in query through the CLI against edge-case and empty Parquet tables."""

import math

import pytest

from ordermill.llm.__main__ import QUERIES, main
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, edge_case_rows, table

# Output column names that may also be present in the input.
RESULT_COLUMNS = (
    "n_tokens",
    "held_out",
    "component_id",
    "piece_ids",
    "matches",
    "mark",
    "n_words",
    "kept",
    "size",
    "slot",
)
LABELS = [(5, 1, 0), (5, 1, 0), (6, 0, 1), (1, 0, None), (None, 1, 1), (404, None, 1)]
EMBEDDINGS = [
    (0, [1.0, 0.5]),
    (0, [1.0, 0.5]),
    (1, []),
    (2, [0.5]),
    (50, None),
    (None, [1.0]),
    (100, [math.nan]),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    """Write the three input tables, and return their directory and whether they contain rows."""
    data_dir = tmp_path_factory.mktemp("tables")
    has_rows = request.param == "odd"
    dfs = {
        "documents": table(
            spark, edge_case_rows(), CONFLICTING_COLUMN_NAMES + RESULT_COLUMNS
        ),
        "labels": spark.createDataFrame(
            LABELS, "doc_id long, quality int, toxic int"
        ).selectExpr("*", "7 AS label"),
        "embeddings": spark.createDataFrame(
            EMBEDDINGS, "vec_id long, embedding array<float>"
        ),
    }
    for name, df in dfs.items():
        df.selectExpr("*", "7 AS vector").where(str(has_rows)).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir), has_rows


@pytest.mark.parametrize("name", [query.__name__ for query in QUERIES])
def test_query_does_not_drop_or_duplicate_rows(spark, tables, tmp_path, name):
    data_dir, has_rows = tables
    main([name, data_dir, str(tmp_path)])
    count_overrides = {"nearest_embeddings": [2], "source_mix": range(1, 1000)}
    assert spark.read.parquet(str(tmp_path)).count() in (
        count_overrides.get(name, [len(edge_case_rows())]) if has_rows else [0]
    )
