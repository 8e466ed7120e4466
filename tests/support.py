"""Helpers for building small shop datasets and comparing results."""

import math
import re
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill import schemas
from ordermill.sources import filesystem


@contextmanager
def settings(spark, values):
    """Override Spark session configs within a ``with`` block, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def track_rows_read(spark, folder: Path):
    """Write a Spark event log to ``folder`` and yield a function that counts input rows read once the block exits."""
    return _track_task_metric(
        spark, folder, r'"Input Metrics":[^}]*"Records Read":(\d+)', sum
    )


def track_max_task_rows_read(spark, folder: Path):
    """Like :func:`track_rows_read`, but report the maximum number of rows read by a single task."""
    return _track_task_metric(
        spark, folder, r'"Input Metrics":[^}]*"Records Read":(\d+)', max
    )


def track_rows_shuffled(spark, folder: Path):
    """Like :func:`track_rows_read`, but report the total shuffle records written."""
    return _track_task_metric(spark, folder, r'"Shuffle Records Written":(\d+)', sum)


def track_peak_task_memory(spark, folder: Path):
    """Like :func:`track_rows_read`, but report the highest peak execution memory of any task, in bytes."""
    return _track_task_metric(spark, folder, r'"Peak Execution Memory":(\d+)', max)


@contextmanager
def _track_task_metric(spark, folder: Path, pattern: str, combine):
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield lambda: combine(
            map(int, re.findall(pattern, (folder / log_name).read_text()))
        )
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def run_with_commit_failures(job):
    """Retry ``job`` until it succeeds, injecting one failure between each write and its commit."""
    original_touch = filesystem.touch
    failed_commits = set()

    def touch_or_fail(spark, path):
        commit_key = path.rpartition("-")[0]
        if commit_key not in failed_commits:
            failed_commits.add(commit_key)
            raise InterruptedError("stopped by the test")
        original_touch(spark, path)

    with mock.patch.object(filesystem, "touch", touch_or_fail):
        while True:
            try:
                result = job()
            except (InterruptedError, StreamingQueryException) as error:
                assert "stopped by the test" in str(error)
            else:
                assert failed_commits
                return result


def add_rows(folder: Path, table_name: str, rows) -> Path:
    """Append ``rows`` as a new Parquet file to an input table in ``folder`` and return the file's path."""
    schema = to_arrow_schema(schemas.INPUT_TABLES[table_name])
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    # Write to a hidden file, then rename it, so a running stream never reads a partially written file.
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, table_dir / f"_{file_name}")
    return (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_shop(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` with the given rows; omitted tables are written empty."""
    for table_name in schemas.INPUT_TABLES:
        add_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(data_dir, statement: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in schemas.INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(statement).to_arrow_table()


def rows_of(table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Convert timestamps to UTC and sort rows by a null-safe key that rounds floats to six decimal places."""

    def sort_key(row):
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def normalise_timezone(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    return sorted((tuple(map(normalise_timezone, row)) for row in rows), key=sort_key)


def assert_rows(table, expected) -> None:
    """Assert that the table has exactly the expected rows in any order, with a 1e-9 relative tolerance for floats."""
    actual = rows_of(table)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_arrow_table(df, expected: pa.Table) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the Arrow table."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, rows_of(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].partition("<")[0])
        for field in table.schema
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
