"""Batch and streaming I/O for Parquet tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.errors import MissingInputError, OutputConflictError
from ordermill.sources import filesystem

# Table readers ignore paths that start with an underscore.
SUPERSEDED_DIR = "_superseded"
_OWNERSHIP_MARKER = "_ORDERMILL"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Table not found: {path}")
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(path)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from ``path``, which is a Parquet file or a directory that receives new files."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Feed not found: {path}")
    # By default the file source ignores files over a week older than the newest one, which could skip restored files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_directory(spark, path):
        return reader.parquet(str(path))
    # The file source only accepts directories and globs, so use a glob that matches just this file.
    parent_dir, separator, filename = str(path).rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{filename}}}")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a Parquet table and return a DataFrame that reads it back.

    The directory must be new, empty, or previously written by this function. Nothing is deleted: output from earlier
    runs, complete or partial, is archived in the ``_superseded`` subdirectory for a retention job to remove.
    """
    spark = rows.sparkSession
    _claim_table_dir(spark, path)
    _archive_files(
        spark,
        path,
        {entry.name for entry in filesystem.list_status(spark, path)}
        - {_OWNERSHIP_MARKER, SUPERSEDED_DIR},
    )
    rows.write.parquet(str(path), mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(str(path))


def replace_partition(rows: DataFrame, path: str, partition_dir: str) -> None:
    """Overwrite one partition directory with ``rows``, which may be empty or derived from the table itself.

    The new data is fully staged before the old directory is archived, as in :func:`write_table`.
    """
    spark = rows.sparkSession
    staging_dir = filesystem.join(path, f"_incoming-{uuid.uuid4().hex}")
    _claim_table_dir(spark, path)
    rows.write.parquet(staging_dir)
    _archive_files(
        spark,
        path,
        {entry.name for entry in filesystem.list_status(spark, path)} & {partition_dir},
    )
    filesystem.move(spark, staging_dir, filesystem.join(path, partition_dir))


def _claim_table_dir(spark: SparkSession, path: str) -> None:
    """Add the ownership marker to a new or empty directory. Raise if a non-empty directory lacks the marker."""
    names = [entry.name for entry in filesystem.list_status(spark, path)]
    if not names:
        filesystem.touch(spark, filesystem.join(path, _OWNERSHIP_MARKER))
    elif _OWNERSHIP_MARKER not in names:
        raise OutputConflictError(f"Will not overwrite what is at {path}")


def _archive_files(spark: SparkSession, path: str, names: set[str]) -> None:
    archive_dir = filesystem.join(path, SUPERSEDED_DIR, uuid.uuid4().hex)
    for name in names:
        filesystem.move(
            spark, filesystem.join(path, name), filesystem.join(archive_dir, name)
        )
