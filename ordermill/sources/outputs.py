"""Read and write processed outputs: two cleaned tables and four reports, each a CSV directory named ``<output>.csv``."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordermill import __version__, schemas
from ordermill.errors import IncompleteOutputError
from ordermill.sources import filesystem
from ordermill.sources.csv_files import load_typed_csv, write_csv

OUTPUT_SCHEMAS = {**schemas.CLEANED_TABLES, **schemas.REPORTS}
_SUCCESS_MARKER_PREFIX = "_FINISHED-"
# No report reads these columns of the cleaned tables, and an export may lack their source columns.
_OPTIONAL_COLUMNS = dict.fromkeys(
    schemas.CLEANED_TABLES,
    ("email", "signup_date", "is_valid_email", "order_year_month"),
)


def csv_path(folder: str, name: str) -> str:
    """Return the path of the named CSV table in a raw or processed directory."""
    return filesystem.join(folder, f"{name}.csv")


def compute_fingerprint(
    spark: SparkSession, paths: Iterable[str], *options: object
) -> str:
    """Hash the names, sizes and modification times of the files at ``paths``, the job options and the library version."""
    listing = [(str(path), filesystem.list_status(spark, path)) for path in paths]
    return hashlib.sha256(repr((listing, options, __version__)).encode()).hexdigest()


def write_output(df: DataFrame, folder: str, name: str, input_fingerprint: str) -> None:
    """Write an output, then a success marker whose name includes ``input_fingerprint`` (see :func:`compute_fingerprint`)."""
    write_csv(df, csv_path(folder, name))
    filesystem.touch(
        df.sparkSession,
        filesystem.join(
            csv_path(folder, name), _SUCCESS_MARKER_PREFIX + input_fingerprint
        ),
    )


def is_up_to_date(
    spark: SparkSession, folder: str, name: str, input_fingerprint: str
) -> bool:
    """Return whether the output was fully written from inputs with the given fingerprint."""
    return filesystem.exists(
        spark,
        filesystem.join(
            csv_path(folder, name), _SUCCESS_MARKER_PREFIX + input_fingerprint
        ),
    )


def load_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a cleaned table or a report with its schema.

    A missing output, an empty file and an incomplete write each raise a different error.
    """
    path = csv_path(folder, name)
    if filesystem.is_directory(spark, path) and not filesystem.matches(
        spark, path, f"{{_SUCCESS,{_SUCCESS_MARKER_PREFIX}*}}"
    ):
        raise IncompleteOutputError(f"Output was not written completely: {path}")
    return load_typed_csv(
        spark, path, OUTPUT_SCHEMAS[name], _OPTIONAL_COLUMNS.get(name, ())
    )


def load_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the four stored reports by name."""
    if name not in schemas.REPORTS:
        raise ValueError(
            f"Unknown report '{name}'; choose from {', '.join(schemas.REPORTS)}"
        )
    return load_output(spark, folder, name)
