"""Ingestion of raw CSV exports into the Parquet tables that the named queries read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.operators.series import stack
from ordermill.quality.cells import null_profile
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import load_typed_csv
from ordermill.sources.outputs import csv_path
from ordermill.sources.tables import table_path, write_table

EXPORT_NAMES = ("orders", "customers", "products")


def ingest_exports(
    spark: SparkSession, raw_dir: str, data_dir: str, multi_line: bool = True
) -> DataFrame:
    """Write the three exports, uncleaned but with missing values as null, and return their null profile."""
    load_csv = partial(load_typed_csv, spark, multi_line=multi_line)
    exports = {
        name: load_csv(csv_path(raw_dir, name), schemas.INPUT_TABLES[f"raw_{name}"])
        for name in EXPORT_NAMES
    }
    write_tasks = (
        partial(write_table, df, table_path(data_dir, f"raw_{name}"))
        for name, df in exports.items()
    )
    return stack(
        dict(zip(exports, map(null_profile, run_concurrently(spark, *write_tasks)))),
        "dataset",
    )
