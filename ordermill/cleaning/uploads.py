"""Validate, parse and clean CSV files uploaded by branches, given as rows of ``file_id, dataset, content``.

Each file is processed independently. A file's content arrives as a single value, so partitioning by file never creates
a group larger than a row that one task has already held in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.customers import signup_precedence, standardize_customers
from ordermill.cleaning.orders import ID_COLUMNS, parse_order_columns
from ordermill.functions import csv_text
from ordermill.operators.columns import evaluate_once, null_missing, rewrite
from ordermill.operators.ranking import dedupe_latest
from ordermill.sources.tables import write_table
from ordermill.sources.workspace import checkpoint_eagerly

VERDICT_COLUMNS = ("file_id", "dataset", "verdict", "absent_column", "num_records")
_RECORD_KEY = ("file_id", "record_no")


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each file as ``missing``, ``empty``, ``malformed``, ``missing_column`` or ``ok``.

    A file is malformed if it has an unclosed quote or a record with more fields than the header. ``num_records`` is
    the number of records in a well-formed file, excluding the header.
    """
    return _inspect_files(files).select(*VERDICT_COLUMNS)


def load_order_files(files: DataFrame, rejected_path: str) -> DataFrame:
    """Load raw records from valid order files, and write validation results for the rest to ``rejected_path``."""
    return _load_valid_records(
        files, "orders", schemas.RAW_ORDERS.names, rejected_path
    ).drop("places")


def clean_order_files(files: DataFrame, rejected_path: str) -> DataFrame:
    """Clean each valid order file separately, using per-file medians and skipping rules for columns it lacks."""
    records = _load_valid_records(
        files, "orders", schemas.RAW_ORDERS.names, rejected_path
    )
    all_ids_null = (
        _has_column("order_id")
        & _has_column("customer_id")
        & F.coalesce(*ID_COLUMNS).isNull()
    )
    orders = parse_order_columns(
        evaluate_once(records, *ID_COLUMNS).where(~all_ids_null).repartition("file_id")
    )
    orders = orders.withColumn(
        "status", F.when(_has_column("status"), F.col("status"))
    ).drop("places")

    file_median = F.median("amount").over(Window.partitionBy("file_id"))
    product_median = F.median("amount").over(Window.partitionBy("file_id", "product"))
    imputed_amount = F.coalesce(
        "amount", F.when(F.col("product").isNotNull(), product_median), file_median
    )
    return orders.withColumn("amount", imputed_amount)


def clean_customer_files(files: DataFrame, rejected_path: str) -> DataFrame:
    """Clean and deduplicate each valid customer file separately. On ties, keep the last record in the file."""
    records = _load_valid_records(
        files, "customers", schemas.RAW_CUSTOMERS.names, rejected_path
    )
    customers = standardize_customers(records).withColumns(
        {
            "region": F.when(_has_column("region"), F.col("region")),
            # If the file has no id column, use the record number as a surrogate key so no records are merged.
            "anonymous": F.when(~_has_column("customer_id"), F.col("record_no")),
        }
    )
    latest = dedupe_latest(
        customers,
        ["file_id", "customer_id", "anonymous"],
        [*signup_precedence(), "record_no"],
    )
    return latest.select(*_RECORD_KEY, *schemas.CLEAN_CUSTOMERS.names)


def _inspect_files(files: DataFrame) -> DataFrame:
    """Return each file's validation columns, ``header`` names and ``records``, starting with the header record."""
    records = F.col("records")
    header = F.col("header")
    parsed = files.select(
        "file_id", "dataset", csv_text.records(F.col("content")).alias("records")
    )
    parsed = parsed.withColumn(
        "header", F.transform(csv_text.fields(F.get(records, 0)), csv_text.unquote)
    )

    has_unclosed_quote = csv_text.ends_inside_quotes(
        F.try_element_at(records, F.lit(-1))
    )
    has_extra_fields = F.exists(
        records, lambda record: F.size(csv_text.fields(record)) > F.size(header)
    )
    parse_error = (
        F.when(records.isNull(), "missing")
        .when(F.size(records) == 0, "empty")
        .when(has_unclosed_quote | has_extra_fields, "malformed")
    )
    is_well_formed = F.col("fault").isNull()
    missing_order_column = F.when(
        ~F.array_contains(header, "order_date"), "order_date"
    ).when(
        F.array_contains(header, "amount") & ~F.array_contains(header, "product"),
        "product",
    )
    missing_column = F.when(
        is_well_formed & (F.col("dataset") == "orders"), missing_order_column
    )
    return parsed.withColumn("fault", parse_error).withColumns(
        {
            "verdict": F.coalesce(
                "fault",
                F.when(missing_column.isNotNull(), "missing_column"),
                F.lit("ok"),
            ),
            "absent_column": missing_column,
            "num_records": F.when(is_well_formed, F.size(records) - 1).cast("long"),
        }
    )


def _load_valid_records(
    files: DataFrame, dataset: str, column_names: Sequence[str], rejected_path: str
) -> DataFrame:
    """Parse ``column_names`` from the dataset's valid files, with their header indices in a ``places`` struct.

    Validation results for rejected files are written to ``rejected_path``.
    """
    inspected = checkpoint_eagerly(
        _inspect_files(files.where(F.col("dataset") == dataset))
    )
    is_valid = F.col("verdict") == "ok"
    write_table(inspected.where(~is_valid).select(*VERDICT_COLUMNS), rejected_path)

    header_indices = F.struct(
        *(
            (F.array_position("header", name) - 1).cast("int").alias(name)
            for name in column_names
        )
    )
    records = (
        inspected.where(is_valid)
        .select("file_id", header_indices.alias("places"), "records")
        .select(
            "file_id", "places", F.posexplode("records").alias("record_no", "record")
        )
        .where(F.col("record_no") > 0)
        .withColumns(
            {
                "record_no": F.col("record_no").cast("long"),
                "fields": csv_text.fields(F.col("record")),
            }
        )
    )
    fields = (
        F.get("fields", F.col("places")[name]).alias(name) for name in column_names
    )
    raw_records = records.select(*_RECORD_KEY, *fields, "places")
    return null_missing(
        rewrite(raw_records, dict.fromkeys(column_names, csv_text.unquote))
    )


def _has_column(name: str) -> Column:
    """Return whether the header of the record's source file contains the column."""
    return F.col("places")[name] >= 0
