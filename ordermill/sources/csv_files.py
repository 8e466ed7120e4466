"""Read and write CSV files with headers. A path may be a single file or a directory of files with the same header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ordermill import schemas
from ordermill.errors import EmptyInputError, InputError, MissingInputError
from ordermill.functions import csv_text
from ordermill.functions.cells import MISSING_MARKERS, as_column, strip
from ordermill.functions.money import coerce_numeric
from ordermill.operators.columns import evaluate_once, null_missing, require_columns
from ordermill.sources import csv_splits, filesystem

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1",
    "spark.sql.files.openCostInBytes": "1",
}
_MAX_ERROR_RECORD_CHARS = 200
_UNSPLITTABLE_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
ROWS_PER_FILE = 250_000
WHOLE_FILE_LIMIT_SETTING = "spark.ordermill.wholeCsvLimitBytes"
DEFAULT_WHOLE_FILE_LIMIT = 128 * 1024 * 1024


def load_csv(
    spark: SparkSession,
    path: str,
    null_markers: Sequence[str] = MISSING_MARKERS,
    multi_line: bool = True,
    order_col: str | None = None,
) -> DataFrame:
    """Read every column in the header as a string, converting ``null_markers`` to null.

    LF and CRLF line endings may be mixed, and quoted text is preserved. Blank lines are skipped, short records are
    padded with nulls, and repeated headers are treated as data. A missing file, empty file or header mismatch raises
    immediately. A record with too many fields or an unclosed quote fails the job that reads it. Every error includes
    the file name. If set, ``order_col`` names an extra column that orders rows by file name, then position in the file.

    Files larger than ``spark.ordermill.wholeCsvLimitBytes`` are split across tasks, unless their compression codec is
    not splittable. The lines are then shuffled and eagerly materialized to distinguish quoted line breaks from record
    boundaries. If the input has no quoted line breaks, pass ``multi_line=False`` so Spark splits it without that cost.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"File not found: {path}")
    header = [
        (name or "").removesuffix("\r")
        for name in _build_reader(spark, multi_line).csv(str(path)).first() or ()
    ]
    if not "".join(header).strip():
        raise EmptyInputError(
            f"CSV file is empty or does not begin with a header: {path}"
        )
    if any("\r" in name.replace("\r\n", "") for name in header):
        raise InputError(
            f"The lines of {path} end in bare carriage returns, which only single-line reading accepts"
        )
    _validate_headers(spark, path, header, multi_line)

    if multi_line and _has_large_file(spark, path):
        records = _read_records_in_splits(spark, path, len(header))
        sort_keys = F.col("file"), F.lit(0).cast("long"), F.col("place")
    else:
        records = _read_records(
            _build_reader(spark, multi_line).option("header", True), path, len(header)
        )
        sort_keys = (
            F.input_file_name(),
            F.input_file_block_start(),
            F.monotonically_increasing_id(),
        )
    columns = [
        F.col(f"cell{i}").alias(name)
        for i, name in enumerate(_deduplicate_column_names(header))
    ]
    if order_col:
        columns.append(
            F.struct(
                *(key.alias(f"col{i}") for i, key in enumerate(sort_keys, 1))
            ).alias(order_col)
        )
    return null_missing(records.select(*columns), markers=null_markers)


def load_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read the columns of ``schema`` by name and cast them to their types. Values that fail to cast become null.

    Columns listed in ``optional`` are omitted if they are missing from the header.
    """
    df = load_csv(spark, path, multi_line=multi_line)
    require_columns(
        df, [name for name in schema.names if name not in optional], source=str(path)
    )
    present_fields = (field for field in schema if field.name in df.columns)
    return df.select(
        *(
            _cast_column(field.name, field.dataType).alias(field.name)
            for field in present_fields
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a directory of CSV files with headers, overwriting any existing data.

    Files small enough for one task are the cheapest to read back, so each is capped at ``ROWS_PER_FILE`` rows, or at
    ``spark.sql.files.maxRecordsPerFile`` if the session sets it.
    """
    configured_limit = int(
        df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    max_records = configured_limit if configured_limit > 0 else ROWS_PER_FILE
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=max_records
    ).csv(str(path), header=True)


def _build_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    # With auto-detection, Spark applies the first line ending to the whole file and also normalizes it inside quotes.
    return reader.option("lineSep", "\n") if multi_line else reader


def _has_large_file(spark: SparkSession, path: str) -> bool:
    limit = int(spark.conf.get(WHOLE_FILE_LIMIT_SETTING, str(DEFAULT_WHOLE_FILE_LIMIT)))
    return any(
        file.size > limit and not file.name.endswith(_UNSPLITTABLE_EXTENSIONS)
        for file in filesystem.list_status(spark, path)
    )


def _read_records(reader: DataFrameReader, path: str, num_columns: int) -> DataFrame:
    """Read and validate records, returning columns ``cell0``, ``cell1`` and so on.

    Spark exposes a record's raw text only if it does not match the schema. The extra ``spare`` column forces a mismatch
    so that valid records expose theirs too.
    """
    cell_cols = [f"cell{i}" for i in range(num_columns)]
    schema = schemas.schema(
        **dict.fromkeys([*cell_cols, "spare", "text"], schemas.STRING)
    )
    df = reader.option("columnPruning", False).csv(
        str(path), schema=schema, columnNameOfCorruptRecord="text"
    )
    return _validate_records(df, cell_cols, F.input_file_name())


def _read_records_in_splits(
    spark: SparkSession, path: str, num_columns: int
) -> DataFrame:
    """Like :func:`_read_records`, but split each file across tasks, skip headers, and add ``file`` and ``place`` columns."""
    cell_cols = [f"cell{i}" for i in range(num_columns)]
    df = csv_splits.read_records(spark, path).withColumn(
        "fields", csv_text.fields(F.col("text"))
    )
    parsed_fields = {
        name: _parse_field(F.get("fields", i))
        for i, name in enumerate([*cell_cols, "spare"])
    }
    df = evaluate_once(df, "fields").withColumn(
        "cells", F.struct(*(v.alias(name) for name, v in parsed_fields.items()))
    )
    return _validate_records(
        evaluate_once(df, "cells").select("*", "cells.*"),
        cell_cols,
        F.col("file"),
        "file",
        "place",
    )


def _parse_field(field: Column) -> Column:
    """Parse a field as Spark's CSV reader does, so that stray quotes are handled the same regardless of file size."""
    delimited = F.concat(field, F.lit(","))
    unquoted = F.from_csv(
        delimited, "value STRING, rest STRING", {**_CSV_OPTIONS, "multiLine": True}
    )["value"]
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def _validate_records(
    df: DataFrame, cell_cols: list[str], file_name: Column, *passthrough_cols: str
) -> DataFrame:
    """Validate records using their raw ``text`` and ``spare`` overflow column, and drop blank ones.

    Returns only ``cell_cols`` and ``passthrough_cols``.
    """
    # Cheap checks come first throughout, so short-circuiting avoids splitting the text of a typical record.
    text = F.col("text")
    fields = csv_text.fields(F.col("text"))
    may_have_extra_fields = (
        F.isnotnull("spare") | text.contains(",,") | text.contains('""')
    )
    has_extra_fields = text.isNull() | may_have_extra_fields & (
        F.size(fields) > len(cell_cols)
    )
    is_valid_record = (
        F.when(F.isnull([*cell_cols, "spare"][1]) & (strip(text) == ""), False)
        .when(
            csv_text.has_runaway_quote(text),
            _raise_record_error(file_name, "opens a quote that never closes", text),
        )
        .when(
            has_extra_fields,
            _raise_record_error(
                file_name, "has more fields than the header", *cell_cols, "spare"
            ),
        )
        .otherwise(True)
    )
    # A CRLF line ending leaves a trailing CR on the record's last field, unless that field was quoted.
    last_cell = F.coalesce(*reversed(cell_cols))
    has_trailing_cr = last_cell.endswith("\r") & ~F.element_at(fields, -1).startswith(
        '"'
    )
    cr_index = F.when(has_trailing_cr, F.size(fields) - 1).alias("ending")
    trimmed = F.nullif(F.left(last_cell, F.length(last_cell) - 1), F.lit(""))
    df = df.where(is_valid_record).select(
        *cell_cols,
        *passthrough_cols,
        cr_index,
        F.when(last_cell.endswith("\r"), trimmed).alias("trimmed"),
    )
    cell_exprs = (
        f"if(ending = {i} AND {cell} IS NOT NULL, trimmed, {cell}) AS {cell}"
        for i, cell in enumerate(cell_cols)
    )
    return df.selectExpr(*cell_exprs, *passthrough_cols)


def _validate_headers(
    spark: SparkSession, path: str, header: list[str], multi_line: bool
) -> None:
    """Raise unless every file starts with ``header``. Each file gets its own task, which the limit stops after one record."""
    isolated_session = spark.newSession()
    for key, value in _ONE_FILE_PER_TASK.items():
        isolated_session.conf.set(key, value)
    records = _read_records(
        _build_reader(isolated_session, multi_line).option("multiLine", True),
        path,
        len(header),
    )
    actual_header = F.array(
        *(F.coalesce(cell, F.lit("")) for cell in records.columns)
    ).alias("found")
    mismatch_error = _raise_record_error(
        F.input_file_name(), "stands where the header should", "found"
    )
    is_header = F.when(F.col("found") == F.lit(header), True).otherwise(mismatch_error)
    evaluate_once(records.select(actual_header), "found").where(is_header).limit(
        1
    ).count()


def _raise_record_error(
    file_name: Column, reason: str, *record_cols: Column | str
) -> Column:
    record = F.left(F.concat_ws(",", *record_cols), F.lit(_MAX_ERROR_RECORD_CHARS))
    return F.raise_error(
        F.concat(F.lit("A record of "), file_name, F.lit(f" {reason}: "), record)
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Suffix empty and duplicate (case-insensitive) names with their 1-based position. First occurrences keep their name."""
    lowercase_names = [name.lower() for name in header]
    return [
        name if name and lowercase_names.index(name.lower()) == i else f"{name}_{i + 1}"
        for i, name in enumerate(header)
    ]


def _cast_column(name: str, data_type: DataType) -> Column:
    # Parse numbers as doubles first because other tools write counts as "1.0".
    value = (
        coerce_numeric(name)
        if data_type in (schemas.MONEY, schemas.LONG)
        else as_column(name)
    )
    return value.try_cast(data_type)
