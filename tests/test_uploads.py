"""Tests for uploaded CSV files. All files built here, including the malformed ones, are synthetic."""

import random
from datetime import date

import pytest

from ordermill import schemas
from ordermill.cleaning import queries, uploads
from ordermill.cleaning.customers import clean_customers
from ordermill.cleaning.orders import clean_orders
from ordermill.functions.cells import MISSING_MARKERS
from ordermill.shop import Shop
from tests.brute_force import parse_csv_records
from tests.support import assert_rows, rows_of, write_shop


def expected_validation_result(dataset, content):
    if content is None:
        return "missing", None, None
    records = parse_csv_records(content)
    if records == []:
        return "empty", None, None
    if records is None or max(map(len, records)) > len(records[0]):
        return "malformed", None, None
    required_columns = (
        ["order_date", "product"] if "amount" in records[0] else ["order_date"]
    )
    missing_column = next(
        (
            name
            for name in required_columns
            if dataset == "orders" and name not in records[0]
        ),
        None,
    )
    return (
        "missing_column" if missing_column else "ok",
        missing_column,
        len(records) - 1,
    )


def expected_cells(content, columns):
    header, *records = parse_csv_records(content)
    for record_no, record in enumerate(records, start=1):
        padded = record + [""] * len(header)
        values = (
            padded[header.index(name)] if name in header else "" for name in columns
        )
        yield record_no, *(
            None if value in MISSING_MARKERS else value for value in values
        )


@pytest.fixture(scope="module", params=["sample", "random"])
def shop(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    rng = random.Random(5)
    prefixes = ["", "\ufeff", "\n \r\n", "\ufeff\t\n"]
    headers = [
        "",
        "order_date,status,product,status\n",
        '"amount",x,order_date,"product"\r\n',
        "amount,order_date,y\n",
    ]
    tokens = [
        "a",
        "é",
        "NA",
        " ",
        "\u3000",
        "\\",
        ",",
        ",",
        '"',
        '""',
        '"b,\r\n"',
        "\n",
        "\n",
        "\r\n",
    ]
    contents = [
        rng.choice(prefixes)
        + rng.choice(headers)
        + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    contents += [
        None,
        "order_date\n" + '"' + 'x""\n' * 30_000 + '"',
        "order_date\n" + "1\n" * 20_000,
    ]
    files = [
        (file_id, rng.choice(["orders"] * 4 + ["Orders"]), content)
        for file_id, content in enumerate(contents)
    ]
    return write_shop(tmp_path_factory.mktemp("uploads"), export_files=files)


def test_validation_results_match_stdlib_parser(spark, shop):
    files = Shop(spark, shop).table("export_files").collect()
    expected = [
        (file_id, dataset, *expected_validation_result(dataset, content))
        for file_id, dataset, content in files
    ]
    assert {row[2] for row in expected} == {
        "missing",
        "empty",
        "malformed",
        "missing_column",
        "ok",
    }
    assert_rows(queries.validate_export_files(spark, shop), expected)


def test_records_match_stdlib_parser_and_rejected_files_are_recorded(
    spark, shop, tmp_path
):
    files = (
        Shop(spark, shop).table("export_files").where("dataset = 'orders'").collect()
    )
    validation_results = {
        file_id: expected_validation_result(dataset, content)
        for file_id, dataset, content in files
    }
    valid_files = [
        file for file in files if validation_results[file.file_id][0] == "ok"
    ]
    expected = [
        (file.file_id, *cells)
        for file in valid_files
        for cells in expected_cells(file.content, schemas.RAW_ORDERS.names)
    ]
    assert_rows(queries.load_order_files(spark, shop, str(tmp_path)), expected)
    rejected = [
        (file_id, "orders", *result)
        for file_id, result in validation_results.items()
        if result[0] != "ok"
    ]
    assert_rows(spark.read.parquet(str(tmp_path)), rejected)


@pytest.mark.parametrize("dataset", ["orders", "customers"])
def test_each_file_is_cleaned_as_a_standalone_export(spark, data_root, dataset):
    raw_schema, query, clean = {
        "orders": (schemas.RAW_ORDERS, queries.clean_order_files, clean_orders),
        "customers": (
            schemas.RAW_CUSTOMERS,
            queries.clean_customer_files,
            lambda df: clean_customers(df, arrival="record_no"),
        ),
    }[dataset]
    shop = str(data_root / "sf0.01")
    files = Shop(spark, shop).table("export_files").collect()
    valid_files = [
        file
        for file in files
        if file.dataset == dataset
        and expected_validation_result(dataset, file.content)[0] == "ok"
    ]
    valid_files.sort(key=lambda file: len(file.content))
    largest_file_by_header = {
        frozenset(parse_csv_records(file.content)[0]): file for file in valid_files
    }

    cleaned_df = query(spark, shop)
    for header, file in largest_file_by_header.items():
        columns = [name for name in raw_schema.names if name in header]
        schema = schemas.schema(
            record_no=schemas.LONG, **dict.fromkeys(columns, schemas.STRING)
        )
        expected_df = clean(
            spark.createDataFrame(list(expected_cells(file.content, columns)), schema)
        )
        assert_rows(
            cleaned_df.where(cleaned_df.file_id == file.file_id).select(
                expected_df.columns
            ),
            rows_of(expected_df),
        )


def test_order_cleaning_rules_depend_on_file_header(spark, tmp_path):
    contents = [
        "order_id,customer_id,product,amount,order_date,status\n1,,A,10,,\n2,,A,x,,Done\n,,A,99,,\n3,,,30,,\n4,,,,,",
        "order_id,order_date\n,1/2/2023\n,a\rb",
        "product,amount,order_date\nA,tbd,",
    ]
    files_df = spark.createDataFrame(
        [(n, "orders", content) for n, content in enumerate(contents)], schemas.UPLOADS
    )
    expected = [
        (0, 1, "1", None, "A", 10.0, None, "pending", None),
        (0, 2, "2", None, "A", 10.0, None, "completed", None),
        (0, 4, "3", None, None, 30.0, None, "pending", None),
        (0, 5, "4", None, None, 20.0, None, "pending", None),
        (1, 1, None, None, None, None, date(2023, 2, 1), None, "2023-02"),
        (1, 2, None, None, None, None, None, None, None),
        (2, 1, None, None, "A", None, None, None, None),
    ]
    assert_rows(uploads.clean_order_files(files_df, str(tmp_path)), expected)


def test_customer_cleaning_rules_depend_on_file_header(spark, tmp_path):
    contents = [
        "customer_id,name\n1,Zed\n1,Abe\n,Eve\nNA,Ada",
        "name,region\nAbe,\nAbe,",
    ]
    files_df = spark.createDataFrame(
        [(n, "customers", content) for n, content in enumerate(contents)],
        schemas.UPLOADS,
    )
    expected = [
        (0, 2, "1", "Abe", None, None, None, False),
        (0, 4, None, "Ada", None, None, None, False),
        (1, 1, None, "Abe", None, "Unknown", None, False),
        (1, 2, None, "Abe", None, "Unknown", None, False),
    ]
    assert_rows(uploads.clean_customer_files(files_df, str(tmp_path)), expected)
