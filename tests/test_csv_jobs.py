"""Tests for jobs that read and write CSV files. The customers and their malformed values are synthetic."""

import json
import logging
from datetime import date

import pytest

from ordermill import cli, schemas
from ordermill.cleaning.customers import LENIENT_RULES, clean_customers
from ordermill.errors import EmptyInputError, InputError, MissingInputError
from ordermill.sources.csv_files import load_csv, write_csv
from ordermill.sources.outputs import OUTPUT_SCHEMAS, load_report
from tests.support import assert_rows, rows_of, settings

# Customer exports from two branches of a garden shop, concatenated so that the header row appears twice.
CUSTOMERS_CSV = """customer_id,name,email,region,signup_date
K7,"Okafor, Bisi",bisi@plots.test,Delta,2021-06-30
K12,Wen Hartmann,wen.at.home,Highlands,2022-2-9
K30,Allotment Club,club@plots.test,NULL,2020-11-11
K7,"Okafor, Bisi",\tBISI@MOVED.test,Highlands ,2024-04-02
customer_id,name,email,region,signup_date
K12,Wen Hartmann,wen@plots.test,Delta,soon
K41,Rui Sandoval,N/A,\t,2024-08-19
K55,Mirela Dunn,md@plots.test,Coast,2024-09-01
"""
# The valid compost amounts are 8, 11, 14 and 40 (median 12.5); the median of all eight valid amounts is 16.
ORDERS_CSV = """order_id,customer_id,product,amount,order_date,status
A-1,K7,Compost,14,2024-03-09,complete
A-2,K30,Compost,tbd,9/3/2024,DONE
A-3,K30,Wheelbarrow,96.25,2024-7-22,completed
A-3,K30,Wheelbarrow,96.25,2024-7-22,completed
A-4,K12,Compost,40,07-23-2024,refunded
A-5,K12,Twine,,2024-10-05,done
NA,,Compost,999,2024-10-06,done
A-6,K41,Shears,18,2024-10-20,done
,K7,Compost,11,31/02/2024,done
A-7,"  ",Compost,8,2024-10-01,done
A-8,K99,Gnome,5,2024-10-02,on hold
"""
PRODUCTS_CSV = """product_id,product_name,category,unit_price
p1,Compost,Soil,7
p2,Wheelbarrow,Tools,96.25
p3,Shears,Tools,18
p4,Twine,,2.4
"""
# The latest completed order is dated 20 October, and 22 July is exactly 90 days earlier.
EXPECTED_REPORTS = {
    "monthly_revenue": [("2024-03", 26.5), ("2024-07", 192.5), ("2024-10", 42.0)],
    "top_customers": [
        ("K30", "Allotment Club", "Unknown", 205.0, False),
        ("K7", "Okafor, Bisi", "Highlands", 25.0, True),
        ("K12", "Wen Hartmann", "Delta", 16.0, False),
    ],
    "category_performance": [("Soil", 45.5, 11.375, 3), ("Tools", 210.5, 210.5 / 3, 3)],
    "regional_analysis": [
        ("Coast", 1, 0, 0.0, 0.0),
        ("Delta", 1, 2, 16.0, 16.0),
        ("Highlands", 1, 1, 25.0, 25.0),
        ("Unknown", 1, 2, 205.0, 205.0),
        ("region", 1, 0, 0.0, 0.0),
    ],
}


def write_exports(raw_dir, **overrides):
    """Write the raw CSV exports to ``raw_dir`` and return it. Exports overridden with ``None`` are skipped."""
    raw_dir.mkdir(exist_ok=True)
    for name, text in {
        "customers": CUSTOMERS_CSV,
        "orders": ORDERS_CSV,
        "products": PRODUCTS_CSV,
        **overrides,
    }.items():
        if text is not None:
            (raw_dir / f"{name}.csv").write_bytes(text.encode())
    return raw_dir


def list_part_files(processed_dir):
    return {
        name: sorted((processed_dir / f"{name}.csv").glob("part-*"))
        for name in OUTPUT_SCHEMAS
    }


def test_loads_single_file_reports_from_other_tools(spark, tmp_path):
    (tmp_path / "regional_analysis.csv").write_text(
        ",".join(schemas.REGIONAL_ANALYSIS.names) + "\nEast,1,2.0,0.5,\n"
    )
    (tmp_path / "monthly_revenue.csv").write_text("order_year_month,total_revenue\n")
    (tmp_path / "top_customers.csv").write_text("")
    assert_rows(
        load_report(spark, tmp_path, "regional_analysis"), [("East", 1, 2, 0.5, None)]
    )
    assert_rows(load_report(spark, tmp_path, "monthly_revenue"), [])
    with pytest.raises(EmptyInputError):
        load_report(spark, tmp_path, "top_customers")
    with pytest.raises(MissingInputError):
        load_report(spark, tmp_path, "category_performance")


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        " ",
        "\t7 ",
        "#1",
        'a "b"',
        '"',
        '""',
        "a\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\ufeffé🌿",
        "x" * 100_000,
        None,
    ]
    rows = [(left, right) for left in texts for right in texts]
    write_csv(spark.createDataFrame(rows, "left string, `right.side` string"), tmp_path)
    assert_rows(load_csv(spark, tmp_path), rows)


@pytest.mark.parametrize("multi_line", [True, False])
def test_pads_short_rows_and_rejects_malformed_rows(spark, tmp_path, multi_line):
    (tmp_path / "short.csv").write_bytes(
        "\ufeffa,b,a\r\n1,NA,3\r\n\r\n  \r\n4\r\n , ,\r\na,b,a\r\n".encode()
    )
    loaded_df = load_csv(spark, tmp_path / "short.csv", multi_line=multi_line)
    assert loaded_df.columns == ["a", "b", "a_3"]
    assert_rows(
        loaded_df,
        [("1", None, "3"), ("4", None, None), (" ", " ", None), ("a", "b", "a")],
    )
    assert loaded_df.count() == 4

    (tmp_path / "long.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="long.csv has more fields than the header"):
        load_csv(spark, tmp_path / "long.csv", multi_line=multi_line).collect()
    (tmp_path / "cut.csv").write_text('a,b\n"1,2\n3,4\n')
    with pytest.raises(Exception, match="cut.csv opens a quote that never closes"):
        load_csv(spark, tmp_path / "cut.csv", multi_line=multi_line).collect()


def test_carriage_return_line_endings_require_single_line_mode(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"a,b\r1,2\r3,4\r")
    with pytest.raises(InputError, match="old.csv end in bare carriage returns"):
        load_csv(spark, tmp_path / "old.csv")
    assert_rows(
        load_csv(spark, tmp_path / "old.csv", multi_line=False),
        [("1", "2"), ("3", "4")],
    )


def test_run_keeps_last_row_per_customer_without_email_and_signup_date_columns(
    spark, tmp_path
):
    customers_csv = "customer_id,name,region\nK7,Zoe,Old\nK30,Club,Coast\nK7,Abe,New\n"
    raw_dir = write_exports(tmp_path / "raw", customers=customers_csv)
    processed_dir = tmp_path / "processed"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        assert (
            load_csv(
                spark, raw_dir / "customers.csv", multi_line=False
            ).rdd.getNumPartitions()
            > 1
        )
    assert cli.main(["run", "--single-line", str(raw_dir), str(processed_dir)]) == 0
    expected = [
        ("K30", "Club", "Coast", 205.0, False),
        ("K7", "Abe", "New", 25.0, True),
    ]
    assert_rows(load_report(spark, processed_dir, "top_customers"), expected)


def test_parsing_timestamps_as_signup_dates_is_opt_in(spark):
    raw_dates = [
        "2023-01-15 10:30:00",
        " 2023-1-15T9:05 ",
        "2023-01-15",
        "2023-01-15 25:00",
    ]
    raw_df = spark.createDataFrame(
        list(enumerate(raw_dates)), "customer_id int, signup_date string"
    )
    day = date(2023, 1, 15)
    for rules, expected_dates in (
        (LENIENT_RULES, [None, None, day, None]),
        (LENIENT_RULES.with_times_of_day(), [day, day, day, None]),
    ):
        assert_rows(
            clean_customers(raw_df, rules).select("customer_id", "signup_date"),
            enumerate(expected_dates),
        )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match=r"[12]\.csv stands where the header should"):
        load_csv(spark, tmp_path)
