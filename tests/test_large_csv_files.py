"""Tests for reading CSV files that are split across tasks. All rows, including malformed ones, are synthetic."""

import csv
import random

import pytest
from ordermill.sources.csv_files import load_csv
from tests.support import assert_rows, rows_of, settings

NUM_ROWS = 6_000


def override_split_size(spark, num_bytes):
    size_limit_keys = [
        "spark.ordermill.wholeCsvLimitBytes",
        "spark.sql.files.maxPartitionBytes",
    ]
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    return settings(
        spark, {**dict.fromkeys(size_limit_keys, str(num_bytes)), **no_coalesce_conf}
    )


def write_csv_file(path, header, rows):
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])


def test_split_read_matches_whole_file_read(spark, tmp_path):
    unquoted = [
        "",
        " ",
        "NA",
        "x",
        "#",
        "a\\",
        '5"',
        ' "y',
        "\ufeffé🌿",
        "a\uffffb",
        "a\rb",
    ]
    quoted = [
        '""',
        '""""',
        '"a,b"',
        '"\n"',
        '",\n,"',
        '"a\r\n\n""b""\nc"',
        '"z\r"',
        '"a" ',
        '"a"b',
        '"a" b"c',
    ]
    fields = [*unquoted, *quoted, '"a\uffffb"', '"' + "many,lines\n" * 60 + '"']
    rng = random.Random(1)
    for filename, prefix in (("1.csv", "\ufeff"), ("2 b.csv", "\n\n")):
        records = (
            ",".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(400)
        )
        text = "".join(
            record + rng.choice(["\n", "\r\n"])
            for record in ["a,b,c", *records, "a,b,c"]
        )
        (tmp_path / filename).write_bytes(
            (prefix + text).encode() + b'\xff,"last\nline"'
        )
    expected = rows_of(load_csv(spark, tmp_path))
    with override_split_size(spark, 300):
        split_df = load_csv(spark, tmp_path)
        assert split_df.rdd.getNumPartitions() > 2
        assert_rows(split_df, expected)


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        ('7,"open\n', "opens a quote that never closes: 7"),
        ('7,"open\n8,"shut"\n', "opens a quote that never closes: 7"),
        ('7,"a\nb",c\n', "has more fields than the header: 7"),
    ],
)
def test_split_read_error_identifies_malformed_record(spark, tmp_path, damage, fault):
    (tmp_path / "big.csv").write_text("a,b\n" + "1,2\n" * 100 + damage + "3,4\n" * 100)
    with override_split_size(spark, 100), pytest.raises(
        Exception, match=f"big.csv {fault}"
    ):
        load_csv(spark, tmp_path / "big.csv").collect()
