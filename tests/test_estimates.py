"""Check that sketch- and sample-based estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordermill.plans.queries import approx_median_imputation
from ordermill.reports import queries
from ordermill.sql_definitions import inline_dependencies
from tests.messy_shop import generate_messy_tables
from tests.support import assert_rows, rows_of, run_sql, write_shop


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def shop(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_shop(
        tmp_path_factory.mktemp("shop"),
        **(generate_messy_tables() if request.param == "messy" else {}),
    )


@pytest.fixture(scope="module")
def amounts_by_category(shop):
    rows = select(
        shop,
        "SELECT category, list(amount) FROM completed_sales WHERE category IS NOT NULL GROUP BY 1",
    )
    return {category: np.array(amounts) for category, amounts in rows}


def select(shop, statement):
    return rows_of(run_sql(shop, inline_dependencies(statement)))


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_approx_buyers_by_period(spark, shop, tmp_path):
    exact_rows = select(
        shop,
        """SELECT region, period, count(*), count(DISTINCT customer_id)
           FROM (
               SELECT *, unnest([
                   order_year_month, order_year_month[:4] || '-Q' || quarter(order_date), order_year_month[:4], 'all'
               ]) AS period
               FROM purchases JOIN clean_customers USING (customer_id)
           )
           WHERE region IS NOT NULL GROUP BY ALL""",
    )
    assert rows_of(queries.approx_buyers_by_period(spark, shop, str(tmp_path))) == [
        (*row[:3], approx_count(row[3])) for row in exact_rows
    ]
    assert all(
        len(row.buyers) < 20_000 for row in spark.read.parquet(str(tmp_path)).collect()
    )


def test_approx_order_value_percentiles(spark, shop, amounts_by_category):
    rows = rows_of(queries.approx_order_value_percentiles(spark, shop))
    assert Counter(row[:2] for row in rows) == Counter(
        (name, p) for name in amounts_by_category for p in (25, 50, 75, 90, 99)
    )
    for category, percentile, num_rows, amount in rows:
        amounts = amounts_by_category[category]
        assert num_rows == len(amounts)
        assert (
            100 * np.mean(amounts < amount) - 0.5
            <= percentile
            <= 100 * np.mean(amounts <= amount) + 0.5
        )


def test_sampled_category_revenue(spark, shop, amounts_by_category, tmp_path):
    rows = rows_of(queries.sampled_category_revenue(spark, shop, str(tmp_path)))
    assert sorted(row[0] for row in rows) == sorted(amounts_by_category)
    for category, num_rows, sample_size, estimate in rows:
        amounts = amounts_by_category[category]
        assert (num_rows, sample_size) == (
            len(amounts),
            min(len(amounts), max(200, math.ceil(len(amounts) / 10))),
        )
        tolerance = (
            0
            if sample_size == num_rows
            else 6 * num_rows * amounts.std() / math.sqrt(sample_size)
        )
        assert estimate == pytest.approx(amounts.sum(), abs=tolerance, rel=1e-12)

    columns = ["order_id", "customer_id", "product", "order_date", "category"]
    sampled_row_counts = Counter(
        rows_of(spark.read.parquet(str(tmp_path)).select(columns))
    )
    assert sampled_row_counts <= Counter(
        select(shop, f"SELECT {', '.join(columns)} FROM completed_sales")
    )


def test_approx_median_imputation(spark, shop, tmp_path):
    orders = select(shop, "SELECT product, amount FROM exported_orders WHERE kept")
    amounts_by_product = defaultdict(list)
    for product, amount in orders:
        amounts_by_product[product].append(amount)
    all_amounts = np.array([amount for _, amount in orders if amount is not None])

    rows = rows_of(approx_median_imputation(spark, shop, str(tmp_path)))
    assert len(rows) == len(amounts_by_product)
    for product, num_valid, num_imputed, fill_value in rows:
        product_amounts = np.array(
            [amount for amount in amounts_by_product[product] if amount is not None]
        )
        assert (num_valid, num_imputed) == (
            len(product_amounts),
            len(amounts_by_product[product]) - len(product_amounts),
        )
        reference_amounts = (
            product_amounts
            if product is not None and len(product_amounts)
            else all_amounts
        )
        assert (
            np.mean(reference_amounts < fill_value) <= 0.51
            and np.mean(reference_amounts > fill_value) <= 0.51
        )

    fill_values = {row[0]: row[3] for row in rows}
    imputed_df = spark.read.parquet(str(tmp_path)).select("product", "amount")
    assert_rows(
        imputed_df,
        [
            (product, fill_values[product] if amount is None else amount)
            for product, amount in orders
        ],
    )
