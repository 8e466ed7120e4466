"""Test fuzzy matching, identity resolution and product centrality against brute force. All names are synthetic."""

import itertools
from collections import Counter

import numpy as np
import pytest

from ordermill.functions.cells import WHITESPACE
from ordermill.quality import matching, queries
from ordermill.reports.queries import product_centrality
from ordermill.sql_definitions import inline_dependencies
from tests import brute_force
from tests.messy_shop import generate_messy_tables
from tests.support import assert_rows, rows_of, run_sql, write_shop


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def shop(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.001")
    return write_shop(
        tmp_path_factory.mktemp("shop"),
        **(generate_messy_tables() if request.param == "messy" else {}),
    )


def select(data_dir, sql):
    return rows_of(run_sql(data_dir, inline_dependencies(sql)))


def bounded_edit_distance(left, right, max_edits):
    """Return the edit distance, or None if it exceeds ``max_edits``. Prefilters by length and character counts."""
    if (
        abs(len(left) - len(right)) <= max_edits
        and (Counter(left) - Counter(right)).total() <= max_edits
    ):
        distance = 0 if left == right else brute_force.edit_distance(left, right)
        return distance if distance <= max_edits else None


def test_unlisted_products_match_nearest_catalog_name(spark, shop):
    catalog_names = select(
        shop,
        "SELECT DISTINCT product_name FROM catalog_rows WHERE product_name IS NOT NULL",
    )
    normalized_names = {
        name: name.strip(WHITESPACE).lower() for (name,) in catalog_names
    }
    expected = []
    for product, num_rows in select(
        shop,
        "SELECT product, count(*) FROM clean_orders WHERE product IS NOT NULL GROUP BY 1",
    ):
        if product not in normalized_names:
            distances = (
                (
                    bounded_edit_distance(product.strip(WHITESPACE).lower(), text, 2),
                    name,
                )
                for name, text in normalized_names.items()
            )
            distance, name = min(
                (pair for pair in distances if pair[0] is not None),
                default=(None, None),
            )
            expected.append((product, num_rows, name, distance))
    assert_rows(queries.match_unlisted_products(spark, shop), expected)


def brute_force_near_duplicates(customers):
    for a, b in itertools.combinations(
        sorted(row for row in customers if None not in row[:3]), 2
    ):
        if (
            a[2] == b[2]
            and (distance := bounded_edit_distance(a[1].lower(), b[1].lower(), 1))
            is not None
        ):
            yield a[0], b[0], a[2], distance, a[3] is not None and a[3] == b[3]


def test_near_duplicate_customers(spark, shop):
    customers = select(
        shop, "SELECT customer_id, name, region, email FROM clean_customers"
    )
    assert_rows(
        queries.near_duplicate_customers(spark, shop),
        brute_force_near_duplicates(customers),
    )


def test_near_duplicates_include_all_pairs_for_skewed_names(spark, as_if_large):
    names = ["Ann Lee"] * 450 + ["ANN LEA"] * 210 + ["Anne Lee", "Bo"]
    customers = [
        (str(i), name, "North", [None, "x@y"][i % 2]) for i, name in enumerate(names)
    ]
    df = spark.createDataFrame(
        customers, "customer_id string, name string, region string, email string"
    )
    assert_rows(
        matching.find_near_duplicate_customers(df),
        brute_force_near_duplicates(customers),
    )


def test_identity_resolution_links_shared_emails_transitively(spark, shop):
    rows = select(
        shop,
        "SELECT DISTINCT customer_id, email FROM exported_customers WHERE customer_id IS NOT NULL",
    )
    edges = [
        (a, b)
        for a, email in rows
        for b, other_email in rows
        if a == b or (email == other_email and {"@", "."} <= set(email or ""))
    ]
    components = brute_force.components(edges)
    sizes = Counter(components.values())
    assert_rows(
        queries.resolve_customer_identities(spark, shop),
        [(key, component, sizes[component]) for key, component in components.items()],
    )


def test_product_centrality(spark, shop):
    products = [
        name for (name,) in select(shop, "SELECT DISTINCT product FROM products_bought")
    ]
    product_index = {name: i for i, name in enumerate(products)}
    weights = np.zeros((len(products), len(products)))
    for product, neighbor, weight in select(shop, "SELECT * FROM product_links"):
        weights[product_index[product], product_index[neighbor]] = weight
    scores = brute_force.pagerank(weights).tolist() if products else []
    assert_rows(
        product_centrality(spark, shop),
        zip(products, np.count_nonzero(weights, axis=1).tolist(), scores),
    )
