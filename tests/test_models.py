"""Test that models beat their baselines on holdout data, avoid data leakage and handle very small inputs."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill.models import (
    amounts,
    anomalies,
    buyers,
    categories,
    forecast,
    queries,
    recommender,
)
from ordermill.registry import QUERIES
from ordermill.reports.revenue import daily_regional_revenue
from ordermill.shop import Shop
from ordermill.sources.workspace import checkpoint_eagerly
from ordermill.sql_definitions import inline_dependencies
from tests.messy_shop import generate_messy_tables
from tests.support import (
    assert_rows,
    assert_matches_arrow_table,
    rows_of,
    run_sql,
    write_shop,
)

CUTOFF_DATE_SQL = "(SELECT max(order_date) - 91 FROM purchases)"


@pytest.fixture(scope="module")
def shop(spark, data_root):
    return Shop(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def with_other_future(shop):
    """Return the orders with a constant customer, product and amount after the cutoff, to detect data leakage."""
    cutoff = select(shop, f"SELECT {CUTOFF_DATE_SQL}")[0][0].as_py()
    overrides = {"customer_id": "89", "product": "Something else", "amount": 1.0}
    is_after_cutoff = F.col("order_date") > F.lit(cutoff)
    return shop.orders.withColumns(
        {
            name: F.when(is_after_cutoff, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def select(shop, sql):
    return run_sql(shop.data_dir, inline_dependencies(sql))


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_predict_churn(shop, with_other_future):
    result = buyers.predict_churn(shop.orders)
    expected_sql = f"""SELECT customer_id,
                    ({CUTOFF_DATE_SQL} - max(order_date) FILTER (order_date <= {CUTOFF_DATE_SQL}))::INTEGER AS recency_days,
                    max(order_date) <= {CUTOFF_DATE_SQL} AS churned
                FROM purchases GROUP BY 1 HAVING min(order_date) <= {CUTOFF_DATE_SQL}"""
    assert_matches_arrow_table(
        result.rows.drop("churn_probability"), select(shop, expected_sql)
    )

    pdf = result.rows.toPandas().set_index("customer_id")
    auc = area_under_roc(pdf.churned, pdf.churn_probability)
    assert pdf.churn_probability.between(0, 1).all()
    assert auc > area_under_roc(pdf.churned, pdf.recency_days)
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)
    assert result.measures["area_under_roc"] == pytest.approx(auc, abs=0.002)

    perturbed_pdf = (
        buyers.predict_churn(with_other_future).rows.toPandas().set_index("customer_id")
    )
    assert (perturbed_pdf.churn_probability - pdf.churn_probability).abs().max(
        skipna=False
    ) < 1e-9


def test_predict_spend(shop, with_other_future):
    result = buyers.predict_spend(shop.orders)
    expected_sql = f"""SELECT customer_id,
                    coalesce(sum(amount) FILTER ({CUTOFF_DATE_SQL} - order_date BETWEEN 0 AND 90), 0) AS previous_spend,
                    coalesce(sum(amount) FILTER (order_date > {CUTOFF_DATE_SQL}), 0) AS actual_spend
                FROM purchases GROUP BY 1 HAVING min(order_date) <= {CUTOFF_DATE_SQL}"""
    assert_matches_arrow_table(
        result.rows.drop("predicted_spend"), select(shop, expected_sql)
    )

    pdf = result.rows.toPandas()
    mae, *baseline_maes = (
        (pdf.actual_spend - prediction).abs().mean()
        for prediction in (pdf.predicted_spend, pdf.previous_spend, 0)
    )
    assert (pdf.predicted_spend >= 0).all() and mae < min(baseline_maes)
    assert result.measures["mean_absolute_error"] == pytest.approx(mae)
    assert_rows(
        buyers.predict_spend(with_other_future).rows.drop("actual_spend"),
        rows_of(result.rows.drop("actual_spend")),
    )


def test_segment_customers(shop):
    result = buyers.segment_customers(shop.orders)
    assert_matches_arrow_table(
        result.rows.drop("segment"),
        select(shop, "SELECT * EXCLUDE (r_score, f_score, m_score) FROM rfm_scores"),
    )

    pdf = result.rows.toPandas()
    features = np.log1p(pdf[["recency_days", "frequency", "monetary"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum()
        < 0.3 * (features**2).to_numpy().sum()
    )
    assert np.mean(distances.argmin(axis=1) == pdf.segment) > 0.98
    assert [profile["size"] for profile in result.measures.values()] == list(
        pdf.groupby("segment").size()
    )


def test_recommend_products(shop, with_other_future):
    result = recommender.recommend_products(shop.orders, shop.catalog)
    train_pdf = select(
        shop,
        f"""SELECT customer_id, product, coalesce(min(category), '') AS category
            FROM purchases JOIN catalog_rows ON product = product_name WHERE order_date <= {CUTOFF_DATE_SQL} GROUP BY ALL""",
    ).to_pandas()
    holdout_pairs = set(
        rows_of(
            select(
                shop,
                f"SELECT customer_id, product FROM purchases WHERE order_date > {CUTOFF_DATE_SQL}",
            )
        )
    )

    interactions = pd.crosstab(train_pdf.customer_id, train_pdf["product"])
    category_affinity = pd.crosstab(
        train_pdf.customer_id, train_pdf.category
    ) / train_pdf.category.value_counts(normalize=True)
    product_affinity = (
        category_affinity[train_pdf.groupby("product").category.first()].to_numpy()
        + result.measures["prior_strength"]
    )

    def recommend_top_five(scores):
        top_indices = np.argsort(
            np.where(interactions, np.inf, -scores), axis=1, kind="stable"
        )[:, :5]
        recs = [
            (customer_id, n + 1, interactions.columns[p])
            for customer_id, row in zip(interactions.index, top_indices)
            for n, p in enumerate(row)
        ]
        return [(*rec, (rec[0], rec[2]) in holdout_pairs) for rec in recs]

    assert_rows(
        result.rows,
        recommend_top_five(product_affinity * interactions.sum().to_numpy()),
    )
    assert result.measures["hits_of_bestsellers"] == sum(
        rec[3] for rec in recommend_top_five(interactions.sum().to_numpy())
    )
    assert result.measures["hits"] > 1.3 * result.measures["hits_of_bestsellers"]
    perturbed_result = recommender.recommend_products(with_other_future, shop.catalog)
    assert_rows(perturbed_result.rows.drop("hit"), rows_of(result.rows.drop("hit")))


def test_forecast_category_revenue(shop):
    result = forecast.forecast_category_revenue(shop.sales)
    sales_pdf = select(
        shop, "SELECT category, order_year_month, amount FROM completed_sales"
    ).to_pandas()
    monthly_revenue = sales_pdf.pivot_table(
        "amount", "category", "order_year_month", "sum"
    )
    monthly_revenue = monthly_revenue[
        monthly_revenue.iloc[:, :-3].notna().any(axis=1)
    ].fillna(0)
    actual = monthly_revenue.iloc[:, -3:]
    assert_rows(
        result.rows.drop("forecast_revenue"),
        [(*key, value) for key, value in actual.stack().items()],
    )

    pdf = result.rows.toPandas()
    baseline_error = (
        actual.sub(monthly_revenue.iloc[:, -4], axis=0).abs().to_numpy().sum()
    )
    assert (
        pdf.forecast_revenue - pdf.actual_revenue
    ).abs().sum() < 0.8 * baseline_error

    perturbed_amount = F.when(
        F.col("order_year_month") >= actual.columns[0], F.col("amount") * 2
    ).otherwise(F.col("amount"))
    perturbed_result = forecast.forecast_category_revenue(
        shop.sales.withColumn("amount", perturbed_amount)
    )
    assert_rows(
        perturbed_result.rows.drop("actual_revenue"),
        rows_of(result.rows.drop("actual_revenue")),
    )


def test_forecast_extrapolates_pure_seasonality():
    seasonal_pattern = np.arange(1.0, 13.0)
    fitted = forecast.fit_seasonal_forecast(np.tile(seasonal_pattern, 3)[:-2], 3)
    assert fitted.factors == pytest.approx(
        np.array([11, 12, 1]) / seasonal_pattern.mean()
    )


def test_trend_weight_increases_with_history_length():
    growth = [
        forecast.fit_seasonal_forecast(1.2 ** (np.arange(months) / 12), 3).yearly_growth
        for months in (1, 4, 8, 12, 18)
    ]
    assert growth == sorted(set(growth)) and growth[::4] == pytest.approx(
        [0, 0.2], abs=0.001
    )


def test_predict_amounts(shop):
    result = amounts.predict_amounts(shop.parsed_orders)
    splits = select(
        shop,
        """SELECT order_id, customer_id, product, order_date,
               CASE WHEN amount IS NULL THEN 'fill'
                    WHEN max(order_date) OVER () - order_date <= 90 THEN 'test' END AS role,
               amount AS actual_amount
           FROM exported_orders WHERE kept""",
    )
    assert_matches_arrow_table(
        result.rows.drop("predicted_amount"), splits.filter(splits["role"].is_valid())
    )

    pdf = result.rows.toPandas()
    train_pdf = splits.filter(splits["role"].is_null()).to_pandas()
    medians = (
        pdf["product"]
        .map(train_pdf.groupby("product").actual_amount.median())
        .fillna(train_pdf.actual_amount.median())
    )
    assert np.isfinite(pdf.predicted_amount).all()
    assert (pdf.predicted_amount - pdf.actual_amount).abs().mean() < 0.7 * (
        medians - pdf.actual_amount
    ).abs().mean()

    is_holdout = F.col("order_date") >= F.lit(pdf[pdf.role == "test"].order_date.min())
    perturbed_result = amounts.predict_amounts(
        shop.parsed_orders.withColumn(
            "amount", F.when(is_holdout, 3).otherwise(1) * F.col("amount")
        )
    )
    assert_rows(
        perturbed_result.rows.drop("actual_amount"),
        rows_of(result.rows.drop("actual_amount")),
    )


def test_like_for_like_index_tracks_prices_and_ignores_sales_mix(spark, tmp_path):
    price_levels = {"2024-01": 1.0, "2024-02": 1.1, "2024-04": 0.9}
    purchases = [
        ("1", "Mug", 10, "2024-01"),
        ("1", "Mug", 10, "2024-02"),
        ("2", "Rug", 900, "2024-02"),
    ]
    purchases += [("2", "Rug", 900, "2024-04")] * 3 + [("2", "Mug", 50, "2024-04")]
    rows = [
        (
            "1",
            customer_id,
            product,
            str(base_price * price_levels[month]),
            f"{month}-09",
            "done",
        )
        for customer_id, product, base_price, month in purchases
    ]
    rows += [("1", "3", "Mug", "7", "2024-05-01", "done")] + [
        ("1", "1", "Mug", invalid_amount, "2024-05-01", "done")
        for invalid_amount in ("0", "?")
    ]
    index_df = queries.like_for_like_index(spark, write_shop(tmp_path, raw_orders=rows))
    assert_rows(
        index_df,
        [
            ("2024-01", 1, 100.0),
            ("2024-02", 2, 110.0),
            ("2024-04", 4, 90.0),
            ("2024-05", 1, None),
        ],
    )


def test_classify_products(shop):
    result = categories.classify_products(shop.parsed_orders, shop.catalog)
    expected_sql = """SELECT product, min(category) AS known_category
               FROM (SELECT product_name AS product, category FROM catalog_rows
                     UNION SELECT product, NULL FROM clean_orders)
               WHERE product IS NOT NULL GROUP BY 1"""
    assert_matches_arrow_table(
        result.rows.drop("predicted_category"), select(shop, expected_sql)
    )

    pdf = result.rows.toPandas()
    labelled = pdf[pdf.known_category.notna()]
    unlabelled = pdf[pdf.known_category.isna()]
    assert set(pdf.predicted_category) <= set(labelled.known_category)
    assert (
        labelled.known_category == labelled.predicted_category
    ).mean() == pytest.approx(result.measures["accuracy"])
    assert result.measures["accuracy"] > 0.9
    assert (
        unlabelled.groupby(unlabelled["product"].str.strip().str.lower())
        .predicted_category.nunique()
        .max()
        == 1
    )


def test_classifier_has_no_label_leakage(spark):
    catalog_df = spark.createDataFrame(
        [(f"item{n}", f"kind{n}") for n in range(40)],
        "product_name string, category string",
    )
    result = categories.classify_products(
        spark.createDataFrame([(" ITEM7",)], "product string"), catalog_df
    )
    assert result.measures["accuracy"] == 0
    assert (" ITEM7", None, "kind7") in rows_of(result.rows)


def test_classifier_has_no_label_leakage_when_all_names_share_a_fold(spark):
    empty_orders_df = spark.createDataFrame([], "product string")
    catalog_rows = [("Mug" + " " * n, f"kind{n}") for n in range(10)]
    for catalog_size, num_predictions in ((10, 10), (1, 0)):
        catalog_df = spark.createDataFrame(
            catalog_rows[:catalog_size], "product_name string, category string"
        )
        rows = categories.classify_products(empty_orders_df, catalog_df).rows.collect()
        assert (
            sum(row.predicted_category is not None for row in rows) == num_predictions
        )
        assert all(row.predicted_category != row.known_category for row in rows)


def test_all_regions_are_scored_and_outlier_date_does_not_affect_other_days(
    spark, shop
):
    daily_df = checkpoint_eagerly(daily_regional_revenue(*shop.sales_and_regions()))
    scored = anomalies.detect_revenue_anomalies(daily_df).toArrow()
    assert (
        scored["revenue_score"].null_count == 0 and np.mean(scored["is_anomaly"]) < 0.03
    )
    assert {"outage", "spike"} <= set(scored["anomaly"].to_pylist())
    assert set(scored["region"].to_pylist()) == set(
        daily_df.toArrow()["region"].to_pylist()
    )

    outlier_row = (
        daily_df.groupBy("region").count().orderBy(F.desc("count")).first().region,
        date(1970, 1, 1),
        25.0,
        1,
    )
    rescored_df = anomalies.detect_revenue_anomalies(
        daily_df.union(spark.createDataFrame([outlier_row], daily_df.schema))
    )
    assert_rows(
        rescored_df,
        [*rows_of(scored), (*outlier_row, None, None, None, None, True, "isolated")],
    )


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = random.Random(4)
    start_date = date(2022, 1, 3)
    anomaly_factors = {100: 3.0, 101: 2.5, 400: 0.0, 555: 0.3, 700: 500.0}
    anomaly_types = {
        100: "spike",
        101: "spike",
        400: "outage",
        555: "drop",
        700: "large_orders",
    }

    def baseline_revenue(day):
        seasonality = 1 + 0.4 * math.cos(2 * math.pi * day / 365.25)
        return 1000 * (1 + day / 1000) * seasonality * (2 if day % 7 == 5 else 1)

    revenue_by_region = {
        "busy": [
            baseline_revenue(day) * rng.uniform(0.9, 1.1) * anomaly_factors.get(day, 1)
            for day in range(1000)
        ],
        "closed on Sundays": [
            0.0 if day % 7 == 6 else rng.uniform(90, 110) for day in range(200)
        ],
        "quiet": [
            rng.uniform(20, 40) if rng.random() < 0.1 else 0.0 for _ in range(1000)
        ],
        "steady": [50.0] * 100,
        "new": [10.0, -5.0, 9000.0],
    }
    rows = [
        (
            region,
            start_date + timedelta(day),
            value,
            round(
                (baseline_revenue(day) if (region, day) == ("busy", 700) else value)
                / 20
            ),
        )
        for region, values in revenue_by_region.items()
        for day, value in enumerate(values)
    ]
    daily_df = spark.createDataFrame(
        rows, "region string, day date, revenue double, num_sales long"
    )
    scored_df = anomalies.detect_revenue_anomalies(daily_df)
    assert_rows(scored_df.select(daily_df.columns), rows)
    flagged_df = scored_df.where("is_anomaly").select("region", "day", "anomaly")
    assert_rows(
        flagged_df,
        [
            ("busy", start_date + timedelta(day), anomaly_type)
            for day, anomaly_type in anomaly_types.items()
        ],
    )
    for row in scored_df.where("region = 'busy'").collect():
        assert row.expected_revenue == pytest.approx(
            baseline_revenue((row.day - start_date).days), rel=0.1
        )


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == queries.__name__],
)
@pytest.mark.parametrize("size", ["empty", "two orders", "messy"])
def test_small_or_messy_input_gives_finite_results(spark, tmp_path, name, size):
    tables = {
        "empty": {},
        "two orders": {
            "raw_orders": [
                ("1", "7", "Mug", None, day, "done")
                for day in ("2023-01-01", "2024-06-01")
            ],
            "raw_products": [("1", "Mug", "Kitchen", "3")],
            "raw_customers": [("7", "Abe", None, "North", None)],
        },
        "messy": generate_messy_tables(),
    }[size]
    result = QUERIES[name](spark, write_shop(tmp_path, **tables)).toArrow()
    assert (result.num_rows > 0) == (size == "messy") or size == "two orders"
    assert all(
        math.isfinite(value)
        for row in rows_of(result)
        for value in row
        if isinstance(value, float)
    )
    non_null_columns = {
        "churn_probability",
        "predicted_spend",
        "segment",
        "forecast_revenue",
    } & set(result.column_names)
    assert not any(result[column].null_count for column in non_null_columns)
