"""Report entry points that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.orders import parse_orders
from ordermill.functions import money
from ordermill.operators.series import align_metrics, stack
from ordermill.reports import (
    baskets,
    churn,
    customers,
    dashboard,
    estimates,
    fulfilment,
    products,
    revenue,
)
from ordermill.shop import Shop
from ordermill.sources.tables import write_table
from ordermill.sources.workspace import new_scratch_path, checkpoint_eagerly

SAVED_MONTH_RANGES = {
    "both": ("2023-03", "2024-02"),
    "from": ("2024-07", None),
    "until": (None, "2022-06"),
    "all": (None, None),
}
SAVED_SEARCHES = ("KRA", "ÎLE", " co", ".")
SAVED_SORTS = {
    "by_name": ("name", True),
    "by_region": ("region", False),
    "by_spend": ("total_spend", True),
    "by_churned": ("churned", True),
}


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue per month, in chronological order."""
    return revenue.monthly_revenue(Shop(spark, data_dir).sales).orderBy(
        "order_year_month"
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue, average order value and order count per category."""
    return revenue.category_performance(Shop(spark, data_dir).sales)


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, order count, revenue and revenue per customer for each region."""
    shop = Shop(spark, data_dir)
    return revenue.regional_analysis(*shop.sales_and_regions())


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each region."""
    return revenue.customers_per_region(Shop(spark, data_dir).customers)


def orders_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders of any status in each region that has sales."""
    shop = Shop(spark, data_dir)
    return revenue.sales_per_region(*shop.sales_and_regions()).select(
        "region", "num_orders"
    )


def revenue_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue for each region that has sales."""
    shop = Shop(spark, data_dir)
    return revenue.sales_per_region(*shop.sales_and_regions()).select(
        "region", "total_revenue"
    )


def signups_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signups and completed revenue for every month that has either."""
    shop = Shop(spark, data_dir)
    revenue_df = revenue.monthly_revenue(shop.sales).withColumnRenamed(
        "order_year_month", "month"
    )
    return align_metrics(
        [customers.signups_per_month(shop.customers), revenue_df], "month"
    )


def spend_per_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's average spend per purchase."""
    rfm_df = customers.rfm_values(Shop(spark, data_dir).orders)
    return rfm_df.select(
        "customer_id",
        money.safe_ratio("monetary", "frequency").alias("spend_per_purchase"),
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue with growth rates and year-to-date totals."""
    return revenue.monthly_revenue_growth(
        revenue.monthly_revenue(Shop(spark, data_dir).sales)
    )


def rolling_regional_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region with trailing 7-day and 90-day totals."""
    shop = Shop(spark, data_dir)
    return revenue.rolling_regional_revenue(*shop.sales_and_regions())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers by month, region and category, with all subtotals."""
    shop = Shop(spark, data_dir)
    return revenue.revenue_cube(*shop.sales_and_regions())


def status_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by status, with cancellation and refund rates, per month and category."""
    return revenue.status_mix_by_category(Shop(spark, data_dir).sales)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each status transition in the order feed."""
    return fulfilment.status_transitions(
        parse_orders(Shop(spark, data_dir).table("order_feed"))
    )


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed spend and churn flag of every buyer."""
    shop = Shop(spark, data_dir)
    return customers.customer_spend(shop.sales, shop.customers)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend, with their churn flags."""
    return customers.top_customers(customer_spend(spark, data_dir))


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in each region, with their share of regional spend."""
    return customers.top_customers_by_region(customer_spend(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying customers and assign ABC classes by cumulative share of revenue."""
    return customers.revenue_concentration(customer_spend(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(Shop(spark, data_dir).orders)


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders from the last 90 days."""
    return churn.recent_orders(Shop(spark, data_dir).orders)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of customers with a completed order in the last 90 days."""
    return churn.active_customers(Shop(spark, data_dir).parsed_orders)


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's region, last purchase and churn flag."""
    shop = Shop(spark, data_dir)
    return churn.flag_churn(
        shop.customers.select("customer_id", "region"), shop.parsed_orders
    )


def customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's name, email address and churn flag."""
    shop = Shop(spark, data_dir)
    flagged_df = churn.flag_churn(shop.customers, shop.parsed_orders)
    return flagged_df.select(
        "customer_id", "name", "email", "is_valid_email", "churned"
    )


def churn_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, lapsed and never-purchased customers per region."""
    shop = Shop(spark, data_dir)
    return churn.churn_by_region(shop.customers, shop.orders)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers and active customers per day."""
    return churn.rolling_active_customers(Shop(spark, data_dir).parsed_orders)


def monthly_churn_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    return churn.monthly_churn_flow(Shop(spark, data_dir).parsed_orders)


def customer_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases into active periods separated by churn."""
    return churn.sessionize_purchases(Shop(spark, data_dir).orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers and revenue for each monthly signup cohort over subsequent months."""
    shop = Shop(spark, data_dir)
    return churn.cohort_retention(shop.customers, shop.orders)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    return products.top_products_by_category(Shop(spark, data_dir).sales)


def catalog_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalog product's sales with its list price and flag dormant products."""
    shop = Shop(spark, data_dir)
    return products.catalog_performance(shop.orders, shop.catalog)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return baskets.product_affinity(_load_customer_product_pairs(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.product_centrality(_load_customer_product_pairs(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products as bundle candidates."""
    return baskets.frequent_product_sets(_load_customer_product_pairs(spark, data_dir))


def filter_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the monthly report by each saved month range."""
    return dashboard.split_month_ranges(
        revenue.monthly_revenue(Shop(spark, data_dir).sales), SAVED_MONTH_RANGES
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the revenue and category charts."""
    sales = checkpoint_eagerly(revenue.preaggregate_sales(Shop(spark, data_dir).sales))
    charts = {
        "revenue": dashboard.chart_series(
            revenue.monthly_revenue(sales), "order_year_month"
        ),
        "category": dashboard.chart_series(
            revenue.revenue_per_category(sales), "category"
        ),
    }
    return stack(charts, "chart")


def search_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer spend rows that match each saved search."""
    return dashboard.search_customers(customer_spend(spark, data_dir), SAVED_SEARCHES)


def sort_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend table with each row's position when sorted by name, region, spend and churn flag."""
    return dashboard.add_sort_positions(
        customer_spend(spark, data_dir), SAVED_SORTS, customers.spend_sort_order()
    )


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers sorted by name using linguistic collation."""
    customers_df = Shop(spark, data_dir).customers.select(
        "name", "region", "customer_id"
    )
    return dashboard.sort_table(customers_df, "name", ties=[F.col("customer_id")])


def format_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted table cells for the top-customer and region panels."""
    shop = Shop(spark, data_dir)
    top_customers_df = customers.top_customers(
        customers.customer_spend(shop.sales, shop.customers)
    )
    regional_df = revenue.regional_analysis(*shop.sales_and_regions())
    panels = {
        "customers": dashboard.to_table_cells(
            top_customers_df,
            "customer_id",
            ["name", "region", "total_spend", "churned"],
        ),
        "regions": dashboard.to_table_cells(
            regional_df, "region", schemas.REGIONAL_ANALYSIS.names
        ),
    }
    return stack(panels, "panel")


def formatted_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the full spend table as display strings."""
    return dashboard.format_report(customer_spend(spark, data_dir))


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every cleaned customer as a JSON record."""
    return dashboard.to_json_records(Shop(spark, data_dir).customers)


def approx_regional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional report with approximate distinct order and buyer counts."""
    shop = Shop(spark, data_dir)
    return estimates.approx_regional_counts(*shop.sales_and_regions())


def approx_buyers_by_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per region and use them to estimate distinct buyers over longer periods."""
    shop = Shop(spark, data_dir)
    sketches = estimates.build_buyer_sketches(shop.parsed_orders, shop.regions)
    return estimates.estimate_buyers_by_period(
        write_table(sketches, output or new_scratch_path(spark, "buyer_sketches"))
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of completed order values per category."""
    return estimates.order_value_percentiles(Shop(spark, data_dir).sales)


def sampled_category_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit sample of each category's completed orders and use it to estimate category revenue."""
    sample = estimates.draw_audit_sample(Shop(spark, data_dir).sales)
    return estimates.estimate_revenue(
        write_table(sample, output or new_scratch_path(spark, "audit_sample"))
    )


def _load_customer_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = Shop(spark, data_dir)
    return baskets.get_customer_product_pairs(shop.parsed_orders, shop.catalog)
