"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
MONEY = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_ORDERS = schema(
    order_id=STRING,
    customer_id=STRING,
    product=STRING,
    amount=STRING,
    order_date=STRING,
    status=STRING,
)
RAW_CUSTOMERS = schema(
    customer_id=STRING, name=STRING, email=STRING, region=STRING, signup_date=STRING
)
RAW_PRODUCTS = schema(
    product_id=STRING, product_name=STRING, category=STRING, unit_price=STRING
)
UPLOADS = schema(file_id=LONG, dataset=STRING, content=STRING)

ENVELOPE = schema(message_id=LONG, sent_at=TIMESTAMP)
ORDER_FEED = schema(ENVELOPE, RAW_ORDERS)
CUSTOMER_FEED = schema(ENVELOPE, RAW_CUSTOMERS)

CLEAN_ORDERS = schema(
    order_id=STRING,
    customer_id=STRING,
    product=STRING,
    amount=MONEY,
    order_date=DATE,
    status=STRING,
    order_year_month=STRING,
)
CLEAN_CUSTOMERS = schema(
    customer_id=STRING,
    name=STRING,
    email=STRING,
    region=STRING,
    signup_date=DATE,
    is_valid_email=BOOLEAN,
)

MONTHLY_REVENUE = schema(order_year_month=STRING, total_revenue=MONEY)
TOP_CUSTOMERS = schema(
    customer_id=STRING, name=STRING, region=STRING, total_spend=MONEY, churned=BOOLEAN
)
CATEGORY_PERFORMANCE = schema(
    category=STRING, total_revenue=MONEY, average_order_value=MONEY, num_orders=LONG
)
REGIONAL_ANALYSIS = schema(
    region=STRING,
    num_customers=LONG,
    num_orders=LONG,
    total_revenue=MONEY,
    avg_revenue_per_customer=MONEY,
)

INPUT_TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "order_feed": ORDER_FEED,
    "customer_feed": CUSTOMER_FEED,
    "export_files": UPLOADS,
}

CLEANED_TABLES = {"customers_clean": CLEAN_CUSTOMERS, "orders_clean": CLEAN_ORDERS}

# The first column of each report is its primary key.
REPORTS = {
    "monthly_revenue": MONTHLY_REVENUE,
    "top_customers": TOP_CUSTOMERS,
    "category_performance": CATEGORY_PERFORMANCE,
    "regional_analysis": REGIONAL_ANALYSIS,
}
