"""Streaming jobs that incrementally maintain a stored report."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.cleaning.enrich import build_sales
from ordermill.cleaning.orders import clean_orders, filter_completed_orders
from ordermill.functions import money
from ordermill.functions.dates import to_utc_date
from ordermill.operators.lookup import Lookup
from ordermill.plans import upserts
from ordermill.plans.running_totals import (
    apply_deltas,
    open_monthly_report,
    refresh_monthly_report,
)
from ordermill.reports import revenue
from ordermill.reports.churn import is_churned
from ordermill.reports.customers import spend_sort_order, top_customers
from ordermill.schemas import DATE, LONG, MONEY, STRING
from ordermill.sources.workspace import checkpoint_eagerly
from ordermill.streaming.job import FeedJob


class MonthlyRevenue(FeedJob):
    """Monthly revenue from the feed's completed orders. A correction or refund retracts the order's earlier amount."""

    def open_tables(self) -> None:
        self.medians, self.listings = self.fixed_medians(), self.fixed_listings()
        self.orders = upserts.open_order_table(self.spark, self.path("orders"))
        self.report = open_monthly_report(self.spark, self.path("report"))

    def stream(self) -> DataFrame:
        return self.shop.feed("order_feed")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        upserts.merge_orders(self.orders, clean_orders(batch_df, self.medians), version)
        refresh_monthly_report(self.report, self.orders, self.listings)

    def result(self) -> DataFrame:
        return self.report.read().select(*schemas.MONTHLY_REVENUE.names)


class DailyCategorySales(FeedJob):
    """Gross sales per UTC send date and category. Every completed-order message counts and is never retracted."""

    def open_tables(self) -> None:
        self.medians = self.fixed_medians()
        totals_schema = schemas.schema(
            day=DATE,
            category=STRING,
            total_revenue=MONEY,
            num_amounts=LONG,
            num_orders=LONG,
            num_rows=LONG,
        )
        self.totals = self.table("totals", totals_schema)

    def stream(self) -> DataFrame:
        return self.shop.feed("order_feed").dropDuplicates(["message_id"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        sales_df = build_sales(
            filter_completed_orders(clean_orders(batch_df, self.medians)),
            self.shop.listings,
        )
        grouped = sales_df.dropna(subset="category").groupBy(
            to_utc_date("sent_at").alias("day"), "category"
        )
        deltas_df = grouped.agg(
            *revenue.category_agg_exprs(), F.sum("listings").alias("num_rows")
        )
        apply_deltas(self.totals, deltas_df, ["day", "category"], version)

    def result(self) -> DataFrame:
        return revenue.with_average_order_value(self.totals.read(), "day", "category")


class RegionalCustomers(FeedJob):
    """Upserts customer messages into the cleaned customers and counts total, valid-email and new customers by region."""

    def open_tables(self) -> None:
        self.customers = upserts.open_customer_table(
            self.spark, self.path("customers"), lambda: self.shop.customers
        )
        counts_schema = schemas.schema(
            region=STRING, num_rows=LONG, num_valid_emails=LONG, num_new=LONG
        )
        self.regions = self.table("regions", counts_schema)
        self._count(self.customers.read(0).withColumn("sign", F.lit(1)), version=0)

    def stream(self) -> DataFrame:
        return self.shop.feed("customer_feed")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        upserts.merge_customers(self.customers, batch_df, version)
        self._count(self.customers.difference(version), version)

    def result(self) -> DataFrame:
        return self.regions.read().withColumnRenamed("num_rows", "num_customers")

    def _count(self, changes_df: DataFrame, version: int) -> None:
        sign = F.col("sign")
        deltas_df = (
            changes_df.dropna(subset=["customer_id", "region"])
            .groupBy("region")
            .agg(
                F.sum(sign).alias("num_rows"),
                F.sum(F.when(F.col("is_valid_email"), sign).otherwise(0)).alias(
                    "num_valid_emails"
                ),
                F.sum(F.when(F.col("first_version") > 0, sign).otherwise(0)).alias(
                    "num_new"
                ),
            )
        )
        apply_deltas(self.regions, deltas_df, ["region"], version)


class TopCustomers(FeedJob):
    """The top 10 customers by spend over the order history, including updates and new orders from the feed.

    Spend is stored per customer and day, and each batch applies its deltas. The top 100 customers are stored as
    candidates (``contenders``), so a full re-ranking is needed only when refunds leave fewer than 10 candidates. Names
    and regions come from a snapshot taken at job start.
    """

    shown, kept = 10, 100

    def open_tables(self) -> None:
        self.medians, self.listings = self.fixed_medians(), self.fixed_listings()
        self.orders = upserts.open_order_table(
            self.spark, self.path("orders"), lambda: self.shop.orders
        )
        names_schema = schemas.schema(customer_id=STRING, name=STRING, region=STRING)
        self.names = self.fixed_table(
            "names",
            names_schema,
            lambda: self.shop.customers.dropna(subset=names_schema.names),
            ["customer_id"],
        )
        days_schema = schemas.schema(order_date=DATE, num_rows=LONG)
        self.days = self.table("days", days_schema)
        self.spend = self.table(
            "spend",
            schemas.schema(days_schema, customer_id=STRING, amount=MONEY),
            ["customer_id"],
        )
        self.contenders = self.table(
            "contenders",
            schemas.schema(names_schema, total_spend=MONEY, last_order_date=DATE),
        )
        self.report = self.table("report", schemas.TOP_CUSTOMERS)
        if self.report.version < 0:
            self._account(self.orders.read(0).withColumn("sign", F.lit(1)), version=0)

    def stream(self) -> DataFrame:
        return self.shop.feed("order_feed")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        upserts.merge_orders(self.orders, clean_orders(batch_df, self.medians), version)
        self._account(self.orders.difference(version), version)

    def result(self) -> DataFrame:
        return self.report.read()

    def _account(self, changes_df: DataFrame, version: int) -> None:
        """Apply order changes, weighted by their ``sign`` column, to the stored spend and publish the report."""
        sales_df = build_sales(filter_completed_orders(changes_df), self.listings)
        sales_df = sales_df.withColumn(
            "listings", F.col("listings") * F.col("sign")
        ).groupBy("customer_id", "order_date")
        deltas_df = checkpoint_eagerly(
            sales_df.agg(
                revenue.sum_revenue().alias("amount"),
                F.sum("listings").alias("num_rows"),
            )
        )
        apply_deltas(
            self.days,
            deltas_df.select("order_date", "num_rows"),
            ["order_date"],
            version,
        )

        affected_keys = Lookup.of(
            deltas_df.select("customer_id").distinct(), "customer_id"
        )
        # A customer has at most two rows per day here, so one shuffle by customer covers the sum, upsert and ranking.
        spend_df = (
            self.spend.rows_of(affected_keys, version - 1)
            .unionByName(deltas_df)
            .repartition("customer_id")
        )
        spend_df = checkpoint_eagerly(_sum_daily_spend(spend_df))
        self.spend.upsert(spend_df, version, placed=True)
        self.contenders.replace(
            self._contenders(affected_keys, spend_df, version), version
        )

        as_of_date = self.days.read().agg(F.max("order_date")).scalar()
        top_df = top_customers(self.contenders.read(), self.shown)
        self.report.replace(
            top_df.withColumn("churned", is_churned("last_order_date", as_of_date)),
            version,
        )

    def _contenders(
        self, affected_keys: Lookup, spend_df: DataFrame, version: int
    ) -> DataFrame:
        """Return the updated top-spender candidates.

        Unchanged non-candidates are only known to rank below the last previous candidate. Updated customers below that
        cutoff are therefore dropped, since a non-candidate could outrank them.
        """
        previous_df = self.contenders.read(version - 1)
        updated_df = _aggregate_buyer_spend(spend_df, self.names.rows_of(affected_keys))
        for cutoff_row in (
            previous_df.orderBy(*spend_sort_order()).limit(self.kept).collect()[-1:]
        ):
            updated_df = updated_df.where(_ranks_at_or_above(cutoff_row))
        candidates_df = checkpoint_eagerly(
            top_customers(
                affected_keys.attach(previous_df, "left_anti").unionByName(updated_df),
                self.kept,
            )
        )
        if candidates_df.count() < self.shown:
            return top_customers(
                _aggregate_buyer_spend(self.spend.read(), self.names.read()), self.kept
            )
        return candidates_df


def _sum_daily_spend(spend_df: DataFrame) -> DataFrame:
    """Sum spend per customer and day. Few rows share a key, so a sort-based window uses less memory than a groupBy."""
    day_window = Window.partitionBy("customer_id", "order_date").orderBy("num_rows")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {
        "amount": money.total("amount", over=full_day_window),
        "num_rows": F.sum("num_rows").over(full_day_window),
    }
    summed_df = spend_df.withColumns(
        {**sum_exprs, "place": F.row_number().over(day_window)}
    )
    return summed_df.where(F.col("place") == 1).drop("place")


def _aggregate_buyer_spend(spend_df: DataFrame, names_df: DataFrame) -> DataFrame:
    agg_exprs = money.total("amount").alias("total_spend"), F.max("order_date").alias(
        "last_order_date"
    )
    return names_df.join(
        spend_df.where(F.col("num_rows") > 0).groupBy("customer_id").agg(*agg_exprs),
        "customer_id",
    )


def _ranks_at_or_above(cutoff_row: Row) -> Column:
    spend = money.round_for_comparison("total_spend")
    threshold = money.round_for_comparison(F.lit(cutoff_row.total_spend))
    return (spend > threshold) | (spend == threshold) & (
        F.col("customer_id") <= cutoff_row.customer_id
    )
