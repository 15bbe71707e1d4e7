"""Historical reports: record versions, change tracking and point-in-time joins."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.analytics.inputs import read_sold_order_items
from shelflake.entities import (
    IS_ACTIVE_COL,
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    UPDATED_COL,
)
from shelflake.functions.rows import all_not_null, is_active, sum_money
from shelflake.functions.text import folded
from shelflake.functions.times import (
    SECONDS_PER_HOUR,
    truncate_to_month,
    seconds_between,
)
from shelflake.operators.history import version_sequences
from shelflake.operators.hot_keys import find_hot_keys
from shelflake.operators.joins import as_of_join
from shelflake.operators.versions import (
    deduplicate_versions,
    first_per_group,
    get_latest_records,
    latest_first_order,
    repeated,
)
from shelflake.plans.snapshots import derive_snapshot
from shelflake.runs import YEAR_RUNS
from shelflake.sources.feeds import find_lake, read_feed

_MONTHS_PER_YEAR = 12


def active_customer_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the current and historical snapshot versions in which the customer was active."""
    return _load_customer_snapshot(spark, feed_dir).where(is_active())


def customers_with_many_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return customers with more than one version in the snapshot."""
    counts = repeated(_load_customer_snapshot(spark, feed_dir), CUSTOMERS.key)
    return counts.withColumnRenamed("row_count", "version_count")


def _load_customer_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read the lake's stored snapshot or, for a plain feed directory, derive it using `YEAR_RUNS`."""
    if lake := find_lake(spark, feed_dir):
        return lake.snapshot(CUSTOMERS).read()
    return derive_snapshot(
        read_feed(spark, feed_dir, CUSTOMERS), CUSTOMERS.key, YEAR_RUNS
    )


def customer_field_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a field-level customer audit trail with the time, old value and new value of each change."""
    fields = [*CUSTOMERS.attributes, IS_ACTIVE_COL]
    versions = version_sequences(read_feed(spark, feed_dir, CUSTOMERS), CUSTOMERS.key)
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"before.{name}").alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in fields
    ]
    return (
        versions.with_previous("before", F.struct(*fields))
        .rows()
        .where("before IS NOT NULL")
        .select(
            CUSTOMERS.key,
            F.col(UPDATED_COL).alias("changed_at"),
            F.inline(F.array(*comparisons)),
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def order_status_transitions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count order status transitions, with the mean and maximum hours spent in the previous status."""
    status = F.coalesce(F.nullif(folded("order_status"), F.lit("")), F.lit("unknown"))
    order_feed = read_feed(spark, feed_dir, ORDERS).withColumn("to_status", status)
    transitions = (
        version_sequences(order_feed, ORDERS.key)
        .with_previous("from_status", F.col("to_status"))
        .where(F.expr("from_status IS DISTINCT FROM to_status"))
        .with_previous("entered_at", F.col(UPDATED_COL))
        .rows()
        .where("from_status IS NOT NULL")
    )
    seconds_in_status = seconds_between("entered_at", UPDATED_COL)
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        (
            F.sum(seconds_in_status).cast("double") / F.count("*") / SECONDS_PER_HOUR
        ).alias("mean_hours"),
        (F.max(seconds_in_status).cast("double") / SECONDS_PER_HOUR).alias("max_hours"),
    )


def orders_with_customer_as_of(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Enrich each order with its customer's attributes as of the order timestamp."""
    orders, customers = (
        read_feed(spark, feed_dir, entity) for entity in (ORDERS, CUSTOMERS)
    )
    return as_of_join(
        get_latest_records(orders, ORDERS.key).select(
            "order_id", "customer_id", "order_timestamp", "total_amount"
        ),
        deduplicate_versions(customers, CUSTOMERS.key).select(
            "customer_id",
            F.col(UPDATED_COL).alias("version_from"),
            *(
                F.col(name).alias(f"customer_{name}")
                for name in ("city", "province", IS_ACTIVE_COL)
            ),
        ),
        "customer_id",
        event_id="order_id",
        event_time="order_timestamp",
        valid_from="version_from",
        hot=find_hot_keys("customer_id", orders, customers),
    )


def sales_against_list_price(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare charged amounts with list prices as of the order timestamp, by month and category."""
    order_items = read_sold_order_items(spark, feed_dir).where(
        all_not_null("quantity", "line_amount")
    )
    products = read_feed(spark, feed_dir, PRODUCTS)
    priced_items = as_of_join(
        order_items.select(
            "order_item_id", "product_id", "order_timestamp", "quantity", "line_amount"
        ),
        deduplicate_versions(products, PRODUCTS.key).select(
            "product_id", UPDATED_COL, "category", "price"
        ),
        "product_id",
        event_id="order_item_id",
        event_time="order_timestamp",
        valid_from=UPDATED_COL,
        hot=find_hot_keys(
            "product_id", read_feed(spark, feed_dir, ORDER_ITEMS), products
        ),
    )
    list_amount = F.col("quantity") * F.col("price")
    return (
        priced_items.where("price IS NOT NULL")
        .groupBy(truncate_to_month("order_timestamp").alias("order_month"), "category")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(list_amount).alias("list_amount"),
            sum_money("line_amount").alias("charged_amount"),
            F.count_if(F.col("line_amount") < list_amount).alias("below_list_lines"),
        )
    )


def store_staffing_by_month(
    spark: SparkSession, feed_dir: str, year: int = 2026
) -> DataFrame:
    """Compute each store's headcount and yearly payroll as of the start of each month of `year`.

    When several versions of an employee take effect at the same month start, only the latest is kept.
    This caps each employee at twelve rows, regardless of history length.
    """
    year_start = F.lit(date(year, 1, 1))
    month_offset = (
        (F.year(UPDATED_COL) - year) * _MONTHS_PER_YEAR + F.month(UPDATED_COL) - 1
    )
    is_after_month_start = F.col(UPDATED_COL) > truncate_to_month(UPDATED_COL).cast(
        "timestamp_ntz"
    )
    first_month = F.greatest(month_offset + is_after_month_start.cast("int"), F.lit(0))
    employee_updates = (
        read_feed(spark, feed_dir, EMPLOYEES)
        .where(
            F.col(UPDATED_COL)
            <= F.add_months(year_start, _MONTHS_PER_YEAR - 1).cast("timestamp_ntz")
        )
        .withColumn("first_month", first_month)
    )
    versions = first_per_group(
        employee_updates, [EMPLOYEES.key, "first_month"], *latest_first_order()
    )

    employee_window = Window.partitionBy(EMPLOYEES.key).orderBy("first_month")
    return (
        versions.withColumn(
            "last_month",
            F.lead("first_month", default=_MONTHS_PER_YEAR).over(employee_window) - 1,
        )
        .where(is_active())
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .groupBy(F.add_months(year_start, "month").alias("month_start"), "store_id")
        .agg(
            F.count("*").alias("headcount"), sum_money("salary").alias("yearly_payroll")
        )
    )
