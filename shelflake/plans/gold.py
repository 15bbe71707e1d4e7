"""Gold layer: dimension and fact tables for reporting, fully rebuilt on every run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_AT_COL,
    PRODUCTS,
    STORES,
    Entity,
)
from shelflake.functions.rows import sum_money, zero_if_null, sum_or_zero
from shelflake.functions.times import moment
from shelflake.operators.upsert import has_unique_ids
from shelflake.operators.versions import get_latest_records
from shelflake.plans.silver import with_processed_at
from shelflake.plans.wide import (
    FACT_INPUTS,
    WIDE_PROCESSED_AT,
    build_wide_rows_from_feeds,
    rename_to_wide_columns,
)
from shelflake.runs import YEAR_END
from shelflake.sources.feeds import read_current, read_feed
from shelflake.sources.lake import GOLD, Lake
from shelflake.sources.tables import Table

LINE_FACTS = "fact_order_items"
ORDER_FACTS = "fact_orders"
CLEAN_ORDER_FACTS = "fact_orders_clean"
ORDER_ATTRIBUTES = "eph_orders"

# The output columns of fact_orders: six keys, then four measures.
FACT_KEYS = (
    "order_id",
    "order_item_id",
    "product_id",
    "store_id",
    "employee_id",
    "customer_id",
)
_FACT_MEASURES = ("total_amount", "quantity", "unit_price", "line_amount")

# The output columns that eph_orders selects from the wide table.
_ORDER_LEVEL_COLUMNS = (
    "order_id",
    "payment_method",
    "order_status",
    "order_timestamp",
    "order_created_timestamp",
    "order_updated_timestamp",
    "order_is_active",
    "order_processed_at",
    WIDE_PROCESSED_AT,
)


def gold_table_name(entity: Entity) -> str:
    """Return the name of the gold table with one row per entity key."""
    return {ORDERS: ORDER_ATTRIBUTES, ORDER_ITEMS: LINE_FACTS}.get(
        entity, entity.dimension_name
    )


def build_dimension(
    silver_df: DataFrame, entity: Entity, run_at: datetime, *, unique_ids: bool = False
) -> DataFrame:
    """Return the latest record per key. Set `unique_ids` to skip the shuffle if silver is already deduplicated."""
    gold_processed_at = moment(run_at).alias(f"{entity.singular}_gold_processed_at")
    latest_df = silver_df if unique_ids else get_latest_records(silver_df, entity.key)
    return latest_df.select(*entity.source_columns, PROCESSED_AT_COL, gold_processed_at)


def build_line_facts(lines_df: DataFrame, run_at: datetime) -> DataFrame:
    """Build line facts from silver order lines, without filtering or cleaning them."""
    return lines_df.select(
        *ORDER_ITEMS.source_columns,
        PROCESSED_AT_COL,
        moment(run_at).alias("fct_processed_at"),
    )


def build_order_facts(wide_df: DataFrame) -> DataFrame:
    """Select keys and measures at the wide table's grain. Join fan-out duplicates amounts, so don't sum them."""
    return wide_df.select(*FACT_KEYS, *_FACT_MEASURES)


def build_clean_order_facts(
    orders_df: DataFrame, lines_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Return one row per order with its line count and totals, so that amounts are additive."""
    measures = {
        "line_count": F.count("*"),
        "quantity": sum_or_zero("quantity"),
        "line_amount": sum_money("line_amount"),
    }
    totals_df = lines_df.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return orders_df.join(totals_df, "order_id", "left").select(
        *ORDERS.source_columns,
        *(zero_if_null(name).alias(name) for name in measures),
        moment(run_at).alias("fct_processed_at"),
    )


def build_order_attributes(wide_orders_df: DataFrame, run_at: datetime) -> DataFrame:
    """Select the wide table's order-level columns. The input must have one row per order."""
    return wide_orders_df.select(
        *_ORDER_LEVEL_COLUMNS, moment(run_at).alias("order_gold_processed_at")
    )


def as_wide_orders(orders_df: DataFrame, wide_built_at: datetime | str) -> DataFrame:
    """Apply the wide table's column names and build timestamp to silver orders, without the joins."""
    return rename_to_wide_columns(orders_df, ORDERS).withColumn(
        WIDE_PROCESSED_AT, moment(wide_built_at)
    )


def get_distinct_wide_orders(wide_table: Table, orders_table: Table) -> DataFrame:
    """Return the distinct orders in the wide table.

    The wide table's joins only duplicate orders, so this reads the silver version it was built
    from, which has far fewer rows.
    """
    source_table = orders_table.as_of(wide_table.state["inputs"][ORDERS.name])
    orders_df = as_wide_orders(
        source_table.read(), wide_table.state["built_at"]
    ).select(*_ORDER_LEVEL_COLUMNS)
    return (
        orders_df if has_unique_ids(source_table, ORDERS.key) else orders_df.distinct()
    )


def publish_at_year_end(table_name: str, df: DataFrame) -> DataFrame:
    """Write `df` to a gold table in a new scratch lake and read it back."""
    table = Lake.scratch(df.sparkSession).table(GOLD, table_name)
    return table.replace(df, built_at=str(YEAR_END.at)).read()


def dim_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the customer dimension as of year end."""
    return _build_year_end_dimension(spark, feed_dir, CUSTOMERS)


def dim_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the store dimension as of year end."""
    return _build_year_end_dimension(spark, feed_dir, STORES)


def dim_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the product dimension as of year end."""
    return _build_year_end_dimension(spark, feed_dir, PRODUCTS)


def dim_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the employee dimension as of year end."""
    return _build_year_end_dimension(spark, feed_dir, EMPLOYEES)


def fact_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the line facts as of year end, with one row per order line."""
    lines_df = with_processed_at(
        read_current(spark, feed_dir, ORDER_ITEMS), YEAR_END.at
    )
    return publish_at_year_end(LINE_FACTS, build_line_facts(lines_df, YEAR_END.at))


def fact_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the order facts as of year end, with one row per order, line and store employee."""
    wide_df = build_wide_rows_from_feeds(spark, feed_dir, YEAR_END.at, FACT_INPUTS)
    return publish_at_year_end(ORDER_FACTS, build_order_facts(wide_df))


def fact_orders_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the additive order facts as of year end, with one row per order."""
    orders_df, lines_df = (
        read_current(spark, feed_dir, entity) for entity in (ORDERS, ORDER_ITEMS)
    )
    return publish_at_year_end(
        CLEAN_ORDER_FACTS, build_clean_order_facts(orders_df, lines_df, YEAR_END.at)
    )


def eph_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the order attributes table as of year end."""
    orders_df = with_processed_at(read_current(spark, feed_dir, ORDERS), YEAR_END.at)
    attributes_df = build_order_attributes(
        as_wide_orders(orders_df, YEAR_END.at), YEAR_END.at
    )
    return publish_at_year_end(ORDER_ATTRIBUTES, attributes_df)


def _build_year_end_dimension(
    spark: SparkSession, feed_dir: str, entity: Entity
) -> DataFrame:
    feed_df = with_processed_at(read_feed(spark, feed_dir, entity), YEAR_END.at)
    return publish_at_year_end(
        entity.dimension_name, build_dimension(feed_df, entity, YEAR_END.at)
    )
