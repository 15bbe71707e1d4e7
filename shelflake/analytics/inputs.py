"""Shared inputs for business reports: active orders and their active line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import ORDER_ITEMS, ORDERS
from shelflake.functions.rows import all_not_null, is_active, sum_money
from shelflake.operators.joins import skew_join
from shelflake.sources.feeds import read_current


def read_active_orders(
    spark: SparkSession, feed_dir: str, *non_null_cols: str
) -> DataFrame:
    """Read current active orders, excluding rows with a null in any of `non_null_cols`."""
    return read_current(spark, feed_dir, ORDERS).where(
        is_active() & all_not_null(*non_null_cols)
    )


def read_active_order_items(
    spark: SparkSession, feed_dir: str, *non_null_cols: str
) -> DataFrame:
    """Read current active order items, excluding rows with a null in any of `non_null_cols`."""
    return read_current(spark, feed_dir, ORDER_ITEMS).where(
        is_active() & all_not_null(*non_null_cols)
    )


def read_sold_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read active items of active orders, with the order's `customer_id` and non-null `order_timestamp`."""
    order_items = read_active_order_items(spark, feed_dir, "product_id")
    orders = read_active_orders(spark, feed_dir, "order_timestamp")
    return skew_join(
        order_items.select(ORDER_ITEMS.key, *ORDER_ITEMS.attributes),
        orders.select("order_id", "customer_id", "order_timestamp"),
        "order_id",
    )


def buyers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate active, timestamped orders into `last_order_at`, `order_count` and `spend` per customer."""
    return (
        read_active_orders(spark, feed_dir, "customer_id", "order_timestamp")
        .groupBy("customer_id")
        .agg(
            F.max("order_timestamp").alias("last_order_at"),
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("spend"),
        )
    )
