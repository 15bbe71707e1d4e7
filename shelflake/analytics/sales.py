"""Sales reports by region, product and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.analytics.inputs import read_active_order_items, read_active_orders
from shelflake.entities import PRODUCTS, STORES
from shelflake.functions.rows import MONEY_TYPE, sum_money, sum_or_zero
from shelflake.functions.times import truncate_to_date, truncate_to_month
from shelflake.operators.joins import skew_join
from shelflake.operators.versions import top_per_group
from shelflake.sources.feeds import read_current


def sales_rollup_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roll up monthly orders, distinct buyers and sales by store, province, country and overall."""
    orders = read_active_orders(spark, feed_dir).withColumn(
        "order_month", truncate_to_month("order_timestamp")
    )
    stores = read_current(spark, feed_dir, STORES).select(
        "store_id", "country", "province"
    )
    rollup_cols = ["order_month", "country", "province", "store_id"]
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("province") == 1, "country")
        .when(F.grouping("store_id") == 1, "province")
        .otherwise("store")
    )
    return (
        skew_join(orders, stores, "store_id", "left")
        .groupingSets(
            [rollup_cols[: depth + 1] for depth in range(len(rollup_cols))],
            *rollup_cols,
        )
        .agg(
            level.alias("rollup_level"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_money("total_amount").alias("sales_amount"),
        )
        .select(
            rollup_cols[0],
            "rollup_level",
            *rollup_cols[1:],
            "order_count",
            "customer_count",
            "sales_amount",
        )
    )


def top_products_per_category(
    spark: SparkSession, feed_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by sales amount in each category, breaking ties by lowest id."""
    sales = (
        read_active_order_items(spark, feed_dir)
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_money("line_amount").alias("sales_amount"),
        )
    )
    products = sales.join(read_current(spark, feed_dir, PRODUCTS), "product_id")
    sort_order = [F.desc("sales_amount"), "product_id"]
    return top_per_group(
        products, ["category"], sort_order, top_n, "sales_rank"
    ).select(
        "category", "sales_rank", "product_id", "product_name", "units", "sales_amount"
    )


def store_rolling_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute daily sales per store, with rolling totals over 7 and 28 calendar days and a running total.

    Orders are pre-aggregated to one row per store and day, so high-volume stores don't skew the windows.
    """
    daily_sales = (
        read_active_orders(spark, feed_dir, "store_id", "order_timestamp")
        .groupBy("store_id", truncate_to_date("order_timestamp").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("sales_amount"),
        )
        .withColumn("day", F.unix_date("order_date"))
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    frame_starts = {
        "sales_7d": -6,
        "sales_28d": -27,
        "sales_to_date": Window.unboundedPreceding,
    }
    rolling_totals = {
        name: F.sum("sales_amount")
        .over(store_window.rangeBetween(frame_start, 0))
        .cast(MONEY_TYPE)
        for name, frame_start in frame_starts.items()
    }
    return daily_sales.withColumns(rolling_totals).drop("day")
