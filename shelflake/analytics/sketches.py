"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.analytics.inputs import read_active_orders
from shelflake.entities import ORDER_ITEMS, ORDERS
from shelflake.functions.times import truncate_to_month
from shelflake.operators.hot_keys import frequent_values
from shelflake.sources.feeds import read_feed
from shelflake.sources.lake import GOLD, Lake

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches use far less space.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Count error is at most 0.05% of all rows, so ids with 1% support are always reported and ids with 0.5% never are.
_HEAVY_HITTER_SUPPORT = 0.0075


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of customer ids for each store and month."""
    return orders.groupBy(
        "store_id", truncate_to_month("order_timestamp").alias("order_month")
    ).agg(F.hll_sketch_agg("customer_id", _HLL_PRECISION).alias("sketch"))


def approx_distinct_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate distinct buyers per store and month, per store, per month and overall; null keys mark totals.

    Higher-level estimates merge the persisted sketches without rescanning the orders.
    """
    orders = read_active_orders(
        spark, feed_dir, "customer_id", "store_id", "order_timestamp"
    )
    table = (
        Lake.scratch(spark)
        .table(GOLD, "buyer_sketches")
        .replace(buyer_sketches(orders))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "approx_customers"
    )
    return table.read().cube("store_id", "order_month").agg(estimate)


def approx_order_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and payment method."""
    quantiles = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_active_orders(spark, feed_dir, "order_timestamp", "total_amount")
        .groupBy(
            truncate_to_month("order_timestamp").alias("order_month"), "payment_method"
        )
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_dominant_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find heavy hitters: customer, store and product ids in about 1% or more of the order feeds' rows."""
    orders, order_items = (
        read_feed(spark, feed_dir, entity) for entity in (ORDERS, ORDER_ITEMS)
    )
    feeds = {"customer_id": orders, "store_id": orders, "product_id": order_items}
    return (
        frequent_values(
            {name: feed.select(name).dropna() for name, feed in feeds.items()}
        )
        .where(F.col("approx_rows") >= F.col("total_rows") * _HEAVY_HITTER_SUPPORT)
        .withColumnRenamed("value", "id_value")
    )
