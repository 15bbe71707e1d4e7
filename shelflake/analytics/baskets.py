"""Market basket analysis. A basket is the set of products in an order's active line items."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.analytics.inputs import read_active_order_items
from shelflake.operators.baskets import frequent_pairs, frequent_sets, item_counts
from shelflake.operators.joins import skew_join
from shelflake.session import materialize


def product_pair_affinity(
    spark: SparkSession, feed_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return frequent product pairs. A `lift` above 1 means they co-occur more often than by chance."""
    basket_items, total_baskets = _load_baskets(spark, feed_dir)
    pairs = frequent_pairs(basket_items, min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    counts = item_counts(basket_items)
    for side in "ab":
        pairs = skew_join(
            pairs, counts.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = (F.col("pair_baskets") * float(total_baskets) / lift_denominator).alias(
        "lift"
    )
    return pairs.select(
        "product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b", lift
    )


def frequent_product_sets(
    spark: SparkSession,
    feed_dir: str,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    basket_items, total_baskets = _load_baskets(spark, feed_dir)
    itemsets = frequent_sets(
        basket_items, max(min_baskets, math.ceil(min_support * total_baskets))
    )
    return itemsets.where(F.size("item_set") > 1).select(
        F.array_join(F.col("item_set").cast("array<string>"), ",").alias("product_ids"),
        F.size("item_set").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _load_baskets(spark: SparkSession, feed_dir: str) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) pairs and the total basket count."""
    order_items = read_active_order_items(spark, feed_dir, "order_id", "product_id")
    pairs = order_items.selectExpr("order_id AS basket", "product_id AS item")
    basket_items = materialize(pairs.distinct(), "basket-contents")
    return basket_items, basket_items.select("basket").distinct().count()
