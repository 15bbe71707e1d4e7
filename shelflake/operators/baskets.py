"""Exact frequent pair and itemset mining for baskets of any size.

`frequent_pairs` and `frequent_sets` expect distinct rows of `basket` and `item`. They scan the input
several times, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.operators.frames import union_all
from shelflake.operators.joins import skew_join
from shelflake.session import materialize, materialize_and_measure

MAX_REGULAR_BASKET_SIZE = 256


def item_counts(basket_items: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each `item`."""
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    max_regular_size: int = MAX_REGULAR_BASKET_SIZE,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` found in at least `min_baskets` baskets, with the count in `baskets`.

    Only regular baskets are exploded into pairs, which bounds the cost per item. Oversized baskets
    are instead probed for the candidate pairs that can still reach the threshold.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    oversized, metrics = materialize_and_measure(
        basket_sizes.where(F.col("size") > max_regular_size),
        "oversized-baskets",
        count=F.count("*"),
    )
    if not metrics["count"]:
        return _count_pairs(basket_items).where(F.col("baskets") >= min_baskets)

    # `reach` is the number of oversized baskets containing an item. Store it in the item struct so that
    # pairs that can't meet the threshold even with those baskets are pruned before they are written.
    enriched = skew_join(basket_items, oversized, "basket", "left")
    item_stats = enriched.groupBy("item").agg(
        F.count("*").alias("baskets"), F.count("size").alias("reach")
    )
    enriched = skew_join(
        enriched, item_stats.where(F.col("baskets") >= min_baskets), "item"
    )
    enriched = materialize(
        enriched.selectExpr("basket", "struct(item AS id, reach) AS item", "size"),
        "contents",
    )
    oversized_items = enriched.where("size IS NOT NULL")
    regular_pairs = _count_pairs(enriched.where("size IS NULL"))
    regular_candidates = regular_pairs.where(
        f"baskets + least(item_a.reach, item_b.reach) >= {min_baskets}"
    )
    oversized_candidates = _candidate_pairs(
        oversized_items, min_baskets, max_regular_size
    )
    candidates = materialize(
        _sum_per_pair(regular_candidates, oversized_candidates), "candidate-pairs"
    )
    pair_counts = _sum_per_pair(
        candidates, _find_pair_occurrences(candidates, oversized_items)
    )
    return pair_counts.where(F.col("baskets") >= min_baskets).selectExpr(
        "item_a.id AS item_a", "item_b.id AS item_b", "baskets"
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        _collect_basket_items(basket_items)
        .select(F.posexplode("items").alias("place", "item_a"), "items")
        .select("item_a", F.explode(_items_after("place")).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _candidate_pairs(
    oversized_items: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Return a superset of the pairs that are frequent in oversized baskets alone, each with a count of 0.

    Uses prefix filtering: the smallest basket containing such a pair can't be among either item's
    `min_baskets - 1` largest. Once those are excluded, a few very large baskets yield no pairs at all.
    The remaining rows are self-joined in blocks so that no task processes a whole basket.
    """
    window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = oversized_items.withColumn("place", F.row_number().over(window))
    remaining = oversized_items.join(
        ranked.where(F.col("place") < min_baskets), ["item", "basket"], "left_anti"
    )

    num_blocks = F.ceil(F.col("size") / block_size)
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left = remaining.select("basket", "item", item_block, all_blocks).toDF(
        "basket", "item_a", "i", "j"
    )
    right = remaining.select("basket", "item", all_blocks, item_block).toDF(
        "basket", "item_b", "i", "j"
    )
    return (
        left.join(right.hint("merge"), ["basket", "i", "j"])
        .where("item_a < item_b")
        .select("item_a", "item_b", F.lit(0).alias("baskets"))
    )


def _find_pair_occurrences(pairs: DataFrame, oversized_items: DataFrame) -> DataFrame:
    """Return one row per pair and oversized basket containing it, joining on the rarer item first."""
    probes = pairs.where("item_a.reach > 0 AND item_b.reach > 0").selectExpr(
        "item_a",
        "item_b",
        "if(item_a.reach <= item_b.reach, item_a, item_b) AS item",
        "if(item_a.reach <= item_b.reach, item_b, item_a) AS partner",
    )
    return (
        skew_join(probes, oversized_items, "item")
        .join(
            oversized_items.selectExpr("basket", "item AS partner"),
            ["basket", "partner"],
        )
        .select("item_a", "item_b", F.lit(1).alias("baskets"))
    )


def _sum_per_pair(*pair_counts: DataFrame) -> DataFrame:
    return (
        union_all(pair_counts)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_sets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted `item_set` found in at least `min_baskets` baskets, with the count in `baskets`.

    Uses pattern growth over projected baskets, one itemset size per pass. Each row holds a frequent
    prefix, the items that sort after it in a basket, and the number of such baskets. Only items that
    are frequent together with the prefix are kept for the next pass, and identical rows are merged.
    Array length is limited to the number of frequent items, which a relative threshold bounds.
    """
    frequent_items = item_counts(basket_items).where(F.col("baskets") >= min_baskets)
    itemsets = [frequent_items.select(F.array("item").alias("item_set"), "baskets")]
    projected = _collect_basket_items(
        skew_join(basket_items, frequent_items, "item", "left_semi")
    ).select(F.slice("items", 1, 0).alias("prefix"), "items", F.lit(1).alias("baskets"))
    while True:
        projected, metrics = materialize_and_measure(
            _extend_itemsets(projected), "baskets", rows=F.count("*")
        )
        if not metrics["rows"]:
            return union_all(itemsets)
        extensions = materialize(
            projected.select("prefix", F.explode("items").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .where(F.col("baskets") >= min_baskets),
            "frequent-sets",
        )
        itemsets.append(
            extensions.selectExpr("array_append(prefix, item) AS item_set", "baskets")
        )
        allowed_items = extensions.groupBy("prefix").agg(
            F.collect_list("item").alias("allowed")
        )
        projected = skew_join(projected, allowed_items, "prefix").withColumn(
            "items", F.sort_array(F.array_intersect("items", "allowed"))
        )


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend each row's prefix with each of its items except the last."""
    return (
        projected.select(
            "prefix", "items", "baskets", F.posexplode("items").alias("place", "item")
        )
        .where(F.col("place") + 1 < F.size("items"))
        .groupBy(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            _items_after("place").alias("items"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _collect_basket_items(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _items_after(position_col: str) -> Column:
    return F.slice("items", F.col(position_col) + 2, F.size("items"))
