"""Product recommendations based on communities of customers with similar purchases.

Label propagation over the customer-product graph assigns each customer to one community. Each
community ranks all products by the number of members who bought them plus a small global popularity
prior, and customers are recommended the top products they haven't bought yet. The cost is linear in
the number of purchases: there is no product-product or customer-catalogue cross join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.analytics.inputs import read_sold_order_items
from shelflake.functions.times import moment
from shelflake.operators.hot_keys import find_hot_keys
from shelflake.operators.joins import skew_join
from shelflake.operators.sequences import Sequences
from shelflake.operators.versions import first_per_group, top_per_group
from shelflake.session import materialize, materialize_and_measure, estimate_task_count

_PROPAGATION_STEPS = 2

# Weight of the global popularity prior, expressed as a number of community members.
_PRIOR_MEMBERS = 10

_RANKS_PER_ROW = 1024
_RANKS_PER_TASK = 50_000


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return each customer's top `count` unpurchased products, given `customer_id` and `product_id` rows."""
    interactions = materialize(
        purchases.groupBy("customer_id", "product_id").agg(F.count("*").alias("times")),
        "bought",
    )
    num_customers = max(interactions.select("customer_id").distinct().count(), 1)
    popularity = interactions.groupBy("product_id").agg(
        (F.count("*") / num_customers).alias("share")
    )
    interactions, metrics = materialize_and_measure(
        skew_join(interactions, popularity, "product_id"), "bought", rows=F.count("*")
    )

    members = _detect_communities(interactions)
    num_tasks = estimate_task_count(
        interactions.sparkSession,
        metrics["rows"] + count * num_customers,
        _RANKS_PER_TASK,
    )
    candidate_ranks = _candidate_ranks(interactions, members, count, num_tasks)
    ranked = _rank_products(interactions, members, popularity).withColumnRenamed(
        "community", "ranking"
    )
    join_condition = [
        F.col("community").eqNullSafe(F.col("ranking")),
        candidate_ranks.better == ranked.better,
    ]
    candidates = (
        candidate_ranks.join(ranked, join_condition)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["customer_id", "product_id"], "left_anti")
    )
    order_by = [F.desc("score"), "product_id"]
    top_products = top_per_group(
        candidates, ["customer_id"], order_by, count, "suggestion_rank"
    )
    return top_products.select("customer_id", "suggestion_rank", "product_id")


def _detect_communities(interactions: DataFrame) -> DataFrame:
    """Assign each customer a `community` by label propagation, seeded with their highest-affinity product.

    Each iteration assigns products to the community that buys them most, then reassigns customers by
    a weighted vote of their products. Popular products are down-weighted because they say little
    about individual preferences.
    """
    affinity = F.col("times") / F.sqrt("share")
    seed_products = first_per_group(
        interactions, ["customer_id"], affinity.desc(), "product_id"
    )
    members = seed_products.select(
        "customer_id", F.col("product_id").alias("community")
    )
    for _ in range(_PROPAGATION_STEPS):
        products = _assign_community_by_vote(
            skew_join(interactions, members, "customer_id"),
            "product_id",
            F.col("times"),
        )
        members = _assign_community_by_vote(
            skew_join(interactions, products, "product_id"), "customer_id", affinity
        )
    return materialize(members, "communities")


def _assign_community_by_vote(votes: DataFrame, key: str, weight: Column) -> DataFrame:
    """Assign each `key` to the community with the highest total vote weight.

    Decimal sums are order-independent, so the result is deterministic if a task is recomputed.
    """
    vote_totals = votes.groupBy(key, "community").agg(
        F.sum(weight.cast("decimal(24,4)")).alias("votes")
    )
    return first_per_group(vote_totals, [key], F.desc("votes"), "community").drop(
        "votes"
    )


def _candidate_ranks(
    interactions: DataFrame, members: DataFrame, count: int, num_tasks: int
) -> DataFrame:
    """Return the ranks to look up for each customer in their community's ranking and the global one.

    For a customer who has bought n products, the top n + `count` ranks contain `count` new ones. The
    walk-in customer has bought the whole catalogue, so ranks are repartitioned in blocks before they
    are exploded to avoid skew.
    """
    max_ranks = interactions.groupBy("customer_id").agg(
        (F.count("*") + count - 1).alias("last_place")
    )
    block_starts = F.sequence(F.lit(0), "last_place", F.lit(_RANKS_PER_ROW))
    block_end = F.least(F.col("first_place") + _RANKS_PER_ROW - 1, "last_place")
    return (
        members.join(max_ranks, "customer_id")
        .withColumn("first_place", F.explode(block_starts))
        .repartition(num_tasks, "customer_id", "first_place")
        .withColumn("community", F.explode(F.array("community", F.lit(None))))
        .withColumn("better", F.explode(F.sequence("first_place", block_end)))
    )


def _rank_products(
    interactions: DataFrame, members: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank the products bought in each community by `score`, with the zero-based rank in `better`.

    All other products fall back to global popularity, which is ranked once under the null community.
    """
    prior = F.col("share") * _PRIOR_MEMBERS
    scores = (
        skew_join(interactions, members, "customer_id")
        .groupBy("community", "product_id")
        .agg((F.count("*") + F.max(prior)).alias("score"))
        .unionByName(popularity.select("product_id", prior.alias("score")), True)
    )
    scores = materialize(scores, "scores").withColumn("descent", -F.col("score"))
    hot_keys = find_hot_keys("community", scores)
    sequences = Sequences.of(scores, "community", ["descent", "product_id"], hot_keys)
    return sequences.with_sum_before("better", F.lit(1)).rows()


def product_recommendations(
    spark: SparkSession,
    feed_dir: str,
    count: int = 10,
    training_cutoff: datetime = datetime(2026, 10, 1),
) -> DataFrame:
    """Return ranked new-product recommendations per buyer, based on purchases before `training_cutoff`."""
    purchases = read_sold_order_items(spark, feed_dir).where("customer_id IS NOT NULL")
    return recommend(
        purchases.where(F.col("order_timestamp") < moment(training_cutoff)), count
    )
