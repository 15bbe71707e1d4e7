"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.analytics.inputs import read_active_orders, buyers
from shelflake.entities import CUSTOMERS
from shelflake.functions.rows import MONEY_TYPE, zero_if_null
from shelflake.functions.text import digits, folded
from shelflake.functions.times import to_epoch_micros, truncate_to_month
from shelflake.operators.components import connected_components
from shelflake.operators.hot_keys import hot_row_limit
from shelflake.operators.joins import skew_join
from shelflake.operators.sequences import Sequences
from shelflake.session import materialize_and_measure
from shelflake.sources.feeds import read_feed

_NUM_SCORE_BUCKETS = 5
_MIN_PHONE_LENGTH = 7


def customer_rfm_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, relative to all buyers.

    With N buyers, of whom S have a smaller value, the score is 1 + floor(5 S / N), so ties get
    the same score. Scores depend only on four exact quintile boundaries per measure, which
    avoids ranking the individual buyers.
    """
    buyers_df, metrics = materialize_and_measure(
        buyers(spark, feed_dir), "buyers", rows=F.count("*")
    )
    measures = {
        "recency_score": to_epoch_micros("last_order_at"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    boundaries = _compute_quintile_boundaries(buyers_df, metrics["rows"], measures)
    scores = {
        name: sum(
            ((value > F.lit(boundary)).cast("int") for boundary in boundaries[name]),
            start=F.lit(1),
        )
        for name, value in measures.items()
    }
    return buyers_df.withColumns(scores)


def _compute_quintile_boundaries(
    df: DataFrame, row_count: int, measures: Mapping[str, Column]
) -> dict[str, list[Decimal]]:
    """Compute the four exact quintile boundaries of each measure from a cumulative histogram."""
    histogram = (
        df.select(
            *(value.cast(MONEY_TYPE).alias(name) for name, value in measures.items())
        )
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    hot_keys = list(measures) if row_count > hot_row_limit(df.sparkSession) else []
    sequences = Sequences.of(histogram, "measure", ["value"], hot_keys)
    ranks = [
        (quintile * row_count + _NUM_SCORE_BUCKETS - 1) // _NUM_SCORE_BUCKETS
        for quintile in range(1, _NUM_SCORE_BUCKETS)
    ]
    boundary_rows = (
        sequences.with_sum_before("smaller", F.col("count"))
        .rows()
        .withColumn("rank", F.explode(F.lit(ranks)))
        .where("smaller < rank AND rank <= smaller + count")
        .collect()
    )
    return {
        name: [row.value for row in boundary_rows if row.measure == name]
        for name in measures
    }


def customer_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first order."""
    # The collected set is bounded: one entry per calendar month, regardless of order count.
    customer_months = (
        read_active_orders(spark, feed_dir, "customer_id", "order_timestamp")
        .groupBy("customer_id")
        .agg(F.collect_set(truncate_to_month("order_timestamp")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer orders in their cohort month, so the maximum monthly count is the cohort size.
    cohort_size = F.max("customer_count").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("customer_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("customer_count") / F.col("cohort_size"))
    )


def customer_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by a shared email or phone number in any record version."""
    accounts = read_feed(spark, feed_dir, CUSTOMERS)
    components = connected_components(_build_contact_edges(accounts))
    non_root_counts = components.groupBy(F.col("root").alias("cluster_id")).agg(
        F.count("*").alias("others")
    )
    clustered = (
        accounts.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select("customer_id", F.coalesce("root", "customer_id").alias("cluster_id"))
    )
    return skew_join(clustered, non_root_counts, "cluster_id", "left").select(
        "customer_id", "cluster_id", (zero_if_null("others") + 1).alias("cluster_size")
    )


def _build_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link each account to the lowest id with the same contact, so n accounts need only n - 1 edges."""
    email, phone = folded("email"), digits("phone")
    valid_contacts = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= _MIN_PHONE_LENGTH, phone),
    )
    contacts = accounts.select(
        F.col("customer_id").alias("high"), F.explode(valid_contacts).alias("contact")
    )
    contacts = contacts.dropna()
    id_bounds = contacts.groupBy("contact").agg(
        F.min("high").alias("low"), F.max("high").alias("top")
    )
    return skew_join(contacts, id_bounds.where("low < top"), "contact").where(
        "low < high"
    )
