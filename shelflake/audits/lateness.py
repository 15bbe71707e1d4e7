"""Audits of late-arriving data and the records missed by an update-timestamp cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.entities import (
    CUSTOMERS,
    DIMENSIONS,
    ENTITIES,
    LOADED_AT_COL,
    ORDERS,
    PROCESSED_AT_COL,
    UPDATED_COL,
    Entity,
)
from shelflake.functions.rows import row_identifier_columns
from shelflake.functions.times import SECONDS_PER_DAY, hours_between, seconds_between
from shelflake.operators.frames import union_all
from shelflake.operators.hot_keys import hot_row_limit
from shelflake.operators.joins import skew_join
from shelflake.operators.sequences import Sequences
from shelflake.operators.versions import recency_key
from shelflake.plans.snapshots import with_processing_run
from shelflake.runs import YEAR_RUNS
from shelflake.session import run_concurrently, materialize_and_measure
from shelflake.sources.feeds import find_lake, read_feed


def cursor_missed_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders that are 'missing' or 'stale' in silver.

    Uses the lake's silver table, or simulates `YEAR_RUNS` if `feed_dir` is not a lake.
    """
    records_df = read_feed(spark, feed_dir, ORDERS)
    if lake := find_lake(spark, feed_dir):
        records_df = records_df.unionByName(
            lake.silver(ORDERS).read(), allowMissingColumns=True
        )
    else:
        records_df = with_processing_run(records_df, YEAR_RUNS)
    version = F.struct(
        UPDATED_COL, LOADED_AT_COL, F.struct(*ORDERS.source_columns).alias("values")
    )
    orders_df = records_df.groupBy("order_id").agg(
        F.max(F.when(F.col(PROCESSED_AT_COL).isNotNull(), version)).alias("stored"),
        F.max(version).alias("newest"),
    )
    return orders_df.where(
        ~F.col("stored.values").eqNullSafe(F.col("newest.values"))
    ).select(
        "order_id",
        F.when(F.col("stored").isNull(), "missing").otherwise("stale").alias("problem"),
        F.col(f"stored.{UPDATED_COL}").alias("stored_updated"),
        F.col(f"newest.{UPDATED_COL}").alias("true_updated"),
        F.col(f"newest.{LOADED_AT_COL}").alias("true_loaded_at"),
    )


def snapshot_lost_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the late or superseded versions missing from snapshots, per dimension key.

    Uses the lake's snapshots, or simulates `YEAR_RUNS` if `feed_dir` is not a lake.
    """
    lake = find_lake(spark, feed_dir)

    def read_version_timestamps(entity: Entity) -> DataFrame:
        records_df = read_feed(spark, feed_dir, entity)
        if lake:
            records_df = records_df.unionByName(
                lake.snapshot(entity).read(), allowMissingColumns=True
            )
        else:
            records_df = with_processing_run(records_df, YEAR_RUNS)
        return records_df.select(
            *row_identifier_columns(entity), UPDATED_COL, PROCESSED_AT_COL
        ).dropna(subset=UPDATED_COL)

    key_cols = ["table_name", "entity_id"]
    records_df = union_all(run_concurrently(spark, read_version_timestamps, DIMENSIONS))
    versions_df = records_df.groupBy(*key_cols, UPDATED_COL).agg(
        F.max(PROCESSED_AT_COL).alias(PROCESSED_AT_COL)
    )
    # Each run captures only the latest version it ingests for a key.
    run_stats_df = versions_df.groupBy(*key_cols, PROCESSED_AT_COL).agg(
        F.count("*").alias("versions"),
        (F.count("*") - F.col(PROCESSED_AT_COL).isNotNull().cast("int")).alias("lost"),
        F.min(UPDATED_COL).alias("earliest"),
    )
    return (
        run_stats_df.groupBy(*key_cols)
        .agg(
            F.sum("versions").alias("source_versions"),
            F.sum("lost").alias("lost_versions"),
            F.min(F.when(F.col("lost") > 0, F.col("earliest"))).alias("first_lost_at"),
        )
        .where("lost_versions > 0")
    )


def late_arrival_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each feed's distribution of late rows by days behind the cursor, for sizing a lookback window."""
    records_df = union_all(
        read_feed(spark, feed_dir, entity)
        .select(F.lit(entity.feed_name).alias("table_name"), LOADED_AT_COL, UPDATED_COL)
        .where(F.col(UPDATED_COL).isNotNull())
        for entity in ENTITIES
    )
    late_df = records_df.join(
        _compute_pre_sync_cursors(records_df), ["table_name", LOADED_AT_COL]
    )
    late_df = late_df.where(F.col(UPDATED_COL) <= F.col("cursor"))
    days_behind = F.floor(
        F.floor(seconds_between(UPDATED_COL, "cursor")) / SECONDS_PER_DAY
    )
    profile_df = late_df.groupBy(
        "table_name", days_behind.cast("int").alias("days_behind")
    ).agg(F.count("*").alias("late_rows"))
    # Window partitions stay small: one row per day of lateness.
    feed_window = Window.partitionBy("table_name")
    share = F.sum("late_rows").over(feed_window.orderBy("days_behind")) / F.sum(
        "late_rows"
    ).over(feed_window)
    return profile_df.withColumn("cumulative_share", share)


def _compute_pre_sync_cursors(records_df: DataFrame) -> DataFrame:
    """Return one row per sync with the cursor value before that sync.

    The syncs are materialized first so that Spark knows whether they are small enough to broadcast.
    """
    syncs_df, metrics = materialize_and_measure(
        records_df.groupBy("table_name", LOADED_AT_COL).agg(
            F.max(UPDATED_COL).alias("last_change")
        ),
        "syncs",
        syncs=F.count("*"),
    )
    exceeds_row_limit = metrics["syncs"] > hot_row_limit(records_df.sparkSession)
    hot_keys = [entity.feed_name for entity in ENTITIES] if exceeds_row_limit else []
    ordered_syncs = Sequences.of(syncs_df, "table_name", [LOADED_AT_COL], hot_keys)
    return (
        ordered_syncs.with_max_before("cursor", F.col("last_change"))
        .rows()
        .drop("last_change")
    )


def orders_ahead_of_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders whose customer was loaded later or is still missing, with the delay in hours."""
    orders_df = (
        read_feed(spark, feed_dir, ORDERS)
        .groupBy("order_id")
        .agg(
            F.max_by("customer_id", recency_key()).alias("customer_id"),
            F.min(LOADED_AT_COL).alias("order_first_loaded"),
        )
        .where("customer_id IS NOT NULL")
    )
    customers_df = (
        read_feed(spark, feed_dir, CUSTOMERS)
        .groupBy("customer_id")
        .agg(F.min(LOADED_AT_COL).alias("customer_first_loaded"))
    )
    wait_hours = hours_between("order_first_loaded", "customer_first_loaded").alias(
        "wait_hours"
    )
    return (
        skew_join(orders_df, customers_df, "customer_id", "left")
        .where(
            "customer_first_loaded IS NULL OR customer_first_loaded > order_first_loaded"
        )
        .select(
            "order_id",
            "customer_id",
            "order_first_loaded",
            "customer_first_loaded",
            wait_hours,
        )
    )
