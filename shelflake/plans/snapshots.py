"""Snapshots: SCD Type 2 history of the four dimensions. Orders and lines are events and aren't snapshotted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import (
    IS_ACTIVE_COL,
    CUSTOMERS,
    DIMENSIONS,
    EMPLOYEES,
    LISTED_AT_COL,
    LOADED_AT_COL,
    PROCESSED_AT_COL,
    PRODUCTS,
    STORES,
    UPDATED_COL,
    Entity,
)
from shelflake.functions.times import moment
from shelflake.operators.frames import union_all
from shelflake.operators.history import (
    CLOSED_BY,
    merge_snapshot,
    merge_snapshot_with_deletes,
    version_sequences,
    with_validity_periods,
)
from shelflake.operators.sequences import Sequences
from shelflake.operators.versions import first_per_group, latest_first_order
from shelflake.plans.silver import update_silver
from shelflake.runs import INITIAL_CURSOR, YEAR_END, YEAR_RUNS, Run
from shelflake.session import run_concurrently
from shelflake.sources.feeds import read_feed, read_listings
from shelflake.sources.lake import SNAPSHOTS, Lake
from shelflake.sources.tables import Table


def take_snapshot(
    lake: Lake, entity: Entity, run_at: datetime, listings_df: DataFrame | None = None
) -> Table:
    """Merge the entity's silver table into its snapshot.

    Silver holds only the latest record per key, so intermediate changes between runs aren't captured.
    If `listings_df` provides the IDs present in the source at each sync, hard deletes are recorded too.
    """
    snapshot = lake.snapshot(entity)
    silver = lake.silver(entity)
    if listings_df is None:
        return merge_snapshot(snapshot, silver, entity.key, built_at=str(run_at))
    deleted_ids_df = find_deleted_ids(silver.read(), listings_df, entity.key)
    return merge_snapshot_with_deletes(
        snapshot, silver, entity.key, deleted_ids_df, run_at, built_at=str(run_at)
    )


def find_deleted_ids(
    silver_df: DataFrame, listings_df: DataFrame, key: str
) -> DataFrame:
    """Return silver IDs missing from the latest listing. IDs loaded after that listing don't count as deleted."""
    listed_at = moment(listings_df.agg(F.max(LISTED_AT_COL).cast("string")).first()[0])
    listed_df = (
        listings_df.where(F.col(LISTED_AT_COL) == listed_at).select(key).distinct()
    )
    loaded_df = (
        silver_df.groupBy(key)
        .agg(F.max(LOADED_AT_COL).alias(LOADED_AT_COL))
        .where(F.col(LOADED_AT_COL) <= listed_at)
    )
    return loaded_df.select(key).join(listed_df, key, "left_anti")


def with_processing_run(feed_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Add `processed_at`: the timestamp of the silver run that processes the row, or null if none does.

    After a run, the cursor is the maximum update time it saw, so one aggregation yields every run's
    cursor. Cursors never decrease, so only the first run to see a row can process it.
    """
    updated_at = F.col(UPDATED_COL)
    can_advance_cursor = runs[0].sees() | (updated_at > moment(INITIAL_CURSOR))
    cursor_exprs = (
        F.max(F.when(run.sees() & can_advance_cursor, updated_at)) for run in runs
    )
    cursors = feed_df.agg(*(cursor.cast("string") for cursor in cursor_exprs)).first()

    processed_at = F.when(runs[0].sees(), moment(runs[0].at))
    for run, cursor in zip(runs[1:], cursors, strict=False):
        is_after_cursor = updated_at > moment(cursor or INITIAL_CURSOR)
        processed_at = processed_at.when(
            run.sees(), F.when(is_after_cursor, moment(run.at))
        )
    return feed_df.withColumn(PROCESSED_AT_COL, processed_at)


def derive_silver_versions(
    feed_df: DataFrame, key: str, runs: Sequence[Run]
) -> Sequences:
    """Derive the sequence of versions that silver would store for each key, without executing the runs."""
    processed_df = with_processing_run(feed_df, runs).where(
        F.col(PROCESSED_AT_COL).isNotNull()
    )
    latest_per_run_df = first_per_group(
        processed_df, [key, PROCESSED_AT_COL], *latest_first_order()
    )
    # Each key has at most one row per run, so there are no hot keys to cause skew.
    return Sequences.of(latest_per_run_df, key, [PROCESSED_AT_COL], hot=())


def derive_snapshot(feed_df: DataFrame, key: str, runs: Sequence[Run]) -> DataFrame:
    """Derive the snapshot that the runs would produce, with one version per row written to silver."""
    return with_validity_periods(derive_silver_versions(feed_df, key, runs)).drop(
        "is_current"
    )


def build_full_history(feed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return all timestamped versions per key, including late arrivals, with version numbers and validity periods."""
    versions = version_sequences(feed_df, entity.key).with_sum_before(
        "_earlier", F.lit(1)
    )
    return with_validity_periods(versions).select(
        entity.key,
        (F.col("_earlier") + 1).cast("int").alias("version_no"),
        *entity.attributes,
        IS_ACTIVE_COL,
        "valid_from",
        "valid_to",
        "is_current",
    )


def snapshot_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the customer snapshot after the year's runs."""
    return replay_snapshot(spark, feed_dir, CUSTOMERS)


def snapshot_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the store snapshot after the year's runs."""
    return replay_snapshot(spark, feed_dir, STORES)


def snapshot_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the product snapshot after the year's runs."""
    return replay_snapshot(spark, feed_dir, PRODUCTS)


def snapshot_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the employee snapshot after the year's runs."""
    return replay_snapshot(spark, feed_dir, EMPLOYEES)


def product_full_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Backfill the full product history from the feed, write it to a table and read it back."""
    history_df = build_full_history(read_feed(spark, feed_dir, PRODUCTS), PRODUCTS)
    table = Lake.scratch(spark).table(SNAPSHOTS, "products_history")
    return table.replace(history_df, built_at=str(YEAR_END.at)).read()


def snapshot_hard_deletes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the union of all four snapshots after the year's runs, closing the versions of hard-deleted keys."""
    columns = (
        "opened_at",
        UPDATED_COL,
        IS_ACTIVE_COL,
        LOADED_AT_COL,
        "valid_from",
        "valid_to",
        CLOSED_BY,
    )

    def build_entity_versions(entity: Entity) -> DataFrame:
        snapshot_df = replay_snapshot(spark, feed_dir, entity, hard_deletes=True)
        entity_columns = F.lit(entity.name).alias("entity"), F.col(entity.key).alias(
            "entity_id"
        )
        return snapshot_df.select(*entity_columns, *columns)

    return union_all(run_concurrently(spark, build_entity_versions, DIMENSIONS))


def replay_snapshot(
    spark: SparkSession, feed_dir: str, entity: Entity, *, hard_deletes: bool = False
) -> DataFrame:
    """Replay the year's runs in a new scratch lake and return the resulting snapshot."""
    lake = Lake.scratch(spark)
    feed_df = read_feed(spark, feed_dir, entity)
    for run in YEAR_RUNS:
        update_silver(lake, entity, feed_df.where(run.sees()), run.at)
        listings_df = (
            read_listings(spark, feed_dir, run, entity) if hard_deletes else None
        )
        snapshot = take_snapshot(lake, entity, run.at, listings_df)
    return snapshot.read()
