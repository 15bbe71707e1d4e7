"""Silver layer: one table per entity with the latest record per key, maintained by incremental upserts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import (
    CUSTOMERS,
    EMPLOYEES,
    LOADED_AT_COL,
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_AT_COL,
    PRODUCTS,
    STORES,
    UPDATED_COL,
    Entity,
)
from shelflake.functions.times import moment
from shelflake.operators.upsert import OnNewColumn, keep_newest, replace_matched, upsert
from shelflake.operators.versions import get_latest_records
from shelflake.runs import DAYS_AFTER_YEAR_END, INITIAL_CURSOR, YEAR_RUNS
from shelflake.session import materialize
from shelflake.sources.feeds import read_feed
from shelflake.sources.lake import Lake, read_bronze_deliveries
from shelflake.sources.tables import Table


@dataclass(frozen=True)
class SilverPolicy:
    """Incremental load settings: which bronze rows a run selects and how it merges them.

    A run selects rows whose `cursor` column is strictly greater than the table's high-water mark minus
    `lookback`. An update-time cursor skips late-arriving rows outside the lookback window and
    rows with a null update time. A load-time cursor skips none.

    If `merge_first_load` is False, the initial load is not deduplicated.
    """

    cursor: str = UPDATED_COL
    lookback: timedelta = timedelta(0)
    merge_first_load: bool = True
    on_new_column: OnNewColumn = OnNewColumn.FAIL


BY_UPDATE_TIME = SilverPolicy()
BY_LOAD_TIME = SilverPolicy(cursor=LOADED_AT_COL)


def with_processed_at(df: DataFrame, at: datetime) -> DataFrame:
    """Add a `processed_at` column set to the run timestamp."""
    return df.withColumn(PROCESSED_AT_COL, moment(at))


def update_silver(
    lake: Lake,
    entity: Entity,
    bronze_df: DataFrame,
    at: datetime,
    policy: SilverPolicy = BY_UPDATE_TIME,
    *,
    full_refresh: bool = False,
    **state: Any,
) -> Table:
    """Upsert bronze rows newer than the stored cursor, or all rows on an initial load or full refresh.

    Nothing is deleted, and an older version never replaces a newer one. The cursor is a literal, so
    Parquet predicate pushdown skips bronze files that contain only older rows.
    """
    table = lake.silver(entity)
    if full_refresh:
        table = table.emptied()
    state_key = f"greatest_{policy.cursor}"
    cursor = table.state.get(state_key)
    if table.exists:
        lower_bound = moment(cursor or INITIAL_CURSOR) - F.lit(policy.lookback)
        bronze_df = bronze_df.where(F.col(policy.cursor) > lower_bound)
    return upsert(
        table,
        with_processed_at(bronze_df, at),
        entity.key,
        merge=keep_newest if policy.merge_first_load else replace_matched,
        on_new_column=policy.on_new_column,
        progress=F.greatest(F.max(policy.cursor), moment(cursor))
        .cast("string")
        .alias(state_key),
        built_at=str(at),
        **state,
    )


def update_silver_from_bronze(
    lake: Lake,
    entity: Entity,
    at: datetime,
    policy: SilverPolicy = BY_UPDATE_TIME,
    *,
    full_refresh: bool = False,
) -> Table:
    """Update silver from the lake's own bronze layer.

    Files read by earlier runs hold no rows newer than the cursor. Without a lookback or full refresh
    they aren't even listed, so the cost of a run doesn't grow with the lake's history.
    """
    state_key = f"bronze_read_by_{policy.cursor}"
    read_versions = (
        {}
        if full_refresh or policy.lookback
        else lake.silver(entity).state.get(state_key, {})
    )
    bronze_tables = lake.bronze(entity)
    new_df = read_bronze_deliveries(
        [table.since(read_versions.get(table.name, 0)) for table in bronze_tables],
        entity,
    )
    state = {state_key: {table.name: table.version for table in bronze_tables}}
    return update_silver(
        lake, entity, new_df, at, policy, full_refresh=full_refresh, **state
    )


def repair_silver(
    lake: Lake, entity: Entity, bronze_df: DataFrame, at: datetime
) -> Table:
    """Upsert the latest bronze records missing from silver, without advancing the cursor.

    This produces the same values as a full refresh, but compares only keys and timestamps, rewrites
    only the affected parts, and lets downstream tables update incrementally.
    """
    table = lake.silver(entity)
    join_keys = [entity.key, LOADED_AT_COL]
    latest_keys_df = get_latest_records(bronze_df, entity.key).select(*join_keys)
    missing_keys_df = materialize(
        latest_keys_df.join(table.read(), join_keys, "left_anti"), "missed-deliveries"
    )
    missing_rows_df = materialize(
        bronze_df.join(missing_keys_df, join_keys, "left_semi"), "missed-rows"
    )
    return upsert(
        table, with_processed_at(missing_rows_df, at), entity.key, built_at=str(at)
    )


def silver_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver customers after the year's incremental runs."""
    return _build_year_end_silver(spark, feed_dir, CUSTOMERS)


def silver_stores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver stores after the year's incremental runs."""
    return _build_year_end_silver(spark, feed_dir, STORES)


def silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver products after the year's incremental runs."""
    return _build_year_end_silver(spark, feed_dir, PRODUCTS)


def silver_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver employees after the year's incremental runs."""
    return _build_year_end_silver(spark, feed_dir, EMPLOYEES)


def silver_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver orders after the year's incremental runs."""
    return _build_year_end_silver(spark, feed_dir, ORDERS)


def silver_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver order lines after the year's incremental runs."""
    return _build_year_end_silver(spark, feed_dir, ORDER_ITEMS)


def silver_orders_lookback(
    spark: SparkSession, feed_dir: str, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return silver orders loaded with a lookback window to capture late-arriving changes."""
    return _build_year_end_silver(
        spark, feed_dir, ORDERS, SilverPolicy(lookback=lookback)
    )


def silver_orders_repaired(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver orders after the year's runs and a backfill of skipped records a few days later."""
    lake = Lake.scratch(spark)
    feed_df = read_feed(spark, feed_dir, ORDERS)
    _replay_year_runs(lake, ORDERS, feed_df, BY_UPDATE_TIME)
    return repair_silver(lake, ORDERS, feed_df, DAYS_AFTER_YEAR_END.at).read()


def _build_year_end_silver(
    spark: SparkSession,
    feed_dir: str,
    entity: Entity,
    policy: SilverPolicy = BY_UPDATE_TIME,
) -> DataFrame:
    feed_df = read_feed(spark, feed_dir, entity)
    return _replay_year_runs(Lake.scratch(spark), entity, feed_df, policy).read()


def _replay_year_runs(
    lake: Lake, entity: Entity, feed_df: DataFrame, policy: SilverPolicy
) -> Table:
    for run in YEAR_RUNS:
        silver_table = update_silver(
            lake, entity, feed_df.where(run.sees()), run.at, policy
        )
    return silver_table
