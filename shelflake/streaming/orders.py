"""Streaming jobs for orders: silver upserts, hourly sales, and orders joined with their lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import (
    IS_ACTIVE_COL,
    LOADED_AT_COL,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    UPDATED_COL,
    Entity,
)
from shelflake.functions.rows import all_not_null, is_active
from shelflake.functions.times import truncate_to_hour
from shelflake.operators.joins import skew_join
from shelflake.operators.parts import partition_for_write, partition_for_key
from shelflake.operators.totals import Totals
from shelflake.operators.upsert import TableChanges, upsert
from shelflake.session import (
    run_concurrently,
    materialize,
    materialize_and_measure,
    measure,
)
from shelflake.sources.feeds import read_current
from shelflake.sources.lake import GOLD, SILVER, Lake
from shelflake.sources.tables import Table
from shelflake.streaming.runner import Batch, StreamJob

LIVE_ORDERS = "orders_live"
HOURLY_SALES = "hourly_sales"
ORDER_LINES = "order_lines"

_SALE_COLUMNS = ("order_timestamp", "payment_method", "total_amount", IS_ACTIVE_COL)
_LINE_COLUMNS = ("order_id", "product_id", "quantity", "line_amount")
_ORDER_COLUMNS = ("customer_id", "store_id", "order_timestamp", "order_status")


def live_orders_job(lake: Lake) -> StreamJob:
    """Build a job that upserts the latest record for each order, ignoring late-arriving older versions."""

    def process_batch(batch: Batch, _: str) -> None:
        upsert(lake.table(SILVER, LIVE_ORDERS), batch[ORDERS], ORDERS.key)

    return StreamJob(LIVE_ORDERS, lake, [ORDERS], process_batch)


def hourly_sales_job(lake: Lake) -> StreamJob:
    """Build a job that aggregates sales by hour and payment method, adjusting totals as orders change."""
    totals = Totals(
        groups={
            "hour_start": truncate_to_hour("order_timestamp"),
            "payment_method": F.col("payment_method"),
        },
        counted=is_active() & all_not_null("order_timestamp"),
        amount=F.col("total_amount"),
        count_name="order_count",
        sum_name="sales_amount",
    )

    def process_batch(batch: Batch, _: str) -> None:
        orders = _upsert_current_rows(lake, HOURLY_SALES, batch, ORDERS, _SALE_COLUMNS)
        totals.catch_up(lake.table(GOLD, HOURLY_SALES), orders, ORDERS.key)

    return StreamJob(HOURLY_SALES, lake, [ORDERS], process_batch)


def order_lines_job(lake: Lake, products_df: DataFrame) -> StreamJob:
    """Build a job that joins each line to its order and its current category from `products_df`.

    A line is emitted only once its order has arrived, and a change on either side updates the row.
    """
    inputs = {ORDERS: _ORDER_COLUMNS, ORDER_ITEMS: _LINE_COLUMNS}
    categories_df = materialize(
        products_df.select("product_id", "category"), "categories"
    )

    def process_batch(batch: Batch, _: str) -> None:
        orders, lines = run_concurrently(
            lake.spark,
            lambda item: _upsert_current_rows(lake, ORDER_LINES, batch, *item),
            inputs.items(),
        )
        _join_changes(lake.table(GOLD, ORDER_LINES), orders, lines, categories_df)

    return StreamJob(ORDER_LINES, lake, list(inputs), process_batch)


def _upsert_current_rows(
    lake: Lake, job_name: str, batch: Batch, entity: Entity, columns: Sequence[str]
) -> Table:
    """Upsert the given columns into a job-specific table, so that each table has a single writer."""
    updates_df = batch[entity].select(entity.key, *columns, UPDATED_COL, LOADED_AT_COL)
    return upsert(
        lake.table(SILVER, f"{job_name}_{entity.name}"), updates_df, entity.key
    )


def _join_changes(
    target: Table, orders: Table, lines: Table, categories_df: DataFrame
) -> None:
    """Recompute the join for lines that changed, or whose order changed, since the last batch."""
    order_changes = TableChanges(
        orders, ORDERS.key, target.state.get("orders_version", 0)
    )
    line_changes = TableChanges(
        lines, ORDER_ITEMS.key, target.state.get("lines_version", 0)
    )
    if not (order_changes.any or line_changes.any):
        return

    affected_df = line_changes.added()
    if target.exists:
        affected_df = affected_df.unionByName(
            _filter_lines_by_orders(order_changes.added(), line_changes.unchanged())
        )
    affected_df, partitions = materialize_and_measure(
        affected_df.select(ORDER_ITEMS.key, *_LINE_COLUMNS),
        "due-lines",
        lines=F.collect_set(partition_for_key(ORDER_ITEMS.key)),
        orders=F.collect_set(partition_for_key(ORDERS.key)),
    )

    df = skew_join(affected_df, orders.read(partitions["orders"]), "order_id")
    df = skew_join(df, categories_df, "product_id", "left")
    df = df.select(ORDER_ITEMS.key, *_LINE_COLUMNS, *_ORDER_COLUMNS, "category")
    if target.exists:
        df = df.unionByName(
            target.read(partitions["lines"]).join(
                affected_df, ORDER_ITEMS.key, "left_anti"
            )
        )
    target.replace_parts(
        partitions["lines"],
        partition_for_write(
            df, partition_for_key(ORDER_ITEMS.key), partitions["lines"]
        ),
        orders_version=orders.version,
        lines_version=lines.version,
    )


def _filter_lines_by_orders(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Semi-join lines to orders. Changed orders are mostly recent, so an ID range filter skips most files."""
    order_ids_df = orders_df.select("order_id")
    id_range = measure(order_ids_df, first=F.min("order_id"), last=F.max("order_id"))
    candidates_df = lines_df.where(
        F.col("order_id").between(id_range["first"], id_range["last"])
    )
    return skew_join(candidates_df, order_ids_df, "order_id", "left_semi")


def stream_silver_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay the year's feed as a stream and return the current orders."""
    lake = Lake.scratch(spark)
    live_orders_job(lake).replay(feed_dir)
    return lake.table(SILVER, LIVE_ORDERS).read()


def stream_hourly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay the year's feed as a stream and return sales by hour and payment method."""
    lake = Lake.scratch(spark)
    hourly_sales_job(lake).replay(feed_dir)
    return lake.table(GOLD, HOURLY_SALES).read()


def stream_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay the year's order and line feeds as streams and return each line with its order and category."""
    lake = Lake.scratch(spark)
    order_lines_job(lake, read_current(spark, feed_dir, PRODUCTS)).replay(feed_dir)
    return lake.table(GOLD, ORDER_LINES).read()
