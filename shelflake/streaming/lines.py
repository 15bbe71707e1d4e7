"""Streaming jobs for order lines: deduplicated ingestion and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import LOADED_AT_COL, ORDER_ITEMS, PRODUCTS
from shelflake.functions.times import truncate_to_date
from shelflake.operators.joins import skew_join
from shelflake.operators.overlap import BatchOverlap
from shelflake.session import run_concurrently, materialize
from shelflake.sources.feeds import read_feed
from shelflake.sources.lake import BRONZE, QUARANTINE, Lake
from shelflake.streaming.runner import Batch, StreamJob

LINE_VERSIONS = "order_item_versions"
CHECKED_LINES = "order_items_checked"
FAILED_LINES = "order_items_failed"

# Maps each quarantine reason to the SQL predicate that triggers it.
_FAILURE_CONDITIONS = {
    "null_order_id": "order_id IS NULL",
    "null_product_id": "product_id IS NULL",
    "unknown_product": "product_id IS NOT NULL AND known_product IS NULL",
    "negative_amount": "line_amount < 0",
}


def line_versions_job(lake: Lake) -> StreamJob:
    """Build a job that appends each distinct order line version exactly once.

    Each batch is deduplicated against the stored versions of its keys, so no state has to expire
    and duplicates are dropped however late they arrive.
    """
    columns = ORDER_ITEMS.source_columns

    def process_batch(batch: Batch, _: str) -> None:
        lines_df = batch[ORDER_ITEMS].select(*columns, F.lit(False).alias("stored"))
        overlap = BatchOverlap.of(
            lake.table(BRONZE, LINE_VERSIONS), lines_df, ORDER_ITEMS.key
        )
        if overlap.contested is not None:
            lines_df = lines_df.unionByName(
                overlap.contested.withColumn("stored", F.lit(True))
            )
        versions_df = lines_df.groupBy(*columns).agg(
            F.bool_or("stored").alias("stored")
        )
        overlap.append(versions_df.where("NOT stored").drop("stored"))

    return StreamJob(LINE_VERSIONS, lake, [ORDER_ITEMS], process_batch)


def line_checks_job(lake: Lake, products_df: DataFrame) -> StreamJob:
    """Build a job that appends each line exactly once: to bronze if valid, else to quarantine with `reasons`."""
    product_ids_df = materialize(
        products_df.select("product_id").distinct(), "product-ids"
    )
    product_ids_df = product_ids_df.withColumn("known_product", F.lit(True))
    failure_exprs = [
        F.when(F.expr(condition), reason)
        for reason, condition in _FAILURE_CONDITIONS.items()
    ]

    def process_batch(batch: Batch, batch_name: str) -> None:
        lines_df = skew_join(batch[ORDER_ITEMS], product_ids_df, "product_id", "left")
        is_valid = F.coalesce(*failure_exprs).isNull()
        valid_df = lines_df.where(is_valid).select(*ORDER_ITEMS.feed_columns)
        reasons = F.array_compact(F.array(*failure_exprs)).alias("reasons")
        invalid_df = lines_df.where(~is_valid).select(
            *ORDER_ITEMS.feed_columns, reasons
        )
        writes = [
            lambda: lake.table(BRONZE, CHECKED_LINES).append_once(valid_df, batch_name),
            lambda: lake.table(QUARANTINE, FAILED_LINES).append_once(
                invalid_df, batch_name
            ),
        ]
        run_concurrently(lake.spark, lambda write: write(), writes)

    return StreamJob(CHECKED_LINES, lake, [ORDER_ITEMS], process_batch)


def count_failures_per_day(lake: Lake) -> DataFrame:
    """Count checked lines, failures by reason, and quarantined lines per load date."""
    valid_df = lake.table(BRONZE, CHECKED_LINES).read()
    invalid_df = lake.table(QUARANTINE, FAILED_LINES).read()
    return (
        valid_df.unionByName(invalid_df, allowMissingColumns=True)
        .groupBy(truncate_to_date(LOADED_AT_COL).alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.array_contains("reasons", r)).alias(f"{r}s")
                for r in _FAILURE_CONDITIONS
            ),
            F.count("reasons").alias("quarantined"),
        )
    )


def stream_bronze_dedup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay the year's feed as a stream and return the distinct order line versions."""
    lake = Lake.scratch(spark)
    line_versions_job(lake).replay(feed_dir)
    return lake.table(BRONZE, LINE_VERSIONS).read()


def stream_line_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay the year's order lines through validation and return failure counts per load date."""
    lake = Lake.scratch(spark)
    line_checks_job(lake, read_feed(spark, feed_dir, PRODUCTS)).replay(feed_dir)
    return count_failures_per_day(lake)
