"""Stream customer changes into a complete SCD Type 2 history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.entities import CUSTOMERS, LOADED_AT_COL, UPDATED_COL
from shelflake.operators.history import version_sequences, with_validity_periods
from shelflake.operators.overlap import BatchOverlap
from shelflake.sources.lake import SNAPSHOTS, Lake
from shelflake.streaming.runner import Batch, StreamJob

CUSTOMER_HISTORY = "customers_history"


def customer_history_job(lake: Lake) -> StreamJob:
    """Build a job that stores every timestamped version of each customer.

    A late-arriving version shortens the validity period it falls into. Periods are recomputed
    only where a batch overlaps the stored history.
    """
    key = CUSTOMERS.key

    def process_batch(batch: Batch, _: str) -> None:
        versions_df = batch[CUSTOMERS]
        overlap = BatchOverlap.of(
            lake.table(SNAPSHOTS, CUSTOMER_HISTORY), versions_df, key
        )
        if overlap.contested is not None:
            versions_df = versions_df.unionByName(
                overlap.contested.select(*CUSTOMERS.feed_columns)
            )
        overlap.replace(with_validity_periods(version_sequences(versions_df, key)))

    return StreamJob(CUSTOMER_HISTORY, lake, [CUSTOMERS], process_batch)


def stream_customer_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Replay the year's feed as a stream and return the customer history."""
    lake = Lake.scratch(spark)
    customer_history_job(lake).replay(feed_dir)
    return (
        lake.table(SNAPSHOTS, CUSTOMER_HISTORY)
        .read()
        .drop(UPDATED_COL, LOADED_AT_COL, "is_current")
    )
