"""Audits of changes to previously loaded data: edits a cursor cannot detect, and monthly sales restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.entities import ENTITIES, LOADED_AT_COL, ORDERS, UPDATED_COL, Entity
from shelflake.functions.rows import (
    MONEY_TYPE,
    is_active,
    sum_money,
    row_identifier_columns,
)
from shelflake.functions.times import truncate_to_month
from shelflake.operators.frames import union_all
from shelflake.operators.versions import (
    first_per_group,
    latest_first_order,
    recency_key,
)
from shelflake.sources.feeds import read_feed


def find_conflicting_versions(feed_df: DataFrame, entity: Entity) -> DataFrame:
    """Find conflicts among records with the same key and non-null update timestamp, listing the differing columns."""
    columns = [
        name for name in entity.source_columns if name not in (entity.key, UPDATED_COL)
    ]
    # Wrap each value in a struct so that min and max don't ignore nulls.
    changed_cols = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name) for name in columns
    ]
    version_groups = feed_df.where(F.col(UPDATED_COL).isNotNull()).groupBy(
        *row_identifier_columns(entity), UPDATED_COL
    )
    return version_groups.agg(
        F.min(LOADED_AT_COL).alias("first_loaded_at"),
        F.max(LOADED_AT_COL).alias("last_loaded_at"),
        F.concat_ws(",", *changed_cols).alias("changed_columns"),
    ).where("changed_columns != ''")


def silent_edits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return records in any feed that changed without a new update timestamp.

    Neither a timestamp cursor nor a snapshot can detect these edits, so they must be fixed at the source.
    """
    return union_all(
        find_conflicting_versions(read_feed(spark, feed_dir, e), e) for e in ENTITIES
    )


def compute_restated_sales(orders_df: DataFrame) -> DataFrame:
    """Compare active order counts and sales at month-end close with current values, per store and month.

    Closing values use the records loaded before the next month begins. Only stores and months
    whose order count or sales amount has changed since then are returned.
    """
    month = F.col("order_month")
    known_from = F.col("known_from")
    known_until = F.col("known_until")
    is_current = known_until.isNull()
    was_current_at_close = (known_from <= month) & (is_current | (month < known_until))

    def build_aggregations(prefix: str, condition: Column) -> list[Column]:
        sales = sum_money(F.when(condition, F.col("total_amount")))
        return [
            F.count_if(condition).alias(f"{prefix}_orders"),
            sales.alias(f"{prefix}_sales"),
        ]

    return (
        _get_month_end_versions(orders_df, ORDERS.key)
        .withColumn("order_month", truncate_to_month("order_timestamp"))
        .where(is_active() & month.isNotNull())
        .groupBy("store_id", "order_month")
        .agg(
            *build_aggregations("closing", was_current_at_close),
            *build_aggregations("current", is_current),
        )
        .withColumn(
            "restated_by",
            (F.col("current_sales") - F.col("closing_sales")).cast(MONEY_TYPE),
        )
        .where("restated_by != 0 OR closing_orders != current_orders")
    )


def _get_month_end_versions(feed_df: DataFrame, key: str) -> DataFrame:
    """Return the versions current at month end, each valid for the months in [`known_from`, `known_until`).

    Only the latest version loaded in each month can qualify, so the windows process one row per key and month.
    """
    monthly_df = feed_df.withColumn("known_from", truncate_to_month(LOADED_AT_COL))
    key_window = Window.partitionBy(key).orderBy("known_from")
    return (
        first_per_group(monthly_df, [key, "known_from"], *latest_first_order())
        .withColumn(
            "takes_over", recency_key() == F.max(recency_key()).over(key_window)
        )
        .where("takes_over")
        .withColumn("known_until", F.lead("known_from").over(key_window))
    )


def sales_restatements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report how late-arriving orders and corrections changed each store's sales for closed months."""
    return compute_restated_sales(read_feed(spark, feed_dir, ORDERS))
