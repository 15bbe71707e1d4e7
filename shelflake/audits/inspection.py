"""Table inspection: row previews, column profiling and single-order lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampNTZType

from shelflake.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    LOADED_AT_COL,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)
from shelflake.functions.rows import zero_if_null, sum_or_zero
from shelflake.functions.times import to_epoch_micros
from shelflake.operators.frames import from_records, union_all
from shelflake.operators.joins import filter_by_keys
from shelflake.operators.versions import get_latest_records
from shelflake.plans.gold import build_order_facts
from shelflake.plans.wide import FACT_INPUTS, build_wide_rows_from_deliveries
from shelflake.runs import YEAR_END
from shelflake.sources.feeds import read_current, read_feed


def preview(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by`. Each task keeps its local top N, avoiding a full sort."""
    return df.orderBy(*order_by).limit(limit)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, and exact null and distinct counts of each table's columns.

    All values go through one aggregation, so the number of shuffles is independent of the column count.
    """
    column_metadata, cell_dfs = [], []
    for table_name, df in tables.items():
        encoded_cells = []
        for column_no, field in enumerate(df.schema, start=1):
            encoded_cells.append(_encode_cell(field, slot=len(column_metadata)))
            column_metadata.append(
                {
                    "slot": len(column_metadata),
                    "table_name": table_name,
                    "column_name": field.name,
                    "column_no": column_no,
                    "data_type": field.dataType.simpleString(),
                }
            )
        cell_dfs.append(df.select(F.inline(F.array(*encoded_cells))))

    is_null = F.col("number").isNull() & F.col("text").isNull()
    counts = (
        union_all(cell_dfs)
        .groupBy("slot", "number", "text")
        .count()
        .groupBy("slot")
        .agg(
            sum_or_zero(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    metadata_df = from_records(
        counts.sparkSession,
        column_metadata,
        "slot int, table_name string, column_name string, column_no int, data_type string",
    )
    profile = metadata_df.join(counts, "slot", "left").drop("slot")
    return profile.withColumns(
        {name: zero_if_null(name) for name in ("null_count", "distinct_count")}
    )


def _encode_cell(field: StructField, slot: int) -> Column:
    """Encode a value of any type in a common struct: bigint for integers and NTZ timestamps, else string."""
    number, text = F.lit(None), F.lit(None)
    if isinstance(field.dataType, IntegralType):
        number = F.col(field.name)
    elif isinstance(field.dataType, TimestampNTZType):
        number = to_epoch_micros(field.name)
    else:
        text = F.col(field.name)
    return F.struct(
        F.lit(slot).alias("slot"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )


def preview_order_items(
    spark: SparkSession, feed_dir: str, limit: int = 30
) -> DataFrame:
    """Return the current order items with the lowest ids."""
    return preview(read_current(spark, feed_dir, ORDER_ITEMS), [ORDER_ITEMS.key], limit)


def describe_silver_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile the source columns of the six silver tables."""
    return profile_tables(
        {
            e.silver_name: read_current(spark, feed_dir, e).drop(LOADED_AT_COL)
            for e in ENTITIES
        }
    )


def fact_order_lookup(
    spark: SparkSession, feed_dir: str, order_id: int = 1
) -> DataFrame:
    """Return all fact rows for one order, filtering each feed to the keys related to that order."""
    feeds = {entity: read_feed(spark, feed_dir, entity) for entity in FACT_INPUTS}
    feeds[ORDERS] = feeds[ORDERS].where(F.col(ORDERS.key) == order_id)
    order = (
        get_latest_records(feeds[ORDERS], ORDERS.key)
        .select(ORDERS.key, CUSTOMERS.key, STORES.key)
        .first()
    )

    def matches_parent_key(parent: Entity) -> Column:
        return F.col(parent.key) == F.lit(order[parent.key] if order else None)

    def get_child_history(parent: Entity, child: Entity) -> DataFrame:
        """Return all feed rows of children that ever referenced the parent; later joins drop stale matches."""
        return filter_by_keys(
            feeds[child], feeds[child].where(matches_parent_key(parent)), child.key
        )

    feeds[CUSTOMERS] = feeds[CUSTOMERS].where(matches_parent_key(CUSTOMERS))
    feeds[EMPLOYEES] = get_child_history(STORES, EMPLOYEES)
    feeds[ORDER_ITEMS] = get_child_history(ORDERS, ORDER_ITEMS)
    feeds[PRODUCTS] = filter_by_keys(feeds[PRODUCTS], feeds[ORDER_ITEMS], PRODUCTS.key)
    return build_order_facts(build_wide_rows_from_deliveries(feeds, YEAR_END.at))
