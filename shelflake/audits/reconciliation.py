"""Reconciliation audits: row counts across layers, order totals against line items, and negative amounts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import (
    IS_ACTIVE_COL,
    ENTITIES,
    LOADED_AT_COL,
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_AT_COL,
    PRODUCTS,
    Entity,
)
from shelflake.functions.rows import (
    MONEY_TYPE,
    is_active,
    sum_money,
    zero_if_null,
    row_identifier_columns,
)
from shelflake.operators.frames import from_records, union_all
from shelflake.operators.joins import skew_join
from shelflake.operators.versions import get_latest_records
from shelflake.plans.gold import (
    as_wide_orders,
    build_dimension,
    gold_table_name,
    build_line_facts,
    build_order_attributes,
)
from shelflake.plans.silver import update_silver
from shelflake.plans.snapshots import derive_silver_versions
from shelflake.runs import YEAR_END, YEAR_RUNS
from shelflake.session import run_concurrently
from shelflake.sources.feeds import feeds_only, find_lake, read_current, read_feed
from shelflake.sources.lake import GOLD, Lake


class EntityLayers(NamedTuple):
    """An entity's bronze, silver and gold DataFrames."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame


def reconcile_counts(layers_by_entity: Mapping[str, EntityLayers]) -> DataFrame:
    """Report each entity's row count per layer, active silver count, and whether gold and silver counts match."""
    tagged_dfs = []
    for name, layers in layers_by_entity.items():
        for layer, df in layers._asdict().items():
            active = is_active() if layer == "silver" else F.lit(False)
            tagged_dfs.append(df.select(F.lit(name), F.lit(layer), active))
    # A placeholder row with a null layer keeps empty entities in the report.
    placeholders = [{"entity": name} for name in layers_by_entity]
    entities_df = from_records(
        tagged_dfs[0].sparkSession,
        placeholders,
        "entity string, layer string, active boolean",
    )
    return (
        union_all([entities_df, *(df.toDF(*entities_df.columns) for df in tagged_dfs)])
        .groupBy("entity")
        .agg(
            F.count_if(F.col("layer") == "bronze").alias("bronze_rows"),
            F.count_if(F.col("layer") == "silver").alias("silver_rows"),
            F.count_if("active").alias("active_rows"),
            F.count_if(F.col("layer") == "gold").alias("gold_rows"),
        )
        .withColumn("balanced", F.col("gold_rows") == F.col("silver_rows"))
    )


def layer_count_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile stored row counts across bronze, silver and gold for all six entities.

    For an existing lake, its tables are counted and missing tables are treated as empty. For a feed
    directory, silver and gold are first built with a full load.
    """
    existing_lake = find_lake(spark, feed_dir)
    lake = existing_lake or Lake.scratch(spark)

    def load_layers(entity: Entity) -> tuple[str, EntityLayers]:
        bronze_df = read_feed(spark, feed_dir, entity)
        if not existing_lake:
            silver_df = update_silver(lake, entity, bronze_df, YEAR_END.at).read()
            lake.table(GOLD, gold_table_name(entity)).replace(
                _build_gold_table(silver_df, entity, YEAR_END.at)
            )
        tables = lake.silver(entity), lake.table(GOLD, gold_table_name(entity))
        return entity.name, EntityLayers(
            bronze_df, *(t.read() if t.exists else bronze_df.limit(0) for t in tables)
        )

    return reconcile_counts(dict(run_concurrently(spark, load_layers, ENTITIES)))


def _build_gold_table(
    silver_df: DataFrame, entity: Entity, run_at: datetime
) -> DataFrame:
    if entity == ORDERS:
        return build_order_attributes(as_wide_orders(silver_df, run_at), run_at)
    return (
        build_line_facts(silver_df, run_at)
        if entity == ORDER_ITEMS
        else build_dimension(silver_df, entity, run_at)
    )


@feeds_only
def silver_run_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the keys inserted, updated, deactivated and reactivated per silver table and run in `YEAR_RUNS`.

    Deactivations and reactivations (`revived`) are the subsets of updates that change a key's active status.
    """
    active = F.coalesce(is_active(), F.lit(False))

    def derive_changes(entity: Entity) -> DataFrame:
        versions = derive_silver_versions(
            read_feed(spark, feed_dir, entity), entity.key, YEAR_RUNS
        )
        versions = versions.with_previous("was_active", active).rows()
        table_name = F.lit(entity.silver_name).alias("table_name")
        return versions.select(
            table_name, PROCESSED_AT_COL, IS_ACTIVE_COL, "was_active"
        )

    was_active = F.col("was_active")
    return (
        union_all(run_concurrently(spark, derive_changes, ENTITIES))
        .groupBy("table_name", PROCESSED_AT_COL)
        .agg(
            F.count_if(was_active.isNull()).alias("inserted"),
            F.count(was_active).alias("updated"),
            F.count_if(was_active & ~active).alias("deactivated"),
            F.count_if(~was_active & active).alias("revived"),
        )
    )


def order_total_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return active orders that don't reconcile with their active line items.

    The order total must equal the sum of its lines, and each line amount must equal quantity * unit price.
    """
    orders_df = read_current(spark, feed_dir, ORDERS).where(is_active())
    lines_df = read_current(spark, feed_dir, ORDER_ITEMS).where(is_active())
    is_amount_valid = F.col("line_amount") == F.col("quantity") * F.col("unit_price")
    aggregations = {
        "line_count": F.count("*"),
        "lines_total": sum_money("line_amount"),
        "bad_lines": F.count("*") - F.count_if(is_amount_valid),
    }
    line_totals_df = lines_df.groupBy("order_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        orders_df.join(line_totals_df, "order_id", "left")
        .select(
            "order_id",
            "total_amount",
            *(zero_if_null(name).alias(name) for name in aggregations),
        )
        .withColumn(
            "difference",
            (F.col("total_amount") - F.col("lines_total")).cast(MONEY_TYPE),
        )
        .where("difference IS DISTINCT FROM 0 OR bad_lines > 0")
    )


def range_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return feed records with a negative price or line amount, flagging those that are still current."""
    return union_all(
        find_negative_values(read_feed(spark, feed_dir, entity), entity, column)
        for entity, column in ((PRODUCTS, "price"), (ORDER_ITEMS, "line_amount"))
    )


def find_negative_values(feed_df: DataFrame, entity: Entity, column: str) -> DataFrame:
    """Return deduplicated feed records with a negative value in `column`."""
    negative_df = (
        feed_df.where(F.col(column) < 0)
        .select(entity.key, LOADED_AT_COL, column)
        .distinct()
    )
    current_df = get_latest_records(feed_df, entity.key).where(F.col(column) < 0)
    current_loads_df = current_df.select(
        entity.key, F.col(LOADED_AT_COL).alias("current_load")
    )
    return skew_join(negative_df, current_loads_df, entity.key, "left").select(
        *row_identifier_columns(entity),
        LOADED_AT_COL,
        F.col(column).cast("decimal(12,2)").alias("bad_value"),
        F.col(LOADED_AT_COL).eqNullSafe(F.col("current_load")).alias("still_current"),
    )
