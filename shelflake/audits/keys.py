"""Duplicate key and referential integrity audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RELATIONSHIPS,
    STORES,
    Entity,
)
from shelflake.functions.rows import row_identifier_columns, sum_or_zero
from shelflake.operators.frames import union_all
from shelflake.operators.joins import skew_join
from shelflake.sources.feeds import read_current, read_feed


def repeated_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find duplicate keys in each feed, with their row and distinct version counts.

    A single distinct version means the same row was redelivered unchanged.
    """
    versions = union_all(
        read_feed(spark, feed_dir, entity)
        .groupBy(*entity.source_columns)
        .count()
        .select(*row_identifier_columns(entity), "count")
        for entity in ENTITIES
    )
    return (
        versions.groupBy("table_name", "entity_id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_versions"))
        .where("row_count > 1")
    )


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose `key` is null or has no matching parent."""
    return skew_join(children, parents.select(key).distinct(), key, "left_anti")


def broken_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find current rows with a null ('no_value') or unmatched ('no_parent') foreign key across all five relationships."""

    def find_violations(child: Entity, parent: Entity) -> DataFrame:
        children = read_current(spark, feed_dir, child)
        parents = read_feed(spark, feed_dir, parent)
        return find_orphans(children, parents, parent.key).select(
            *row_identifier_columns(child),
            F.lit(parent.key).alias("column_name"),
            F.col(parent.key).alias("missing_id"),
        )

    violation_type = F.when(F.col("missing_id").isNull(), "no_value").otherwise(
        "no_parent"
    )
    return union_all(find_violations(*pair) for pair in RELATIONSHIPS).withColumn(
        "problem", violation_type
    )


def dimension_distinct_vs_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Show why dimensions use the latest row per id instead of the wide table's distinct rows.

    With unmerged dimensions, DISTINCT would return `distinct_rows` rows for `reached_ids` ids, of which
    `repeated_ids` are duplicated. It would also drop ids that no order references, directly or indirectly.
    """
    orders = read_current(spark, feed_dir, ORDERS)
    order_items = read_current(spark, feed_dir, ORDER_ITEMS)
    order_ids = read_feed(spark, feed_dir, ORDERS).select("order_id").distinct()
    references_by_entity = {
        CUSTOMERS: orders.select("customer_id"),
        STORES: orders.select("store_id"),
        PRODUCTS: skew_join(order_items, order_ids, "order_id", "left_semi").select(
            "product_id"
        ),
        EMPLOYEES: orders.select("store_id"),
    }

    def compare_row_counts(entity: Entity, references: DataFrame) -> DataFrame:
        (join_key,) = references.columns
        referenced_keys = references.distinct().withColumn("reached", F.lit(True))
        versions = (
            read_feed(spark, feed_dir, entity).select(*entity.source_columns).distinct()
        )
        version_counts = versions.groupBy(
            *dict.fromkeys([entity.key, join_key])
        ).count()
        matches_per_id = (
            skew_join(version_counts, referenced_keys, join_key, "left")
            .groupBy(entity.key)
            .agg(
                sum_or_zero(F.when(F.col("reached"), F.col("count"))).alias("reaching")
            )
        )
        return matches_per_id.select(
            F.lit(entity.name).alias("entity"),
            sum_or_zero("reaching").alias("distinct_rows"),
            F.count_if(F.col("reaching") > 0).alias("reached_ids"),
            F.count_if(F.col("reaching") > 1).alias("repeated_ids"),
            F.count("*").alias("latest_rows"),
        )

    return union_all(compare_row_counts(*pair) for pair in references_by_entity.items())
