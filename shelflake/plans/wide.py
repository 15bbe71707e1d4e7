"""The wide table: orders denormalized with their customer, store, lines, products and store employees.

Orders have no employee key, so each line is joined to all employees of the order's store. An order
therefore fans out to max(lines, 1) x max(employees, 1) rows, and its amounts repeat across them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import (
    IS_ACTIVE_COL,
    CREATED_COL,
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PROCESSED_AT_COL,
    PRODUCTS,
    RELATIONSHIPS,
    STORES,
    UPDATED_COL,
    Entity,
)
from shelflake.functions.rows import zero_if_null
from shelflake.functions.times import moment
from shelflake.operators.hot_keys import (
    HotKeys,
    HotKeyStats,
    find_hot_keys_per_column,
    null_safe_isin,
)
from shelflake.operators.joins import Salt, left_join_children, salted_left_join
from shelflake.operators.parts import partition_for_write, partition_for_key
from shelflake.operators.versions import get_latest_records
from shelflake.plans.silver import with_processed_at
from shelflake.runs import YEAR_END
from shelflake.session import setting, estimate_task_count
from shelflake.sources.feeds import read_feed
from shelflake.sources.lake import WIDE, Lake
from shelflake.sources.tables import PARTITION_COLUMN, Table

WIDE_TABLE = "obt_b"
WIDE_PROCESSED_AT = "obt_b_processed_at"
WIDE_KEY = ("order_id", "order_item_id", "employee_id")

# Hidden column: the table version whose refresh changed a tracked value in the row, or null.
CHANGED_IN = "_changed_in"

# Entities that supply keys and measures. Stores add only names and addresses.
FACT_INPUTS = tuple(entity for entity in ENTITIES if entity != STORES)

HotKeysByRelationship = Mapping[tuple[Entity, Entity], HotKeys]

# Each order fans out to about 30 wide rows, so this many orders justify a separate task.
_ORDERS_PER_TASK = 5000

# A task can sort this many orders and their lines in tens of megabytes, which avoids spilling.
_ORDERS_PER_BUCKET = 50_000

# Rows are narrower during parent lookups, so one task can handle several buckets.
_BUCKETS_PER_LOOKUP = 5

# Shuffle orders with adjacent ids together, since their lines are similar and compress well.
_BLOCK_BITS = 5

# These columns get their entity's prefix in the wide table; all others keep their names.
_PREFIXED_COLUMNS = frozenset(
    {"first_name", "last_name", "email", "phone", "city", "province", "country"}
    | {CREATED_COL, UPDATED_COL, IS_ACTIVE_COL, PROCESSED_AT_COL}
)


def get_wide_column_name(entity: Entity, column: str) -> str:
    """Return the name of an entity's column in the wide table."""
    return f"{entity.singular}_{column}" if column in _PREFIXED_COLUMNS else column


def rename_to_wide_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Select an entity's silver columns under their wide table names, keeping hidden columns."""
    hidden_columns = [name for name in df.columns if name.startswith("_")]
    columns = [*entity.source_columns, PROCESSED_AT_COL, *hidden_columns]
    return df.select(*columns).toDF(
        *(get_wide_column_name(entity, name) for name in columns)
    )


def find_hot_foreign_keys(
    tables: Mapping[Entity, DataFrame],
) -> dict[tuple[Entity, Entity], HotKeyStats]:
    """Find the hot foreign key values for each (child, parent) relationship."""
    foreign_key_dfs = [
        tables[child].select(parent.key) for child, parent in RELATIONSHIPS
    ]
    return dict(
        zip(RELATIONSHIPS, find_hot_keys_per_column(foreign_key_dfs), strict=True)
    )


def join_parent(
    inputs: Mapping[Entity, DataFrame],
    child: Entity,
    parent: Entity,
    hot_keys: HotKeysByRelationship,
) -> DataFrame:
    """Replace the child's foreign key with the parent's columns, all null (even the id) if unmatched."""
    return salted_left_join(
        inputs[child].withColumnRenamed(parent.key, "_parent"),
        inputs[parent].withColumn("_parent", F.col(parent.key)),
        Salt("_parent", hot_keys[child, parent], by=[child.key]),
    ).drop("_parent")


def wide_rows(
    silver_dfs: Mapping[Entity, DataFrame],
    run_at: datetime,
    hot_keys: HotKeysByRelationship,
    order_count: int | None = None,
    partitions: Collection[int] | None = None,
    *,
    in_lanes: bool = False,
) -> DataFrame:
    """Left join the silver tables to orders. Every order is kept, and null keys never match.

    Stores (optional) and employees are joined last and share one shuffle, so the fanned-out rows go
    straight to the writer. An approximate `order_count` sizes tasks by their expected output.
    Given the orders' table `partitions`, each row is tagged with its partition, and each task writes
    to only a few. This also implies `in_lanes`, a bucketed join that shuffles less data and should
    run within `bucketed_join_settings`.
    """
    num_tasks = order_count and estimate_task_count(
        silver_dfs[ORDERS].sparkSession, order_count, _ORDERS_PER_TASK
    )
    inputs = {
        entity: rename_to_wide_columns(df, entity) for entity, df in silver_dfs.items()
    }
    inputs[ORDERS] = inputs[ORDERS].withColumn(WIDE_PROCESSED_AT, moment(run_at))

    has_fanout_skew = any(
        key is not None
        for key in (*hot_keys[ORDER_ITEMS, ORDERS], *hot_keys[EMPLOYEES, STORES])
    )
    if (partitions or in_lanes) and not has_fanout_skew:
        num_tasks = max(
            num_tasks or 1, math.ceil((order_count or 0) / _ORDERS_PER_BUCKET)
        )
        df, is_clustered = (
            _join_by_bucket(inputs, hot_keys, num_tasks, partitions or ()),
            True,
        )
    else:
        is_clustered = len(partitions or ()) > 1 and not hot_keys[EMPLOYEES, STORES]
        df = _join_by_order_line(
            inputs, hot_keys, num_tasks, partitions if is_clustered else ()
        )
    df = df.select(
        *inputs[ORDERS].drop("customer_id").columns,
        *inputs[CUSTOMERS].columns,
        *inputs[ORDER_ITEMS].drop("order_id", "product_id").columns,
        *inputs[PRODUCTS].columns,
        *inputs[EMPLOYEES].drop("store_id").columns,
        *(inputs[STORES].drop("store_id").columns if STORES in inputs else ()),
    )
    return (
        df
        if partitions is None
        else partition_for_write(
            df, partition_for_key(ORDERS.key), () if is_clustered else partitions
        )
    )


def _join_by_bucket(
    inputs: Mapping[Entity, DataFrame],
    hot_keys: HotKeysByRelationship,
    num_tasks: int,
    partitions: Collection[int],
) -> DataFrame:
    """Shuffle the six inputs into buckets separately, then join them within each bucket.

    A bucket (`_lane`) holds the orders of a subset of stores in one table partition; a hot store is
    spread across all buckets. No shuffled row carries another input's columns. Each customer, product,
    store or employee is replicated once to every bucket that needs it.
    """
    num_partitions = max(len(partitions), 1)
    buckets_per_partition = math.ceil(num_tasks / num_partitions)
    num_lookup_tasks = max(
        estimate_task_count(inputs[ORDERS].sparkSession, num_tasks, 1),
        math.ceil(num_tasks / _BUCKETS_PER_LOOKUP),
    )

    is_hot_store = null_safe_isin(STORES.key, hot_keys[ORDERS, STORES])
    bucket = F.pmod(
        F.xxhash64(STORES.key, F.when(is_hot_store, F.col(ORDERS.key))),
        F.lit(buckets_per_partition),
    )
    if num_partitions > 1:
        bucket += buckets_per_partition * F.array_position(
            F.lit(sorted(partitions)), partition_for_key(ORDERS.key)
        )
    # Orders with a null store key join their lines in separate buckets, so no store or employee matches.
    bucket = F.when(F.isnull(STORES.key), -1 - bucket).otherwise(bucket)
    bucket_columns = {"_lane": bucket.cast("int"), "_store": zero_if_null(STORES.key)}
    bucketed_orders = inputs[ORDERS].withColumns(bucket_columns)

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        # Use at least two partitions, since Spark would reshuffle a single one for the joins.
        return df.repartitionById(
            max(buckets_per_partition * num_partitions, 2), "_lane"
        )

    def repartition_by_order(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_block", F.shiftright(ORDERS.key, _BLOCK_BITS)
        ).repartition(num_lookup_tasks, "_block")

    def join_parent_by_bucket(
        child_df: DataFrame, child: Entity, parent: Entity
    ) -> DataFrame:
        child_df = child_df.withColumnRenamed(parent.key, "_parent")
        parent_df = inputs[parent].withColumn("_parent", F.col(parent.key))
        salt = Salt("_parent", hot_keys[child, parent], by=["_lane"])
        join_keys = ["_lane", "_parent"]
        lookup_keys = (
            salt.deal(child_df.select(*join_keys))
            .repartition(num_lookup_tasks, *salt.columns)
            .distinct()
        )
        parent_df = (
            salt.repeat(parent_df)
            .join(lookup_keys.hint("merge"), salt.columns)
            .drop(salt.piece)
        )
        return (
            repartition_by_bucket(child_df)
            .join(
                repartition_by_bucket(parent_df).hint("shuffle_hash"), join_keys, "left"
            )
            .drop("_parent")
        )

    order_buckets = repartition_by_order(
        bucketed_orders.select(ORDERS.key, *bucket_columns)
    ).distinct()
    lines = repartition_by_order(inputs[ORDER_ITEMS]).join(
        order_buckets.hint("shuffle_hash"), ["_block", ORDERS.key]
    )
    lines = join_parent_by_bucket(lines.drop("_block"), ORDER_ITEMS, PRODUCTS)
    orders = join_parent_by_bucket(bucketed_orders, ORDERS, CUSTOMERS)
    joined_df = orders.join(lines.hint("merge"), [*bucket_columns, ORDERS.key], "left")

    store_buckets = (
        bucketed_orders.where(F.isnotnull(STORES.key))
        .select(*bucket_columns)
        .distinct()
    )
    for entity in (STORES, EMPLOYEES):
        if entity in inputs:
            dimension_df = (
                inputs[entity]
                .withColumnRenamed(STORES.key, "_store")
                .join(store_buckets, "_store")
            )
            joined_df = joined_df.join(
                repartition_by_bucket(dimension_df).hint("merge"),
                list(bucket_columns),
                "left",
            )
    return joined_df


def _join_by_order_line(
    inputs: Mapping[Entity, DataFrame],
    hot_keys: HotKeysByRelationship,
    num_tasks: int | None,
    partitions: Collection[int],
) -> DataFrame:
    """Join orders to lines first, so even one order or one store's employees can be split across tasks."""
    order_salt = Salt(ORDERS.key, hot_keys[ORDER_ITEMS, ORDERS], by=[ORDER_ITEMS.key])
    store_salt = Salt(
        STORES.key,
        _find_hot_stores(inputs[ORDERS], hot_keys),
        by=[ORDERS.key, ORDER_ITEMS.key],
    )
    employee_salt = Salt(STORES.key, hot_keys[EMPLOYEES, STORES], by=[EMPLOYEES.key])

    orders = join_parent(inputs, ORDERS, CUSTOMERS, hot_keys)
    lines = join_parent(inputs, ORDER_ITEMS, PRODUCTS, hot_keys)
    joined_df = store_salt.deal(
        left_join_children(orders, lines, order_salt, tasks=num_tasks)
    )
    store_inputs = {
        e: store_salt.repeat(inputs[e]) for e in (STORES, EMPLOYEES) if e in inputs
    }
    join_keys = store_salt.columns
    if partitions:
        joined_df, store_inputs = _repartition_into_buckets(
            joined_df, store_inputs, join_keys, partitions, num_tasks or 1
        )
        join_keys = [*join_keys, PARTITION_COLUMN, "_lane"]
    if STORES in store_inputs:
        joined_df = joined_df.join(store_inputs[STORES], join_keys, "left")
    return left_join_children(
        joined_df, store_inputs[EMPLOYEES], employee_salt, on=join_keys
    )


def _repartition_into_buckets(
    lines: DataFrame,
    store_inputs: Mapping[Entity, DataFrame],
    join_keys: Sequence[str],
    partitions: Collection[int],
    num_tasks: int,
) -> tuple[DataFrame, dict[Entity, DataFrame]]:
    """Shuffle lines by table partition and store bucket, replicating store inputs to that bucket in each partition."""
    buckets_per_partition = math.ceil(num_tasks / len(partitions))
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(buckets_per_partition))

    def repartition_by_bucket(df: DataFrame, partition: Column) -> DataFrame:
        bucketed_df = df.withColumn(PARTITION_COLUMN, partition).withColumn(
            "_lane", bucket
        )
        return bucketed_df.repartition(
            buckets_per_partition * len(partitions), PARTITION_COLUMN, "_lane"
        )

    all_partitions = F.explode(F.lit(sorted(partitions)))
    replicated_inputs = {
        entity: repartition_by_bucket(df, all_partitions)
        for entity, df in store_inputs.items()
    }
    return (
        repartition_by_bucket(lines, partition_for_key(ORDERS.key)),
        replicated_inputs,
    )


def _find_hot_stores(orders: DataFrame, hot_keys: HotKeysByRelationship) -> HotKeys:
    """Find stores with skewed order line counts, caused by many orders or by one very large order."""
    salt_counts = Counter(hot_keys[ORDERS, STORES])
    hot_orders = hot_keys[ORDER_ITEMS, ORDERS]
    if hot_orders:
        order_stores = (
            orders.where(F.col("order_id").isin(*hot_orders))
            .groupBy("order_id")
            .max("store_id")
        )
        for order_id, store_id in order_stores.collect():
            salt_counts[store_id] += hot_orders[order_id]
    return salt_counts


def get_silver_tables(lake: Lake) -> dict[Entity, Table]:
    """Return the wide table's six silver input tables at their current versions."""
    return {entity: lake.silver(entity) for entity in ENTITIES}


def get_table_versions(silver_tables: Mapping[Entity, Table]) -> dict[str, int]:
    """Return the input table versions, which the wide table records to detect later changes."""
    return {entity.name: table.version for entity, table in silver_tables.items()}


def bucketed_join_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to write `wide_rows` to its partitions without an extra shuffle."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def build_wide_table(lake: Lake, run_at: datetime) -> Table:
    """Fully rebuild the wide table from the lake's silver tables, partitioned like the orders table."""
    tables = get_silver_tables(lake)
    silver_dfs = {entity: table.read() for entity, table in tables.items()}
    hot_keys = find_hot_foreign_keys(silver_dfs)
    partitions = set(tables[ORDERS].folders.values())
    wide_df = wide_rows(
        silver_dfs, run_at, hot_keys, hot_keys[ORDERS, STORES].rows, partitions
    )
    wide_df = wide_df.withColumn(CHANGED_IN, F.lit(None).cast("int"))
    with bucketed_join_settings(lake.spark):
        return lake.table(WIDE, WIDE_TABLE).replace(
            wide_df, built_at=str(run_at), inputs=get_table_versions(tables)
        )


def build_wide_rows_from_deliveries(
    deliveries: Mapping[Entity, DataFrame], run_at: datetime, *, in_lanes: bool = False
) -> DataFrame:
    """Build wide rows from the latest delivered record for each key, without intermediate tables."""
    silver_dfs = {
        entity: with_processed_at(get_latest_records(df, entity.key), run_at)
        for entity, df in deliveries.items()
    }
    hot_keys = find_hot_foreign_keys(deliveries)
    return wide_rows(
        silver_dfs, run_at, hot_keys, hot_keys[ORDERS, STORES].rows, in_lanes=in_lanes
    )


def build_wide_rows_from_feeds(
    spark: SparkSession,
    feed_dir: str,
    run_at: datetime,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Build wide rows from the full feeds of the given entities."""
    return build_wide_rows_from_deliveries(
        {e: read_feed(spark, feed_dir, e) for e in entities}, run_at
    )


def wide_order_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the year-end wide table to a scratch lake and read it back."""
    feeds = {entity: read_feed(spark, feed_dir, entity) for entity in ENTITIES}
    wide_df = build_wide_rows_from_deliveries(feeds, YEAR_END.at, in_lanes=True)
    table = Lake.scratch(spark).table(WIDE, WIDE_TABLE)
    with bucketed_join_settings(spark):
        return table.replace(wide_df, built_at=str(YEAR_END.at)).read()
