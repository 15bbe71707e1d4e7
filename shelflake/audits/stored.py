"""Audits that compare each stored table in a lake with its upstream table."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import CUSTOMERS, DIMENSIONS, ENTITIES, ORDERS, Entity
from shelflake.functions.rows import zero_if_null, sum_or_zero
from shelflake.functions.times import moment
from shelflake.operators.frames import from_records, union_all
from shelflake.operators.history import OPEN_END
from shelflake.operators.versions import get_latest_records
from shelflake.plans.bronze import sync_all
from shelflake.plans.catalog import BUILD_ORDER, Build, select_models
from shelflake.plans.gold import ORDER_FACTS, gold_table_name
from shelflake.plans.wide import WIDE_TABLE, get_wide_column_name
from shelflake.runs import YEAR_RUNS
from shelflake.session import run_concurrently
from shelflake.sources.feeds import FeedSource, find_lake
from shelflake.sources.lake import GOLD, SILVER, WIDE, Lake, read_bronze_deliveries
from shelflake.sources.tables import Table


class _AuditTarget(NamedTuple):
    table: Table
    entity: Entity
    upstream: DataFrame
    has_deliveries: bool = False


def audit_lake(lake: Lake) -> DataFrame:
    """Compare each table in the daily run with its upstream by key. This audit is read-only.

    Silver is compared with the latest bronze records, and all other tables with silver. `row_count` counts
    stored rows, and `repeated_ids` counts duplicate keys, which are expected in snapshots and at the wide
    table's grain. `missing_ids` exist only upstream, and `extra_ids` only in the stored table. `stale_ids`
    have a row that differs from upstream in a shared source column; for snapshots, only current versions
    can be stale. Missing tables are treated as empty.
    """
    targets = list(_iter_audit_targets(lake))
    table_names_df = from_records(
        lake.spark, ({"table_name": t.table.name} for t in targets), "table_name string"
    )
    key_stats_df = (
        union_all(run_concurrently(lake.spark, _compute_row_hashes, targets))
        .groupBy("table_name", "id")
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("upstream_rows"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("differs"),
        )
    )
    aggregations = {
        "row_count": sum_or_zero("stored_rows"),
        "repeated_ids": F.expr("count_if(stored_rows > 1)"),
        "missing_ids": F.expr("count_if(stored_rows = 0)"),
        "extra_ids": F.expr("count_if(upstream_rows = 0)"),
        "stale_ids": F.expr(
            "count_if(differs AND stored_rows > 0 AND upstream_rows > 0)"
        ),
    }
    table_stats_df = key_stats_df.groupBy("table_name").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    report_df = table_names_df.join(table_stats_df, "table_name", "left")
    return report_df.select(
        "table_name", *(zero_if_null(name).alias(name) for name in aggregations)
    )


def _iter_audit_targets(lake: Lake) -> Iterator[_AuditTarget]:
    for entity in ENTITIES:
        bronze, silver = lake.bronze(entity), lake.silver(entity)
        bronze_df = (
            read_bronze_deliveries(bronze, entity)
            if bronze[0].exists
            else _read_or_empty(bronze[0], entity)
        )
        yield _AuditTarget(silver, entity, bronze_df, has_deliveries=True)
        downstream_tables = [lake.table(GOLD, gold_table_name(entity))]
        if entity in DIMENSIONS:
            downstream_tables.append(lake.snapshot(entity))
        if entity == ORDERS:
            downstream_tables += [
                lake.table(WIDE, WIDE_TABLE),
                lake.table(GOLD, ORDER_FACTS),
            ]
        yield from (
            _AuditTarget(table, entity, _read_or_empty(silver, entity))
            for table in downstream_tables
        )


def _read_or_empty(table: Table, entity: Entity) -> DataFrame:
    return (
        table.read()
        if table.exists
        else from_records(table.spark, [], entity.feed_schema)
    )


def _compute_row_hashes(audited: _AuditTarget) -> DataFrame:
    """Return the key and a 64-bit hash of the shared columns for stored and upstream rows."""
    table, entity, upstream_df, needs_dedup = audited
    stored_df = _read_or_empty(table, entity)
    column_mapping = {
        source_col: stored_col
        for source_col in entity.source_columns
        for stored_col in (source_col, get_wide_column_name(entity, source_col))
        if stored_col in stored_df.columns and source_col in upstream_df.columns
    }
    if table.name in (WIDE_TABLE, ORDER_FACTS):
        # These tables take the customer key from the joined customer record rather than the order.
        column_mapping.pop(CUSTOMERS.key)
    is_current = (
        F.col("valid_to") == moment(OPEN_END)
        if "valid_to" in stored_df.columns
        else F.lit(True)
    )

    def tag_rows(df: DataFrame, is_stored: bool, row_hash: Column) -> DataFrame:
        tagged_df = df.select(F.lit(table.name), entity.key, F.lit(is_stored), row_hash)
        return tagged_df.toDF("table_name", "id", "is_stored", "fingerprint")

    stored_df = tag_rows(
        stored_df, True, F.when(is_current, _null_safe_hash(*column_mapping.values()))
    )
    # Hash before deduplicating to avoid shuffling the attribute columns.
    hashed_df = upstream_df.withColumn("fingerprint", _null_safe_hash(*column_mapping))
    current_df = get_latest_records(hashed_df, entity.key) if needs_dedup else hashed_df
    return stored_df.union(tag_rows(current_df, False, F.col("fingerprint")))


def _null_safe_hash(*columns: str) -> Column:
    """Hash the columns together with their null indicators, since `xxhash64` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def stored_lake_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report which stored tables are stale, incomplete or inconsistent.

    An existing lake is audited as is. For a feed directory, a scratch lake is first fully built as of
    the December run, and then only its bronze and silver layers are updated through year end.
    """
    if lake := find_lake(spark, feed_dir):
        return audit_lake(lake)
    lake = Lake.scratch(spark)
    for run, layers in zip(YEAR_RUNS[1:], (BUILD_ORDER, [SILVER]), strict=True):
        sync_all(lake, FeedSource(spark, feed_dir), run)
        Build(lake, run.at).run(select_models(layers))
    return audit_lake(lake)
