"""Partition keyed tables so that a change rewrites only the affected partitions.

Tables are range-partitioned by ID. IDs increase over time, so a day's changes land in the last few
ranges, whereas hashing would spread them across all partitions. Range width grows with the square
root of the ID, which needs no tuning: a million IDs give one partition, a billion 31, and a trillion
about 1,000. Existing tables depend on this scheme, so changing it requires a full refresh.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.session import measure
from shelflake.sources.tables import PARTITION_COLUMN

FIRST_PARTITION_IDS = 2**20
_MAX_PARTITIONS = 4096
_MAX_FILES_PER_TASK = 8


def partition_for_key(key: str) -> Column:
    """Return the partition number for the row's key. Null keys map to the first partition."""
    position_expr = f"sqrt(abs(coalesce(double(`{key}`), 0)) / {FIRST_PARTITION_IDS})"
    return F.expr(f"pmod(int({position_expr}), {_MAX_PARTITIONS})")


def find_affected_partitions(df: DataFrame, key: str) -> set[int]:
    """Return the partitions that the rows map to (at most 4,096)."""
    return set(
        measure(df.select(key), parts=F.collect_set(partition_for_key(key)))["parts"]
    )


def partition_for_write(
    df: DataFrame, partition_expr: Column, expected_partitions: Collection[int]
) -> DataFrame:
    """Add the partition column before a write.

    Each task writes one file per table partition it holds. If that would create too many files,
    rebalance by the partition column first, splitting large partitions across several tasks.
    """
    output_df = df.withColumn(PARTITION_COLUMN, partition_expr)
    return (
        output_df.hint("rebalance", PARTITION_COLUMN)
        if len(expected_partitions) > _MAX_FILES_PER_TASK
        else output_df
    )
