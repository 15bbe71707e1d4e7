"""Hot key detection: find the few values that skew a column, such as the walk-in customer or the web shop."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators.frames import union_all
from shelflake.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.shelflake.hotKeyRows"
_DEFAULT_HOT_ROWS = 25_000

# Split each hot key into salt buckets of at most a quarter of the average rows per task.
_SALT_BUCKETS_PER_TASK = 4

# A sketch that tracks k values finds every value that occurs in more than 4 / k of the rows, and there
# are at most k / 4 of those. So 16 per shuffle partition finds every key that fills a quarter of a task.
_TRACKED_PER_PARTITION = 16
_MIN_ITEMS_TRACKED = 4096
_SPARK_MAX_ITEMS_TRACKED = 1_000_000
_MERGE_GROUPS = 256

# Maps each hot key, which may be None, to its number of salt buckets.
HotKeys = Mapping[object, int]


class HotKeyStats(dict[object, int]):
    """A column's `HotKeys`, plus its exact row count (`rows`), computed in the same pass."""

    rows = 0


def sketch_capacity(spark: SparkSession) -> int:
    """Return the number of values a sketch tracks, which scales with the number of shuffle partitions."""
    capacity = _TRACKED_PER_PARTITION * get_shuffle_partitions(spark)
    return min(max(capacity, _MIN_ITEMS_TRACKED), _SPARK_MAX_ITEMS_TRACKED)


def hot_row_limit(spark: SparkSession) -> int:
    """Return the row count that is always acceptable for a single task, regardless of skew."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))


def frequent_values(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the most frequent values in each named single-column DataFrame.

    Returns `column_name`, `value`, `approx_rows` and the column's exact `total_rows`. Each task
    emits one fixed-size sketch, and the sketches are merged in two stages, so no input rows are
    shuffled and no task reads all sketches.
    """
    return _sketch_columns(column_dfs).selectExpr(
        "column_name", "inline(frequent) AS (value, approx_rows)", "total_rows"
    )


def _sketch_columns(column_dfs: Mapping[str, DataFrame]) -> DataFrame:
    values = union_all(
        df.toDF("value").withColumn("column_name", F.lit(name))
        for name, df in column_dfs.items()
    )
    capacity = sketch_capacity(values.sparkSession)
    sketches = (
        values.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
        )
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
            F.count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {capacity // 4}) AS frequent"
    return sketches.selectExpr("column_name", top_k_expr, "total_rows")


def find_hot_keys_per_column(column_dfs: Sequence[DataFrame]) -> list[HotKeyStats]:
    """Find the hot keys, including null, in each single-column DataFrame.

    A key is hot if it exceeds both `hot_row_limit` and half the average rows per task. A column has
    at most about two hot keys and eight salt buckets per shuffle partition. Hot keys only affect how
    work is distributed: operators return the same rows for any set of them.
    """
    spark = column_dfs[0].sparkSession
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    threshold = hot_row_limit(spark)
    estimates = _sketch_columns({str(index): df for index, df in enumerate(column_dfs)})
    candidates = estimates.withColumn(
        "frequent", F.filter("frequent", lambda entry: entry["count"] > threshold)
    )
    column_stats = [HotKeyStats() for _ in column_dfs]
    for index, value_counts, total_rows in candidates.collect():
        stats = column_stats[int(index)]
        stats.rows = total_rows
        for value, approx_rows in value_counts:
            num_buckets = total_buckets * approx_rows / total_rows
            if num_buckets > _SALT_BUCKETS_PER_TASK / 2:
                # Round up to a power of two to keep the expression in `salt_bucket_count` short.
                stats[value] = 2 ** math.ceil(math.log2(num_buckets))
    return column_stats


def find_hot_keys(key: str, *dfs: DataFrame) -> HotKeys:
    """Find the hot keys in column `key` across the union of the DataFrames."""
    return find_hot_keys_per_column([union_all(df.select(key) for df in dfs)])[0]


def null_safe_isin(key: str, values: Collection[object]) -> Column:
    """Return whether the row's key is in `values`, which may include None. The result is never null."""
    in_values = F.col(key).isin([value for value in values if value is not None])
    return F.when(F.col(key).isNull(), None in values).otherwise(in_values)


def salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for the row's key, or 1 if it is not a hot key."""
    num_buckets = F.lit(1)
    for count in set(hot_keys.values()):
        values = [value for value in hot_keys if hot_keys[value] == count]
        num_buckets = F.when(null_safe_isin(key, values), count).otherwise(num_buckets)
    return num_buckets
