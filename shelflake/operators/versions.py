"""Rank and deduplicate record versions by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.entities import LOADED_AT_COL, UPDATED_COL


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per group in the given order, numbered from 1 in `rank_col`.

    Spark also applies the `row_number` limit map-side, before the shuffle. Each task therefore
    shuffles at most `limit` rows per group, even if one group holds most of the table.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per group in the given order."""
    return top_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def latest_first_order() -> list[Column]:
    """Return a descending sort order by update time, then load time, with nulls last."""
    return [F.desc(UPDATED_COL), F.desc(LOADED_AT_COL)]


def recency_key() -> Column:
    """Return update time and load time as a single sort key for `max` and `max_by`."""
    return F.struct(UPDATED_COL, LOADED_AT_COL)


def get_latest_records(
    df: DataFrame, key: str, *tie_breakers: Column | str
) -> DataFrame:
    """Return the latest record for each key, dropping duplicates."""
    return first_per_group(df, [key], *latest_first_order(), *tie_breakers)


def deduplicate_versions(df: DataFrame, key: str) -> DataFrame:
    """Keep the last loaded row per key and update time, dropping rows with a null update time."""
    return first_per_group(
        df.where(F.col(UPDATED_COL).isNotNull()),
        [key, UPDATED_COL],
        F.desc(LOADED_AT_COL),
    )


def repeated(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of `key`, including null, with their `row_count`."""
    return df.groupBy(key).agg(F.count("*").alias("row_count")).where("row_count > 1")
