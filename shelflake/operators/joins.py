"""Skew-aware joins for data in which one key accounts for a large share of the rows.

A side is only broadcast once it has been measured as small. These functions balance the shuffle
join that is used above that size.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.rows import zero_if_null
from shelflake.operators.hot_keys import HotKeys, null_safe_isin, salt_bucket_count
from shelflake.operators.sequences import Sequences
from shelflake.session import materialize_and_measure

_MAX_IN_LIST_KEYS = 1000

# With a few fixed-width columns, this many rows take tens of megabytes on each executor.
MOST_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize and count `df`, and add a broadcast hint if it is small enough.

    Assumes a few fixed-width columns. Broadcasting avoids shuffling the wide side of the join.
    """
    materialized_df, metrics = materialize_and_measure(df, label, rows=F.count("*"))
    return (
        F.broadcast(materialized_df)
        if metrics["rows"] <= MOST_BROADCAST_ROWS
        else materialized_df
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on `key` so that adaptive query execution (AQE) can split skewed partitions of `left`.

    AQE only does so if both sides come directly from a shuffle. A side that was just grouped by the
    key needs no shuffle, which would silently leave a hot key in one task. Joining on a computed copy
    of the key forces a shuffle on both sides.
    """
    return _with_key_copy(left, key).join(_with_key_copy(right, key), key, how)


def _with_key_copy(df: DataFrame, key: str) -> DataFrame:
    """Replace `key` with a computed copy so that Spark can't reuse the existing partitioning."""
    return df.withColumn(key, F.greatest(key, key))


@dataclass(frozen=True)
class Salt:
    """Splits the rows of each hot `key` into salt buckets that are joined in different tasks.

    AQE detects skew from a partition's input size, which misses joins that multiply or widen their
    rows. For those, join `deal(left)` with `repeat(right)` on `columns` instead. The salt is a hash
    of the `by` columns, so it is deterministic across task retries.
    """

    key: str
    hot: HotKeys
    by: Sequence[str]

    @property
    def piece(self) -> str:
        return "_".join(["_piece", *self.by])

    @property
    def columns(self) -> list[str]:
        return [self.key, self.piece] if self.hot else [self.key]

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to a salt bucket."""
        if not self.hot:
            return df
        bucket = F.pmod(F.xxhash64(*self.by), salt_bucket_count(self.key, self.hot))
        return df.withColumn(self.piece, bucket.cast("int"))

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self.hot:
            return df
        buckets = F.sequence(F.lit(0), salt_bucket_count(self.key, self.hot) - 1)
        return df.withColumn(self.piece, F.explode(buckets))


def salted_left_join(left: DataFrame, right: DataFrame, salt: Salt) -> DataFrame:
    """Left join with salting to handle skewed keys in `left`."""
    return (
        salt.deal(left).join(salt.repeat(right), salt.columns, "left").drop(salt.piece)
    )


def left_join_children(
    parents: DataFrame,
    children: DataFrame,
    salt: Salt,
    *,
    on: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Left join with salting to handle skewed keys in `children`.

    Spark can't split the right side of a left join, so each parent is replicated once per non-empty
    salt bucket of its children. No replica is left unmatched, and a parent without children appears once.
    `on` overrides the join keys for inputs that are also salted the other way; it defaults to `salt.key`.
    `tasks` sets the number of join partitions, which is otherwise left to Spark.
    """
    on = list(on or [salt.key])
    if salt.hot:
        children = salt.deal(children)
        # Safe to broadcast: one row per salt bucket, and the shuffle partition count bounds their number.
        buckets = (
            children.where(null_safe_isin(salt.key, salt.hot))
            .select(salt.columns)
            .distinct()
        )
        parents = parents.join(F.broadcast(buckets), salt.key, "left")
        parents = parents.withColumn(salt.piece, zero_if_null(salt.piece))
        on.append(salt.piece)
    if tasks:
        parents = _with_key_copy(parents, salt.key).repartition(tasks, *on)
    return parents.join(children, on, "left").drop(salt.piece)


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    event_id: str,
    event_time: str,
    valid_from: str,
    hot: Collection[object],
) -> DataFrame:
    """Join each event to the version of its key that was valid at `event_time`, with nulls if none was.

    A range join would compare every event of a key with every version of it. Instead, both are
    unioned and sorted per key, and each event takes the latest preceding version.
    `versions` must be unique on `key` and `valid_from`, and neither may be null.
    """
    version_cols = [name for name in versions.columns if name != key]
    changes = versions.select(
        key,
        F.col(valid_from).alias(event_time),
        F.lit(False).alias("_is_event"),
        F.struct(*version_cols).alias("_version"),
    )
    combined = events.withColumn("_is_event", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    timeline = Sequences.of(combined, key, [event_time, "_is_event", event_id], hot)
    matched = timeline.with_previous("_in_force", F.col("_version")).rows()
    return matched.where("_is_event").select(*events.columns, "_in_force.*")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key occurs in `keys_df`, which is expected to have few keys.

    A small key set becomes an IN filter, which allows Parquet file skipping. A larger one falls back
    to a semi join.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    key_rows = distinct_keys.take(_MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > _MAX_IN_LIST_KEYS:
        return skew_join(df, distinct_keys, key, "left_semi").select(*df.columns)
    return df.where(F.col(key).isin([row[key] for row in key_rows]))
