"""Slowly changing dimension (SCD) Type 2 history: one row per version of a key, with its validity period.

`valid_from` is inclusive and `valid_to` is exclusive. The current version is open, with `valid_to`
set to `OPEN_END`.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.entities import UPDATED_COL
from shelflake.functions.times import moment
from shelflake.operators.hot_keys import find_hot_keys
from shelflake.operators.parts import partition_for_write, partition_for_key
from shelflake.operators.sequences import Sequences
from shelflake.operators.upsert import TableChanges
from shelflake.operators.versions import deduplicate_versions, get_latest_records
from shelflake.sources.tables import Table

OPEN_END = datetime(9999, 12, 31)

# In snapshots that track deletes, the reason a version was closed: 'change', 'delete', or null if still open.
CLOSED_BY = "closed_by"

# Closed versions are appended to a dedicated partition that merges never read or overwrite.
_CLOSED_PART = -1


def version_sequences(records: DataFrame, key: str) -> Sequences:
    """Return each key's deduplicated, timestamped versions in update order, regardless of arrival order."""
    hot_keys = find_hot_keys(key, records)
    # Without hot keys, deduplication and ordering can share a single shuffle by key.
    df = records if hot_keys else records.repartition(key)
    return Sequences.of(deduplicate_versions(df, key), key, [UPDATED_COL], hot_keys)


def with_validity_periods(versions: Sequences) -> DataFrame:
    """Add `valid_from`, `valid_to` and `is_current`, with no gaps or overlaps between versions."""
    df = _with_validity_bounds(
        versions.with_next("_next_change", F.col(UPDATED_COL)).rows(), "_next_change"
    )
    return df.withColumn("is_current", F.col("_next_change").isNull()).drop(
        "_next_change"
    )


def merge_snapshot(snapshot: Table, source: Table, key: str, **state: Any) -> Table:
    """Merge an upserted table into a snapshot, detecting changes by update timestamp only.

    A row that is newer than its key's open version closes that version and opens the next, even if
    no attribute differs. Other rows are ignored, and keys deleted from the source stay open. Only
    changed source rows and the open versions in the same partitions are read.
    """
    if snapshot.exists and CLOSED_BY in snapshot.schema.fieldNames():
        raise ValueError(
            f"{snapshot.path} records deletes, so it needs the source's list of ids"
        )
    changes = TableChanges(source, key, since=snapshot.state.get("source_version", 0))
    if snapshot.exists and not changes.any:
        return snapshot

    partitions = changes.parts
    df = get_latest_records(changes.added(), key).withColumn("_incoming", F.lit(True))
    if snapshot.exists:
        existing_df = snapshot.read(partitions).drop("valid_from", "valid_to")
        df = df.unionByName(existing_df.withColumn("_incoming", F.lit(False)), True)

    # Each key has at most two rows here: its open version, then the incoming one.
    window = Window.partitionBy(key).orderBy("_incoming")
    updated_at = F.struct(UPDATED_COL)
    is_newer = F.coalesce(updated_at > F.lag(updated_at).over(window), F.lit(True))
    versions = df.withColumn("_keep", is_newer).where("_keep")
    versions = _with_validity_bounds(
        versions.withColumn("_closed", F.lead(UPDATED_COL).over(window)), "_closed"
    )
    partition = F.when(F.col("_closed").isNull(), partition_for_key(key)).otherwise(
        _CLOSED_PART
    )
    output_df = partition_for_write(versions, partition, partitions).drop(
        "_incoming", "_keep", "_closed"
    )
    return snapshot.replace_parts(
        partitions, output_df, source_version=source.version, **state
    )


def merge_snapshot_with_deletes(
    snapshot: Table,
    source: Table,
    key: str,
    deleted_keys: DataFrame,
    run_at: datetime,
    **state: Any,
) -> Table:
    """Merge like `merge_snapshot`, and also close the open versions of `deleted_keys` at `run_at`.

    No version is opened for a key while it is deleted. If it reappears, changed or not, its next
    version starts at that run's timestamp, leaving a gap in its history. Adds the columns `opened_at`
    and `closed_by`. Only each key's latest version is compared with the source; earlier versions are
    neither read nor rewritten.
    """
    partitions = {*source.folders.values(), *snapshot.folders.values()} - {_CLOSED_PART}
    new_version_cols = {
        "opened_at": moment(run_at),
        "valid_from": F.col(UPDATED_COL),
        "valid_to": moment(OPEN_END),
        CLOSED_BY: F.lit(None).cast("string"),
    }
    source_df = get_latest_records(source.read(), key).join(
        deleted_keys.withColumn("_gone", F.lit(True)), key, "left"
    )
    df = source_df.withColumns({**new_version_cols, "_incoming": F.lit(True)})
    if snapshot.exists:
        df = df.unionByName(
            snapshot.read(partitions).withColumn("_incoming", F.lit(False)), True
        )

    # Each key has at most two rows here: its latest version, then the source row.
    window = Window.partitionBy(key).orderBy("_incoming")
    updated_at = F.struct(UPDATED_COL)
    is_newer = F.coalesce(updated_at > F.lag(updated_at).over(window), F.lit(True))
    was_deleted = F.lag(CLOSED_BY).over(window).eqNullSafe("delete")
    versions = df.withColumns(
        {
            "_keep": F.col("_gone").isNull() & (is_newer | was_deleted),
            "_gone": F.lead("_gone").over(window).isNotNull(),
            "valid_from": F.when(was_deleted, moment(run_at)).otherwise(
                F.col("valid_from")
            ),
        }
    ).where("_keep")
    next_valid_from = F.lead("valid_from").over(window)
    closed_by = F.col(CLOSED_BY)
    new_valid_to = F.when(F.col("_gone"), moment(run_at)).otherwise(
        F.coalesce(next_valid_from, "valid_to")
    )
    close_reason = F.when(F.col("_gone"), "delete").when(
        next_valid_from.isNotNull(), "change"
    )
    versions = versions.withColumns(
        {
            "valid_to": F.when(closed_by.isNull(), new_valid_to).otherwise(
                F.col("valid_to")
            ),
            CLOSED_BY: F.coalesce(closed_by, close_reason),
            "_is_last": next_valid_from.isNull(),
        }
    )
    partition = F.when(F.col("_is_last"), partition_for_key(key)).otherwise(
        _CLOSED_PART
    )
    output_df = partition_for_write(versions, partition, partitions).drop(
        "_incoming", "_keep", "_gone", "_is_last"
    )
    return snapshot.replace_parts(
        partitions, output_df, source_version=source.version, **state
    )


def _with_validity_bounds(versions: DataFrame, end_col: str) -> DataFrame:
    return versions.withColumns(
        {
            "valid_from": F.col(UPDATED_COL),
            "valid_to": F.coalesce(end_col, moment(OPEN_END)),
        }
    )
