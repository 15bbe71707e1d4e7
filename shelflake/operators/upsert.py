"""Upsert rows into a table by key and expose the changes to downstream jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.operators.hot_keys import find_hot_keys
from shelflake.operators.joins import skew_join
from shelflake.operators.overlap import BatchOverlap
from shelflake.operators.versions import get_latest_records
from shelflake.sources.tables import SchemaMismatch, Table, require_columns

# Hidden column holding the table version that added the row.
_ADDED_IN = "_added_in"

# Table state entry mapping the key column to the last version known to have unique keys.
_UNIQUE_IDS = "unique_ids"

MergeFunc = Callable[[DataFrame | None, DataFrame, str], DataFrame]


class OnNewColumn(Enum):
    """Schema evolution policy for incoming columns that are missing from the target table."""

    FAIL = "fail"
    IGNORE = "ignore"
    APPEND = "append"


def keep_newest(stored: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Return the latest stored or incoming record per key, regardless of arrival order.

    A redelivered record leaves the stored one unchanged.
    """
    return get_latest_records(_union_with_stored(stored, incoming), key, _ADDED_IN)


def _union_with_stored(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    return (
        incoming
        if stored is None
        else stored.unionByName(incoming, allowMissingColumns=True)
    )


def replace_matched(
    stored: DataFrame | None, incoming: DataFrame, key: str
) -> DataFrame:
    """Replace all stored rows for each incoming key with its latest incoming record.

    The initial load is not deduplicated. Unmatched stored rows are retained, including duplicates.
    """
    if stored is None:
        return incoming
    unmatched_df = skew_join(stored, incoming.select(key).distinct(), key, "left_anti")
    return unmatched_df.unionByName(
        get_latest_records(incoming, key), allowMissingColumns=True
    )


def upsert(
    table: Table,
    incoming: DataFrame,
    key: str,
    *,
    merge: MergeFunc = keep_newest,
    on_new_column: OnNewColumn = OnNewColumn.FAIL,
    progress: Column | None = None,
    **state: Any,
) -> Table:
    """Merge rows into the table by key, rewriting only the affected partitions.

    `progress` is a named aggregate over the written rows. It is committed with them, as is `state`.
    An empty batch with no new columns is a no-op for an existing table.
    """
    incoming = incoming.withColumn(_ADDED_IN, F.lit(table.version + 1))
    if table.exists:
        incoming = _align_schema(incoming, table, on_new_column)
    overlap = BatchOverlap.of(table, incoming, key)
    if (
        table.exists
        and not overlap.batch_rows
        and len(incoming.columns) == len(table.schema)
    ):
        return table
    # One range shuffle serves both the merge and the write. Hot keys must be reduced before any shuffle.
    use_range_shuffle = (
        merge is keep_newest
        and len(overlap.parts) > 1
        and not find_hot_keys(key, incoming)
    )
    if use_range_shuffle:
        merged_df = merge(
            None,
            overlap.in_id_ranges(_union_with_stored(overlap.contested, incoming)),
            key,
        )
    else:
        merged_df = merge(overlap.contested, incoming, key)
    if merge is keep_newest and (not table.exists or has_unique_ids(table, key)):
        state[_UNIQUE_IDS] = {key: table.version + 1}
    start_version = table.state.get("started_in", table.version + 1)
    return overlap.replace(
        merged_df,
        progress,
        gathered=use_range_shuffle,
        started_in=start_version,
        **state,
    )


def has_unique_ids(table: Table, key: str) -> bool:
    """Return whether keys are known to be unique: only `keep_newest` wrote since the table was last empty."""
    return table.state.get(_UNIQUE_IDS) == {key: table.version}


def _align_schema(
    incoming: DataFrame, table: Table, on_new_column: OnNewColumn
) -> DataFrame:
    require_columns(table.schema, incoming.schema, table.path)
    new_columns = [
        name for name in incoming.columns if name not in table.schema.fieldNames()
    ]
    if new_columns and on_new_column is OnNewColumn.FAIL:
        raise SchemaMismatch(f"{table.path} has no column {', '.join(new_columns)}")
    return (
        incoming.drop(*new_columns) if on_new_column is OnNewColumn.IGNORE else incoming
    )


@dataclass(frozen=True)
class TableChanges:
    """Changes upserted into `table` after version `since`, read from changed partitions only.

    A downstream job checkpoints the last version it processed. It can then stop at any point, or
    lag by any number of upserts, and still apply each change exactly once.
    """

    table: Table
    key: str
    since: int

    @property
    def any(self) -> bool:
        return self.table.version > self.since

    @property
    def parts(self) -> set[int]:
        """The partitions rewritten after version `since`."""
        previous_folders = self.table.as_of(self.since).folders
        return {
            partition
            for _, partition in previous_folders.items() ^ self.table.folders.items()
        }

    def added(self) -> DataFrame:
        """Return the inserted and updated rows."""
        df = self.table.read(self.parts, hidden=True)
        return df.where(F.col(_ADDED_IN) > self.since).drop(_ADDED_IN)

    def unchanged(self) -> DataFrame:
        """Return the rows from version `since` that are still present."""
        df = self.table.read(hidden=True)
        return df.where(F.col(_ADDED_IN) <= self.since).drop(_ADDED_IN)

    def removed(self) -> DataFrame:
        """Return the rows from version `since` that are no longer present (all of them after a full refresh)."""
        previous_table = self.table.as_of(self.since)
        if not previous_table.exists:
            return self.table.read(parts=())
        if self._refreshed_in_full:
            return previous_table.read()
        return skew_join(
            previous_table.read(self.parts), self.added(), self.key, "left_semi"
        )

    def values(self, column: str) -> DataFrame:
        """Return a column's old and new values for the changed rows, possibly with duplicates."""
        if column == self.key and not self._refreshed_in_full:
            return self.added().select(column)
        return self.added().select(column).union(self.removed().select(column))

    @property
    def _refreshed_in_full(self) -> bool:
        return self.table.state["started_in"] > self.since
