"""Merge a batch into a keyed table while shuffling as few existing rows as possible."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelflake.operators.parts import partition_for_write, partition_for_key
from shelflake.session import measure, get_shuffle_partitions
from shelflake.sources.tables import PARTITION_COLUMN, Table

# A batch is small if its keys fit in tens of megabytes and the table has received far more rows.
_MOST_BROADCAST_IDS = 1_000_000
_SMALL_BATCH_FRACTION = 0.05

# Small batches create small files, so compact the affected partitions with a shuffle every N versions.
_GATHER_EVERY = 16

# Target number of rows for one task to sort in memory.
_ROWS_PER_RANGE = 500_000


@dataclass(frozen=True)
class BatchOverlap:
    """The overlap between a batch and a table. Only affected partitions are read or written.

    `contested` contains at least the existing rows whose key is in the batch, and is None for a
    new table. `unaffected` contains the remaining rows of those partitions, which need no shuffle.
    """

    table: Table
    key: str
    batch_rows: int
    parts: set[int]
    contested: DataFrame | None
    unaffected: DataFrame | None

    @classmethod
    def of(cls, table: Table, batch_df: DataFrame, key: str) -> BatchOverlap:
        """Compute the overlap by broadcasting a small batch's keys, or else use whole partitions."""
        keys_df = batch_df.select(key)
        stats = measure(
            keys_df,
            rows=F.count("*"),
            ids=F.count(key),
            parts=F.collect_set(partition_for_key(key)),
        )
        partitions = set(stats["parts"])
        candidates_df = table.read(partitions, hidden=True) if table.exists else None
        unaffected_df = None
        # A null key would not match any existing row in these joins.
        if (
            table.exists
            and stats["ids"] == stats["rows"]
            and _is_small_batch(stats["rows"], table)
        ):
            unaffected_df = candidates_df.join(F.broadcast(keys_df), key, "left_anti")
            candidates_df = candidates_df.join(
                F.broadcast(keys_df), key, "left_semi"
            ).select(candidates_df.columns)
        return cls(table, key, stats["rows"], partitions, candidates_df, unaffected_df)

    def in_id_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition the batch and `contested` rows to cluster them by both key and table partition."""
        stored_count = (
            self.table.state.get("rows_received", 0) if self.unaffected is None else 0
        )
        all_partitions = self.parts | set(self.table.folders.values())
        tasks = math.ceil(
            (self.batch_rows + stored_count * len(self.parts) / len(all_partitions))
            / _ROWS_PER_RANGE
        )
        if tasks > get_shuffle_partitions(rows.sparkSession):
            return rows.repartitionByRange(tasks, self.key)
        return rows.repartitionByRange(self.key)

    def replace(
        self,
        rows: DataFrame,
        progress: Column | None = None,
        *,
        gathered: bool = False,
        **state: Any,
    ) -> Table:
        """Replace `contested` with `rows`. Set `gathered` to skip the shuffle if they are clustered by partition.

        `progress` is a named aggregate over all written rows. It is committed with them, as is `state`.
        """
        rows = partition_for_write(
            rows, partition_for_key(self.key), () if gathered else self.parts
        )
        if self.unaffected is not None:
            unaffected_df = self.unaffected.withColumn(
                PARTITION_COLUMN, partition_for_key(self.key)
            )
            rows = rows.unionByName(unaffected_df, allowMissingColumns=True)
        observation = None
        if progress is not None:
            observation = Observation()
            rows = rows.observe(observation, progress)
        return self.table.replace_parts(
            self.parts, rows, observation, **self._tally(), **state
        )

    def append(self, rows: DataFrame) -> Table:
        """Append rows, compacting the affected partitions if any has accumulated too many folders."""
        folder_counts = Counter(self.table.folders.values())
        if any(folder_counts[partition] >= _GATHER_EVERY for partition in self.parts):
            rows = rows.unionByName(
                self.table.read(self.parts, hidden=True), allowMissingColumns=True
            )
            compacted_df = rows.withColumn(
                PARTITION_COLUMN, partition_for_key(self.key)
            ).hint("rebalance", PARTITION_COLUMN)
            return self.table.replace_parts(self.parts, compacted_df, **self._tally())
        return self.table.append(
            partition_for_write(rows, partition_for_key(self.key), self.parts),
            **self._tally(),
        )

    def _tally(self) -> dict[str, int]:
        return {
            "rows_received": self.table.state.get("rows_received", 0) + self.batch_rows
        }


def _is_small_batch(batch_rows: int, table: Table) -> bool:
    max_rows = min(
        _MOST_BROADCAST_IDS, _SMALL_BATCH_FRACTION * table.state.get("rows_received", 0)
    )
    return batch_rows <= max_rows and table.version % _GATHER_EVERY != 0
