"""Versioned Parquet tables with atomic commits.

Overwriting plain Parquet exposes partial writes to readers and loses the table if the job fails.
Instead, each change is written to a new directory, and a small numbered commit file then lists the
directories that make up the table. The commit also stores job state, such as a cursor, so that state
is always consistent with the data. Files are never overwritten or deleted.

    <table>/data/<random name>/[id_part=<n>/]*.parquet
    <table>/commits/<version>.json

A table supports one writer at a time. A writer that started from a stale version fails to commit.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from shelflake.operators.frames import from_records, union_all
from shelflake.sources.files import Folder

# Writes that include this column are partitioned by it, so partitions can be read and replaced individually.
PARTITION_COLUMN = "id_part"

# Zstd compresses the repeated values that joins produce. Large dictionaries would hide that repetition, so
# dictionary encoding is limited to low-cardinality columns. Larger pages expose more repetition to Zstd.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(64 * 1024),
    "parquet.page.row.count.limit": "100000",
    "parquet.size.statistics.enabled": "false",
}


class SchemaMismatch(Exception):
    """Raised when columns or types don't match the declared or stored schema."""


def require_columns(expected: StructType, actual: StructType, location: str) -> None:
    """Raise `SchemaMismatch` if an expected column is missing or has the wrong type."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} "
        f"but is {actual_types.get(column.name, 'missing')}"
        for column in expected
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{location}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class Table:
    """An immutable version of a table. Writing returns the next version.

    `folders` maps each data directory to its partition, or to None if it is unpartitioned.
    `before_commit` receives each new version after its data is written, and can raise to abort the commit.
    """

    spark: SparkSession
    path: str
    before_commit: Callable[[Table], None] | None = None
    version: int = 0
    schema: StructType | None = None
    folders: Mapping[str, int | None] = field(default_factory=dict)
    state: Mapping[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def newest(self) -> Table:
        """Return the latest committed version. Exponential search avoids listing the growing commit log."""
        folder = Folder(self.spark, self.path)
        upper = 1
        while folder.exists(_commit_file_path(upper)):
            upper *= 2
        next_version = bisect_left(
            range(upper),
            True,
            lo=upper // 2 + 1,
            key=lambda n: not folder.exists(_commit_file_path(n)),
        )
        return self.as_of(next_version - 1)

    def as_of(self, version: int) -> Table:
        """Time travel to `version`. Version 0 is the table before its first write."""
        if version == 0:
            return dataclasses.replace(self.emptied(), version=0)
        commit = json.loads(
            Folder(self.spark, self.path).read_text(_commit_file_path(version))
        )
        commit["schema"] = StructType.fromJson(commit["schema"])
        return dataclasses.replace(self, version=version, **commit)

    def emptied(self) -> Table:
        """Return a copy with no data, schema or state, so the next write replaces the table."""
        return dataclasses.replace(self, schema=None, folders={}, state={})

    def since(self, version: int) -> Table:
        """Return a copy with only the data directories added after `version`."""
        previous = self.as_of(version).folders
        added = {
            folder: partition
            for folder, partition in self.folders.items()
            if folder not in previous
        }
        return dataclasses.replace(self, folders=added)

    def read(
        self, parts: Collection[int] | None = None, *, hidden: bool = False
    ) -> DataFrame:
        """Read the table, optionally pruned to partitions `parts`. `hidden` includes "_"-prefixed columns."""
        if self.schema is None:
            raise FileNotFoundError(f"{self.path} has not been built")
        schema = StructType(
            [c for c in self.schema if hidden or not c.name.startswith("_")]
        )
        folders = self.folders if parts is None else self._folders_with(parts)
        if not folders:
            return from_records(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def read_with_parts(self) -> DataFrame:
        """Read all columns, plus `PARTITION_COLUMN` if fully partitioned, so rewrites keep the partitioning."""
        if not self.folders or None in self.folders.values():
            return self.read(hidden=True)
        by_base: dict[str, list[str]] = {}
        for folder in self.folders:
            by_base.setdefault(f"{self.path}/{folder.rpartition('/')[0]}", []).append(
                f"{self.path}/{folder}"
            )
        schema = StructType(list(self.schema)).add(PARTITION_COLUMN, "integer")
        return union_all(
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in by_base.items()
        )

    def append(
        self, rows: DataFrame, observation: Observation | None = None, **state: Any
    ) -> Table:
        """Append rows, recording `state` and the `observation` metrics in the same commit.

        Schema evolution is additive: new columns are allowed and read as null for existing rows.
        """
        if self.schema is not None:
            require_columns(self.schema, rows.schema, self.path)
        new_folders = self._write(rows)
        updated_table = dataclasses.replace(
            self,
            version=self.version + 1,
            schema=StructType(
                [column for column in rows.schema if column.name != PARTITION_COLUMN]
            ),
            folders={**self.folders, **new_folders},
            state={**self.state, **state, **(observation.get if observation else {})},
        )
        updated_table._commit()
        return updated_table

    def append_once(self, rows: DataFrame, batch_name: str) -> Table:
        """Append a named batch, skipping it if it is a retry of the most recently appended batch."""
        return (
            self
            if self.state.get("last_batch") == batch_name
            else self.append(rows, last_batch=batch_name)
        )

    def replace(
        self, rows: DataFrame, observation: Observation | None = None, **state: Any
    ) -> Table:
        """Replace the whole table."""
        return self.emptied().append(rows, observation, **state)

    def replace_parts(
        self,
        parts: Collection[int],
        rows: DataFrame,
        observation: Observation | None = None,
        **state: Any,
    ) -> Table:
        """Replace the given partitions and any unpartitioned data, leaving other partitions unchanged."""
        return self.without(parts).append(rows, observation, **state)

    def without(self, parts: Collection[int]) -> Table:
        """Return a copy without the data in `read(parts)`. Readers see no change until the next commit."""
        dropped = set(self._folders_with(parts))
        retained = {
            folder: partition
            for folder, partition in self.folders.items()
            if folder not in dropped
        }
        return dataclasses.replace(self, folders=retained)

    def staged(self, rows: DataFrame) -> Table:
        """Write the rows and return a copy that includes them. Readers see them after the next commit."""
        require_columns(self.schema, rows.schema, self.path)
        return dataclasses.replace(self, folders={**self.folders, **self._write(rows)})

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List existing data directories that the latest `keep_versions` versions no longer reference.

        Deletion is left to the storage owner. Downstream tables read the version they last
        processed, so retain more versions than their maximum lag.
        """
        oldest_retained = max(self.version - max(keep_versions, 1) + 1, 0)
        # Once a version drops a directory, no later version references it.
        previous = {
            name
            for version in range(1, oldest_retained)
            for name in self.as_of(version).folders
        }
        expired = sorted(previous - self.as_of(oldest_retained).folders.keys())
        folder = Folder(self.spark, self.path)
        return [f"{self.path}/{name}" for name in expired if folder.exists(name)]

    def _folders_with(self, parts: Collection[int]) -> list[str]:
        return [
            folder
            for folder, partition in self.folders.items()
            if partition is None or partition in parts
        ]

    def _write(self, rows: DataFrame) -> dict[str, int | None]:
        data_dir = f"data/{uuid.uuid4().hex}"
        # Rows are clustered by ID and time, so min/max statistics on strings would allow little data skipping.
        string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
        stats_options = {
            f"parquet.column.statistics.enabled#{name}": "false"
            for name in string_columns
        }
        writer = rows.write.options(**_PARQUET_OPTIONS, **stats_options)
        if PARTITION_COLUMN not in rows.columns:
            writer.parquet(f"{self.path}/{data_dir}")
            return {data_dir: None}
        writer.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{data_dir}")
        return {
            f"{data_dir}/{name}": int(name.removeprefix(f"{PARTITION_COLUMN}="))
            for name in Folder(self.spark, self.path).names_in(data_dir)
            if name.startswith(f"{PARTITION_COLUMN}=")
        }

    def _commit(self) -> None:
        if self.before_commit:
            self.before_commit(self)
        commit = {
            "schema": self.schema.jsonValue(),
            "folders": self.folders,
            "state": self.state,
        }
        Folder(self.spark, self.path).publish_text(
            _commit_file_path(self.version), json.dumps(commit)
        )


def _commit_file_path(version: int) -> str:
    return f"commits/{version:010d}.json"
