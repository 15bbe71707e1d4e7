"""Data lake layout: one directory per layer, with one subdirectory per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelflake.entities import Entity
from shelflake.operators.frames import union_all
from shelflake.session import configure_session, scratch_dir
from shelflake.sources.files import Folder
from shelflake.sources.tables import Table

BRONZE = "bronze"
SILVER = "silver_t"
WIDE = "silver_b"
GOLD = "gold"
SNAPSHOTS = "snapshots"
QUARANTINE = "quarantine"
AUDIT = "audit"

LAYERS = (BRONZE, SILVER, WIDE, GOLD, SNAPSHOTS, QUARANTINE, AUDIT)


@dataclass(frozen=True)
class Lake:
    """A stateless accessor for the tables under `root`. All job progress is stored in the tables."""

    spark: SparkSession
    root: str
    before_commit: Callable[[Table], None] | None = None

    def __post_init__(self) -> None:
        configure_session(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch space."""
        return cls(spark, scratch_dir(spark, "lake"))

    def table(self, layer: str, name: str) -> Table:
        """Return the table's latest version, which is empty if it has never been written."""
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", self.before_commit
        ).newest()

    def tables(self, layer: str) -> list[Table]:
        """List the existing tables in a layer."""
        folder = Folder(self.spark, self.root)
        names = sorted(folder.names_in(layer)) if folder.exists(layer) else []
        return [table for name in names if (table := self.table(layer, name)).exists]

    def extracts(self, entity: Entity) -> Table:
        """Return the bronze table that holds the entity's records from CSV extracts."""
        return self.table(BRONZE, f"{entity.name}_csv")

    def bronze(self, entity: Entity) -> list[Table]:
        """Return the entity's bronze tables: the synced table, the CSV extract table, or both."""
        synced_table = self.table(BRONZE, entity.name)
        return [
            table for table in (synced_table, self.extracts(entity)) if table.exists
        ] or [synced_table]

    def silver(self, entity: Entity) -> Table:
        """Return the silver table that holds the entity's current records."""
        return self.table(SILVER, entity.silver_name)

    def snapshot(self, entity: Entity) -> Table:
        """Return a dimension's snapshot table, which holds the record versions captured by runs."""
        return self.table(SNAPSHOTS, entity.snapshot_name)

    def named(self, name: str) -> Table:
        """Look up an existing table by name across all layers."""
        for layer in LAYERS:
            if (table := self.table(layer, name)).exists:
                return table
        raise FileNotFoundError(f"{self.root} has no table {name}")


def read_bronze_deliveries(bronze_tables: Iterable[Table], entity: Entity) -> DataFrame:
    """Union the entity's bronze tables and select its feed columns."""
    return union_all(
        (table.read() for table in bronze_tables), fill_missing=True
    ).select(entity.feed_columns)
