"""Helpers for building synthetic feed records as DataFrames or Parquet files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflake.entities import (
    IS_ACTIVE_COL,
    DIMENSIONS,
    ENTITIES,
    LOADED_AT_COL,
    UPDATED_COL,
    Entity,
)
from shelflake.sources.extracts import LANDED_SCHEMA

Record = Mapping[str, Any]

CSV_LINES = "csv_lines"


def day(number: float) -> datetime:
    """Return the timestamp `number` days after 2026-01-01."""
    return datetime(2026, 1, 1) + timedelta(days=number)


def make_delivery(
    entity: Entity,
    key: int,
    updated_day: float | None,
    loaded_day: float | None = None,
    **values: Any,
) -> Record:
    """Build an active record updated and loaded on the given days. Unspecified columns are null."""
    return {
        entity.key: key,
        UPDATED_COL: None if updated_day is None else day(updated_day),
        LOADED_AT_COL: day(updated_day if loaded_day is None else loaded_day),
        IS_ACTIVE_COL: "Y",
        **values,
    }


def make_dataframe(
    spark: SparkSession, schema: StructType | str, records: Iterable[Record | tuple]
) -> DataFrame:
    """Create a DataFrame from mappings keyed by column name or tuples in schema order."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    mappings = [
        dict(zip(schema.names, r, strict=True)) if isinstance(r, tuple) else r
        for r in records
    ]
    return spark.createDataFrame(_to_arrow_table(schema, mappings), schema)


def make_feed(spark: SparkSession, entity: Entity, *deliveries: Record) -> DataFrame:
    """Create a DataFrame from `deliveries` using the entity's feed schema."""
    return make_dataframe(spark, entity.feed_schema, deliveries)


def write_feeds(
    feed_dir: Path, records: Mapping[Entity | str, Iterable[Record]]
) -> str:
    """Write all six feeds, the id listings and the CSV lines as Parquet. Omitted tables are written empty."""
    for entity in ENTITIES:
        table = _to_arrow_table(entity.feed_schema, records.get(entity, ()))
        pq.write_table(table, feed_dir / f"{entity.feed_name}.parquet")
    for entity in DIMENSIONS:
        table = _to_arrow_table(
            entity.listing_schema, records.get(entity.listing_name, ())
        )
        pq.write_table(table, feed_dir / f"{entity.listing_name}.parquet")
    lines = _to_arrow_table(LANDED_SCHEMA, records.get(CSV_LINES, ()))
    pq.write_table(lines, feed_dir / f"{CSV_LINES}.parquet")
    return str(feed_dir)


def values(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect `columns` (all by default) into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def to_multiset(*rows: tuple) -> Counter[tuple]:
    """Build a multiset of expected rows to compare with the result of `values`."""
    return Counter(rows)


def _to_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))
