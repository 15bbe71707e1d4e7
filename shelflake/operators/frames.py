"""Small helpers for assembling DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as log entries, without using a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records_json = json.dumps(list(records), default=str)
    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )
