"""Tests for table compression."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelflake.sources.lake import GOLD
from shelflake.sources.tables import PARTITION_COLUMN


@pytest.mark.parametrize("second_column", [PARTITION_COLUMN, "remainder"])
def test_tables_are_written_with_zstd_in_any_session(lake, second_column):
    df = lake.spark.range(100).selectExpr("id", f"int(id % 2) AS {second_column}")
    table = lake.table(GOLD, "numbers").replace(df)
    files = Path(table.path).rglob("*.parquet")
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}
    assert table.read().count() == 100


def test_string_columns_omit_min_max_stats_and_filter_correctly(lake):
    df = lake.spark.range(0, 100, numPartitions=1).selectExpr(
        "id", "if(id < 90, string(id), null) AS name"
    )
    table = lake.table(GOLD, "numbers").replace(df)
    (path,) = Path(table.path).rglob("*.parquet")
    id_metadata, name_metadata = map(
        pq.read_metadata(path).row_group(0).column, range(2)
    )
    assert (id_metadata.statistics.min, id_metadata.statistics.max) == (0, 99)
    assert not (name_metadata.is_stats_set and name_metadata.statistics.has_min_max)
    expected_counts = {
        "name = '7'": 1,
        "name > '85'": 5,
        "name IS NULL": 10,
        "name IS NOT NULL": 90,
    }
    assert {
        condition: table.read().where(condition).count()
        for condition in expected_counts
    } == expected_counts
