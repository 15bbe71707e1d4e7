"""Table changes are committed atomically, together with the job's progress state."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelflake.sources.lake import GOLD
from shelflake.sources.tables import PARTITION_COLUMN, SchemaMismatch
from tests.support.rows import to_multiset, make_dataframe, values


def numbers(lake, *rows):
    return make_dataframe(lake.spark, f"n int, {PARTITION_COLUMN} int", rows)


def test_reading_nonexistent_table_raises(lake):
    assert lake.tables(GOLD) == []
    with pytest.raises(FileNotFoundError):
        lake.table(GOLD, "t").read()


def test_latest_version_is_resolved_after_each_commit(lake):
    for version in range(1, 7):
        lake.table(GOLD, "t").append(numbers(lake, (version, 0)), cursor=version)
        table = lake.table(GOLD, "t")
        assert (table.version, table.state["cursor"]) == (version, version)
    assert values(table.as_of(2).read()) == to_multiset((1,), (2,))


def test_reader_keeps_its_snapshot_when_table_is_replaced(lake):
    table = lake.table(GOLD, "t").append(numbers(lake, (1, 0)))
    snapshot_df = table.read()
    table.replace(numbers(lake, (2, 0)))
    assert values(snapshot_df) == to_multiset((1,))
    assert values(lake.table(GOLD, "t").read()) == to_multiset((2,))


def test_failed_write_leaves_rows_and_state_unchanged(lake):
    table = lake.table(GOLD, "t").append(numbers(lake, (1, 0)), cursor=1)
    failing_df = numbers(lake, (2, 0), (0, 1)).withColumn(
        "n", (F.lit(4) / F.col("n")).cast("int")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, cursor=2)
    table = lake.table(GOLD, "t")
    assert (values(table.read()), table.state) == (to_multiset((1,)), {"cursor": 1})


def test_replacing_partitions_preserves_files_of_other_partitions(lake):
    before = lake.table(GOLD, "t").append(numbers(lake, (1, 0), (2, 1), (3, 2)))
    after = before.replace_parts({1, 2}, numbers(lake, (20, 1)))
    assert values(after.read()) == to_multiset((1,), (20,))
    assert after.read({0}).inputFiles() == before.read({0}).inputFiles()


def test_write_from_stale_version_fails(lake):
    stale_table = lake.table(GOLD, "t")
    stale_table.append(numbers(lake, (1, 0)))
    with pytest.raises(FileExistsError):
        stale_table.append(numbers(lake, (2, 0)))
    assert values(lake.table(GOLD, "t").read()) == to_multiset((1,))


def test_replayed_batch_is_appended_once(lake):
    for batch_id in ("a", "a", "b"):
        table = lake.table(GOLD, "t").append_once(numbers(lake, (1, 0)), batch_id)
    assert values(table.read()) == to_multiset((1,), (1,))


def test_append_rejects_mismatched_column_types(lake):
    table = lake.table(GOLD, "t").append(numbers(lake, (1, 0)))
    with pytest.raises(SchemaMismatch, match="n should be int but is string"):
        table.append(make_dataframe(lake.spark, "n string", [("1",)]))


def test_folders_expire_when_no_retained_version_references_them(lake):
    initial_table = lake.table(GOLD, "t").append(numbers(lake, (1, 0), (2, 1)))
    table = initial_table.replace_parts({1}, numbers(lake, (3, 1))).append(
        numbers(lake, (4, 2))
    )
    assert table.expired_folders(keep_versions=3) == []

    (expired_dir,) = table.expired_folders(keep_versions=2)
    assert values(lake.spark.read.parquet(expired_dir)) == to_multiset((2,))
    assert Path(expired_dir).exists()
