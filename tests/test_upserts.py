"""Tests for upserts by ID, change tracking for downstream jobs, and the resulting snapshots."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelflake.entities import PROCESSED_AT_COL, STORES, UPDATED_COL
from shelflake.operators.history import OPEN_END
from shelflake.operators.parts import FIRST_PARTITION_IDS
from shelflake.operators.upsert import TableChanges, OnNewColumn
from shelflake.plans.silver import SilverPolicy, repair_silver, update_silver
from shelflake.plans.snapshots import take_snapshot
from shelflake.sources.tables import SchemaMismatch
from tests.support.rows import to_multiset, day, make_delivery, make_feed, values

FAR_ID = 9 * FIRST_PARTITION_IDS


def store(store_id, updated_day, loaded_day=None, name=None):
    return make_delivery(STORES, store_id, updated_day, loaded_day, store_name=name)


def run_silver(lake, run_day, *rows, entity=STORES, **options):
    return update_silver(
        lake, entity, make_feed(lake.spark, entity, *rows), day(run_day), **options
    )


def names(table):
    return values(table.read(), "store_id", "store_name")


def test_cursor_is_exclusive_and_only_first_run_loads_null_timestamps(lake):
    run_silver(lake, 11, store(1, 10), store(2, None, 10))
    silver = run_silver(
        lake, 21, store(3, 10, 20), store(4, 9, 20), store(5, None, 20), store(6, 11)
    )
    assert values(silver.read(), "store_id", PROCESSED_AT_COL) == to_multiset(
        (1, day(11)), (2, day(11)), (6, day(21))
    )


def test_lookback_loads_late_rows_without_overwriting_newer_versions(lake):
    policy = SilverPolicy(lookback=timedelta(days=5))
    run_silver(lake, 11, store(1, 10, name="new"), policy=policy)
    late_rows = [
        store(1, 8, 20, "old"),
        store(2, 6, 20, "caught"),
        store(3, 5, 20, "too late"),
    ]
    assert names(run_silver(lake, 21, *late_rows, policy=policy)) == to_multiset(
        (1, "new"), (2, "caught")
    )


def test_rerun_with_same_input_commits_nothing(lake):
    initial_table = run_silver(lake, 11, store(1, 10))
    assert run_silver(lake, 12, store(1, 10)).version == initial_table.version


def test_upsert_rewrites_only_affected_partition(lake):
    initial_table = run_silver(
        lake, 11, store(1, 10, name="near"), store(FAR_ID, 10, name="far")
    )
    updated_table = run_silver(lake, 21, store(FAR_ID, 20, name="renamed"))
    assert names(updated_table) == to_multiset((1, "near"), (FAR_ID, "renamed"))
    assert updated_table.read({0}).inputFiles() == initial_table.read({0}).inputFiles()


def test_full_refresh_and_repair_both_recover_rows_skipped_by_cursor(lake):
    bronze_rows = [
        store(1, 10, name="kept"),
        store(2, 3, name="old"),
        store(2, 4, 20, "late"),
    ]
    run_silver(lake, 11, *bronze_rows[:2])
    assert names(run_silver(lake, 21, *bronze_rows)) == to_multiset(
        (1, "kept"), (2, "old")
    )

    repaired = repair_silver(
        lake, STORES, make_feed(lake.spark, STORES, *bronze_rows), day(22)
    )
    assert values(repaired.read(), "store_name", PROCESSED_AT_COL) == to_multiset(
        ("kept", day(11)), ("late", day(22))
    )
    assert names(run_silver(lake, 23, *bronze_rows, full_refresh=True)) == names(
        repaired
    )


@pytest.mark.parametrize(
    ("way", "regions"),
    [
        (OnNewColumn.IGNORE, None),
        (OnNewColumn.APPEND, to_multiset((None,), ("north",))),
    ],
)
def test_new_column_fails_by_default_or_is_ignored_or_appended(lake, way, regions):
    run_silver(lake, 11, store(1, 10))
    evolved_df = make_feed(lake.spark, STORES, store(FAR_ID, 20)).withColumn(
        "region", F.lit("north")
    )
    with pytest.raises(SchemaMismatch, match="no column region"):
        update_silver(lake, STORES, evolved_df, day(21))

    result_df = update_silver(
        lake, STORES, evolved_df, day(21), SilverPolicy(on_new_column=way)
    ).read()
    assert result_df.count() == 2
    assert (
        values(result_df, "region") if "region" in result_df.columns else None
    ) == regions


def test_new_column_is_appended_even_when_batch_is_empty(lake):
    run_silver(lake, 11, store(1, 10))
    evolved_df = make_feed(lake.spark, STORES).withColumn("region", F.lit("north"))
    silver = update_silver(
        lake,
        STORES,
        evolved_df,
        day(21),
        SilverPolicy(on_new_column=OnNewColumn.APPEND),
    )
    assert values(silver.read(), "store_id", "region") == to_multiset((1, None))


def test_table_changes_span_multiple_upserts(lake):
    initial_table = run_silver(
        lake, 11, store(1, 10, name="a"), store(2, 10, name="same")
    )
    run_silver(lake, 21, store(1, 20, name="b"))
    latest_table = run_silver(
        lake, 31, store(1, 30, name="c"), store(FAR_ID, 30, name="new")
    )
    changes = TableChanges(latest_table, "store_id", since=initial_table.version)
    assert values(changes.added(), "store_name") == to_multiset(("c",), ("new",))
    assert values(changes.removed(), "store_name") == to_multiset(("a",))
    assert values(changes.unchanged(), "store_name") == to_multiset(("same",))


def test_snapshot_detects_changes_by_updated_timestamp_only(lake):
    run_silver(
        lake,
        11,
        store(1, 10, name="a"),
        store(2, 10, name="b"),
        store(3, 10, name="gone"),
    )
    take_snapshot(lake, STORES, day(11))
    run_silver(
        lake, 21, store(1, 20, name="a"), store(2, 10, 20, "edited"), full_refresh=True
    )
    snapshot = take_snapshot(lake, STORES, day(21))

    assert values(
        snapshot.read(), "store_name", "valid_from", "valid_to"
    ) == to_multiset(
        ("a", day(10), day(20)),
        ("a", day(20), OPEN_END),
        ("b", day(10), OPEN_END),
        ("gone", day(10), OPEN_END),
    )
    assert take_snapshot(lake, STORES, day(22)).version == snapshot.version


def test_closed_versions_are_never_rewritten(lake):
    closed_files = []
    for updated_day in (10, 20, 30):
        run_silver(lake, updated_day, store(1, updated_day))
        snapshot_df = take_snapshot(lake, STORES, day(updated_day)).read()
        closed_files.append(
            values(
                snapshot_df.where(F.col(UPDATED_COL) == "2026-01-11"),
                "_metadata.file_path",
            )
        )
    assert closed_files[1] == closed_files[2]
