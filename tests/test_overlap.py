"""Tests that small-batch upserts avoid shuffling unaffected rows without changing the result."""

from __future__ import annotations

import pytest

from shelflake.entities import STORES
from shelflake.operators import overlap
from shelflake.operators.overlap import BatchOverlap
from shelflake.operators.upsert import TableChanges, upsert
from tests.support.rows import to_multiset, make_delivery, make_feed, values

STORED_ID_COUNT = 200


def stores(spark, keys, updated, store_name=None):
    return make_feed(
        spark,
        STORES,
        *(make_delivery(STORES, key, updated, store_name=store_name) for key in keys),
    )


@pytest.fixture
def table(lake):
    return upsert(
        lake.silver(STORES),
        stores(lake.spark, range(STORED_ID_COUNT), 10, "first"),
        STORES.key,
    )


def contested(table, keys):
    return BatchOverlap.of(
        table, stores(table.spark, keys, 20), STORES.key
    ).contested.count()


def test_merge_candidates_are_pruned_only_for_small_batches(table):
    assert contested(table, [1, 1, 2, 999]) == 2
    assert contested(table, range(STORED_ID_COUNT // 2)) == STORED_ID_COUNT


def test_respects_broadcast_id_limit(table, monkeypatch):
    monkeypatch.setattr(overlap, "_MOST_BROADCAST_IDS", 2)
    assert contested(table, [1, 2]) == 2
    assert contested(table, [1, 2, 3]) == STORED_ID_COUNT


def test_small_batch_inserts_updates_and_ignores_older_versions(table):
    batch_df = stores(table.spark, [1, 1, 999], 20, "newer").union(
        stores(table.spark, [2], 5, "older")
    )
    merged = upsert(table, batch_df, STORES.key)
    assert values(merged.read(), "store_name") == {
        ("first",): STORED_ID_COUNT - 1,
        ("newer",): 2,
    }
    assert values(
        TableChanges(merged, STORES.key, table.version).added(), STORES.key
    ) == to_multiset((1,), (999,))


def test_upsert_replaces_row_with_null_key(table):
    for updated in (20, 30):
        table = upsert(
            table, stores(table.spark, [None], updated, str(updated)), STORES.key
        )
    assert values(table.read().where("store_id IS NULL"), "store_name") == to_multiset(
        ("30",)
    )


def test_small_files_are_compacted_periodically(table, monkeypatch):
    monkeypatch.setattr(overlap, "_GATHER_EVERY", 3)
    file_counts = []
    for key in range(STORED_ID_COUNT, STORED_ID_COUNT + 3):
        table = upsert(table, stores(table.spark, [key], 20), STORES.key)
        file_counts.append(len(table.read().inputFiles()))
    assert min(file_counts[:2]) > file_counts[2] == 1
    assert table.read().count() == STORED_ID_COUNT + 3


def test_appended_folders_are_compacted_periodically(lake, monkeypatch):
    monkeypatch.setattr(overlap, "_GATHER_EVERY", 3)
    table, folder_counts = lake.silver(STORES), []
    for key in range(7):
        batch_df = stores(lake.spark, [key], 20)
        table = BatchOverlap.of(table, batch_df, STORES.key).append(batch_df)
        folder_counts.append(len(table.folders))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 1]
    assert values(table.read(), STORES.key) == to_multiset(
        *((key,) for key in range(7))
    )
