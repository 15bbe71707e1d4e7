"""Tests that an upsert across many partitions uses a single shuffle unless there is a hot key."""

from __future__ import annotations

import re

from shelflake.entities import STORES
from shelflake.operators import overlap
from shelflake.operators.parts import FIRST_PARTITION_IDS
from shelflake.operators.upsert import upsert
from shelflake.sources.lake import Lake
from tests.support.rows import to_multiset, make_delivery, make_feed, values

KEYS = [partition * partition * FIRST_PARTITION_IDS for partition in range(12)]


def upsert_keys(table, keys, updated):
    rows = (
        make_delivery(STORES, key, updated, store_name=str(updated)) for key in keys
    )
    return upsert(table, make_feed(table.spark, STORES, *rows), STORES.key)


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)


def test_multi_partition_upsert_uses_single_shuffle(as_if_large, written_plans):
    table = Lake.scratch(as_if_large).silver(STORES)
    for keys, updated in ((2 * [None, *KEYS], 10), ([None, *KEYS[2:]], 20), (KEYS, 5)):
        table = upsert_keys(table, keys, updated)
    assert [
        extract_plan_operators(plan).count("Exchange") for plan in written_plans
    ] == [1, 1, 1]
    assert values(table.read(), "store_name") == {("10",): 2, ("20",): 11}
    assert values(table.read({3}), STORES.key) == to_multiset((KEYS[3],))


def test_range_partition_count_scales_with_row_count(
    as_if_large, written_plans, monkeypatch
):
    monkeypatch.setattr(overlap, "_ROWS_PER_RANGE", 2)
    upsert_keys(Lake.scratch(as_if_large).silver(STORES), KEYS, 10)
    assert re.search(r"rangepartitioning\(.*, 6\)", written_plans[0])


def test_hot_key_is_deduplicated_before_shuffle(as_if_large, written_plans):
    table = upsert_keys(Lake.scratch(as_if_large).silver(STORES), KEYS + 100 * [0], 10)
    assert extract_plan_operators(written_plans[0])[:2] == [
        "WindowGroupLimit",
        "Exchange",
    ]
    assert table.read().count() == len(KEYS)
