"""Gold deduplicates by ID only when the silver table may contain duplicates."""

from __future__ import annotations

from shelflake.entities import ORDERS, STORES
from shelflake.operators.upsert import has_unique_ids, upsert
from shelflake.plans.catalog import Build, select_models
from shelflake.plans.gold import ORDER_ATTRIBUTES
from shelflake.plans.silver import SilverPolicy
from shelflake.runs import Run
from shelflake.sources.lake import GOLD, SILVER, WIDE
from tests.support.rows import (
    to_multiset,
    day,
    make_delivery,
    make_feed,
    values,
    write_feeds,
)
from tests.support.shop import shop, merge_feeds


def capture_gold_plans(lake, directory, written_plans, policy):
    feed_dir = write_feeds(directory, merge_feeds(shop(0), shop(0)))
    build = Build.from_feeds(lake, feed_dir, Run(day(1)), policy=policy)
    build.run(select_models([SILVER, WIDE]))
    written_plans.clear()
    build.run(select_models([GOLD]))
    assert values(lake.named(STORES.dimension_name).read(), STORES.key) == to_multiset(
        (1,), (2,)
    )
    assert values(lake.named(ORDER_ATTRIBUTES).read(), ORDERS.key) == to_multiset(
        (1,), (2,), (3,)
    )
    return written_plans


def test_gold_is_built_from_merged_silver_without_shuffle(
    lake, tmp_path, written_plans
):
    plans = capture_gold_plans(lake, tmp_path, written_plans, SilverPolicy())
    assert ["Exchange" in plan for plan in plans] == 7 * [False]


def test_gold_deduplicates_unmerged_first_load(lake, tmp_path, written_plans):
    plans = capture_gold_plans(
        lake, tmp_path, written_plans, SilverPolicy(merge_first_load=False)
    )
    assert sum("Exchange" in plan for plan in plans) == 5


def test_non_upsert_write_invalidates_id_uniqueness_until_full_refresh(lake):
    stores_df = make_feed(lake.spark, STORES, make_delivery(STORES, 1, 0))
    merged = upsert(
        upsert(lake.silver(STORES), stores_df, STORES.key), stores_df, STORES.key
    )
    appended = merged.append(merged.read_with_parts())
    merged_again = upsert(appended, stores_df, STORES.key)
    refreshed = upsert(merged_again.emptied(), stores_df, STORES.key)
    tables = (merged, appended, merged_again, refreshed.newest())
    assert [has_unique_ids(table, STORES.key) for table in tables] == [
        True,
        False,
        False,
        True,
    ]
    assert not has_unique_ids(merged, "city")
