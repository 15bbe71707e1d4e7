"""Tests that bucketed joins produce the same wide table and shuffle each input's columns separately."""

from __future__ import annotations

import re

import pytest

from shelflake.entities import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RELATIONSHIPS,
    STORES,
)
from shelflake.operators.parts import FIRST_PARTITION_IDS
from shelflake.plans.silver import with_processed_at
from shelflake.plans.wide import bucketed_join_settings, wide_order_table, wide_rows
from shelflake.sources.tables import PARTITION_COLUMN
from tests.support.plans import get_formatted_plan
from tests.support.rows import day, make_delivery, make_feed, values, write_feeds
from tests.support.shop import shop, merge_feeds

NO_HOT_KEYS = dict.fromkeys(RELATIONSHIPS, {})


def assert_inputs_shuffled_separately(plan):
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    marker_columns = ("order_status", "quantity", "salary", "store_name")
    assert (
        max(
            sum(marker in columns for marker in marker_columns)
            for columns in shuffle_inputs
        )
        == 1
    )


@pytest.mark.parametrize("busy_stores", [{}, {1: 4, None: 4}])
def test_bucketed_join_matches_plain_join_with_missing_stores_and_duplicate_orders(
    as_if_large, busy_stores
):
    order_store_pairs = [
        (1, 1),
        (1, 2),
        (4, None),
        (4, 0),
        (5, 99),
        (None, 1),
        (FIRST_PARTITION_IDS, 1),
    ]
    edge_cases = {
        STORES: [make_delivery(STORES, key, 0, store_name="Odd") for key in (0, None)],
        EMPLOYEES: [
            make_delivery(EMPLOYEES, key, 0, store_id=store_id)
            for key, store_id in [(8, 0), (9, None)]
        ],
        ORDERS: [
            make_delivery(ORDERS, key, 0, store_id=store_id)
            for key, store_id in order_store_pairs
        ],
        ORDER_ITEMS: [
            make_delivery(ORDER_ITEMS, 9, 0, order_id=key)
            for key in (4, 77, None, FIRST_PARTITION_IDS)
        ],
    }
    feeds = merge_feeds(shop(0), edge_cases)
    silver = {
        e: with_processed_at(make_feed(as_if_large, e, *feeds[e]), day(1))
        for e in ENTITIES
    }
    expected = values(wide_rows(silver, day(1), NO_HOT_KEYS))
    with bucketed_join_settings(as_if_large):
        wide_df = wide_rows(
            silver,
            day(1),
            {**NO_HOT_KEYS, (ORDERS, STORES): busy_stores},
            300_000,
            {0, 1},
        )
        assert_inputs_shuffled_separately(get_formatted_plan(wide_df))
        assert wide_df.rdd.getNumPartitions() == 6
        assert values(wide_df.drop(PARTITION_COLUMN)) == expected


def test_wide_order_table_uses_bucketed_join(as_if_large, tmp_path, written_plans):
    assert wide_order_table(as_if_large, write_feeds(tmp_path, shop(0))).count() == 7
    assert_inputs_shuffled_separately(written_plans[-1])


@pytest.mark.parametrize("popular", [{}, {1: 4, 99: 2, None: 4}])
def test_customer_and_product_columns_are_not_shuffled_with_orders_and_lines(
    as_if_large, popular
):
    key_pairs = list(zip(range(-100, 400, 50), 2 * [1, 2, 0, 99, None], strict=True))
    edge_cases = {
        CUSTOMERS: [
            make_delivery(CUSTOMERS, key, 0, city="Odd") for key in (0, 2, None)
        ],
        PRODUCTS: [
            make_delivery(PRODUCTS, key, 0, brand="Odd") for key in (0, 2, None)
        ],
        ORDERS: [
            make_delivery(ORDERS, key, 0, store_id=key % 3, customer_id=foreign_key)
            for key, foreign_key in key_pairs
        ],
        ORDER_ITEMS: [
            make_delivery(ORDER_ITEMS, key, 0, order_id=key, product_id=foreign_key)
            for key, foreign_key in 2 * key_pairs
        ],
    }
    feeds = merge_feeds(shop(0), edge_cases)
    silver = {
        e: with_processed_at(make_feed(as_if_large, e, *feeds[e]), day(1))
        for e in ENTITIES
    }
    expected = values(wide_rows(silver, day(1), NO_HOT_KEYS))
    hot_keys = {
        **NO_HOT_KEYS,
        (ORDERS, CUSTOMERS): popular,
        (ORDER_ITEMS, PRODUCTS): popular,
    }
    with bucketed_join_settings(as_if_large):
        wide_df = wide_rows(silver, day(1), hot_keys, 300_000, in_lanes=True)
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_formatted_plan(wide_df)
        )
        for parent_column, child_column in (
            ("customer_city", "order_status"),
            ("brand", "quantity"),
        ):
            assert {
                child_column in columns
                for columns in shuffle_inputs
                if parent_column in columns
            } == {False}
        assert values(wide_df) == expected
