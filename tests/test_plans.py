"""Tests for query plan scalability: predicate pushdown, column pruning and pre-shuffle group limits."""

from __future__ import annotations

import re

from shelflake.analytics.sales import top_products_per_category
from shelflake.audits.wide_grain import items_per_order
from shelflake.entities import ORDERS, UPDATED_COL
from shelflake.plans.gold import fact_orders
from shelflake.plans.quality import gold_check_report
from shelflake.plans.silver import update_silver
from shelflake.runs import YEAR_RUNS
from shelflake.sources.feeds import read_current, read_feed
from tests.support.plans import get_formatted_plan


def test_silver_cursor_filter_is_pushed_down(lake, sample_feeds, written_plans):
    orders_df = read_feed(lake.spark, sample_feeds, ORDERS)
    for run in YEAR_RUNS[:2]:
        update_silver(lake, ORDERS, orders_df.where(run.sees()), run.at)
    assert [f"GreaterThan({UPDATED_COL},2026-" in plan for plan in written_plans] == [
        False,
        True,
    ]


def test_read_current_deduplicates_before_and_after_shuffle(spark, sample_feeds):
    plan = get_formatted_plan(read_current(spark, sample_feeds, ORDERS))
    operators = re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_items_per_order_reads_only_id_and_timestamp_columns(spark, sample_feeds):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_formatted_plan(items_per_order(spark, sample_feeds)),
    )
    assert [len(schema.split(",")) for schema in schemas] == [4, 4, 4]


def test_top_n_ranking_uses_partial_window_group_limit(spark, sample_feeds):
    assert "row_number(), 10, Partial" in get_formatted_plan(
        top_products_per_category(spark, sample_feeds)
    )


def test_fact_orders_does_not_scan_stores(spark, odd_feeds, written_plans):
    fact_orders(spark, odd_feeds)
    assert "raw_employees" in written_plans[0] and "raw_stores" not in written_plans[0]


def test_gold_checks_read_materialized_columns_without_repeating_deduplication(
    spark, odd_feeds
):
    plan = get_formatted_plan(gold_check_report(spark, odd_feeds))
    assert "Window" not in plan and "raw_" not in plan
