"""Tests for the wide table's query plan: shuffle count, skew handling and parallelism."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelflake.entities import (
    EMPLOYEES,
    ENTITIES,
    ORDERS,
    RELATIONSHIPS,
)
from shelflake.plans.silver import with_processed_at
from shelflake.plans.wide import find_hot_foreign_keys, wide_rows
from shelflake.sources.feeds import read_current, read_feed
from tests.support.rows import day, make_delivery, make_feed, values


def test_each_input_is_shuffled_once_with_no_shuffle_after_fan_out(
    as_if_large, odd_feeds, capsys
):
    silver_dfs = {
        entity: with_processed_at(read_feed(as_if_large, odd_feeds, entity), day(1))
        for entity in ENTITIES
    }
    wide_rows(silver_dfs, day(1), dict.fromkeys(RELATIONSHIPS, {})).explain()
    plan = capsys.readouterr().out
    plan_above_last_join = plan.split("SortMergeJoin")[0]
    assert "Exchange" not in plan_above_last_join
    # Expected shuffles: the six inputs, then orders and lines by order ID, then order lines by store ID.
    assert plan.count("Exchange") == 6 + 2 + 1


def test_single_line_with_hot_store_key_is_split_across_tasks(as_if_large):
    rows_by_entity = {
        ORDERS: [make_delivery(ORDERS, 1, 0, store_id=1)],
        EMPLOYEES: [make_delivery(EMPLOYEES, key, 0, store_id=1) for key in range(400)],
    }
    silver_dfs = {
        e: with_processed_at(
            make_feed(as_if_large, e, *rows_by_entity.get(e, [])), day(1)
        )
        for e in ENTITIES
    }
    wide_df = wide_rows(silver_dfs, day(1), find_hot_foreign_keys(silver_dfs))
    rows_per_task = values(wide_df.select(F.spark_partition_id())).values()
    assert sum(rows_per_task) == 400
    assert max(rows_per_task) <= 250


@pytest.mark.parametrize(("order_count", "tasks"), [(1, 1), (10_000, 2), (10**12, 4)])
def test_fan_out_task_count_scales_with_order_count(
    spark, sample_feeds, order_count, tasks
):
    silver_dfs = {
        e: with_processed_at(read_current(spark, sample_feeds, e), day(1))
        for e in ENTITIES
    }
    wide_df = wide_rows(
        silver_dfs, day(1), dict.fromkeys(RELATIONSHIPS, {}), order_count
    )
    assert wide_df.select(F.spark_partition_id()).distinct().count() == tasks
