"""Tests for point-in-time audits: conflicting versions, monthly restatements and per-run changes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from shelflake.audits.reconciliation import silver_run_changes
from shelflake.audits.revisions import find_conflicting_versions, compute_restated_sales
from shelflake.entities import ORDERS, STORES
from tests.support.rows import (
    to_multiset,
    day,
    make_delivery,
    make_feed,
    values,
    write_feeds,
)

FEBRUARY_1 = 31


def test_only_edits_with_same_updated_timestamp_are_conflicts(spark):
    stores_df = make_feed(
        spark,
        STORES,
        make_delivery(STORES, 1, 5, 6, store_name="Main", city=None),
        make_delivery(STORES, 1, 5, 9, store_name="main", city=""),
        make_delivery(STORES, 2, 5, 6, city="delivered again"),
        make_delivery(STORES, 2, 5, 9, city="delivered again"),
        make_delivery(STORES, 3, 5, 6, city="properly"),
        make_delivery(STORES, 3, 8, 9, city="changed"),
        make_delivery(STORES, 4, None, 6, city="never"),
        make_delivery(STORES, 4, None, 9, city="dated"),
        *(
            make_delivery(STORES, 5, 5, loaded, country=country)
            for loaded, country in ((6, "A"), (7, None), (8, "A"))
        ),
    )
    conflicts = values(find_conflicting_versions(stores_df, STORES))
    assert conflicts == to_multiset(
        ("raw_stores", 1, day(5), day(6), day(9), "store_name,city"),
        ("raw_stores", 5, day(5), day(6), day(8), "country"),
    )


def test_month_is_restated_only_by_data_arriving_after_close(spark):
    def make_order(key, updated, loaded, amount, **overrides):
        defaults = {
            "store_id": key,
            "order_timestamp": day(2),
            "total_amount": Decimal(amount),
        }
        return make_delivery(ORDERS, key, updated, loaded, **{**defaults, **overrides})

    orders_df = make_feed(
        spark,
        ORDERS,
        *(make_order(1, 2, 3, 10), make_order(1, 4, 30, 15)),
        *(make_order(2, 2, 3, 10), make_order(2, 4, FEBRUARY_1, 15)),
        *(make_order(3, 4, 5, 10), make_order(3, 2, 40, 15)),
        *(make_order(4, 2, 3, 10), make_order(4, 70, 70, 10, is_active="N")),
        *(make_order(5, 2, 3, 10), make_order(5, 40, 40, 10, store_id=6)),
        make_order(7, 2, 40, 0),
    )
    restated_df = compute_restated_sales(orders_df)
    assert set(values(restated_df, "order_month")) == {(date(2026, 1, 1),)}
    assert values(
        restated_df, "store_id", "closing_orders", "current_orders", "restated_by"
    ) == to_multiset(
        (2, 1, 1, 5), (4, 1, 0, -10), (5, 1, 0, -10), (6, 0, 1, 10), (7, 0, 1, 0)
    )


def test_silver_run_changes_match_expected_counts(spark, tmp_path):
    first_batch = [
        make_delivery(STORES, 1, 10),
        make_delivery(STORES, 2, 20, is_active="N"),
        make_delivery(STORES, 3, 30),
    ]
    second_batch = [
        make_delivery(STORES, 1, 200, is_active=None),
        make_delivery(STORES, 2, 210),
        make_delivery(STORES, 4, 220),
    ]
    late_record = make_delivery(STORES, 3, 25, 230, is_active="N")
    changes_df = silver_run_changes(
        spark,
        write_feeds(tmp_path, {STORES: [*first_batch, *second_batch, late_record]}),
    )
    assert values(changes_df) == to_multiset(
        ("stores_t", day(181), 3, 0, 0, 0), ("stores_t", day(334), 1, 2, 1, 1)
    )
