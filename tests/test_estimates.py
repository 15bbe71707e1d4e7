"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest

from shelflake.analytics.sketches import (
    approx_distinct_customers,
    approx_dominant_ids,
    approx_order_value_quantiles,
)
from shelflake.sql import with_current
from tests.support.compare import connect_duckdb


@pytest.fixture(params=["odd_feeds", "empty_feeds", "full_year_feeds"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(feed_dir, query):
    with connect_duckdb(feed_dir) as conn:
        return conn.sql(f"{with_current()} {query}").fetchall()


def test_approx_distinct_customers_within_tolerance(spark, feed_dir):
    reference_rows = run_reference_sql(
        feed_dir,
        """SELECT store_id, date_trunc('month', order_timestamp)::DATE AS month,
            count(DISTINCT customer_id)
        FROM orders_t
        WHERE is_active = 'Y' AND COLUMNS('customer_id|store_id|order_timestamp') IS NOT NULL
        GROUP BY CUBE (store_id, month) HAVING count(*) > 0""",
    )
    exact_counts = {(store, month): count for store, month, count in reference_rows}
    actual = approx_distinct_customers(spark, feed_dir).collect()
    assert len(actual) == len(exact_counts)
    for store, month, estimate in actual:
        assert estimate == pytest.approx(exact_counts[store, month], rel=0.03, abs=1)


def test_approx_order_value_quantiles_within_tolerance(spark, feed_dir):
    reference_rows = run_reference_sql(
        feed_dir,
        """SELECT date_trunc('month', order_timestamp)::DATE, payment_method, list(total_amount)
        FROM orders_t WHERE is_active = 'Y' AND COLUMNS('total_amount|order_timestamp') IS NOT NULL
        GROUP BY ALL""",
    )
    amounts_by_group = {
        (month, method): amounts for month, method, amounts in reference_rows
    }
    actual = approx_order_value_quantiles(spark, feed_dir).collect()
    assert len(actual) == len(amounts_by_group)
    for row in actual:
        amounts = amounts_by_group[row.order_month, row.payment_method]
        assert row.order_count == len(amounts)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts) / len(amounts)
                <= quantile + 0.005
            )
            assert (
                sum(amount <= value for amount in amounts) / len(amounts)
                >= quantile - 0.005
            )


def test_approx_dominant_ids_within_tolerance(spark, feed_dir):
    actual = approx_dominant_ids(spark, feed_dir).collect()
    feed_by_column = {
        "customer_id": "raw_orders",
        "store_id": "raw_orders",
        "product_id": "raw_order_items",
    }
    for column, feed in feed_by_column.items():
        exact_counts = dict(
            run_reference_sql(
                feed_dir, f"SELECT {column}, count({column}) FROM {feed} GROUP BY ALL"
            )
        )
        total = sum(exact_counts.values())
        heavy_hitters = {
            row.id_value: row for row in actual if row.column_name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= total * 0.01
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert exact_counts[value] >= total * 0.005
            assert row.total_rows == total
            assert abs(row.approx_rows - exact_counts[value]) <= total * 0.002
