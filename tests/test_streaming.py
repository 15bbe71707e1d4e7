"""Streaming jobs produce the same tables regardless of arrival order or point of failure."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.errors import StreamingQueryException

from shelflake.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from shelflake.operators.history import OPEN_END
from shelflake.plans.restart import SimulatedFailure, with_failure_at
from shelflake.session import scratch_dir
from shelflake.sources.feeds import feed_path
from shelflake.sources.lake import BRONZE, GOLD, QUARANTINE, SILVER, SNAPSHOTS
from shelflake.streaming.customer_history import CUSTOMER_HISTORY, customer_history_job
from shelflake.streaming.lines import (
    CHECKED_LINES,
    FAILED_LINES,
    LINE_VERSIONS,
    line_checks_job,
    line_versions_job,
)
from shelflake.streaming.orders import (
    HOURLY_SALES,
    LIVE_ORDERS,
    ORDER_LINES,
    hourly_sales_job,
    live_orders_job,
    order_lines_job,
)
from tests.support.rows import to_multiset, day, make_delivery, make_feed, values


@pytest.fixture
def deliver(spark):
    """Return a function that appends rows to a temporary inbox and runs a job to completion."""
    inbox = scratch_dir(spark, "inbox")

    def write_and_run(job, *rows):
        for entity in job.entities:
            entity_rows = [row for row in rows if next(iter(row)) == entity.key]
            make_feed(spark, entity, *entity_rows).write.mode("append").parquet(
                f"{inbox}/{entity.name}"
            )
        job.start(inbox).awaitTermination()

    return write_and_run


def with_failure_after_commit(job):
    """Return a copy of the job that fails after its table commits, before Spark checkpoints the batch."""

    def apply_then_fail(batch, batch_id):
        job.apply(batch, batch_id)
        raise SimulatedFailure(batch_id)

    return dataclasses.replace(job, apply=apply_then_fail)


def test_replayed_batch_and_stale_version_leave_orders_unchanged(lake, deliver):
    job = live_orders_job(lake)
    with pytest.raises(StreamingQueryException):
        deliver(
            with_failure_after_commit(job),
            make_delivery(ORDERS, 1, 5, order_status="Shipped"),
        )
    deliver(job, make_delivery(ORDERS, 1, 4, 9, order_status="Pending"))
    assert values(
        lake.table(SILVER, LIVE_ORDERS).read(), "order_status"
    ) == to_multiset(("Shipped",))


def test_hourly_sales_recover_after_failure_between_table_commits(lake, deliver):
    def make_order(updated_day, payment_method):
        return make_delivery(
            ORDERS,
            1,
            updated_day,
            order_timestamp=day(0.51),
            payment_method=payment_method,
            total_amount=5,
        )

    deliver(hourly_sales_job(lake), make_order(1, "Cash"))
    with pytest.raises(StreamingQueryException):
        deliver(
            hourly_sales_job(with_failure_at(lake, HOURLY_SALES)), make_order(2, "Card")
        )
    deliver(hourly_sales_job(lake))
    assert values(lake.table(GOLD, HOURLY_SALES).read()) == to_multiset(
        (day(0.5), "Card", 1, 5)
    )


def test_order_line_join_waits_for_matching_order_and_reflects_updates_to_either_side(
    lake, deliver
):
    job = order_lines_job(
        lake,
        make_feed(lake.spark, PRODUCTS, make_delivery(PRODUCTS, 1, 0, category="Toys")),
    )

    def deliver_and_read(*rows):
        deliver(job, *rows)
        return values(lake.table(GOLD, ORDER_LINES).read(), "order_status", "category")

    assert (
        deliver_and_read(make_delivery(ORDER_ITEMS, 1, 1, order_id=7, product_id=1))
        == to_multiset()
    )
    assert deliver_and_read(
        make_delivery(ORDERS, 7, 2, order_status="Pending")
    ) == to_multiset(("Pending", "Toys"))
    assert deliver_and_read(
        make_delivery(ORDERS, 7, 3, order_status="Shipped")
    ) == to_multiset(("Shipped", "Toys"))
    assert (
        deliver_and_read(make_delivery(ORDER_ITEMS, 1, 4, order_id=8, product_id=1))
        == to_multiset()
    )


def test_late_arriving_version_splits_existing_validity_period(lake, deliver):
    job = customer_history_job(lake)
    deliver(
        job,
        make_delivery(CUSTOMERS, 1, 1, city="a"),
        make_delivery(CUSTOMERS, 1, 9, city="c"),
    )
    deliver(
        job,
        make_delivery(CUSTOMERS, 1, 5, 50, city="b"),
        make_delivery(CUSTOMERS, 1, 9, 50, city="d"),
    )
    history_df = lake.table(SNAPSHOTS, CUSTOMER_HISTORY).read()
    assert values(history_df, "city", "valid_from", "valid_to") == to_multiset(
        ("a", day(1), day(5)), ("b", day(5), day(9)), ("d", day(9), OPEN_END)
    )


def test_redelivered_version_is_deduplicated_regardless_of_delay(lake, deliver):
    job = line_versions_job(lake)
    with pytest.raises(StreamingQueryException):
        deliver(with_failure_after_commit(job), make_delivery(ORDER_ITEMS, 1, 1))
    deliver(
        job,
        make_delivery(ORDER_ITEMS, 1, 1, 900),
        make_delivery(ORDER_ITEMS, 1, 1, 901, quantity=2),
    )
    assert values(lake.table(BRONZE, LINE_VERSIONS).read(), "quantity") == to_multiset(
        (None,), (2,)
    )


def test_checked_lines_are_written_exactly_once_after_failure_between_table_commits(
    lake, deliver
):
    products_df = make_feed(lake.spark, PRODUCTS, make_delivery(PRODUCTS, 1, 0))
    valid_row = make_delivery(ORDER_ITEMS, 1, 1, order_id=1, product_id=1)
    invalid_row = make_delivery(ORDER_ITEMS, 2, 1, product_id=2, line_amount=-1)
    with pytest.raises(StreamingQueryException):
        deliver(
            line_checks_job(with_failure_at(lake, FAILED_LINES), products_df),
            valid_row,
            valid_row,
            invalid_row,
        )
    deliver(line_checks_job(lake, products_df))

    assert lake.table(BRONZE, CHECKED_LINES).read().count() == 2
    (quarantined_row,) = lake.table(QUARANTINE, FAILED_LINES).read().collect()
    assert quarantined_row.reasons == [
        "null_order_id",
        "unknown_product",
        "negative_amount",
    ]


def test_small_batch_is_deduplicated_against_large_table(lake, deliver):
    job = line_versions_job(lake)
    deliver(job, *(make_delivery(ORDER_ITEMS, key, 1) for key in range(100)))
    deliver(
        job,
        make_delivery(ORDER_ITEMS, 7, 1, 5),
        make_delivery(ORDER_ITEMS, 7, 1, 6, quantity=2),
    )
    assert values(lake.table(BRONZE, LINE_VERSIONS).read(), "quantity") == {
        (None,): 100,
        (2,): 1,
    }


def test_small_batch_into_large_history_leaves_other_customers_unchanged(lake, deliver):
    job = customer_history_job(lake)
    deliver(job, *(make_delivery(CUSTOMERS, key, 1) for key in range(100)))
    deliver(job, make_delivery(CUSTOMERS, 7, 5))
    period_counts = values(
        lake.table(SNAPSHOTS, CUSTOMER_HISTORY).read(), "valid_from", "valid_to"
    )
    assert period_counts == {
        (day(1), OPEN_END): 99,
        (day(1), day(5)): 1,
        (day(5), OPEN_END): 1,
    }


def test_directory_feed_is_replayed_without_copying(lake, tmp_path, monkeypatch):
    monkeypatch.delattr("shelflake.streaming.runner.scratch_dir")
    for updated_day in (300, 1):
        orders_df = make_feed(lake.spark, ORDERS, make_delivery(ORDERS, 1, updated_day))
        orders_df.write.mode("append").parquet(feed_path(str(tmp_path), ORDERS))
    live_orders_job(lake).replay(str(tmp_path))
    assert values(
        lake.table(SILVER, LIVE_ORDERS).read(), "updated_timestamp"
    ) == to_multiset((day(300),))
