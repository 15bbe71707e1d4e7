"""Tests for the daily job's quality gates, failure recovery and CLI."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from shelflake.cli import main
from shelflake.entities import ORDER_ITEMS, ORDERS, PRODUCTS, STORES
from shelflake.plans.catalog import MODELS, select_models
from shelflake.plans.daily import RUN_LOG, DailyRun, QualityGateError
from shelflake.plans.gates import QualityGates
from shelflake.plans.quality import CHECK_LOG
from shelflake.plans.restart import SimulatedFailure, with_failure_at
from shelflake.runs import Run
from shelflake.sources.feeds import FeedSource
from shelflake.sources.lake import (
    AUDIT,
    GOLD,
    QUARANTINE,
    SILVER,
    SNAPSHOTS,
    WIDE,
    Lake,
)
from shelflake.streaming.lines import FAILED_LINES
from tests.support.rows import (
    to_multiset,
    day,
    make_delivery,
    make_feed,
    values,
    write_feeds,
)
from tests.support.shop import shop, merge_feeds


def get_last_run_statuses(lake):
    log = lake.table(AUDIT, RUN_LOG)
    entries = (
        log.read().exceptAll(log.as_of(log.version - 1).read())
        if log.version > 1
        else log.read()
    )
    return " ".join(row.status for row in entries.orderBy("stage_no").collect())


def versions(lake, *layers):
    return {
        table.name: table.version for layer in layers for table in lake.tables(layer)
    }


def test_quality_gates_block_downstream_layers_until_data_is_fixed(lake, tmp_path):
    bad_price = {PRODUCTS: [make_delivery(PRODUCTS, 1, 2, price=Decimal(-1))]}
    order_without_lines = {
        ORDERS: [make_delivery(ORDERS, 9, 4, customer_id=1, store_id=2)]
    }
    feed_dir = write_feeds(
        tmp_path, merge_feeds(shop(0), bad_price, shop(4), order_without_lines)
    )

    def run_daily(day_offset, target_lake=lake):
        DailyRun(
            target_lake, FeedSource(lake.spark, feed_dir), Run.past(day(day_offset))
        ).execute()

    run_daily(1)
    assert get_last_run_statuses(lake) == "ok ok ok ok ok ok ok ok"
    published_versions = versions(lake, WIDE, GOLD, SNAPSHOTS)

    with pytest.raises(
        QualityGateError, match="products_t.price not_negative: 1 violations"
    ):
        run_daily(3)
    assert (
        get_last_run_statuses(lake) == "ok ok ok failed skipped skipped skipped skipped"
    )
    assert versions(lake, WIDE, GOLD, SNAPSHOTS) == published_versions

    with pytest.raises(SimulatedFailure):
        run_daily(5, with_failure_at(lake, "obt_b"))
    assert get_last_run_statuses(lake) == "ok ok ok ok failed skipped skipped skipped"

    run_daily(5)
    assert get_last_run_statuses(lake) == "ok ok ok ok ok warned ok ok"
    assert lake.table(GOLD, "fact_orders").read().count() == 8
    prices = (
        lake.table(SNAPSHOTS, "dim_products_snapshot").read().where("product_id = 1")
    )
    assert values(prices, "price", "valid_from") == to_multiset(
        (1, day(0)), (1, day(4))
    )

    recovered_versions = versions(lake, SILVER, WIDE, GOLD, SNAPSHOTS)
    with pytest.raises(QualityGateError, match="stale sources: raw_customers"):
        run_daily(12)
    assert (
        get_last_run_statuses(lake)
        == "ok failed skipped skipped skipped skipped skipped skipped"
    )
    assert versions(lake, SILVER, WIDE, GOLD, SNAPSHOTS) == recovered_versions


def test_custom_gates_are_enforced_and_published_tables_track_each_run(lake, tmp_path):
    def make_order_feed(key, updated, amount):
        return {
            ORDERS: [
                make_delivery(
                    ORDERS, key, updated, store_id=2, total_amount=Decimal(amount)
                )
            ]
        }

    feeds_without_stores = {**shop(10), STORES: []}
    feed_dir = write_feeds(
        tmp_path,
        merge_feeds(
            shop(0),
            feeds_without_stores,
            make_order_feed(8, 10, 900),
            make_order_feed(9, 12, 900),
        ),
    )
    range_check = {
        "on": "orders_t.total_amount",
        "rule": "accepted_range",
        "highest": 500,
        "tolerated": 0.25,
    }
    not_null_check = {
        "on": "dim_stores.store_name",
        "rule": "not_null",
        "name": "named",
    }
    gate_config = {
        "stale_after_days": {"stores": 30},
        "checks": [range_check, not_null_check],
    }
    (tmp_path / "gates.json").write_text(json.dumps(gate_config))

    def run_daily(day_offset):
        options = [
            "--feeds",
            feed_dir,
            "--replay",
            "--publish",
            "--gates",
            str(tmp_path / "gates.json"),
        ]
        exit_code = main(
            [
                "--lake",
                lake.root,
                "--at",
                day(day_offset).isoformat(),
                "daily",
                *options,
            ]
        )
        return exit_code, *(
            lake.spark.table(name).count()
            for name in ("silver_t.orders_t", "gold.eph_orders")
        )

    assert [run_daily(day_offset) for day_offset in (1, 11, 13)] == [
        (0, 3, 3),
        (0, 4, 4),
        (1, 5, 4),
    ]
    log = (
        lake.spark.table("audit.check_log")
        .where("stage != 'freshness'")
        .orderBy("run_at", "check_name")
    )
    assert [row.status for row in log.collect()] == [
        "pass",
        "pass",
        "warn",
        "pass",
        "fail",
        "skipped",
    ]


@pytest.mark.parametrize(
    "declaration",
    [
        {"check": []},
        {"stale_after_days": {"shops": 3}},
        {"checks": [{"on": "order_t.order_id", "rule": "unique"}]},
        {"checks": [{"on": "orders_t.order_id", "rule": "uniq"}]},
        {"checks": [{"on": "orders_t.order_id", "rule": "unique", "tolerated": 5}]},
        {"checks": [{"on": "orders_t.order_id", "rule": "unique"}] * 2},
    ],
)
def test_rejects_invalid_gate_config(declaration):
    with pytest.raises(ValueError):
        QualityGates.declared(declaration)


def test_models_are_selected_by_layer_tag_or_name():
    def select_names(**selection):
        return {model.name for model in select_models(**selection)}

    assert len(MODELS) == 18
    assert select_names(tags=["dim"]) == {
        "dim_customers",
        "dim_stores",
        "dim_products",
        "dim_employees",
    }
    assert select_names(layers=[WIDE], tags=["fct"]) == {"obt_b", "fact_order_items"}
    assert "fact_orders_clean" in select_names(
        names=["fact_orders_clean"]
    ) - select_names(layers=[GOLD])
    with pytest.raises(ValueError, match="no table is selected by dims"):
        select_models(tags=["dims"])


@pytest.fixture(scope="module")
def shop_lake(spark, tmp_path_factory):
    lake = Lake.scratch(spark)
    feed_dir = write_feeds(tmp_path_factory.mktemp("shop"), shop(0))
    assert (
        main(["--lake", lake.root, "--at", "2026-01-02", "daily", "--feeds", feed_dir])
        == 0
    )
    return lake


class TestCommandLine:
    @pytest.fixture
    def command(self, shop_lake, capsys):
        def run(*args):
            assert main(["--lake", shop_lake.root, "--at", "2026-01-03", *args]) == 0
            return capsys.readouterr().out.replace(" ", "")

        return run

    def test_failed_run_exits_with_code_1(self, lake, empty_feeds):
        assert main(["--lake", lake.root, "daily", "--feeds", empty_feeds]) == 1

    def test_lists_tables_with_row_counts(self, command):
        assert "|silver_b|obt_b|7|2026-01-0200:00:00|" in command("tables")

    def test_sql_reads_every_layer(self, command):
        active_orders = 'orders_t WHERE is_active = "Y"'
        tables = ["orders", active_orders, "obt_b", "eph_orders", "dim_stores_snapshot"]
        count_subqueries = ", ".join(
            f"(SELECT count(*) FROM {table})" for table in tables
        )
        assert "|3|3|7|3|2|" in command("sql", f"SELECT {count_subqueries}")

    def test_published_table_names_are_qualified_by_layer(self, command):
        query = (
            "SELECT count(*) FROM silver_b.obt_b JOIN gold.dim_stores USING (store_id)"
        )
        assert "|7|" in command("sql", "--publish", query)

    def test_reports_are_listed_and_run_on_bronze(self, command, spark, tmp_path):
        assert "\nitems_per_order:" in command("report")
        output_path = str(tmp_path / "items")
        command("report", "items_per_order", "--output", output_path)
        assert values(spark.read.parquet(output_path)) == to_multiset(
            (1, 4, 2), (2, 2, 1), (3, 1, 1)
        )

    def test_stream_validates_order_lines_against_silver_products(
        self, command, shop_lake, tmp_path
    ):
        lines = [
            make_delivery(ORDER_ITEMS, key, 1, order_id=1, product_id=key)
            for key in (2, 3)
        ]
        make_feed(shop_lake.spark, ORDER_ITEMS, *lines).write.parquet(
            str(tmp_path / ORDER_ITEMS.name)
        )
        command("stream", "line-checks", str(tmp_path))
        assert values(
            shop_lake.table(QUARANTINE, FAILED_LINES).read(), "product_id"
        ) == to_multiset((3,))

    def test_checks_run_standalone(self, command, shop_lake):
        command("check", GOLD)
        check_results = (
            shop_lake.table(AUDIT, CHECK_LOG).read().where("run_at = '2026-01-03'")
        )
        assert values(check_results, "status") == {("pass",): 15}

    def test_repair_and_refresh_are_noops_on_consistent_lake(self, command, shop_lake):
        versions_before = versions(shop_lake, SILVER, WIDE)
        command("repair", "orders")
        command("refresh-wide")
        assert versions(shop_lake, SILVER, WIDE) == versions_before
