"""Tests that each data quality check flags exactly the expected rows."""

from __future__ import annotations

import dataclasses
from datetime import date, timedelta

import pytest

from shelflake.audits.sources import source_constraint_report, detect_volume_anomalies
from shelflake.entities import STORES
from shelflake.operators.checks import (
    accepted_range,
    accepted_values,
    build_check_report,
    holds,
    max_length,
    not_null,
    relationships,
    unbroken_periods,
    unique,
)
from shelflake.operators.history import OPEN_END
from shelflake.plans.freshness import FreshnessLimits
from tests.support.rows import (
    to_multiset,
    day,
    make_delivery,
    make_dataframe,
    values,
    write_feeds,
)


def test_every_check_counts_its_own_violations(spark):
    child_rows = [
        (1, 1, 0, "Y"),
        (1, 7, -1, "it's"),
        (1, 7, None, "y"),
        (None, None, 5, None),
        (None, 1, 6, "\\"),
    ]
    tables = {
        "child": make_dataframe(
            spark, "id int, parent_id int, amount int, flag string", child_rows
        ),
        "parent": make_dataframe(spark, "id int", [(1,), (1,), (None,)]),
        "empty": make_dataframe(spark, "id int", []),
    }
    checks = [
        not_null("child", "id"),
        unique("child", "id"),
        relationships("child", "parent_id", to="parent", key="id"),
        accepted_range("child", "amount", lowest=0, highest=5),
        holds("child", "amount", "small", "amount < 100"),
        accepted_values("child", "flag", ["Y", "it's", "\\"]),
        max_length("child", "flag", 1),
        unique("empty", "id"),
    ]
    report = build_check_report(checks, tables)
    assert values(
        report, "table_name", "check_name", "rows_checked", "violations", "status"
    ) == to_multiset(
        ("child", "not_null", 5, 2, "fail"),
        ("child", "unique", 5, 1, "fail"),
        ("child", "relationships", 5, 2, "fail"),
        ("child", "accepted_range", 5, 2, "fail"),
        ("child", "small", 5, 0, "pass"),
        ("child", "accepted_values", 5, 1, "fail"),
        ("child", "max_length", 5, 1, "fail"),
        ("empty", "unique", 0, 0, "pass"),
    )


def test_detects_invalid_scd2_intervals(spark):
    day1, day2, day3 = map(day, (1, 2, 3))
    valid = {
        "single": [(day1, OPEN_END)],
        "undated start": [(None, day1), (day1, day2), (day2, OPEN_END)],
    }
    invalid = {
        "gap": [(day1, day2), (day3, OPEN_END)],
        "overlap": [(day1, day3), (day2, OPEN_END)],
        "never open": [(day1, day2)],
        "twice open": [(day1, OPEN_END), (day2, OPEN_END)],
        "repeated": [(day1, day2), (day1, day2), (day2, OPEN_END)],
        "no end": [(day1, None)],
    }
    rows = [
        (name, *period)
        for name, periods in (valid | invalid).items()
        for period in periods
    ]
    history_df = make_dataframe(
        spark, "id string, valid_from timestamp_ntz, valid_to timestamp_ntz", rows
    )
    violations_df = unbroken_periods("history", "id").violations(
        {"history": history_df}
    )
    assert values(violations_df, "id") == to_multiset(*((name,) for name in invalid))


def test_accepted_range_requires_at_least_one_bound():
    with pytest.raises(ValueError, match="at least one bound"):
        accepted_range("t", "c")


def test_freshness_thresholds_are_inclusive(spark):
    loads = [
        ("early", day(11)),
        ("day", day(9)),
        ("week", day(3)),
        ("over", day(2.99)),
        ("never", None),
    ]
    last_loads_df = make_dataframe(
        spark, "table_name string, last_loaded_at timestamp_ntz", loads
    )
    assert values(
        FreshnessLimits().rate(last_loads_df, [day(10)]), "table_name", "status"
    ) == to_multiset(
        ("early", "pass"),
        ("day", "pass"),
        ("week", "warn"),
        ("over", "error"),
        ("never", "error"),
    )


def test_volume_anomalies_use_same_weekday_baseline(spark):
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(42)]
    baseline = {
        load_date: 100 if load_date.weekday() == 5 else 20 for load_date in days
    }
    loads = {"a": {**baseline, days[35]: 60}, "b": {**baseline, days[41]: 0}}
    rows = [
        (name, load_date)
        for name in loads
        for load_date, count in loads[name].items()
        for _ in range(count)
    ]
    anomalies_df = detect_volume_anomalies(
        make_dataframe(spark, "table_name string, load_date date", rows)
    )
    assert values(anomalies_df) == to_multiset(
        ("a", days[35], 60, 20, "more"), ("b", days[41], 0, 20, "fewer")
    )


def test_initial_backfill_does_not_skew_volume_baseline(spark):
    counts = {
        date(2026, 1, 1) + timedelta(days=offset): 20 if offset else 5000
        for offset in range(35)
    }
    rows = [
        ("a", load_date) for load_date, count in counts.items() for _ in range(count)
    ]
    assert (
        detect_volume_anomalies(
            make_dataframe(spark, "table_name string, load_date date", rows)
        ).collect()
        == []
    )


def test_violation_tolerance_is_inclusive(spark):
    checks = [
        dataclasses.replace(
            holds("t", "id", str(min_id), f"id >= {min_id}"), tolerated=0.29
        )
        for min_id in (0, 29, 30)
    ]
    report = build_check_report(checks, {"t": spark.range(100)})
    assert values(report, "violations", "status") == to_multiset(
        (0, "pass"), (29, "warn"), (30, "fail")
    )


def test_reports_source_constraint_violations(spark, tmp_path):
    flag_rows = [
        make_delivery(STORES, key, 1, is_active=flag)
        for key, flag in enumerate(["Y", "N", "y", None])
    ]
    invalid_rows = [
        make_delivery(STORES, 5, 1, city="x" * 101, country="x" * 100),
        make_delivery(STORES, 6, 2, 1),
        make_delivery(STORES, 7, 1, created_timestamp=day(2)),
    ]
    report = source_constraint_report(
        spark, write_feeds(tmp_path, {STORES: flag_rows + invalid_rows})
    )
    assert values(
        report.where("status = 'fail'"), "column_name", "check_name", "violations"
    ) == to_multiset(
        ("is_active", "accepted_values", 2),
        ("city", "max_length", 1),
        ("updated_timestamp", "not_after_delivery", 1),
        ("updated_timestamp", "not_before_creation", 1),
    )
