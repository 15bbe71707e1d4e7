"""Tests for lake audits, which read persisted tables to detect stale or corrupt data."""

from __future__ import annotations

import pytest

from shelflake.analytics.history import (
    active_customer_versions,
    customers_with_many_versions,
)
from shelflake.audits.lateness import cursor_missed_orders, snapshot_lost_versions
from shelflake.audits.reconciliation import (
    layer_count_reconciliation,
    silver_run_changes,
)
from shelflake.audits.stored import audit_lake, stored_lake_audit
from shelflake.plans.quality import snapshot_check_report
from tests.support.rows import values


def test_audit_reports_missing_tables_as_empty(lake):
    assert values(audit_lake(lake).drop("table_name")) == {(0, 0, 0, 0, 0): 18}
