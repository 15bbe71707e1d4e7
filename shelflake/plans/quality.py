"""Data quality checks for each layer, and the audit log of their outcomes."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.entities import (
    DIMENSIONS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from shelflake.operators.checks import (
    Check,
    QueryCheck,
    RowCheck,
    Severity,
    accepted_range,
    build_check_report,
    holds,
    not_null,
    relationships,
    unbroken_periods,
    unique,
)
from shelflake.operators.frames import from_records
from shelflake.operators.versions import repeated
from shelflake.plans.catalog import Build, select_models
from shelflake.plans.gold import FACT_KEYS, LINE_FACTS
from shelflake.plans.silver import SilverPolicy
from shelflake.plans.snapshots import replay_snapshot
from shelflake.plans.wide import (
    FACT_INPUTS,
    WIDE_KEY,
    WIDE_TABLE,
    build_wide_rows_from_feeds,
)
from shelflake.runs import YEAR_END, YEAR_RUNS
from shelflake.session import run_concurrently, materialize
from shelflake.sources.feeds import find_lake, read_current
from shelflake.sources.lake import AUDIT, BRONZE, GOLD, SILVER, SNAPSHOTS, WIDE, Lake

logger = logging.getLogger(__name__)

CHECK_LOG = "check_log"
_CHECK_LOG_SCHEMA = (
    "run_at timestamp_ntz, table_name string, column_name string, check_name string, severity string, "
    "rows_checked bigint, violations bigint, status string, stage string"
)

# The check log's `stage` value for each layer.
CHECK_STAGES = {
    BRONZE: "bronze",
    SILVER: "silver",
    WIDE: "wide",
    GOLD: "gold",
    SNAPSHOTS: "snapshots",
}

# A check log entry without its run timestamp.
CheckOutcome = Mapping[str, Any]

UNIQUE_ORDERS_CHECK = unique(ORDERS.silver_name, ORDERS.key)
SILVER_CHECKS = (
    not_null(ORDERS.silver_name, ORDERS.key),
    UNIQUE_ORDERS_CHECK,
    holds(PRODUCTS.silver_name, "price", "not_negative", "price >= 0"),
)

WIDE_KEYS_NOT_NULL_CHECK = RowCheck(
    WIDE_TABLE,
    "keys",
    "not_null",
    failing=" OR ".join(f"{key} IS NULL" for key in FACT_KEYS),
    severity=Severity.WARN,
)
WIDE_CHECKS = (
    WIDE_KEYS_NOT_NULL_CHECK,
    # The wide table duplicates employees by design, so this check is report-only.
    QueryCheck(
        WIDE_TABLE,
        EMPLOYEES.key,
        "unique",
        violations=lambda tables: repeated(tables[WIDE_TABLE], EMPLOYEES.key),
        severity=Severity.REPORT,
    ),
)

# Gold publishes source data quality issues as is, so its checks are report-only and never fail a run.
GOLD_CHECKS = tuple(
    dataclasses.replace(check, severity=Severity.REPORT)
    for check in (
        *(
            rule(e.dimension_name, e.key)
            for e in DIMENSIONS
            for rule in (unique, not_null)
        ),
        not_null(EMPLOYEES.dimension_name, "store_id"),
        unique(LINE_FACTS, ORDER_ITEMS.key),
        *(
            not_null(LINE_FACTS, entity.key)
            for entity in (ORDER_ITEMS, ORDERS, PRODUCTS)
        ),
        relationships(LINE_FACTS, PRODUCTS.key, to=PRODUCTS.dimension_name),
        accepted_range(LINE_FACTS, "line_amount", lowest=0),
    )
)

# History can't be rebuilt from silver, so check it after restoring or editing a snapshot.
SNAPSHOT_CHECKS = tuple(
    check
    for entity in DIMENSIONS
    for check in (
        unbroken_periods(entity.snapshot_name, entity.key),
        holds(entity.snapshot_name, "valid_to", "after_start", "valid_to > valid_from"),
        dataclasses.replace(
            not_null(entity.snapshot_name, "valid_from"), severity=Severity.WARN
        ),
    )
)

LAYER_CHECKS = {
    SILVER: SILVER_CHECKS,
    WIDE: WIDE_CHECKS,
    GOLD: GOLD_CHECKS,
    SNAPSHOTS: SNAPSHOT_CHECKS,
}


class _LazyTables(dict[str, DataFrame]):
    """A mapping of lake table names to DataFrames, loaded on first access."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._lake.named(name).read())


def evaluate_checks(
    lake: Lake, layer: str, checks: Sequence[Check]
) -> list[CheckOutcome]:
    """Evaluate a layer's checks against the stored tables. Checks may reference tables in other layers."""
    report_rows = (
        build_check_report(checks, _LazyTables(lake)).collect() if checks else []
    )
    return [{**row.asDict(), "stage": CHECK_STAGES[layer]} for row in report_rows]


def skipped_outcomes(layer: str, checks: Sequence[Check]) -> list[CheckOutcome]:
    """Return a "skipped" outcome for each check that a run didn't reach."""
    common_fields = {"stage": CHECK_STAGES[layer], "status": "skipped"}
    return [
        dict(
            common_fields,
            table_name=c.table,
            column_name=c.column,
            check_name=c.name,
            severity=c.severity.value,
        )
        for c in checks
    ]


def log_outcomes(
    lake: Lake, run_at: datetime, outcomes: Iterable[CheckOutcome]
) -> None:
    entries = ({**outcome, "run_at": run_at} for outcome in outcomes)
    lake.table(AUDIT, CHECK_LOG).append(
        from_records(lake.spark, entries, _CHECK_LOG_SCHEMA)
    )


def run_checks(
    lake: Lake, layer: str, run_at: datetime, checks: Sequence[Check] | None = None
) -> list[CheckOutcome]:
    """Run the given checks, or the layer's defaults if None, and log the outcomes."""
    outcomes = evaluate_checks(
        lake, layer, LAYER_CHECKS[layer] if checks is None else checks
    )
    log_outcomes(lake, run_at, outcomes)
    return outcomes


def describe_failures(outcomes: Iterable[CheckOutcome], severity: Severity) -> str:
    """Return a one-line summary of failed checks with the given severity, or "" if there are none.

    An error within its tolerance counts as a warning.
    """

    def get_effective_severity(outcome: CheckOutcome) -> Severity:
        configured = Severity(outcome["severity"])
        return (
            Severity.WARN
            if (configured, outcome["status"]) == (Severity.ERROR, "warn")
            else configured
        )

    return "; ".join(
        "{table_name}.{column_name} {check_name}: {violations} violations".format_map(
            outcome
        )
        for outcome in outcomes
        if outcome["violations"] and get_effective_severity(outcome) is severity
    )


def silver_check_gate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return silver check outcomes for each of the year's runs, and whether downstream layers may be built."""
    lake = Lake.scratch(spark)
    checked_models = select_models(names={check.table for check in SILVER_CHECKS})
    for run in YEAR_RUNS:
        Build.from_feeds(lake, feed_dir, run).run(checked_models)
        run_checks(lake, SILVER, run.at)
    return (
        lake.table(AUDIT, CHECK_LOG)
        .read()
        .select(
            "run_at",
            F.concat_ws("_", "column_name", "check_name").alias("check_name"),
            "rows_checked",
            "violations",
            (F.max("violations").over(Window.partitionBy("run_at")) == 0).alias(
                "gate_open"
            ),
        )
    )


def silver_orders_plain_first_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build silver orders without deduplicating the initial load; only later upserts remove duplicates.

    The check log records how many keys are still duplicated after the last run.
    """
    lake = Lake.scratch(spark)
    policy = SilverPolicy(merge_first_load=False)
    for run in YEAR_RUNS:
        build = Build.from_feeds(lake, feed_dir, run, policy=policy)
        build.run(select_models(names=[ORDERS.silver_name]))
    run_checks(lake, SILVER, YEAR_END.at, [UNIQUE_ORDERS_CHECK])
    return lake.silver(ORDERS).read()


def wide_null_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store and return the key columns of wide rows with a null key, logging a warning instead of failing."""
    wide_df = build_wide_rows_from_feeds(spark, feed_dir, YEAR_END.at, FACT_INPUTS)
    violations_df = WIDE_KEYS_NOT_NULL_CHECK.violations({WIDE_TABLE: wide_df})
    violations_df = violations_df.select(
        *WIDE_KEY, "store_id", "customer_id", "product_id"
    )
    audit_df = (
        Lake.scratch(spark).table(AUDIT, "wide_null_keys").replace(violations_df).read()
    )
    if violation_count := audit_df.count():
        logger.warning("%s has %d rows with a missing key", WIDE_TABLE, violation_count)
    return audit_df


def gold_check_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the outcome of every gold check on the year-end dimensions and line facts.

    Those tables hold the latest record per key. The checked columns are materialized once for all checks.
    """
    entities = {
        LINE_FACTS: ORDER_ITEMS,
        **{entity.dimension_name: entity for entity in DIMENSIONS},
    }

    def materialize_checked_columns(table_name: str) -> DataFrame:
        columns = dict.fromkeys(
            check.column for check in GOLD_CHECKS if check.table == table_name
        )
        return materialize(
            read_current(spark, feed_dir, entities[table_name]).select(*columns),
            table_name,
        )

    gold_dfs = dict(
        zip(
            entities,
            run_concurrently(spark, materialize_checked_columns, entities),
            strict=True,
        )
    )
    return build_check_report(GOLD_CHECKS, gold_dfs).drop("severity", "rows_checked")


def snapshot_check_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whether the stored snapshots are safe to join by time: no gaps, overlaps or undated starts.

    A lake's own snapshots are checked. For a folder of feeds, the year's runs first write them.
    """
    lake = find_lake(spark, feed_dir)

    def load_snapshot(entity: Entity) -> tuple[str, DataFrame]:
        snapshot_df = (
            lake.snapshot(entity).read()
            if lake
            else replay_snapshot(spark, feed_dir, entity)
        )
        return entity.snapshot_name, snapshot_df

    return build_check_report(
        SNAPSHOT_CHECKS, dict(run_concurrently(spark, load_snapshot, DIMENSIONS))
    ).drop("severity")
