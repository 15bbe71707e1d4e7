"""Data quality checks. Each check defines its violations and passes if there are none.

A check warns instead of failing if its violations are at most the `tolerated` fraction of the
table's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.rows import sum_or_zero
from shelflake.functions.times import moment
from shelflake.operators.frames import union_all
from shelflake.operators.history import OPEN_END
from shelflake.operators.versions import repeated

Tables = Mapping[str, DataFrame]


class Severity(Enum):
    """How a run handles violations: abort, continue with a warning, or only log them."""

    ERROR = "error"
    WARN = "warn"
    REPORT = "report"


@dataclass(frozen=True)
class RowCheck:
    """A check that counts each row matching the SQL condition `failing` as a violation."""

    table: str
    column: str
    name: str
    failing: str
    severity: Severity = Severity.ERROR
    tolerated: float = 0

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].where(self.failing)


@dataclass(frozen=True)
class QueryCheck:
    """A check that counts each row of a query as a violation, optionally weighted by the `weight` column."""

    table: str
    column: str
    name: str
    violations: Callable[[Tables], DataFrame]
    severity: Severity = Severity.ERROR
    weight: str | None = None
    tolerated: float = 0


Check = RowCheck | QueryCheck


def not_null(table: str, column: str) -> RowCheck:
    """Check that the column contains no nulls."""
    return RowCheck(table, column, "not_null", f"{column} IS NULL")


def holds(table: str, column: str, name: str, condition: str) -> RowCheck:
    """Check that every row satisfies the SQL condition. Rows where it evaluates to null pass."""
    return RowCheck(table, column, name, f"NOT ({condition})")


def accepted_range(
    table: str,
    column: str,
    *,
    lowest: float | None = None,
    highest: float | None = None,
) -> RowCheck:
    """Check that every value is within the inclusive bounds. Nulls pass."""
    bounds = ((">=", lowest), ("<=", highest))
    conditions = [f"{column} {op} {bound}" for op, bound in bounds if bound is not None]
    if not conditions:
        raise ValueError("a range needs at least one bound")
    return holds(table, column, "accepted_range", " AND ".join(conditions))


def accepted_values(table: str, column: str, values: Sequence[str]) -> RowCheck:
    """Check that every value exactly matches one of the given strings. Nulls pass."""
    quoted = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return holds(table, column, "accepted_values", f"{column} IN ({', '.join(quoted)})")


def max_length(table: str, column: str, characters: int) -> RowCheck:
    """Check that no string is longer than `characters`. Nulls pass."""
    return holds(table, column, "max_length", f"length({column}) <= {characters}")


def unique(table: str, column: str, *, count_rows: bool = False) -> QueryCheck:
    """Check that the column has no duplicates. Nulls pass.

    Each duplicated value counts as one violation, or as one per row if `count_rows` is set.
    """

    def find_duplicates(tables: Tables) -> DataFrame:
        return repeated(tables[table].select(column).dropna(), column)

    return QueryCheck(
        table,
        column,
        "unique",
        find_duplicates,
        weight="row_count" if count_rows else None,
    )


def relationships(
    table: str, column: str, *, to: str, key: str | None = None
) -> QueryCheck:
    """Check referential integrity: every value must exist in column `key` of table `to`. Nulls pass.

    Each orphaned row is a violation. Rows are aggregated by value before the join, so a hot key is
    joined only once.
    """

    def find_orphans(tables: Tables) -> DataFrame:
        foreign_keys = tables[table].select(column).dropna()
        key_counts = foreign_keys.groupBy(column).agg(F.count("*").alias("row_count"))
        parent_keys = tables[to].select(F.col(key or column).alias(column)).distinct()
        return key_counts.join(parent_keys, column, "left_anti")

    return QueryCheck(table, column, "relationships", find_orphans, weight="row_count")


def unbroken_periods(table: str, key: str) -> QueryCheck:
    """Check that each key's validity periods are contiguous and end in exactly one open version.

    Each invalid key is one violation. In a valid history, every timestamp occurs equally often as a
    start and as an end, except for the first start and the open end. Checking this takes two sums and
    no sort, regardless of the history's length.
    """

    def find_invalid_histories(tables: Tables) -> DataFrame:
        bounds = F.stack(F.lit(2), "valid_from", F.lit(1), "valid_to", F.lit(-1))
        return (
            tables[table]
            .select(key, bounds.alias("time", "step"))
            .groupBy(key, "time")
            .agg(F.sum("step").alias("net"))
            .groupBy(key)
            .agg(
                F.sum(F.abs("net")).alias("loose_ends"),
                sum_or_zero(
                    F.when(F.col("time") == moment(OPEN_END), -F.col("net"))
                ).alias("open_versions"),
            )
            .where("loose_ends != 2 OR open_versions != 1")
        )

    return QueryCheck(table, key, "unbroken_periods", find_invalid_histories)


def build_check_report(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Run all checks in one Spark job. The row checks of a table share a single scan.

    Returns one row per check: `table_name`, `column_name`, `check_name`, `severity`,
    `rows_checked`, `violations`, and `status`, which is 'pass', 'warn' or 'fail'.
    """
    partial_results = []
    for table in dict.fromkeys(check.table for check in checks):
        table_metrics = [
            _tally(c, F.count("*"), _count_failing_rows(c))
            for c in checks
            if c.table == table
        ]
        partial_results.append(
            tables[table].agg(F.array(*table_metrics).alias("tallies"))
        )
    for check in checks:
        if isinstance(check, QueryCheck):
            violation_count = (
                sum_or_zero(check.weight) if check.weight else F.count("*")
            )
            query_metrics = F.array(_tally(check, F.lit(0), violation_count)).alias(
                "tallies"
            )
            partial_results.append(check.violations(tables).agg(query_metrics))

    violations = F.col("violations")
    within_tolerance = violations <= F.col("tolerated") * F.col("rows_checked")
    return (
        union_all(partial_results)
        .select(F.inline("tallies"))
        .groupBy("table_name", "column_name", "check_name", "severity", "tolerated")
        .agg(
            sum_or_zero("rows_checked").alias("rows_checked"),
            sum_or_zero("violations").alias("violations"),
        )
        .withColumn(
            "status",
            F.when(violations == 0, "pass")
            .when(within_tolerance, "warn")
            .otherwise("fail"),
        )
        .drop("tolerated")
    )


def _count_failing_rows(check: Check) -> Column:
    return (
        F.count_if(F.expr(check.failing)) if isinstance(check, RowCheck) else F.lit(0)
    )


def _tally(check: Check, rows_checked: Column, violations: Column) -> Column:
    return F.struct(
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity.value).alias("severity"),
        F.lit(check.tolerated).cast("decimal(13,12)").alias("tolerated"),
        rows_checked.cast("bigint").alias("rows_checked"),
        violations.cast("bigint").alias("violations"),
    )
