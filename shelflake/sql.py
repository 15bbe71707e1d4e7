"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

Each package keeps its reference queries in its own `sql` module. They favor clarity over scalability,
computing every run and every denormalized row explicitly. Tests compare the Spark jobs against them.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from shelflake.entities import ENTITIES, Entity

JULY = "TIMESTAMP '2026-07-01'"
DECEMBER = "TIMESTAMP '2026-12-01'"
NEW_YEAR = "TIMESTAMP '2027-01-01'"
JANUARY_5 = "TIMESTAMP '2027-01-05'"
OPEN_END = "TIMESTAMP '9999-12-31'"

# The year's three runs, as (run number, run timestamp, predicate for the rows visible to the run).
RUNS = (
    (1, JULY, f"loaded_at < {JULY}"),
    (2, DECEMBER, f"loaded_at < {DECEMBER}"),
    (3, NEW_YEAR, "true"),
)

CURSOR = "coalesce(max(updated_timestamp), TIMESTAMP '1900-01-01')"


def union(statements: Iterable[str]) -> str:
    """Combine the statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def sum_money(expression: str) -> str:
    """Build a decimal sum of monetary amounts that defaults to 0."""
    return f"coalesce(sum({expression}), 0)::DECIMAL(22, 2)"


def hours_between(start: str, end: str) -> str:
    """Build an expression for the fractional hours between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 3.6e9"


def folded(column: str) -> str:
    """Build an expression that trims spaces and lowercases ASCII letters."""
    return f"translate(trim({column}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def newest(entity: Entity, then: str = "") -> str:
    """Build a QUALIFY clause that keeps the latest record for each key."""
    return f"""QUALIFY row_number() OVER (PARTITION BY {entity.key}
        ORDER BY updated_timestamp DESC NULLS LAST, loaded_at DESC {then}) = 1"""


def versions(entity: Entity) -> str:
    """Build a subquery that deduplicates the feed by key and non-null update timestamp."""
    return f"""(SELECT * FROM {entity.feed_name} WHERE updated_timestamp IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {entity.key}, updated_timestamp ORDER BY loaded_at DESC) = 1)"""


def with_current(predicate: str = "true") -> str:
    """Build CTEs for the current records, named after the silver tables, and their `wide` join."""
    ctes = ",\n".join(
        f"{e.silver_name} AS (SELECT * FROM {e.feed_name} WHERE {predicate} {newest(e)})"
        for e in ENTITIES
    )
    return f"""WITH {ctes},
    wide AS (
        SELECT o.order_id, i.order_item_id, p.product_id, o.store_id, e.employee_id, c.customer_id,
               o.total_amount, i.quantity, i.unit_price, i.line_amount
        FROM orders_t o
        LEFT JOIN order_items_t i USING (order_id)
        LEFT JOIN employees_t e USING (store_id)
        LEFT JOIN customers_t c USING (customer_id)
        LEFT JOIN products_t p USING (product_id))"""


def with_runs(entity: Entity, *, merge_first_load: bool = True) -> str:
    """Build CTEs for the year's silver runs: `written_<n>`, `silver_<n>`, and `captured` (all writes)."""
    ctes = [f"""written_1 AS (
            SELECT *, {JULY} AS processed_at FROM {entity.feed_name} WHERE loaded_at < {JULY}
            {newest(entity) if merge_first_load else ""}),
        silver_1 AS (FROM written_1)"""]
    ctes += [f"""written_{n} AS (
            SELECT *, {run_timestamp} AS processed_at FROM {entity.feed_name}
            WHERE {predicate} AND updated_timestamp > (SELECT {CURSOR} FROM silver_{n - 1})
            {newest(entity)}),
        silver_{n} AS (
            FROM silver_{n - 1} ANTI JOIN written_{n} USING ({entity.key})
            UNION ALL FROM written_{n})""" for n, run_timestamp, predicate in RUNS[1:]]
    ctes.append(
        "captured AS (FROM written_1 UNION ALL FROM written_2 UNION ALL FROM written_3)"
    )
    return "WITH " + ",\n".join(ctes)


def snapshot(entity: Entity) -> str:
    """Build the query for the entity's SCD Type 2 snapshot after the year's runs."""
    return f"""{with_runs(entity)}
    SELECT *, updated_timestamp AS valid_from,
           lead(updated_timestamp, 1, {OPEN_END})
               OVER (PARTITION BY {entity.key} ORDER BY processed_at) AS valid_to
    FROM captured"""
