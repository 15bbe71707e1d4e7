"""DuckDB SQL reference implementations of this package's queries."""

from __future__ import annotations

from shelflake.entities import (
    CUSTOMERS,
    DIMENSIONS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RELATIONSHIPS,
    STORES,
    MAX_TEXT_LENGTHS,
    Entity,
)
from shelflake.sql import (
    CURSOR,
    DECEMBER,
    hours_between,
    sum_money,
    newest,
    union,
    with_current,
    with_runs,
)

# Sources

_SOURCE_VIOLATIONS = (
    *(
        (name, "max_length", f"length({name}) > {limit}")
        for name, limit in MAX_TEXT_LENGTHS.items()
    ),
    ("is_active", "accepted_values", "coalesce(is_active, '') NOT IN ('Y', 'N')"),
    (
        "updated_timestamp",
        "not_before_creation",
        "updated_timestamp < created_timestamp",
    ),
    ("updated_timestamp", "not_after_delivery", "updated_timestamp > loaded_at"),
)
SOURCE_CONSTRAINT_REPORT_SQL = union(
    f"""SELECT '{e.feed_name}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
        count(*) AS rows_checked, count(*) FILTER ({violation_predicate}) AS violations,
        if(violations = 0, 'pass', 'fail') AS status
    FROM {e.feed_name}"""
    for e in ENTITIES
    for column, check, violation_predicate in _SOURCE_VIOLATIONS
    if column in e.source_columns
)

_LOADS = union(
    f"SELECT '{e.feed_name}' AS table_name, loaded_at::DATE AS day FROM {e.feed_name}"
    for e in ENTITIES
)
DELIVERY_VOLUME_ANOMALIES_SQL = f"""
WITH loads AS (SELECT table_name, day, count(*) AS n FROM ({_LOADS}) GROUP BY ALL),
judged AS (
    SELECT table_name,
           unnest(generate_series(first_day + 28, last_day, INTERVAL 1 DAY))::DATE AS load_date
    FROM (SELECT table_name, min(day) AS first_day, (SELECT max(day) FROM loads) AS last_day
          FROM loads GROUP BY table_name)),
weeks AS (SELECT *, unnest([0, 7, 14, 21, 28]) AS days_back FROM judged),
compared AS (
    SELECT weeks.table_name, load_date, max(coalesce(n, 0)) FILTER (days_back = 0) AS row_count,
           median(coalesce(n, 0)) FILTER (days_back > 0) AS usual_rows
    FROM weeks LEFT JOIN loads ON loads.table_name = weeks.table_name AND day = load_date - days_back
    GROUP BY ALL)
SELECT *, if(row_count < usual_rows, 'fewer', 'more') AS direction FROM compared
WHERE row_count NOT BETWEEN usual_rows / 2 AND usual_rows * 2
  AND pow(row_count - usual_rows, 2) > 9 * greatest(usual_rows, 1)"""

# Wide table grain

WIDE_REPEATED_EMPLOYEES_SQL = f"""{with_current()}
SELECT employee_id, count(*) AS row_count FROM wide GROUP BY ALL HAVING row_count > 1"""

WIDE_REPEATED_ORDERS_SQL = f"""{with_current()}
SELECT order_id, count(*) AS row_count FROM wide GROUP BY ALL HAVING row_count > 1"""

ITEMS_PER_ORDER_SQL = f"""{with_current()}
SELECT order_id, count(order_item_id) AS fact_item_count,
       count(DISTINCT order_item_id) AS line_count
FROM wide GROUP BY ALL"""

FACT_ORDERS_OVERCOUNT_SQL = f"""{with_current()},
once AS (
    SELECT store_id, count(*) AS order_count, {sum_money("total_amount")} AS true_total
    FROM orders_t GROUP BY ALL),
repeated AS (
    SELECT store_id, count(*) AS fact_rows, {sum_money("total_amount")} AS fact_total
    FROM wide GROUP BY ALL)
SELECT once.*, fact_rows, fact_total,
       fact_total::DOUBLE / nullif(true_total, 0)::DOUBLE AS overcount_factor
FROM once JOIN repeated ON once.store_id IS NOT DISTINCT FROM repeated.store_id"""

# Keys

REPEATED_KEYS_SQL = union(
    f"""SELECT '{e.feed_name}' AS table_name, {e.key} AS entity_id, count(*) AS row_count,
        count(DISTINCT ({", ".join(e.source_columns)})) AS distinct_versions
    FROM {e.feed_name} GROUP BY ALL HAVING row_count > 1"""
    for e in ENTITIES
)

BROKEN_REFERENCES_SQL = with_current() + union(
    f"""SELECT '{child.feed_name}' AS table_name, {child.key} AS entity_id,
        '{parent.key}' AS column_name, {parent.key} AS missing_id,
        if(missing_id IS NULL, 'no_value', 'no_parent') AS problem
    FROM {child.silver_name} ANTI JOIN {parent.silver_name} USING ({parent.key})"""
    for child, parent in RELATIONSHIPS
)

_REFERENCED_DIMENSION_FILTERS = {
    CUSTOMERS: "customer_id IN (SELECT customer_id FROM orders_t)",
    STORES: "store_id IN (SELECT store_id FROM orders_t)",
    PRODUCTS: "product_id IN (SELECT product_id FROM order_items_t JOIN orders_t USING (order_id))",
    EMPLOYEES: "store_id IN (SELECT store_id FROM orders_t)",
}
DIMENSION_DISTINCT_VS_LATEST_SQL = with_current() + union(
    f"""SELECT '{e.name}' AS entity, coalesce(sum(n), 0)::BIGINT AS distinct_rows,
        count(*) AS reached_ids, count(*) FILTER (n > 1) AS repeated_ids,
        (SELECT count(*) FROM {e.silver_name}) AS latest_rows
    FROM (SELECT count(*) AS n
          FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM {e.feed_name} WHERE {predicate})
          GROUP BY {e.key})""" for e, predicate in _REFERENCED_DIMENSION_FILTERS.items()
)

# Late-arriving data

CURSOR_MISSED_ORDERS_SQL = f"""{with_runs(ORDERS)},
truth AS (FROM raw_orders {newest(ORDERS)}),
differing AS (
    SELECT * EXCLUDE (loaded_at) FROM truth
    EXCEPT SELECT * EXCLUDE (loaded_at, processed_at) FROM silver_3)
SELECT order_id, if(s.order_id IS NULL, 'missing', 'stale') AS problem,
       s.updated_timestamp AS stored_updated, t.updated_timestamp AS true_updated,
       t.loaded_at AS true_loaded_at
FROM truth t SEMI JOIN differing USING (order_id) LEFT JOIN silver_3 s USING (order_id)"""

SNAPSHOT_LOST_VERSIONS_SQL = union(f"""{with_runs(e)}
    SELECT '{e.feed_name}' AS table_name, {e.key} AS entity_id, count(*) AS source_versions,
           count(*) FILTER (processed_at IS NULL) AS lost_versions,
           min(updated_timestamp) FILTER (processed_at IS NULL) AS first_lost_at
    FROM (SELECT DISTINCT {e.key}, updated_timestamp FROM {e.feed_name})
    LEFT JOIN captured USING ({e.key}, updated_timestamp)
    WHERE updated_timestamp IS NOT NULL
    GROUP BY ALL HAVING lost_versions > 0""" for e in DIMENSIONS)

LATE_ARRIVAL_PROFILE_SQL = union(
    f"""SELECT '{e.feed_name}' AS table_name, (behind // 86400000000)::INTEGER AS days_behind,
        count(*) AS late_rows,
        sum(late_rows) OVER (ORDER BY days_behind) / sum(late_rows) OVER () AS cumulative_share
    FROM (SELECT epoch_us(max(updated_timestamp) OVER earlier) - epoch_us(updated_timestamp)
                     AS behind
          FROM {e.feed_name}
          WINDOW earlier AS (ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
    WHERE behind >= 0 GROUP BY days_behind"""
    for e in ENTITIES
)

ORDERS_AHEAD_OF_CUSTOMER_SQL = f"""{with_current()}
SELECT order_id, customer_id, order_first_loaded, customer_first_loaded,
       {hours_between("order_first_loaded", "customer_first_loaded")} AS wait_hours
FROM orders_t
JOIN (SELECT order_id, min(loaded_at) AS order_first_loaded FROM raw_orders GROUP BY ALL)
    USING (order_id)
LEFT JOIN (SELECT customer_id, min(loaded_at) AS customer_first_loaded
           FROM raw_customers GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL AND coalesce(customer_first_loaded > order_first_loaded, true)"""

# Reconciliation

LAYER_COUNT_RECONCILIATION_SQL = with_current() + union(
    f"""SELECT '{e.name}' AS entity, (SELECT count(*) FROM {e.feed_name}) AS bronze_rows,
        count(*) AS silver_rows, count(*) FILTER (is_active = 'Y') AS active_rows,
        count(DISTINCT {e.key}) AS gold_rows, gold_rows = silver_rows AS balanced
    FROM {e.silver_name}"""
    for e in ENTITIES
)

SILVER_RUN_CHANGES_SQL = union(f"""{with_runs(e)}
    SELECT '{e.silver_name}' AS table_name, processed_at, count(*) - count(was_active) AS inserted,
           count(was_active) AS updated, count(*) FILTER (was_active > active) AS deactivated,
           count(*) FILTER (was_active < active) AS revived
    FROM (SELECT processed_at, is_active IS NOT DISTINCT FROM 'Y' AS active,
                 lag(active) OVER (PARTITION BY {e.key} ORDER BY processed_at) AS was_active
          FROM captured)
    GROUP BY processed_at""" for e in ENTITIES)

ORDER_TOTAL_RECONCILIATION_SQL = f"""{with_current()}
SELECT o.order_id, total_amount, count(order_item_id) AS line_count,
       {sum_money("line_amount")} AS lines_total,
       count(order_item_id) FILTER (coalesce(line_amount != quantity::HUGEINT * unit_price, true))
           AS bad_lines,
       (total_amount - lines_total)::DECIMAL(22, 2) AS difference
FROM orders_t o LEFT JOIN order_items_t i ON i.order_id = o.order_id AND i.is_active = 'Y'
WHERE o.is_active = 'Y'
GROUP BY o.order_id, total_amount
HAVING difference IS NULL OR difference != 0 OR bad_lines > 0"""

RANGE_VIOLATIONS_SQL = with_current() + union(
    f"""SELECT DISTINCT '{e.feed_name}' AS table_name, {e.key} AS entity_id, r.loaded_at,
        r.{column}::DECIMAL(12, 2) AS bad_value, r.loaded_at = t.loaded_at AS still_current
    FROM {e.feed_name} r JOIN {e.silver_name} t USING ({e.key}) WHERE r.{column} < 0"""
    for e, column in ((PRODUCTS, "price"), (ORDER_ITEMS, "line_amount"))
)

# Revisions


def _changed_columns_sql(entity: Entity) -> str:
    columns = entity.source_columns
    return ", ".join(
        f"if(bool_or(a.{c} IS DISTINCT FROM z.{c}), '{c}', NULL)" for c in columns
    )


SILENT_EDITS_SQL = union(f"""FROM (
        SELECT '{e.feed_name}' AS table_name, {e.key} AS entity_id, updated_timestamp,
               min(a.loaded_at) AS first_loaded_at, max(z.loaded_at) AS last_loaded_at,
               concat_ws(',', {_changed_columns_sql(e)}) AS changed_columns
        FROM {e.feed_name} a JOIN {e.feed_name} z USING ({e.key}, updated_timestamp)
        GROUP BY ALL)
    WHERE length(changed_columns) > 0""" for e in ENTITIES)

SALES_RESTATEMENTS_SQL = f"""{with_current()},
months AS (SELECT DISTINCT order_id, date_trunc('month', order_timestamp) AS closed FROM raw_orders),
at_close AS (
    SELECT * FROM months JOIN raw_orders USING (order_id)
    WHERE date_trunc('month', loaded_at) <= closed
    QUALIFY row_number() OVER (
        PARTITION BY order_id, closed ORDER BY updated_timestamp DESC NULLS LAST, loaded_at DESC) = 1)
SELECT store_id, date_trunc('month', order_timestamp)::DATE AS order_month,
       count(closed) AS closing_orders, {sum_money("if(closed NOTNULL, total_amount, 0)")} AS closing_sales,
       count(*) - count(closed) AS current_orders,
       {sum_money("if(closed ISNULL, total_amount, 0)")} AS current_sales,
       (current_sales - closing_sales)::DECIMAL(22, 2) AS restated_by
FROM (FROM at_close WHERE closed = date_trunc('month', order_timestamp) UNION ALL BY NAME FROM orders_t)
WHERE is_active = 'Y' AND order_timestamp IS NOT NULL
GROUP BY store_id, order_month
HAVING restated_by != 0 OR closing_orders != current_orders"""

# Inspection

PREVIEW_ORDER_ITEMS_SQL = (
    f"{with_current()} FROM order_items_t ORDER BY order_item_id LIMIT 30"
)

FACT_ORDER_LOOKUP_SQL = f"{with_current()} FROM wide WHERE order_id = 1"

DESCRIBE_SILVER_TABLES_SQL = with_current() + union(
    f"""SELECT '{e.silver_name}' AS table_name, '{column.name}' AS column_name, {position} AS column_no,
        '{column.dataType.simpleString()}' AS data_type,
        count(*) - count({column.name}) AS null_count,
        count(DISTINCT {column.name}) AS distinct_count
    FROM {e.silver_name}"""
    for e in ENTITIES
    for position, column in enumerate(e.source_schema, start=1)
)

# Stored tables

_AUDITED_LAKE_CTES = ",\n".join(
    f"""{e.name}_built AS (FROM {e.feed_name} WHERE loaded_at < {DECEMBER} {newest(e)}),
    {e.name}_bronze AS (FROM {e.feed_name} {newest(e)}),
    {e.silver_name} AS (
        FROM {e.feed_name}
        WHERE loaded_at < {DECEMBER} OR updated_timestamp > (SELECT {CURSOR} FROM {e.name}_built)
        {newest(e)})""" for e in ENTITIES
)
_FANNED_OUT_ORDERS = """(SELECT o.* FROM orders_built o
    LEFT JOIN order_items_built USING (order_id) LEFT JOIN employees_built USING (store_id))"""
_ORDER_ATTRIBUTES = [
    c
    for c in ORDERS.source_columns
    if c not in ("customer_id", "store_id", "total_amount")
]


def _table_audit_sql(
    table_name: str, entity: Entity, stored: str, upstream: str, columns: list[str]
) -> str:
    mismatch_predicate = " OR ".join(
        f"s.{column} IS DISTINCT FROM u.{column}" for column in columns
    )
    key = entity.key
    return f"""SELECT '{table_name}' AS table_name, count(s.{key}) AS row_count,
        (SELECT count(*) FROM (SELECT 1 FROM {stored} GROUP BY {key} HAVING count(*) > 1)) AS repeated_ids,
        count(*) FILTER (s.{key} IS NULL) AS missing_ids,
        count(DISTINCT s.{key}) FILTER (u.{key} IS NULL) AS extra_ids,
        count(DISTINCT s.{key}) FILTER (u.{key} IS NOT NULL AND ({mismatch_predicate})) AS stale_ids
    FROM {stored} s FULL JOIN {upstream} u ON s.{key} = u.{key}"""


_BUILT_FROM_SILVER = (
    *((e.dimension_name, e, f"{e.name}_built", e.source_columns) for e in DIMENSIONS),
    *((e.snapshot_name, e, f"{e.name}_built", e.source_columns) for e in DIMENSIONS),
    ("fact_order_items", ORDER_ITEMS, "order_items_built", ORDER_ITEMS.source_columns),
    (
        "obt_b",
        ORDERS,
        _FANNED_OUT_ORDERS,
        [*_ORDER_ATTRIBUTES, "store_id", "total_amount"],
    ),
    ("fact_orders", ORDERS, _FANNED_OUT_ORDERS, ["store_id", "total_amount"]),
    ("eph_orders", ORDERS, "orders_built", _ORDER_ATTRIBUTES),
)
STORED_LAKE_AUDIT_SQL = f"WITH {_AUDITED_LAKE_CTES}" + union(
    [
        *(
            _table_audit_sql(
                e.silver_name, e, e.silver_name, f"{e.name}_bronze", e.source_columns
            )
            for e in ENTITIES
        ),
        *(
            _table_audit_sql(name, e, stored, e.silver_name, columns)
            for name, e, stored, columns in _BUILT_FROM_SILVER
        ),
    ]
)
