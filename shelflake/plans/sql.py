"""DuckDB SQL definitions of the expected results of this package's queries."""

from __future__ import annotations

from shelflake.entities import (
    CUSTOMERS,
    DIMENSIONS,
    EMPLOYEES,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Entity,
)
from shelflake.sql import (
    CURSOR,
    DECEMBER,
    JANUARY_5,
    JULY,
    NEW_YEAR,
    OPEN_END,
    RUNS,
    folded,
    hours_between,
    sum_money,
    newest,
    snapshot,
    union,
    versions,
    with_current,
    with_runs,
)

# Bronze


def _sync_ctes(entity: Entity) -> str:
    initial_load = f"SELECT *, {JULY} AS synced_at FROM {entity.feed_name} WHERE loaded_at < {JULY}"
    incremental_ctes = (
        f"""bronze_{n} AS (
            FROM bronze_{n - 1} UNION ALL
            SELECT *, {run_at} FROM {entity.feed_name}
            WHERE {load_filter} AND updated_timestamp > (SELECT {CURSOR} FROM bronze_{n - 1}))"""
        for n, run_at, load_filter in RUNS[1:]
    )
    return f"WITH bronze_1 AS ({initial_load}), {', '.join(incremental_ctes)}"


def _sync_log_sql(entity: Entity) -> str:
    syncs = union(
        f"""SELECT {run_at} AS synced_at, count(*) FILTER (b.synced_at = {run_at}) AS rows_appended,
            (SELECT count(*) FROM {entity.feed_name} WHERE {load_filter}) AS seen, {CURSOR} AS reached
        FROM bronze_{n} b"""
        for n, run_at, load_filter in RUNS
    )
    return f"""{_sync_ctes(entity)}
    SELECT '{entity.feed_name}' AS table_name, synced_at, rows_appended,
           seen - lag(seen, 1, 0) OVER (ORDER BY synced_at) - rows_appended AS rows_passed_over,
           reached AS checkpoint_after
    FROM ({syncs})"""


CDC_SYNC_ORDERS_SQL = f"{_sync_ctes(ORDERS)} FROM bronze_3"
CDC_SYNC_ALL_SOURCES_SQL = union(map(_sync_log_sql, ENTITIES))

# Maps each Spark type to its DuckDB type and the regex that a CSV field of that type must match.
_CSV_TYPES = {
    "string": ("VARCHAR", "(?s).*"),
    "bigint": ("BIGINT", r"\d{1,18}"),
    "decimal(10,2)": ("DECIMAL(10, 2)", r"-?\d{1,8}(\.\d\d?)?"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}


def _csv_load_sql(entity: Entity) -> str:
    line_pattern = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(entity.source_columns))
    text_exprs = []
    validations = [f"{entity.key} IS NOT NULL"]
    value_exprs = []
    for column in entity.source_schema:
        name, (sql_type, pattern) = (
            column.name,
            _CSV_TYPES[column.dataType.simpleString()],
        )
        unquoted = (
            f"""if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name})"""
        )
        cast_expr = f"try_cast({name} AS {sql_type})"
        date_check = (
            f"coalesce(year({cast_expr}) > 0, false)"
            if sql_type == "TIMESTAMP"
            else "true"
        )
        text_exprs.append(f"nullif({unquoted}, '') AS {name}")
        validations.append(
            f"({name} IS NULL OR regexp_full_match({name}, '{pattern}') AND {date_check})"
        )
        value_exprs.append(f"if(accepted, {cast_expr}, NULL) AS {name}")
    return f"""
    WITH split AS (
        SELECT line_id, regexp_extract(line_text, '^{line_pattern}$', {entity.source_columns}) AS f
        FROM csv_lines
        WHERE source_table = '{entity.name}'
          AND line_text != '' AND NOT starts_with(line_text, '{entity.key},')),
    texts AS (SELECT line_id, {", ".join(text_exprs)} FROM split),
    checked AS (SELECT *, {" AND ".join(validations)} AS accepted FROM texts)
    SELECT line_id, accepted, {", ".join(value_exprs)} FROM checked"""


CSV_LOAD_EMPLOYEES_SQL = _csv_load_sql(EMPLOYEES)
CSV_LOAD_STORES_SQL = _csv_load_sql(STORES)

SOURCE_FRESHNESS_SQL = union(
    f"""SELECT '{entity.feed_name}' AS table_name, {checked_at} AS checked_at,
        max(loaded_at) AS last_loaded_at, {hours_between("last_loaded_at", checked_at)} AS age_hours,
        CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END
            AS status
    FROM {entity.feed_name}"""
    for entity in ENTITIES
    for checked_at in (NEW_YEAR, JANUARY_5)
)

# Silver

SILVER_CUSTOMERS_SQL = f"{with_runs(CUSTOMERS)} FROM silver_3"
SILVER_STORES_SQL = f"{with_runs(STORES)} FROM silver_3"
SILVER_PRODUCTS_SQL = f"{with_runs(PRODUCTS)} FROM silver_3"
SILVER_EMPLOYEES_SQL = f"{with_runs(EMPLOYEES)} FROM silver_3"
SILVER_ORDERS_SQL = f"{with_runs(ORDERS)} FROM silver_3"
SILVER_ORDER_ITEMS_SQL = f"{with_runs(ORDER_ITEMS)} FROM silver_3"
SILVER_ORDERS_PLAIN_FIRST_BUILD_SQL = (
    f"{with_runs(ORDERS, merge_first_load=False)} FROM silver_3"
)

_LOOKBACK_RUNS = ", ".join(
    f"""silver_{n} AS (
        FROM (FROM silver_{n - 1} UNION ALL
              SELECT *, {run_at} FROM raw_orders WHERE {load_filter} AND updated_timestamp >
                  (SELECT {CURSOR} - INTERVAL 14 DAY FROM silver_{n - 1}))
        {newest(ORDERS, then=", processed_at")})"""
    for n, run_at, load_filter in RUNS[1:]
)
SILVER_ORDERS_LOOKBACK_SQL = f"""
WITH silver_1 AS (
    SELECT *, {JULY} AS processed_at FROM raw_orders WHERE loaded_at < {JULY} {newest(ORDERS)}),
{_LOOKBACK_RUNS}
FROM silver_3"""

SILVER_ORDERS_REPAIRED_SQL = f"""{with_runs(ORDERS)}
SELECT truth.*, coalesce(processed_at, {JANUARY_5}) AS processed_at
FROM (FROM raw_orders {newest(ORDERS)}) truth LEFT JOIN silver_3 USING (order_id, loaded_at)"""

_SILVER_VIOLATIONS = (
    (ORDERS, "order_id_not_null", "WHERE order_id IS NULL"),
    (ORDERS, "order_id_unique", "GROUP BY order_id HAVING count(*) > 1"),
    (PRODUCTS, "price_not_negative", "WHERE price < 0"),
)
_SILVER_OUTCOMES = union(
    f"""{with_runs(entity)}
    SELECT {run_at} AS run_at, '{name}' AS check_name, count(*) AS rows_checked,
           (SELECT count(*) FROM (SELECT 1 FROM silver_{n} {violation_clause})) AS violations
    FROM silver_{n}"""
    for n, run_at, _ in RUNS
    for entity, name, violation_clause in _SILVER_VIOLATIONS
)
SILVER_CHECK_GATE_SQL = f"""
SELECT *, sum(violations) OVER (PARTITION BY run_at) = 0 AS gate_open FROM ({_SILVER_OUTCOMES})"""

# Wide table


def _wide_table_sql(load_filter: str) -> str:
    return f"""{with_current(load_filter)}
    SELECT
        o.order_id, o.store_id, o.order_timestamp, o.payment_method, o.order_status, o.total_amount,
        o.created_timestamp AS order_created_timestamp,
        o.updated_timestamp AS order_updated_timestamp,
        o.is_active AS order_is_active,
        {NEW_YEAR} AS order_processed_at,
        {NEW_YEAR} AS obt_b_processed_at,

        c.customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
        c.email AS customer_email, c.phone AS customer_phone, c.city AS customer_city,
        c.province AS customer_province, c.country AS customer_country,
        c.created_timestamp AS customer_created_timestamp,
        c.updated_timestamp AS customer_updated_timestamp,
        c.is_active AS customer_is_active,
        if(c.customer_id IS NULL, NULL, {NEW_YEAR}) AS customer_processed_at,

        i.order_item_id, i.quantity, i.unit_price, i.line_amount,
        i.created_timestamp AS order_item_created_timestamp,
        i.updated_timestamp AS order_item_updated_timestamp,
        i.is_active AS order_item_is_active,
        if(i.order_item_id IS NULL, NULL, {NEW_YEAR}) AS order_item_processed_at,

        p.product_id, p.product_name, p.category, p.brand, p.price,
        p.created_timestamp AS product_created_timestamp,
        p.updated_timestamp AS product_updated_timestamp,
        p.is_active AS product_is_active,
        if(p.product_id IS NULL, NULL, {NEW_YEAR}) AS product_processed_at,

        e.employee_id, e.first_name AS employee_first_name, e.last_name AS employee_last_name,
        e.email AS employee_email, e.job_title, e.salary,
        e.created_timestamp AS employee_created_timestamp,
        e.updated_timestamp AS employee_updated_timestamp,
        e.is_active AS employee_is_active,
        if(e.employee_id IS NULL, NULL, {NEW_YEAR}) AS employee_processed_at,

        s.store_name, s.city AS store_city, s.province AS store_province, s.country AS store_country,
        s.created_timestamp AS store_created_timestamp,
        s.updated_timestamp AS store_updated_timestamp,
        s.is_active AS store_is_active,
        if(s.store_id IS NULL, NULL, {NEW_YEAR}) AS store_processed_at
    FROM orders_t o
    LEFT JOIN order_items_t i USING (order_id)
    LEFT JOIN products_t p USING (product_id)
    LEFT JOIN customers_t c USING (customer_id)
    LEFT JOIN stores_t s USING (store_id)
    LEFT JOIN employees_t e USING (store_id)"""


WIDE_ORDER_TABLE_SQL = _wide_table_sql("true")

_NULL_KEY_CONDITION = """order_item_id IS NULL OR employee_id IS NULL OR store_id IS NULL
    OR customer_id IS NULL OR product_id IS NULL"""

WIDE_NULL_KEYS_SQL = f"""{with_current()}
SELECT order_id, order_item_id, employee_id, store_id, customer_id, product_id
FROM wide WHERE {_NULL_KEY_CONDITION}"""


def _wide_projection_sql(load_filter: str) -> str:
    return f"""(
    SELECT order_id, order_item_id, employee_id,
           order_status, customer_city, store_name, quantity, price, salary
    FROM ({_wide_table_sql(load_filter)}))"""


WIDE_INCREMENTAL_REFRESH_SQL = f"""
WITH first_build AS {_wide_projection_sql("loaded_at < TIMESTAMP '2026-12-24'")},
     rebuild AS {_wide_projection_sql("true")}
SELECT *, false AS changed FROM (FROM rebuild INTERSECT FROM first_build)
UNION ALL
SELECT *, true FROM (FROM rebuild EXCEPT FROM first_build)"""

# Gold


def _with_processed_at_sql(entity: Entity, timestamp_col: str) -> str:
    return f"""{with_current()}
    SELECT * EXCLUDE (loaded_at), {NEW_YEAR} AS processed_at, {NEW_YEAR} AS {timestamp_col}
    FROM {entity.silver_name}"""


DIM_CUSTOMERS_SQL = _with_processed_at_sql(CUSTOMERS, "customer_gold_processed_at")
DIM_STORES_SQL = _with_processed_at_sql(STORES, "store_gold_processed_at")
DIM_PRODUCTS_SQL = _with_processed_at_sql(PRODUCTS, "product_gold_processed_at")
DIM_EMPLOYEES_SQL = _with_processed_at_sql(EMPLOYEES, "employee_gold_processed_at")
FACT_ORDER_ITEMS_SQL = _with_processed_at_sql(ORDER_ITEMS, "fct_processed_at")
FACT_ORDERS_SQL = f"{with_current()} FROM wide"

EPH_ORDERS_SQL = f"""
SELECT DISTINCT order_id, payment_method, order_status, order_timestamp,
    COLUMNS('^order_(created_timestamp|updated_timestamp|is_active|processed_at)$'),
    obt_b_processed_at, {NEW_YEAR} AS order_gold_processed_at
FROM ({WIDE_ORDER_TABLE_SQL})"""

FACT_ORDERS_CLEAN_SQL = f"""{with_current()}
SELECT o.* EXCLUDE (loaded_at), count(order_item_id) AS line_count,
       coalesce(sum(i.quantity), 0)::BIGINT AS quantity, {sum_money("i.line_amount")} AS line_amount,
       {NEW_YEAR} AS fct_processed_at
FROM orders_t o LEFT JOIN order_items_t i USING (order_id)
GROUP BY ALL"""

_FIRST_STATUS_TIMESTAMPS = ", ".join(
    f"min(updated_timestamp) FILTER ({folded('order_status')} = '{status}') AS {status}_at"
    for status in ("shipped", "completed", "cancelled", "returned")
)
FACT_ORDER_MILESTONES_SQL = f"""{with_current()}
SELECT *, {hours_between("placed_at", "shipped_at")} AS hours_to_ship,
       {hours_between("placed_at", "completed_at")} AS hours_to_complete
FROM (SELECT order_id, order_timestamp AS placed_at FROM orders_t)
JOIN (SELECT order_id, {_FIRST_STATUS_TIMESTAMPS} FROM raw_orders GROUP BY order_id) USING (order_id)"""

_AS_OF_VERSIONS = ", ".join(
    f"""{alias}.{e.key}, (SELECT max(updated_timestamp) FROM {e.feed_name} d
        WHERE d.{e.key} = {alias}.{e.key} AND d.updated_timestamp <= order_timestamp)
    AS {e.singular}_valid_from"""
    for alias, e in (("o", CUSTOMERS), ("o", STORES), ("i", PRODUCTS))
)
FACT_SALES_BY_VERSION_SQL = f"""{with_current()}
SELECT order_item_id, order_id, order_timestamp, {_AS_OF_VERSIONS}, quantity, line_amount,
       o.is_active AS order_is_active, i.is_active AS order_item_is_active
FROM order_items_t i JOIN orders_t o USING (order_id)"""

_GOLD_VIOLATIONS = (
    *(
        (e, e.key, "unique", f"GROUP BY {e.key} HAVING count(*) > 1")
        for e in DIMENSIONS
    ),
    *((e, e.key, "not_null", f"WHERE {e.key} IS NULL") for e in DIMENSIONS),
    (EMPLOYEES, "store_id", "not_null", "WHERE store_id IS NULL"),
    (
        ORDER_ITEMS,
        "order_item_id",
        "unique",
        "GROUP BY order_item_id HAVING count(*) > 1",
    ),
    (ORDER_ITEMS, "order_item_id", "not_null", "WHERE order_item_id IS NULL"),
    (ORDER_ITEMS, "order_id", "not_null", "WHERE order_id IS NULL"),
    (ORDER_ITEMS, "product_id", "not_null", "WHERE product_id IS NULL"),
    (
        ORDER_ITEMS,
        "product_id",
        "relationships",
        "ANTI JOIN products_t USING (product_id) WHERE product_id IS NOT NULL",
    ),
    (ORDER_ITEMS, "line_amount", "accepted_range", "WHERE line_amount < 0"),
)
GOLD_CHECK_REPORT_SQL = with_current() + union(
    f"""SELECT '{e.dimension_name if e in DIMENSIONS else "fact_order_items"}' AS table_name,
        '{column}' AS column_name, '{check}' AS check_name, count(*) AS violations,
        if(violations = 0, 'pass', 'fail') AS status
    FROM (SELECT 1 FROM {e.silver_name} {violation_clause})"""
    for e, column, check, violation_clause in _GOLD_VIOLATIONS
)

STORE_SALES_INCREMENTAL_SQL = f"""{with_current()}
SELECT store_id, date_trunc('month', order_timestamp)::DATE AS order_month, order_status,
       count(*) AS order_count, {sum_money("total_amount")} AS sales_amount
FROM orders_t WHERE is_active = 'Y' GROUP BY ALL"""

# Snapshots

SNAPSHOT_CUSTOMERS_SQL = snapshot(CUSTOMERS)
SNAPSHOT_STORES_SQL = snapshot(STORES)
SNAPSHOT_PRODUCTS_SQL = snapshot(PRODUCTS)
SNAPSHOT_EMPLOYEES_SQL = snapshot(EMPLOYEES)

SNAPSHOT_CHECK_REPORT_SQL = union(
    f"""SELECT '{e.snapshot_name}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
        count(*) AS rows_checked, {count_expr} AS violations, if(violations = 0, 'pass', 'fail') AS status
    FROM (SELECT *, lead(valid_from, 1, {OPEN_END})
                        OVER (PARTITION BY {e.key} ORDER BY valid_from NULLS FIRST) AS next_start
          FROM ({snapshot(e)}))"""
    for e in DIMENSIONS
    for column, check, count_expr in (
        (
            e.key,
            "unbroken_periods",
            f"count(DISTINCT {e.key}) FILTER (valid_to != next_start)",
        ),
        ("valid_to", "after_start", "count(*) FILTER (valid_to <= valid_from)"),
        ("valid_from", "not_null", "count(*) - count(valid_from)"),
    )
)


def _snapshot_with_deletes_sql(entity: Entity) -> str:
    state_ctes = [f"""state_{n} AS (
            SELECT {entity.key} AS entity_id, {run_at} AS run_at, updated_timestamp, is_active, loaded_at,
                processed_at = {run_at} AS upserted,
                coalesce(loaded_at <= last_list, false) AND NOT EXISTS (
                    FROM {entity.listing_name} l WHERE l.{entity.key} = s.{entity.key} AND listed_at = last_list
                ) AS gone
            FROM (SELECT *, (SELECT max(listed_at) FROM {entity.listing_name}
                             WHERE {load_filter.replace("loaded_at", "listed_at")}) AS last_list
                  FROM silver_{n}) s)""" for n, run_at, load_filter in RUNS]
    return f"""{with_runs(entity)}, {", ".join(state_ctes)},
    states AS (
        SELECT *, lag(gone, 1, true) OVER runs AS was_absent,
               bool_or(NOT gone) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS was_known
        FROM (FROM state_1 UNION ALL FROM state_2 UNION ALL FROM state_3)
        WINDOW runs AS (PARTITION BY entity_id ORDER BY run_at)),
    events AS (
        SELECT *, if(gone OR was_absent AND was_known, run_at, updated_timestamp) AS valid_from
        FROM states WHERE if(gone, NOT was_absent, upserted OR was_absent))
    SELECT '{entity.name}' AS entity, entity_id, run_at AS opened_at, updated_timestamp, is_active,
           loaded_at, valid_from, lead(valid_from, 1, {OPEN_END}) OVER runs AS valid_to,
           lead(if(gone, 'delete', 'change')) OVER runs AS closed_by
    FROM events
    WINDOW runs AS (PARTITION BY entity_id ORDER BY run_at)
    QUALIFY NOT gone"""


SNAPSHOT_HARD_DELETES_SQL = union(map(_snapshot_with_deletes_sql, DIMENSIONS))

PRODUCT_FULL_HISTORY_SQL = f"""
SELECT product_id, (row_number() OVER w)::INTEGER AS version_no, product_name, category, brand,
       price, is_active, updated_timestamp AS valid_from,
       lead(updated_timestamp, 1, {OPEN_END}) OVER w AS valid_to,
       lead(updated_timestamp) OVER w IS NULL AS is_current
FROM {versions(PRODUCTS)}
WINDOW w AS (PARTITION BY product_id ORDER BY updated_timestamp)"""

# End-to-end runs

# (layer, table name, relation whose row count the table matches after a full build)
_MODEL_SIZES = (
    *(("silver_t", e.silver_name, e.silver_name) for e in ENTITIES),
    ("silver_b", "obt_b", "wide"),
    *(("gold", e.dimension_name, e.silver_name) for e in DIMENSIONS),
    ("gold", "fact_order_items", "order_items_t"),
    ("gold", "fact_orders", "wide"),
    ("gold", "eph_orders", "orders_t"),
)
_LAKE_SIZES = (
    *(("bronze", e.name, e.feed_name) for e in ENTITIES),
    *_MODEL_SIZES,
    *(("snapshots", e.snapshot_name, e.silver_name) for e in DIMENSIONS),
)


def _row_counts_sql(tables: tuple[tuple[str, str, str], ...], load_filter: str) -> str:
    return with_current(load_filter) + union(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {relation}"
        for layer, name, relation in tables
    )


def _gate_failures_sql(run_at: str, load_filter: str) -> str:
    stale_condition = " OR ".join(
        f"NOT EXISTS (FROM {e.feed_name} WHERE {load_filter} AND loaded_at >= {run_at} - INTERVAL 7 DAY)"
        for e in ENTITIES
    )
    return f"""{with_current(load_filter)}
    SELECT {run_at} AS run_at, {stale_condition} AS stale,
           EXISTS (FROM products_t WHERE price < 0) AS bad_price,
           EXISTS (FROM wide WHERE {_NULL_KEY_CONDITION}) AS incomplete"""


DAILY_LAKE_RUN_SQL = f"""
WITH findings AS ({_gate_failures_sql(NEW_YEAR, "true")})
SELECT layer, table_name, status, if(status = 'built', row_count, NULL) AS row_count
FROM (SELECT *, CASE WHEN layer = 'bronze' THEN 'built'
                     WHEN (SELECT stale FROM findings) THEN 'skipped'
                     WHEN layer != 'silver_t' AND (SELECT bad_price FROM findings) THEN 'skipped'
                     ELSE 'built' END AS status
      FROM ({_row_counts_sql(_LAKE_SIZES, "true")}))"""

_GATED_RUNS = [
    *((run_at, load_filter) for _, run_at, load_filter in RUNS),
    (JANUARY_5, "true"),
]
GATED_LAKE_RUNS_SQL = f"""
SELECT run_at, stage_no::INTEGER AS stage_no,
       ['ingest', 'freshness', 'silver', 'silver_checks', 'wide', 'wide_checks', 'gold',
        'snapshots'][stage_no] AS stage,
       CASE WHEN stale AND stage_no >= 2 THEN if(stage_no = 2, 'failed', 'skipped')
            WHEN bad_price AND stage_no >= 4 THEN if(stage_no = 4, 'failed', 'skipped')
            WHEN incomplete AND stage_no = 6 THEN 'warned'
            ELSE 'ok' END AS status
FROM (SELECT *, unnest(range(1, 9)) AS stage_no
      FROM ({union(_gate_failures_sql(run_at, load_filter) for run_at, load_filter in _GATED_RUNS)}))"""

_REBUILT_CONDITION = "(layer = 'silver_t' OR starts_with(table_name, 'dim_'))"
REBUILD_SELECTED_TABLES_SQL = f"""
SELECT *, {NEW_YEAR} AS built_at FROM ({_row_counts_sql(_MODEL_SIZES, "true")}) WHERE {_REBUILT_CONDITION}
UNION ALL
SELECT *, {DECEMBER} FROM ({_row_counts_sql(_MODEL_SIZES, f"loaded_at < {DECEMBER}")})
WHERE NOT {_REBUILT_CONDITION}"""

LAKE_RUN_RESTART_SQL = union(
    f"""{with_runs(entity)}
    SELECT '{name}' AS table_name, processed_at, count(*) AS row_count,
           max(updated_timestamp) AS max_updated
    FROM {relation} GROUP BY processed_at"""
    for entity, name, relation in (
        *((e, e.silver_name, "silver_3") for e in ENTITIES),
        *((e, e.snapshot_name, "captured") for e in DIMENSIONS),
    )
)

# (stage, check name, table, maximum violation ratio, violation condition)
_DECLARED_CHECKS = (
    ("silver", "price_positive", "products_t", "0.005", "price <= 0"),
    (
        "silver",
        "status_known",
        "orders_t",
        "0.01",
        "order_status NOT IN ('Pending', 'Shipped', 'Completed', 'Cancelled', 'Returned')",
    ),
    (
        "silver",
        "customer_exists",
        "orders_t",
        "1",
        "customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_t)",
    ),
    (
        "gold",
        "email_unique",
        "customers_t",
        "1",
        "email IN (SELECT email FROM customers_t GROUP BY email HAVING count(*) > 1)",
    ),
    (
        "gold",
        "amount_matches",
        "order_items_t",
        "0.01",
        "line_amount != quantity::HUGEINT * unit_price",
    ),
)


def _declared_check_results_sql(run_at: str, load_filter: str) -> str:
    freshness_queries = (
        f"""SELECT 'freshness' AS stage, '{e.feed_name}' AS check_name, (count(*) = 0)::BIGINT AS found,
            0 AS allowed
        FROM {e.feed_name} WHERE {load_filter} AND loaded_at >= {run_at} - INTERVAL {30 if e == STORES else 7} DAY"""
        for e in ENTITIES
    )
    check_queries = (
        f"SELECT '{stage}', '{name}', count(*) FILTER ({violation_condition}), {max_ratio} * count(*) FROM {table}"
        for stage, name, table, max_ratio, violation_condition in _DECLARED_CHECKS
    )
    return f"""{with_current(load_filter)}
    SELECT {run_at} AS run_at, list_position(['freshness', 'silver', 'gold'], stage) AS stage_no, *
    FROM ({union([*freshness_queries, *check_queries])})"""


_DECLARED_RUNS = [*_GATED_RUNS[:2], _GATED_RUNS[-1]]
DECLARED_CHECKS_RUN_SQL = f"""
SELECT run_at, stage, check_name, if(skipped, NULL, found) AS violations,
       CASE WHEN skipped THEN 'skipped' WHEN found = 0 THEN 'pass'
            WHEN found > allowed THEN 'fail' ELSE 'warn' END AS status
FROM (SELECT *, stage_no > min(stage_no) FILTER (found > allowed) OVER (PARTITION BY run_at) AS skipped
      FROM ({union(_declared_check_results_sql(run_at, load_filter) for run_at, load_filter in _DECLARED_RUNS)}))"""


def _synced_bronze_sql(entity: Entity, run_number: int) -> str:
    return f"({_sync_ctes(entity)} FROM bronze_{run_number})"


def _synced_silver_sql(entity: Entity, run_number: int) -> str:
    return f"(FROM {_synced_bronze_sql(entity, run_number)} {newest(entity)})"


def _checks_passed_sql(run_number: int) -> str:
    return (
        f"NOT EXISTS (FROM {_synced_silver_sql(PRODUCTS, run_number)} WHERE price < 0)"
    )


def _built_tables_sql(run_number: int, run_at: str) -> str:
    """Return SQL listing the tables that a run builds from synced bronze, with their row counts."""
    relations = {
        **{e.feed_name: _synced_bronze_sql(e, run_number) for e in ENTITIES},
        **{e.silver_name: _synced_silver_sql(e, run_number) for e in ENTITIES},
        "wide": f"""{_synced_silver_sql(ORDERS, run_number)}
            LEFT JOIN {_synced_silver_sql(ORDER_ITEMS, run_number)} USING (order_id)
            LEFT JOIN {_synced_silver_sql(EMPLOYEES, run_number)} USING (store_id)""",
    }
    for entity in DIMENSIONS:
        version_queries = (
            f"SELECT {entity.key}, loaded_at FROM {_synced_silver_sql(entity, n)} WHERE {_checks_passed_sql(n)}"
            for n in range(1, run_number + 1)
        )
        relations[entity.snapshot_name] = f"({' UNION '.join(version_queries)})"
    return union(
        f"""SELECT '{layer}.{name}' AS table_name, count(*) AS row_count, {run_at} AS built_at
        FROM {relations[name if layer == "snapshots" else relation]}
        HAVING {"true" if layer in ("bronze", "silver_t") else _checks_passed_sql(run_number)}"""
        for layer, name, relation in _LAKE_SIZES
    )


PUBLISH_LAKE_LAYERS_SQL = f"""
FROM (SELECT unnest([{JULY}, {DECEMBER}, {NEW_YEAR}]) AS run_at, *
      FROM ({union(_built_tables_sql(n, run_at) for n, run_at, _ in RUNS)}))
WHERE built_at <= run_at
QUALIFY built_at = max(built_at) OVER (PARTITION BY run_at, table_name)"""

_TWO_SYNCS_CTES = ",\n".join(
    f"""{e.name}_1 AS (FROM {e.feed_name} WHERE loaded_at < {JULY}),
    {e.name}_2 AS (FROM {e.feed_name} WHERE updated_timestamp > (SELECT {CURSOR} FROM {e.name}_1)),
    {e.silver_name} AS (FROM (FROM {e.name}_1 UNION ALL FROM {e.name}_2) {newest(e)})"""
    for e in (CUSTOMERS, EMPLOYEES, ORDERS, ORDER_ITEMS)
)
ERASE_DELETED_CUSTOMERS_SQL = f"""WITH {_TWO_SYNCS_CTES},
last_list AS (FROM listed_customers WHERE listed_at = (SELECT max(listed_at) FROM listed_customers)),
stored AS (
    SELECT 'customers' AS table_name, * FROM (FROM customers_1 UNION ALL FROM customers_2)
    UNION ALL SELECT 'customers_t', * FROM customers_t
    UNION ALL SELECT 'dim_customers', * FROM customers_t
    UNION ALL (SELECT 'dim_customers_snapshot', * FROM customers_1 {newest(CUSTOMERS)})
    UNION ALL (SELECT 'dim_customers_snapshot', * FROM customers_2 {newest(CUSTOMERS)})
    UNION ALL SELECT 'obt_b', c.* FROM customers_t c JOIN orders_t USING (customer_id)
        LEFT JOIN order_items_t USING (order_id) LEFT JOIN employees_t USING (store_id)),
verdicts AS (
    SELECT customer_id, coalesce(loaded_at <= (SELECT max(listed_at) FROM last_list), false)
        AND customer_id NOT IN (SELECT customer_id FROM last_list) AS erased
    FROM customers_t)
SELECT table_name, customer_id, erased, count(*) AS row_count,
       if(erased, 0, count(first_name) + count(last_name) + count(email) + count(phone) + count(city))
           AS personal_values
FROM stored JOIN verdicts USING (customer_id)
GROUP BY table_name, customer_id, erased"""
