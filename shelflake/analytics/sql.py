"""DuckDB SQL reference implementations of this package's exact queries."""

from __future__ import annotations

from shelflake.entities import IS_ACTIVE_COL, CUSTOMERS, EMPLOYEES, ORDERS, PRODUCTS
from shelflake.sql import (
    folded,
    hours_between,
    sum_money,
    snapshot,
    union,
    versions,
    with_current,
)

_MONTH = "date_trunc('month', order_timestamp)::DATE"

# History

ACTIVE_CUSTOMER_VERSIONS_SQL = f"FROM ({snapshot(CUSTOMERS)}) WHERE is_active = 'Y'"

CUSTOMERS_WITH_MANY_VERSIONS_SQL = f"""
SELECT customer_id, count(*) AS version_count
FROM ({snapshot(CUSTOMERS)}) GROUP BY ALL HAVING version_count > 1"""

CUSTOMER_FIELD_CHANGES_SQL = union(
    f"""SELECT customer_id, updated_timestamp AS changed_at, '{name}' AS field_name,
        lag({name}) OVER w AS old_value, {name} AS new_value
    FROM {versions(CUSTOMERS)}
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_timestamp)
    QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in (*CUSTOMERS.attributes, IS_ACTIVE_COL)
)

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH stretches AS (
    SELECT order_id, updated_timestamp AS entered,
           coalesce(nullif({folded("order_status")}, ''), 'unknown') AS status
    FROM {versions(ORDERS)}
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY entered)),
moves AS (
    SELECT status AS from_status, lead(status) OVER w AS to_status,
           {hours_between("entered", "lead(entered) OVER w")} AS stay
    FROM stretches WINDOW w AS (PARTITION BY order_id ORDER BY entered))
SELECT from_status, to_status, count(*) AS transitions, avg(stay) AS mean_hours,
       max(stay) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""

ORDERS_WITH_CUSTOMER_AS_OF_SQL = f"""{with_current()}
SELECT order_id, o.customer_id, order_timestamp, total_amount, c.updated_timestamp AS version_from,
       city AS customer_city, province AS customer_province, c.is_active AS customer_is_active
FROM orders_t o LEFT JOIN {versions(CUSTOMERS)} c
    ON c.customer_id = o.customer_id AND c.updated_timestamp <= order_timestamp
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version_from DESC) = 1"""

SALES_AGAINST_LIST_PRICE_SQL = f"""{with_current()},
priced AS (
    SELECT order_timestamp, category, quantity::HUGEINT * price AS listed, line_amount
    FROM order_items_t i JOIN orders_t o USING (order_id)
    JOIN {versions(PRODUCTS)} p
        ON p.product_id = i.product_id AND p.updated_timestamp <= order_timestamp
    WHERE i.is_active = 'Y' AND o.is_active = 'Y'
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY p.updated_timestamp DESC) = 1)
SELECT {_MONTH} AS order_month, category, count(*) AS line_count,
       sum(listed)::DECIMAL(31, 2) AS list_amount, {sum_money("line_amount")} AS charged_amount,
       count(*) FILTER (line_amount < listed) AS below_list_lines
FROM priced WHERE listed IS NOT NULL AND line_amount IS NOT NULL GROUP BY ALL"""

STORE_STAFFING_BY_MONTH_SQL = union(
    f"""SELECT make_date(2026, {month}, 1) AS month_start, store_id, count(*) AS headcount,
        {sum_money("salary")} AS yearly_payroll
    FROM (FROM {versions(EMPLOYEES)} WHERE updated_timestamp <= make_date(2026, {month}, 1)
          QUALIFY updated_timestamp = max(updated_timestamp) OVER (PARTITION BY employee_id))
    WHERE is_active = 'Y' GROUP BY ALL"""
    for month in range(1, 13)
)

# Sales

_ROLLUP_LEVELS = {
    "store": "country, province, o.store_id",
    "province": "country, province, NULL",
    "country": "country, NULL, NULL",
    "all": "NULL, NULL, NULL",
}
SALES_ROLLUP_BY_REGION_SQL = with_current() + union(
    f"""SELECT {_MONTH} AS order_month, '{level}' AS rollup_level, {groups},
        count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
        {sum_money("total_amount")} AS sales_amount
    FROM orders_t o LEFT JOIN stores_t USING (store_id) WHERE o.is_active = 'Y' GROUP BY ALL"""
    for level, groups in _ROLLUP_LEVELS.items()
)

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{with_current()}
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY sales_amount DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, units, sales_amount
FROM (SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
             {sum_money("line_amount")} AS sales_amount
      FROM order_items_t WHERE is_active = 'Y' GROUP BY ALL)
JOIN products_t USING (product_id)
QUALIFY sales_rank <= 10"""

STORE_ROLLING_SALES_SQL = f"""{with_current()},
daily AS (
    SELECT store_id, order_timestamp::DATE AS order_date, count(*) AS order_count,
           {sum_money("total_amount")} AS sales_amount
    FROM orders_t WHERE is_active = 'Y' GROUP BY ALL)
SELECT d.*,
       {sum_money("if(d.order_date - e.order_date < 7, e.sales_amount, 0)")} AS sales_7d,
       {sum_money("if(d.order_date - e.order_date < 28, e.sales_amount, 0)")} AS sales_28d,
       {sum_money("e.sales_amount")} AS sales_to_date
FROM daily d JOIN daily e ON e.store_id = d.store_id AND e.order_date <= d.order_date
GROUP BY ALL"""

# Customers

_PURCHASES = """orders_t
    WHERE is_active = 'Y' AND customer_id IS NOT NULL AND order_timestamp IS NOT NULL"""


def _quintile_score_sql(measure: str) -> str:
    return (
        f"(1 + 5 * (rank() OVER (ORDER BY {measure}) - 1) // count(*) OVER ())::INTEGER"
    )


CUSTOMER_RFM_SCORES_SQL = f"""{with_current()}
SELECT *, {_quintile_score_sql("last_order_at")} AS recency_score, {_quintile_score_sql("order_count")} AS frequency_score,
       {_quintile_score_sql("spend")} AS spend_score
FROM (SELECT customer_id, max(order_timestamp) AS last_order_at, count(*) AS order_count,
             {sum_money("total_amount")} AS spend
      FROM {_PURCHASES} GROUP BY ALL)"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{with_current()},
visits AS (
    SELECT customer_id, {_MONTH} AS visit, min(visit) OVER (PARTITION BY customer_id) AS cohort_month
    FROM {_PURCHASES}),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, visit)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customer_count, cohort_size,
       customer_count / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, {folded("email")} AS contact FROM raw_customers WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM raw_customers WHERE length(contact) >= 7),
links AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
starts AS (SELECT customer_id FROM raw_customers EXCEPT SELECT a FROM links WHERE b < a),
reached AS (
    SELECT customer_id, customer_id AS origin FROM starts
    UNION
    SELECT b, origin FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = customer_id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)"""

# Baskets

_WITH_BASKETS = f"""{with_current()},
contents AS (
    SELECT DISTINCT order_id, product_id FROM order_items_t
    WHERE is_active = 'Y' AND order_id IS NOT NULL AND product_id IS NOT NULL),
all_baskets AS (SELECT count(DISTINCT order_id) FROM contents)"""

PRODUCT_PAIR_AFFINITY_SQL = f"""{_WITH_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets * (FROM all_baskets) / (baskets_a * baskets_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b HAVING pair_baskets >= 3"""

FREQUENT_PRODUCT_SETS_SQL = f"""{_WITH_BASKETS},
threshold AS (SELECT greatest(5, (FROM all_baskets) / 1000))
FROM (
    WITH RECURSIVE holdings AS (
        SELECT order_id, [product_id] AS ids FROM contents
        QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM threshold)
        UNION ALL
        SELECT order_id, list_append(ids, product_id)
        FROM holdings JOIN contents USING (order_id) WHERE product_id > ids[-1]
        QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= (FROM threshold))
    SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size,
           count(*) AS basket_count, count(*) / (FROM all_baskets) AS support
    FROM holdings WHERE len(ids) > 1 GROUP BY ids)"""
