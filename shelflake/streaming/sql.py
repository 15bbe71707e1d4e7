"""DuckDB reference SQL for the streaming queries, evaluated as a single batch over the full feeds."""

from __future__ import annotations

from shelflake.entities import CUSTOMERS
from shelflake.sql import OPEN_END, sum_money, versions, with_current

STREAM_SILVER_ORDERS_SQL = f"{with_current()} FROM orders_t"

STREAM_BRONZE_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_order_items"

STREAM_CUSTOMER_HISTORY_SQL = f"""
SELECT * EXCLUDE (updated_timestamp, loaded_at), updated_timestamp AS valid_from,
       lead(updated_timestamp, 1, {OPEN_END})
           OVER (PARTITION BY customer_id ORDER BY updated_timestamp) AS valid_to
FROM {versions(CUSTOMERS)}"""

STREAM_HOURLY_SALES_SQL = f"""{with_current()}
SELECT date_trunc('hour', order_timestamp) AS hour_start, payment_method,
       count(*) AS order_count, {sum_money("total_amount")} AS sales_amount
FROM orders_t WHERE is_active = 'Y' AND order_timestamp IS NOT NULL GROUP BY ALL"""

STREAM_ORDER_LINES_SQL = f"""{with_current()}
SELECT order_item_id, order_id, i.product_id, quantity, line_amount,
       customer_id, store_id, order_timestamp, order_status, category
FROM order_items_t i JOIN orders_t USING (order_id) LEFT JOIN products_t USING (product_id)"""

STREAM_LINE_CHECKS_SQL = f"""{with_current()}
SELECT i.loaded_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (order_id IS NULL) AS null_order_ids,
       count(*) FILTER (i.product_id IS NULL) AS null_product_ids,
       count(i.product_id) FILTER (p.product_id IS NULL) AS unknown_products,
       count(*) FILTER (line_amount < 0) AS negative_amounts,
       count(*) FILTER (order_id IS NULL OR p.product_id IS NULL OR line_amount < 0) AS quarantined
FROM raw_order_items i LEFT JOIN products_t p USING (product_id)
GROUP BY ALL"""
