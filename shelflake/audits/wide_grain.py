"""Audits of how join fan-out in the wide table inflates counts and sums.

An order's fan-out is derived from its line and employee counts, so these reports never build the wide table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import EMPLOYEES, ORDER_ITEMS, ORDERS
from shelflake.functions.rows import MONEY_TYPE, sum_money, zero_if_null
from shelflake.operators.joins import skew_join
from shelflake.sources.feeds import read_current


def with_line_count(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add `line_count`, the number of line items in each order."""
    counts_df = lines_df.groupBy("order_id").agg(F.count("*").alias("line_count"))
    return orders_df.join(counts_df, "order_id", "left").withColumn(
        "line_count", zero_if_null("line_count")
    )


def with_fan_out(
    orders_df: DataFrame, lines_df: DataFrame, employees_df: DataFrame
) -> DataFrame:
    """Add each order's `line_count`, its store's `staff_count`, and the resulting fan-out as `wide_rows`."""
    joined_df = skew_join(
        with_line_count(orders_df, lines_df),
        _count_staff_by_store(employees_df),
        "store_id",
        "left",
    )
    return joined_df.withColumn(
        "wide_rows",
        _left_join_multiplier("line_count") * _left_join_multiplier("staff_count"),
    )


def wide_repeated_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders that appear in multiple wide table rows, with their row counts."""
    orders_df = _compute_current_fan_out(spark, feed_dir).where("wide_rows > 1")
    return orders_df.select("order_id", F.col("wide_rows").alias("row_count"))


def wide_repeated_employees(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return employees that appear in multiple wide table rows, grouping rows with no employee under a null key."""
    orders_df, lines_df, employees_df = _read_current_inputs(spark, feed_dir)
    store_counts_df = (
        with_line_count(orders_df, lines_df)
        .groupBy("store_id")
        .agg(F.sum(_left_join_multiplier("line_count")).alias("row_count"))
    )
    employee_counts_df = skew_join(employees_df, store_counts_df, "store_id").select(
        "employee_id", "row_count"
    )
    unmatched_stores_df = store_counts_df.join(
        employees_df.select("store_id").distinct(), "store_id", "left_anti"
    )
    null_employee_df = unmatched_stores_df.agg(F.sum("row_count").alias("row_count"))
    return employee_counts_df.unionByName(
        null_employee_df, allowMissingColumns=True
    ).where("row_count > 1")


def items_per_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each order's item count in the order facts, inflated by employee fan-out, and its actual line count."""
    fact_item_count = (
        F.col("line_count") * _left_join_multiplier("staff_count")
    ).alias("fact_item_count")
    return _compute_current_fan_out(spark, feed_dir).select(
        "order_id", fact_item_count, "line_count"
    )


def fact_orders_overcount(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report how much summing order totals over the order fact table overstates each store's sales."""
    orders_df, lines_df, employees_df = _read_current_inputs(spark, feed_dir)
    store_totals_df = (
        with_line_count(orders_df, lines_df)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("true_total"),
            F.sum(_left_join_multiplier("line_count")).alias("rows_per_employee"),
            sum_money(
                F.col("total_amount") * _left_join_multiplier("line_count")
            ).alias("total_per_employee"),
        )
        .join(_count_staff_by_store(employees_df), "store_id", "left")
        .select(
            "store_id",
            "order_count",
            "true_total",
            (F.col("rows_per_employee") * _left_join_multiplier("staff_count")).alias(
                "fact_rows"
            ),
            (F.col("total_per_employee") * _left_join_multiplier("staff_count"))
            .cast(MONEY_TYPE)
            .alias("fact_total"),
        )
    )
    overcount_factor = F.try_divide(
        F.col("fact_total").cast("double"), F.col("true_total").cast("double")
    )
    return store_totals_df.withColumn("overcount_factor", overcount_factor)


def _count_staff_by_store(employees_df: DataFrame) -> DataFrame:
    return employees_df.groupBy("store_id").agg(F.count("*").alias("staff_count"))


def _left_join_multiplier(count_col: str) -> Column:
    """Return the match count with a minimum of 1, since a left join preserves unmatched rows."""
    return F.greatest(count_col, F.lit(1))


def _read_current_inputs(spark: SparkSession, feed_dir: str) -> list[DataFrame]:
    return [
        read_current(spark, feed_dir, entity)
        for entity in (ORDERS, ORDER_ITEMS, EMPLOYEES)
    ]


def _compute_current_fan_out(spark: SparkSession, feed_dir: str) -> DataFrame:
    return with_fan_out(*_read_current_inputs(spark, feed_dir))
