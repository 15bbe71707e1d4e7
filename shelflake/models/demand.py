"""Daily demand forecast per product category.

Chain-wide demand for each weekday is an exponentially weighted mean of past weeks, allocated to
categories by their exponentially weighted share. Pooling the weekly seasonality keeps forecasts for
small categories stable.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.analytics.inputs import read_sold_order_items
from shelflake.entities import PRODUCTS
from shelflake.functions.rows import zero_if_null, sum_or_zero
from shelflake.functions.times import truncate_to_date
from shelflake.session import materialize_and_measure
from shelflake.sources.feeds import read_current

_HALF_LIFE_DAYS = 56
_DAYS_PER_WEEK = 7


def forecast_demand(demand: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast `days` days of demand from `start`, given rows of `category`, `day` and `units`.

    Only rows before `start` are used for training; the rest only populate `actual_units`. Missing
    days count as zero demand.
    """
    age_days = F.when(F.col("day") < F.lit(start), F.datediff(F.lit(start), "day"))
    weighted = F.col("units") * F.pow(0.5, age_days / _HALF_LIFE_DAYS)
    by_weekday = [
        sum_or_zero(F.when(F.weekday("day") == weekday, weighted))
        for weekday in range(_DAYS_PER_WEEK)
    ]
    demand, metrics = materialize_and_measure(
        demand,
        "demand",
        days=zero_if_null(F.max(age_days)),
        by_weekday=F.array(*by_weekday),
    )
    factors = _weekday_factors(metrics["by_weekday"], metrics["days"], start)

    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        demand.where(age_days.isNotNull())
        .groupBy("category")
        .agg(F.sum(weighted).alias("weighted"))
        .withColumn("day", F.explode(horizon))
        .join(demand, ["category", "day"], "left")
        .select(
            "category",
            F.col("day").alias("forecast_date"),
            zero_if_null("units").alias("actual_units"),
            (F.col("weighted") * F.get(F.lit(factors), F.weekday("day"))).alias(
                "forecast_units"
            ),
        )
    )


def _weekday_factors(
    weighted_units: list[float], history_days: int, start: date
) -> list[float]:
    """Return each weekday's expected demand per weighted unit of a category's past sales."""
    weights = [0.0] * _DAYS_PER_WEEK
    for age_days in range(1, history_days + 1):
        weights[(start.weekday() - age_days) % _DAYS_PER_WEEK] += 0.5 ** (
            age_days / _HALF_LIFE_DAYS
        )
    total_units = sum(weighted_units)
    if not total_units:
        return [0.0] * _DAYS_PER_WEEK
    # Fall back to the daily average for weekdays that the history is too short to cover.
    return [
        units / total_units / weight if weight else 1 / sum(weights)
        for units, weight in zip(weighted_units, weights, strict=True)
    ]


def category_demand_forecast(
    spark: SparkSession, feed_dir: str, start: date = date(2026, 12, 3), days: int = 28
) -> DataFrame:
    """Return forecast and actual units sold per category and day, forecasting as of `start`."""
    order_items = read_sold_order_items(spark, feed_dir).where("quantity > 0")
    products = (
        read_current(spark, feed_dir, PRODUCTS)
        .select("product_id", "category")
        .dropna()
    )
    demand = (
        order_items.groupBy(
            "product_id", truncate_to_date("order_timestamp").alias("day")
        )
        .agg(F.sum("quantity").alias("units"))
        .join(products, "product_id")
        .groupBy("category", "day")
        .agg(F.sum("units").alias("units"))
    )
    return forecast_demand(demand, start, days)
