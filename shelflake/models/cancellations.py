"""Predict an order's cancellation risk from features available when it is placed."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import ORDERS
from shelflake.functions.rows import sum_or_zero
from shelflake.functions.text import folded
from shelflake.functions.times import moment
from shelflake.operators.joins import skew_join
from shelflake.session import materialize, materialize_and_measure, scratch_dir
from shelflake.sources.feeds import read_current

_CATEGORICAL_FEATURES = ("method", "store", "time_of_day")
_FEATURES = (*_CATEGORICAL_FEATURES, "size")
_HOURS_PER_BUCKET = 3

# Pseudo-count, in orders, that shrinks category rates toward the global rate and coefficients toward zero.
_PRIOR_STRENGTH = 10


def predict_cancellation_risk(
    history_df: DataFrame, new_orders_df: DataFrame
) -> DataFrame:
    """Add `risk` to the new orders, using logistic regression on historical orders labeled by `cancelled`.

    Store, payment method and time of day are target-encoded with smoothed cancellation rates. The
    rates are joined, so store cardinality is unlimited, and null or unseen values get the global rate.
    Orders with identical features are pre-aggregated, so the solver iterates over count-weighted rows.
    """
    counts_df, totals = materialize_and_measure(
        _with_features(history_df).groupBy(*_FEATURES, "cancelled").count(),
        "order-features",
        orders=sum_or_zero("count"),
        cancelled=sum_or_zero(F.when(F.col("cancelled"), F.col("count"))),
    )
    if totals["cancelled"] in (0, totals["orders"]):
        # A classifier needs both classes; fall back to the Laplace-smoothed global rate.
        return new_orders_df.withColumn(
            "risk", F.lit((totals["cancelled"] + 1) / (totals["orders"] + 2))
        )

    global_rate = totals["cancelled"] / totals["orders"]
    label = F.col("cancelled").cast("int")
    train_df = _target_encode(counts_df, counts_df, global_rate, own_outcome=label)
    train_df = train_df.groupBy(*_FEATURES, label.alias("label")).agg(
        F.sum("count").alias("count")
    )
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / totals["orders"],
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(assemble(materialize(train_df, "order-rates")))
    # A fitted model references the session through its training summary, and Spark 4.1 can't serialize
    # the session for executors once it has observed any metrics. Saving and reloading drops the summary.
    model_path = scratch_dir(new_orders_df.sparkSession, "cancellation-model")
    model.save(model_path)
    encoded_df = _target_encode(_with_features(new_orders_df), counts_df, global_rate)
    scored_df = LogisticRegressionModel.load(model_path).transform(assemble(encoded_df))
    return scored_df.select(
        *new_orders_df.columns, F.get(vector_to_array("probability"), 1).alias("risk")
    )


def _with_features(orders_df: DataFrame) -> DataFrame:
    amount = F.greatest(F.col("total_amount").cast("double"), F.lit(0))
    return orders_df.withColumns(
        {
            "method": folded("payment_method"),
            "store": F.col("store_id"),
            "time_of_day": F.floor(F.hour("order_timestamp") / _HOURS_PER_BUCKET),
            "size": F.floor(F.log1p(amount), 1).cast("double"),
        }
    )


def _target_encode(
    df: DataFrame,
    counts_df: DataFrame,
    global_rate: float,
    own_outcome: Column | None = None,
) -> DataFrame:
    """Replace each category with the log odds ratio of its smoothed rate in `counts_df` to `global_rate`.

    For training data, pass the label as `own_outcome` for leave-one-out encoding. This avoids target
    leakage by excluding each order from its own rates, just as new orders are excluded from theirs.
    """
    for feature in _CATEGORICAL_FEATURES:
        category_totals_df = counts_df.groupBy(feature).agg(
            sum_or_zero("count").alias("_orders"),
            sum_or_zero(F.when(F.col("cancelled"), F.col("count"))).alias("_cancelled"),
        )
        order_count = F.col("_orders")
        cancelled_count = F.col("_cancelled")
        if own_outcome is not None:
            order_count = order_count - 1
            cancelled_count = cancelled_count - own_outcome
        rate = (cancelled_count + _PRIOR_STRENGTH * global_rate) / (
            order_count + _PRIOR_STRENGTH
        )
        log_odds_ratio = F.round(
            F.log(rate / (1 - rate)) - math.log(global_rate / (1 - global_rate)), 2
        )
        df = skew_join(df, category_totals_df, feature, "left").withColumn(
            feature, F.coalesce(log_odds_ratio, F.lit(0.0))
        )
        df = df.drop("_orders", "_cancelled")
    return df


def order_cancellation_risk(
    spark: SparkSession, feed_dir: str, train_cutoff: datetime = datetime(2026, 10, 1)
) -> DataFrame:
    """Train on orders before `train_cutoff`; return the outcome and predicted risk of those from then on."""
    is_cancelled = F.col("order_status").eqNullSafe("Cancelled")
    orders_df = read_current(spark, feed_dir, ORDERS).withColumn(
        "cancelled", is_cancelled
    )
    is_before_cutoff = F.col("order_timestamp") < moment(train_cutoff)
    scored_df = predict_cancellation_risk(
        orders_df.where(is_before_cutoff), orders_df.where(~is_before_cutoff)
    )
    return scored_df.select("order_id", "cancelled", "risk")
