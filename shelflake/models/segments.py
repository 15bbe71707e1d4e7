"""Buyer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.analytics.inputs import buyers
from shelflake.functions.times import truncate_to_date
from shelflake.runs import YEAR_END
from shelflake.session import materialize_and_measure

_FEATURES = ("recency_days", "order_count", "spend")
_CELLS_PER_STDDEV = 20
_SEED = 1


def segment_buyers(df: DataFrame, num_segments: int) -> DataFrame:
    """Add a `segment` column by clustering the log-transformed, standardized RFM features.

    K-means is trained on a fine grid of weighted cells, whose size levels off as the number of buyers
    grows, so its iterations never scan the individual buyers.
    """
    log_features = {
        name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0)))
        for name in _FEATURES
    }
    df, feature_stats = materialize_and_measure(
        df,
        "buyers",
        **{
            name: F.array(F.avg(feature), F.stddev_pop(feature))
            for name, feature in log_features.items()
        },
    )
    scaled_features = [
        _standardize(feature, *feature_stats[name])
        for name, feature in log_features.items()
    ]

    cell_indices = [F.floor(feature * _CELLS_PER_STDDEV) for feature in scaled_features]
    grid = df.groupBy(*cell_indices).agg(
        F.array(*map(F.avg, scaled_features)).alias("centre"),
        F.count("*").alias("buyers"),
    )
    grid, metrics = materialize_and_measure(
        grid.select("centre", "buyers"), "grid", cells=F.count("*")
    )
    if metrics["cells"] < 2:
        return df.withColumn("segment", F.lit(0))

    kmeans = KMeans(
        k=num_segments,
        weightCol="buyers",
        predictionCol="segment",
        tol=0.01,
        seed=_SEED,
    )
    model = kmeans.fit(grid.withColumn("features", array_to_vector("centre")))
    return model.transform(
        df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    ).drop("features")


def _standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev else value * 0


def customer_segments(
    spark: SparkSession,
    feed_dir: str,
    num_segments: int = 5,
    as_of_date: date | None = None,
) -> DataFrame:
    """Return each buyer's features and segment. Recency is measured at `as_of_date` (default: year end)."""
    recency = F.datediff(
        F.lit(as_of_date or YEAR_END.at.date()), truncate_to_date("last_order_at")
    )
    buyers_df = buyers(spark, feed_dir).withColumn("recency_days", recency)
    return segment_buyers(buyers_df.select("customer_id", *_FEATURES), num_segments)
