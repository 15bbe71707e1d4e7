"""Source data quality audits: constraint checks and load volume anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.entities import (
    IS_ACTIVE_COL,
    CREATED_COL,
    ENTITIES,
    LOADED_AT_COL,
    MAX_TEXT_LENGTHS,
    UPDATED_COL,
    Entity,
)
from shelflake.functions.rows import zero_if_null
from shelflake.functions.times import truncate_to_date
from shelflake.operators.checks import RowCheck, build_check_report, holds, max_length
from shelflake.operators.frames import union_all
from shelflake.session import materialize_and_measure
from shelflake.sources.feeds import read_feed

_BASELINE_WEEKS = 4
_ANOMALY_RATIO_THRESHOLD = 2
_ANOMALY_DEVIATION_THRESHOLD = 3


def build_source_checks(entity: Entity) -> list[RowCheck]:
    """Build the row-level checks for an entity's feed."""
    feed = entity.feed_name
    text_cols = [name for name in entity.attributes if name in MAX_TEXT_LENGTHS]
    return [
        *(max_length(feed, name, MAX_TEXT_LENGTHS[name]) for name in text_cols),
        RowCheck(
            feed,
            IS_ACTIVE_COL,
            "accepted_values",
            f"{IS_ACTIVE_COL} IS NULL OR {IS_ACTIVE_COL} NOT IN ('Y', 'N')",
        ),
        holds(
            feed, UPDATED_COL, "not_before_creation", f"{UPDATED_COL} >= {CREATED_COL}"
        ),
        holds(
            feed, UPDATED_COL, "not_after_delivery", f"{UPDATED_COL} <= {LOADED_AT_COL}"
        ),
    ]


def source_constraint_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count text length, active flag and timestamp violations per feed and check.

    An update timestamp after the load time is the most serious: it advances the cursor past rows yet to arrive.
    """
    checks = [check for entity in ENTITIES for check in build_source_checks(entity)]
    feeds = {
        entity.feed_name: read_feed(spark, feed_dir, entity) for entity in ENTITIES
    }
    return build_check_report(checks, feeds).drop("severity")


def detect_volume_anomalies(records_df: DataFrame) -> DataFrame:
    """Return each `table_name` and `load_date` with significantly 'fewer' or 'more' rows than its baseline.

    The baseline is the median for the same weekday over the previous four weeks, which is robust to a
    single backfill or outage. A feed's first four weeks are skipped. An anomaly must differ from the
    baseline by more than both a factor of two and three Poisson standard deviations. Days without rows
    count as zero, up to the latest load date across all feeds.
    """
    daily_counts_df, metrics = materialize_and_measure(
        records_df.groupBy("table_name", "load_date").agg(
            F.count("*").alias("row_count")
        ),
        "daily-loads",
        last_day=F.max("load_date"),
    )
    date_range = F.sequence(F.min("load_date"), F.lit(metrics["last_day"]).cast("date"))
    calendar_df = daily_counts_df.groupBy("table_name").agg(date_range.alias("days"))
    baseline_window = (
        Window.partitionBy("table_name", F.weekday("load_date"))
        .orderBy("load_date")
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    actual = F.col("row_count")
    baseline = F.col("usual_rows")
    exceeds_ratio = (actual > baseline * _ANOMALY_RATIO_THRESHOLD) | (
        actual * _ANOMALY_RATIO_THRESHOLD < baseline
    )
    exceeds_deviation = F.abs(
        actual - baseline
    ) > _ANOMALY_DEVIATION_THRESHOLD * F.sqrt(F.greatest(baseline, F.lit(1)))
    has_history = F.count("*").over(baseline_window) == _BASELINE_WEEKS
    median = F.percentile(actual, 0.5).over(baseline_window)
    return (
        calendar_df.select("table_name", F.explode("days").alias("load_date"))
        .join(daily_counts_df, ["table_name", "load_date"], "left")
        .withColumn("row_count", zero_if_null(actual))
        .withColumn("usual_rows", F.when(has_history, median))
        .where(exceeds_ratio & exceeds_deviation)
        .withColumn("direction", F.when(actual < baseline, "fewer").otherwise("more"))
    )


def delivery_volume_anomalies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report drops and spikes in each feed's daily volume, which a freshness check would miss."""
    return detect_volume_anomalies(
        union_all(
            read_feed(spark, feed_dir, entity).select(
                F.lit(entity.feed_name).alias("table_name"),
                truncate_to_date(LOADED_AT_COL).alias("load_date"),
            )
            for entity in ENTITIES
        )
    )
