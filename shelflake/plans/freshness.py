"""Check source freshness based on the time of each source's latest load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.entities import ENTITIES, LOADED_AT_COL, Entity
from shelflake.functions.times import hours_between, moment
from shelflake.operators.frames import union_all
from shelflake.runs import DAYS_AFTER_YEAR_END, YEAR_END
from shelflake.sources.feeds import read_feed
from shelflake.sources.lake import BRONZE, Lake


@dataclass(frozen=True)
class FreshnessLimits:
    """Age thresholds above which a source is overdue ('warn') or stale ('error')."""

    warn_after_hours: float = 24
    error_after_hours: float = 168

    def rate(
        self, last_loads_df: DataFrame, check_times: Sequence[datetime]
    ) -> DataFrame:
        """Return each table's age and status at each check time. A null `last_loaded_at` counts as stale."""
        age = F.col("age_hours")
        status = (
            F.when(age.isNull() | (age > self.error_after_hours), "error")
            .when(age > self.warn_after_hours, "warn")
            .otherwise("pass")
        )
        checked_at = F.explode(F.array(*map(moment, check_times))).alias("checked_at")
        return (
            last_loads_df.select("table_name", checked_at, "last_loaded_at")
            .withColumn("age_hours", hours_between("last_loaded_at", "checked_at"))
            .withColumn("status", status)
        )


def find_stale_sources(
    lake: Lake, limits: Mapping[Entity, FreshnessLimits], checked_at: datetime
) -> list[Entity]:
    """Return sources past their error threshold or never loaded. Uses sync metadata and reads no rows."""

    def is_stale(entity: Entity) -> bool:
        last_loaded_at = lake.table(BRONZE, entity.name).state.get("last_loaded_at")
        cutoff = checked_at - timedelta(hours=limits[entity].error_after_hours)
        return last_loaded_at is None or datetime.fromisoformat(last_loaded_at) < cutoff

    return list(filter(is_stale, limits))


def source_freshness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the age and freshness status of every feed at year end and again several days later."""
    last_loads_df = union_all(
        read_feed(spark, feed_dir, entity).select(
            F.lit(entity.feed_name).alias("table_name"),
            F.max(LOADED_AT_COL).alias("last_loaded_at"),
        )
        for entity in ENTITIES
    )
    return FreshnessLimits().rate(last_loads_df, [YEAR_END.at, DAYS_AFTER_YEAR_END.at])
