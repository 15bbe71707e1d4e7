"""Change feeds: Parquet tables `raw_<entity>.parquet` that hold every delivered row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelflake.entities import ENTITIES, LISTED_AT_COL, LOADED_AT_COL, Entity
from shelflake.operators.versions import get_latest_records
from shelflake.runs import Run
from shelflake.session import configure_session
from shelflake.sources.files import Folder
from shelflake.sources.lake import BRONZE, Lake, read_bronze_deliveries
from shelflake.sources.tables import require_columns

Query = Callable[[SparkSession, str], DataFrame]


def feed_path(feed_dir: str, entity: Entity) -> str:
    """Where the entity's feed lies; this may be a file or a folder of files."""
    return f"{feed_dir}/{_feed_file_name(entity)}"


def _feed_file_name(entity: Entity) -> str:
    return f"{entity.feed_name}.parquet"


def find_lake(spark: SparkSession, feed_dir: str) -> Lake | None:
    """The lake whose root is `feed_dir`, or None if that is a folder of feeds."""
    folder = Folder(spark, feed_dir)
    is_lake = folder.exists(BRONZE) and not any(
        folder.exists(_feed_file_name(e)) for e in ENTITIES
    )
    return Lake(spark, feed_dir) if is_lake else None


def feeds_only(query: Query) -> Query:
    """Mark a query that replays the year's runs, so that it refuses a lake, whose runs are its own."""

    @wraps(query)
    def guarded(spark: SparkSession, feed_dir: str) -> DataFrame:
        if find_lake(spark, feed_dir):
            raise ValueError(
                f"{query.__name__} needs a folder of feeds, but {feed_dir} is a lake"
            )
        return query(spark, feed_dir)

    guarded.needs_feeds = True
    return guarded


def read_feed(spark: SparkSession, feed_dir: str, entity: Entity) -> DataFrame:
    """Every delivered row of the entity, with its declared schema.

    `feed_dir` may also be the root of a lake, whose bronze layer then stands in for the feeds.
    """
    if lake := find_lake(spark, feed_dir):
        return read_bronze_deliveries(lake.bronze(entity), entity)
    return (
        configure_session(spark)
        .read.schema(entity.feed_schema)
        .parquet(feed_path(feed_dir, entity))
    )


def read_listings(
    spark: SparkSession, feed_dir: str, run: Run, entity: Entity
) -> DataFrame:
    """The lists of the entity's ids in `listed_<entity>.parquet` that the run sees."""
    listings = spark.read.schema(entity.listing_schema).parquet(
        f"{feed_dir}/{entity.listing_name}.parquet"
    )
    return listings.where(run.sees(LISTED_AT_COL))


def read_current(spark: SparkSession, feed_dir: str, entity: Entity) -> DataFrame:
    """The current row of each id: what silver holds after a full refresh."""
    return get_latest_records(read_feed(spark, feed_dir, entity), entity.key)


@dataclass(frozen=True)
class FeedSource:
    """A folder of feeds as the source of bronze.

    With `loaded_at` as the cursor, a sync takes every new delivery. With `updated_timestamp` it
    behaves like a poll of the database, and passes over rows that arrive late.
    """

    spark: SparkSession
    feed_dir: str
    cursor: str = LOADED_AT_COL

    def deliveries(self, entity: Entity, run: Run, checkpoint: str | None) -> DataFrame:
        """All that the run sees; Spark pushes the sync's own checkpoint filter into the scan.

        A declared schema alone would read a missing column as nulls, so the files' schema is
        compared with it first.
        """
        path = feed_path(self.feed_dir, entity)
        require_columns(entity.feed_schema, self.spark.read.parquet(path).schema, path)
        return read_feed(self.spark, self.feed_dir, entity).where(run.sees())
