"""Run streaming jobs on files arriving in a landing directory, or replay feeds through them.

Jobs keep their state in lake tables instead of Spark's state store. That state covers the full
history, so no watermark is needed and late-arriving rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflake.entities import Entity
from shelflake.operators.frames import union_all
from shelflake.runs import YEAR_RUNS, Run, first_seen_conditions
from shelflake.session import run_concurrently, scratch_dir
from shelflake.sources.feeds import feed_path, read_feed
from shelflake.sources.files import Folder
from shelflake.sources.lake import Lake

Batch = Mapping[Entity, DataFrame]

_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of new records to a lake.

    Spark retries the last batch after a failure, so `apply` must be idempotent. It receives
    one DataFrame per entity and a name that identifies the batch.
    """

    name: str
    lake: Lake
    entities: Sequence[Entity]
    apply: Callable[[Batch, str], None]

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Stream the Parquet files in `<landing_dir>/<entity>/`, resuming from the job's checkpoint.

        Without a trigger `interval`, such as "1 minute", the query processes all available data and stops.
        """
        return self._follow(
            {entity: f"{landing_dir}/{entity.name}" for entity in self.entities},
            interval,
        )

    def _follow(
        self, source_paths: Mapping[Entity, str], interval: str | None = None
    ) -> StreamingQuery:
        stream_df = union_all(
            starmap(self._stream, source_paths.items()), fill_missing=True
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._apply_batch)
            .option("checkpointLocation", f"{self.lake.root}/streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def replay(self, feed_dir: str, runs: Sequence[Run] = YEAR_RUNS) -> None:
        """Backfill from full feeds, streaming them in place if they are all directories.

        Spark can't stream a single file, so otherwise rows are copied to a landing directory, run by run.
        """
        spark = self.lake.spark
        source_paths = {entity: feed_path(feed_dir, entity) for entity in self.entities}
        if all(Folder(spark, path).is_there for path in source_paths.values()):
            self._follow(source_paths).awaitTermination()
            return
        landing_dir = scratch_dir(spark, "inbox")

        def write_increment(is_new: Column, entity: Entity) -> None:
            increment_df = read_feed(spark, feed_dir, entity).where(is_new)
            increment_df.write.mode("append").parquet(f"{landing_dir}/{entity.name}")

        for is_new in first_seen_conditions(runs):
            run_concurrently(spark, partial(write_increment, is_new), self.entities)
            self.start(landing_dir).awaitTermination()

    def _stream(self, entity: Entity, path: str) -> DataFrame:
        return (
            self.lake.spark.readStream.schema(entity.feed_schema)
            .option("maxBytesPerTrigger", _BYTES_PER_BATCH)
            .parquet(path)
            .withColumn("entity", F.lit(entity.name))
        )

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = {
            entity: batch_df.where(F.col("entity") == entity.name).select(
                *entity.feed_columns
            )
            for entity in self.entities
        }
        self.apply(batch, f"{self.name}-{batch_id}")
