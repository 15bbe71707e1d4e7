"""Spark session utilities: configuration, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8

# A daily run plans hundreds of stages, and many of them repeat for each entity.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark reads the wide table's 58 columns in one generated method of about 4,200 bytes. In a JVM
    # that has completed a daily run, that is nine times slower than the split-method fallback.
    "spark.sql.codegen.hugeMethodLimit": "4000",
}

# Settings that the jobs require on every session, including externally created ones.
_JOB_SETTINGS = {
    # Spark 4.1 lets a union keep its inputs' partitioning, and then fails with "Can't zip RDDs with
    # unequal numbers of partitions" when adaptive execution re-plans one of those inputs.
    "spark.sql.unionOutputPartitioning": "false",
    # Without this, a hot key stays in a single join task if the output is then grouped by that key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task keep a file open for each of its few output partitions, avoiding a sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def build_session(
    app_name: str = "shelflake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return configure_session(
        builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs depend on; readers call this on any session they get."""
    for name, value in _JOB_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for jobs run inside the block, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def wide_schema_codegen_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the codegen method size limit from `build_session` to any session."""
    name = "spark.sql.codegen.hugeMethodLimit"
    return setting(spark, name, _SESSION_DEFAULTS[name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Estimate the number of tasks needed for rows that are about to fan out.

    Spark coalesces partitions by input size, which can leave the entire fan-out to a single task.
    """
    return max(1, min(math.ceil(rows / rows_per_task), get_shuffle_partitions(spark)))


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelflake-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once by writing them to Parquet in shared scratch storage and reading them back.

    The result survives executor loss, supports column pruning, and has a known size, so Spark
    broadcasts it only if it really is small.
    """
    path = scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measure(rows: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Evaluate small, named aggregates in one stage. All columns are read, so prune them first."""
    rows, observation = _attach_observation(rows, aggregates)
    rows.write.format("noop").mode("append").save()
    return observation.get


def materialize_and_measure(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the named aggregates in the same pass."""
    rows, observation = _attach_observation(rows, aggregates)
    return materialize(rows, label), observation.get


def _attach_observation(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so small tables don't leave the cluster idle.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Wrap each job separately so it gets its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
