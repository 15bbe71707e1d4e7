"""Run NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import shelflake
from shelflake.session import configure_session, scratch_dir
from shelflake.sources.files import Folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

_prepared_applications: set[str] = set()
_prepare_lock = threading.Lock()

# A worker can alternate between this many concurrent stages without clearing its caches.
_CONCURRENT_STAGES = 16
_cache_clear_callbacks: list[Callable[[], None]] = []

Built = TypeVar("Built")

# Takes a table of complete groups and their offsets: each group's start row, then the table's length.
GroupMapFunc = Callable[[pa.Table, np.ndarray], Iterable[pa.Table]]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size, unless it is already configured.

    Processing a batch of texts takes roughly 20 times its size in memory.
    """
    configure_session(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    sc = spark.sparkContext
    with _prepare_lock:
        if sc.applicationId not in _prepared_applications:
            folder = Folder(spark, scratch_dir(spark, "code"))
            filename = "shelflake-workers.zip"
            folder.publish(filename, _zip_library())
            sc.addPyFile(f"{folder.uri}/{filename}")
            _prepared_applications.add(sc.applicationId)


def _zip_library() -> bytes:
    package_dir = Path(shelflake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def kept_during_stage(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the latest result of `build` across a worker's tasks, until the worker starts a new stage."""
    cached_build = lru_cache(maxsize=1)(build)
    _cache_clear_callbacks.append(cached_build.cache_clear)
    return cached_build


def _enter_stage() -> None:
    _free_memory_once(TaskContext.get().stageId())


@lru_cache(maxsize=_CONCURRENT_STAGES)
def _free_memory_once(_stage_id: int) -> None:
    """Clear caches and release unused memory, which a reused worker would retain from earlier stages."""
    for clear_cache in _cache_clear_callbacks:
        clear_cache()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to batches of the column's values as an Arrow UDF.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it for a filter.
    """
    prepare_workers(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        _enter_stage()
        return func(values)

    return F.arrow_udf(process_batch, return_type).asNondeterministic()(column)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty Arrow batches and return its output as a DataFrame."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _enter_stage()
        for table in func(batch for batch in batches if batch.num_rows):
            yield from table.to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupMapFunc,
    schema: StructType | str,
    *sort_cols: str,
) -> DataFrame:
    """Shuffle by `keys` and apply `func` to the groups. The caller must ensure group sizes are bounded.

    Unlike `applyInArrow`, this passes many small groups in one call, each sorted by `sort_cols`.
    """
    return map_sorted_groups(
        df.repartition(*keys).sortWithinPartitions(*keys, *sort_cols),
        keys,
        func,
        schema,
    )


def map_sorted_groups(
    df: DataFrame, keys: Sequence[str], func: GroupMapFunc, schema: StructType | str
) -> DataFrame:
    """Like `map_groups`, for input already partitioned and sorted by `keys`, which must be non-null."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            starts = _find_group_starts(table.select(keys).flatten())
            if len(starts) > 1:
                yield from func(table.slice(0, starts[-1]).combine_chunks(), starts)
            pending_batches = table.slice(starts[-1]).to_batches()
        if pending_batches:
            last_group = pa.Table.from_batches(pending_batches).combine_chunks()
            yield from func(last_group, np.array([0, last_group.num_rows]))

    return map_partitions(df, process_partition, schema)


def per_group(func: Callable[[pa.Table], Iterable[pa.Table]]) -> GroupMapFunc:
    """Adapt a single-group function for use with `map_groups`."""

    def process_groups(table: pa.Table, offsets: np.ndarray) -> Iterator[pa.Table]:
        for start, end in pairwise(offsets):
            yield from func(table.slice(start, end - start))

    return process_groups


def _find_group_starts(keys: pa.Table) -> np.ndarray:
    is_start = np.zeros(keys.num_rows, bool)
    is_start[0] = True
    for key in keys.columns:
        is_start[1:] |= np.asarray(pc.not_equal(key[1:], key[:-1]), bool)
    return np.flatnonzero(is_start)
