"""Pack documents into training sequences using best-fit decreasing bin packing.

A document is split only if it is longer than a sequence, into full-window chunks and one remainder.
Chunks are assigned, longest first, to the open window with the smallest sufficient capacity.
See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).

Chunks are hash-partitioned into pools of a few million tokens, which are packed independently. Token
ids are therefore computed once and shuffled once, no source, long document or duplicate row can overload
a task, and the result doesn't depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    places,
)
from shelflake.llm.byte_pairs import BytePairTokenizer
from shelflake.llm.corpus import sanitize_text
from shelflake.llm.workers import per_group, map_partitions, map_sorted_groups
from shelflake.operators.joins import broadcast_if_small
from shelflake.session import get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}, offset long>>"

# Per-row overhead added to the text size, so that a pool of empty texts is also bounded.
_ROW_BYTES = 64

# Rows that share a `doc_id` are salted once they exceed this fraction of a pool.
_SKEW_THRESHOLD_RATIO = 1 / 8


def pack_documents(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    *,
    window: int = 1024,
    dtype: str | None = None,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, ordered by a unique `sequence_id`.

    `ids` holds `n_tokens` unpadded token ids in the NumPy `dtype`, which defaults to the tokenizer's.
    `pieces` records the source of each chunk: `length` tokens from position `start` of the `doc_tokens`
    in `doc_id`, placed at `offset` in the sequence. Each pool covers about `pool_bytes` of text.

    Every token belongs to exactly one chunk. A null or empty `text` yields only the end token, a null
    `doc_id` stays null, and duplicate rows are each packed. Chunks of equal length are assigned in
    `doc_id` order. Other columns are ignored, and empty input produces no sequences.
    """
    if window < 1:
        raise ValueError("a window must hold at least one id")
    pack = partial(
        _pack_pool,
        window,
        np.dtype(tokenizer.dtype),
        np.dtype(dtype or tokenizer.dtype),
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    texts, total_bytes = _salt_skewed_ids(texts, pool_bytes)
    n_pools = max(1, math.ceil(total_bytes / pool_bytes))
    n_partitions = min(n_pools, get_shuffle_partitions(documents.sparkSession))
    chunks = (
        map_partitions(
            texts,
            partial(_tokenize_and_chunk, tokenizer, window),
            f"{_PIECE_SCHEMA}, ids binary, copy long",
        )
        .withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(n_pools))
        )
        .drop("copy")
        .repartitionById(
            n_partitions, F.expr(f"int(pool * {n_partitions} div {n_pools})")
        )
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )
    return map_sorted_groups(chunks, ["pool"], per_group(pack), _SEQUENCE_SCHEMA)


class WindowCapacityTree:
    """Segment tree of open windows, indexed by remaining capacity.

    A leaf stores its index if some window has exactly that capacity; an inner node stores its maximum leaf.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window_id: int, capacity: int) -> None:
        self._with_room[capacity].append(window_id)
        self._mark(capacity, capacity)

    def take_tightest(self, min_capacity: int) -> tuple[int, int] | None:
        """Remove the best-fitting window and return its id and capacity, or None if no window fits."""
        if self._most_room[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < min_capacity)
        capacity = node - self._leaves
        window_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._mark(capacity, 0)
        return window_id, capacity

    def _mark(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def assign_best_fit(lengths: Iterable[int], window: int) -> list[int]:
    """Assign chunks to windows by best fit in input order, and return each chunk's window id."""
    open_windows = WindowCapacityTree(window)
    n_windows = 0
    window_ids = []
    for length in lengths:
        window_id, capacity = open_windows.take_tightest(length) or (n_windows, window)
        n_windows = max(n_windows, window_id + 1)
        if capacity > length:
            open_windows.add(window_id, capacity - length)
        window_ids.append(window_id)
    return window_ids


def _salt_skewed_ids(texts: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a `copy` salt (null unless `doc_id` is skewed) and their total size in bytes.

    Identical rows would otherwise hash to the same pool. They are counted and re-expanded instead of
    numbered in arrival order, so the salt is deterministic across task retries.
    """
    row_bytes = F.octet_length("text").cast("long") + _ROW_BYTES
    id_stats = texts.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    is_skewed = (F.col("rows") > 1) & (
        F.col("bytes") > _SKEW_THRESHOLD_RATIO * pool_bytes
    )
    total_bytes, n_skewed_ids = id_stats.agg(
        F.sum("bytes"), F.count_if(is_skewed)
    ).first()
    unsalted = texts.withColumn("copy", F.lit(None).cast("long"))
    if not n_skewed_ids:
        return unsalted, total_bytes or 0

    skewed_ids = broadcast_if_small(
        id_stats.where(is_skewed).selectExpr("doc_id AS crowded_id"), "crowded-ids"
    )
    join_condition = F.expr("doc_id <=> crowded_id")
    salt_ranges = (
        texts.join(skewed_ids, join_condition, "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn("lot_size", F.ceil(pool_bytes / row_bytes))
        .selectExpr("*", "explode(sequence(0L, count - 1, lot_size)) AS lot")
        .repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "text", "lot"
        )
    )
    salt_expr = "explode(sequence(lot, least(lot + lot_size, count) - 1)) AS copy"
    non_skewed = unsalted.join(skewed_ids, join_condition, "left_anti")
    return (
        non_skewed.unionByName(salt_ranges.selectExpr("doc_id", "text", salt_expr)),
        total_bytes,
    )


def _tokenize_and_chunk(
    tokenizer: BytePairTokenizer, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        token_ids, offsets = tokenizer.encode(batch["text"])
        chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // window))
        doc_indices = offsets_to_segment_ids(chunk_offsets)
        starts = places(chunk_offsets) * window
        doc_tokens = np.diff(offsets)[doc_indices]
        lengths = np.minimum(window, doc_tokens - starts)
        yield pa.table(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens,
                "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                "copy": batch["copy"].take(doc_indices),
            }
        )


def _pack_pool(
    window: int, given: np.dtype, wanted: np.dtype, pool: pa.Table
) -> Iterator[pa.Table]:
    window_ids = np.array(assign_best_fit(np.asarray(pool["length"]).tolist(), window))
    (chunks,) = (
        pool.take(np.argsort(window_ids, kind="stable")).combine_chunks().to_batches()
    )
    chunk_offsets = lengths_to_offsets(np.bincount(window_ids))
    token_offsets = lengths_to_offsets(np.asarray(chunks["length"]))
    sequence_offsets = token_offsets[chunk_offsets]
    offsets_in_sequence = pa.array(
        token_offsets[:-1] - sequence_offsets[offsets_to_segment_ids(chunk_offsets)]
    )
    token_ids = (
        flatten_bytes(chunks["ids"])[0]
        .view(given)
        .astype(wanted, casting="safe", copy=False)
    )
    chunk_metadata = chunks.drop_columns(["ids", "pool"]).append_column(
        "offset", offsets_in_sequence
    )
    yield pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << 32)
            + np.arange(len(sequence_offsets) - 1),
            "n_tokens": np.diff(sequence_offsets),
            "ids": to_binary_array(token_ids, sequence_offsets),
            "pieces": to_list_array(chunk_metadata.to_struct_array(), chunk_offsets),
        }
    )
