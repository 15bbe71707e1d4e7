"""Near-duplicate embedding detection: an exact cosine similarity join by dual cover tree traversal.

Exact duplicates are compared only once. The top level of the tree is partitioned across the cluster.
Each vector is assigned to its nearest pivot and is a *member* of one of its two cells (`home`): the
*core*, within half the threshold distance, or the surrounding *outer* cell. All members of a core match
each other, so their links are counted without being enumerated.

If two similar vectors have different pivots, one of them lies within half the threshold distance of the
hyperplane between those pivots. To find every pair, each vector is therefore sent as a *query* to probe
the cells (`visits`) of its own pivot and of pivots whose hyperplane is that close, skipping cores out of
range. Each task traverses the tree of a bounded slice of a cell's queries against a slice of its members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from shelflake.llm.corpus import id_from_key, row_key
from shelflake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    PairBatch,
    Siblings,
    cosine_to_distance,
    find_similar_pairs,
)
from shelflake.llm.link_groups import (
    NODE_TYPE,
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    group_exact_duplicates,
    assign_duplicate_groups,
)
from shelflake.llm.workers import per_group, map_groups, map_partitions
from shelflake.operators.joins import skew_join
from shelflake.session import materialize, materialize_and_measure, configure_session

# Maximum number of elements in the broadcast pivot matrix. Beyond that, cells are split into more slices.
_MAX_PIVOT_VALUES = 1 << 22
_MAX_PIVOTS = 1 << 16
_MAX_MATRIX_ELEMENTS = 1 << 21

# Ratio of a task's query capacity to its member capacity. Query trees are built in batches.
_QUERIES_PER_CELL_MEMBER = 4
_QUERIES_PER_TREE = 1024


@dataclass(frozen=True)
class CosineJoin:
    """Links (`vec_id`, `embedding`) rows whose double-precision cosine similarity is at least `threshold`.

    `cell_size` is the target number of members per cell, and only affects partitioning.

    Vectors that are null, empty or zero, or have a null or non-finite component, never match.
    Shorter vectors are zero-padded. Repeated rows are treated as exact duplicates, null ids sort
    last, other columns are ignored, and empty input produces empty output.
    """

    threshold: float = 0.95
    cell_size: int = 2048

    def __post_init__(self) -> None:
        if not -1 < self.threshold < 1 - DISTANCE_TOLERANCE**2:
            raise ValueError("the threshold must lie strictly between -1 and 1")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return each `vec_id` with `n_links`, its component's minimum id, and `kept` if it is that minimum."""
        keyed, distinct_vectors, routed = self._routed(embeddings)
        aggs = F.sum("n_copies").alias("all_copies"), F.min("node").alias("root")
        core = routed.where("is_core")
        # Safe to broadcast: at most one row per pivot.
        core = core.join(
            F.broadcast(core.groupBy("home").agg(*aggs).where("all_copies > 1")), "home"
        )
        core_counts = core.selectExpr(
            "node", "double(all_copies - n_copies) AS n_links", "root"
        )
        link_counts = self._compare(
            routed, self._tally, LINK_COUNTS_SCHEMA
        ).unionByName(core_counts)
        return assign_duplicate_groups(keyed, distinct_vectors, link_counts).select(
            id_from_key("key").alias("vec_id"),
            "n_links",
            id_from_key("root").alias("component_id"),
            "kept",
        )

    def pairs(self, embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the (`low_id`, `high_id`) links between distinct vectors, and the exact-duplicate mapping.

        Identical vectors are represented by their minimum id, which the second DataFrame gives as each
        `vec_id`'s `class_id`. Unlike `groups`, the output is quadratic in the near-duplicate group size.
        """
        keyed, distinct_vectors, routed = self._routed(embeddings)
        with_own_cell = routed.withColumn(
            "visits", F.array_union("visits", F.array("home"))
        )
        matches = self._compare(
            with_own_cell, self._list_pairs, f"one {NODE_TYPE}, other {NODE_TYPE}"
        )
        endpoints = F.least("one", "other").alias("low"), F.greatest(
            "one", "other"
        ).alias("high")
        pairs = matches.where("one != other").select(*endpoints).distinct()
        membership = skew_join(
            keyed, distinct_vectors.select("content", "node"), "content", "left"
        )
        return (
            pairs.select(
                id_from_key("low").alias("low_id"), id_from_key("high").alias("high_id")
            ),
            membership.withColumn("node", F.coalesce("node", "key")).select(
                id_from_key("key").alias("vec_id"),
                id_from_key("node").alias("class_id"),
            ),
        )

    def _routed(self, embeddings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the keyed rows, the distinct vectors, and those vectors with `home` and `visits` assigned."""
        spark = configure_session(embeddings.sparkSession)
        keyed = _add_key_and_content_hash(embeddings)
        distinct_vectors, metrics = materialize_and_measure(
            group_exact_duplicates(keyed),
            "vectors",
            count=F.count("*"),
            length=F.max(F.size("vector")),
        )
        dim = metrics["length"] or 1
        num_pivots = min(
            math.ceil(metrics["count"] / self.cell_size),
            _MAX_PIVOT_VALUES // dim,
            _MAX_PIVOTS,
        )
        sample = (
            distinct_vectors.orderBy("content")
            .limit(max(1, num_pivots))
            .select("vector")
            .toArrow()
        )
        pivots = spark.sparkContext.broadcast(
            self._spread_out(_normalize_vectors(sample["vector"], dim))
        )
        vectors = distinct_vectors.drop("content")
        schema = (
            f"{vectors.schema.toDDL()}, is_core boolean, home int, visits array<int>"
        )
        routed = map_partitions(vectors, partial(self._route, pivots), schema)
        return keyed, distinct_vectors, materialize(routed, "routed")

    def _spread_out(self, pivots: np.ndarray) -> np.ndarray:
        """Drop pivots that match an earlier pivot, so that a tight cluster falls into a single core."""
        keep_mask = np.ones(len(pivots), bool)
        batch_size = _MAX_MATRIX_ELEMENTS // _MAX_PIVOTS
        for start in range(0, len(pivots), batch_size):
            is_similar = (
                pivots[start : start + batch_size] @ pivots[: start + batch_size].T
                >= self.threshold
            )
            keep_mask[start : start + batch_size] = ~np.tril(is_similar, start - 1).any(
                axis=1
            )
        return pivots[keep_mask]

    def _route(
        self, broadcast_pivots: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        """Assign each vector its own cell and the cells to probe. Pivot p has outer cell 2p and core 2p + 1."""
        pivots = broadcast_pivots.value
        radius = cosine_to_distance(self.threshold) / 2
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(
                max(1, _MAX_MATRIX_ELEMENTS // max(pivots.shape))
            ):
                cosines = (
                    _normalize_vectors(batch["vector"], pivots.shape[1]) @ pivots.T
                )
                nearest = cosines.argmax(axis=1)
                max_cosine = cosines.max(axis=1)
                is_core = cosine_to_distance(max_cosine) <= radius - DISTANCE_TOLERANCE
                # Distance to the hyperplane between two pivots = cosine difference / distance between them.
                probe_outer = (
                    max_cosine[:, None] - cosines
                    <= cosine_to_distance(pivots[nearest] @ pivots.T) * radius
                    + DISTANCE_TOLERANCE
                )
                probe_core = probe_outer & (
                    cosine_to_distance(cosines) <= 3 * radius + DISTANCE_TOLERANCE
                )
                probe_core[is_core, nearest[is_core]] = False
                probes = np.stack([probe_outer, probe_core], axis=2).reshape(
                    len(probe_outer), -1
                )
                new_columns = {
                    "is_core": is_core,
                    "home": (2 * nearest + is_core).astype(np.int32),
                    "visits": to_list_array(
                        np.nonzero(probes)[1].astype(np.int32),
                        lengths_to_offsets(probes.sum(axis=1)),
                    ),
                }
                yield pa.table(
                    [*batch.columns, *new_columns.values()],
                    [*batch.schema.names, *new_columns],
                )

    def _compare(
        self,
        routed: DataFrame,
        process_tile: Callable[[pa.Table], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        tile_keys = ["cell", "resident_slice", "visitor_slice"]
        return map_groups(
            self._tiles(routed), tile_keys, per_group(process_tile), schema
        )

    def _tiles(self, routed: DataFrame) -> DataFrame:
        """Pair every member slice of a cell with every query slice. Query rows have a null `visits`."""
        members = routed.withColumn("cell", F.col("home"))
        queries = routed.withColumn("cell", F.explode("visits")).drop("visits")
        assignments = members.unionByName(queries, allowMissingColumns=True)
        is_member = F.col("visits").isNotNull()
        slice_size = 1.5 * self.cell_size
        # Safe to broadcast: at most two rows per pivot.
        slice_counts = assignments.groupBy("cell").agg(
            F.ceil(F.count_if(is_member) / slice_size).alias("resident_slices"),
            F.ceil(
                F.count_if(~is_member) / (slice_size * _QUERIES_PER_CELL_MEMBER)
            ).alias("visitor_slices"),
        )
        active_cells = slice_counts.where("resident_slices > 0 AND visitor_slices > 0")
        assignments = assignments.join(F.broadcast(active_cells), "cell").selectExpr(
            *members.columns,
            "pmod(xxhash64(node), nvl2(visits, resident_slices, visitor_slices)) AS own",
            "explode(sequence(0, nvl2(visits, visitor_slices, resident_slices) - 1)) AS other",
        )
        return assignments.selectExpr(
            *members.columns,
            "nvl2(visits, own, other) AS resident_slice",
            "nvl2(visits, other, own) AS visitor_slice",
        )

    def _traversals(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Iterator[PairBatch]]]:
        """For each query batch, yield its row indices, the member row indices and the matches between them."""
        points = _normalize_vectors(tile["vector"])
        is_member = np.asarray(tile["visits"].is_valid())
        members = np.flatnonzero(is_member)
        all_queries = np.flatnonzero(~is_member)
        if len(members):
            tree = Siblings.tree(points[members])
            for start in range(0, len(all_queries), _QUERIES_PER_TREE):
                queries = all_queries[start : start + _QUERIES_PER_TREE]
                yield queries, members, find_similar_pairs(
                    Siblings.tree(points[queries]), tree, self.threshold
                )

    def _list_pairs(self, tile: pa.Table) -> Iterator[pa.Table]:
        for queries, members, matches in self._traversals(tile):
            for left, right, complete in matches:
                if complete:
                    left, right = np.repeat(left, len(right)), np.tile(right, len(left))
                endpoints = tile["node"].take(queries[left]), tile["node"].take(
                    members[right]
                )
                yield pa.table(list(endpoints), ["one", "other"])

    def _tally(self, tile: pa.Table) -> Iterator[pa.Table]:
        """Count a tile's links. Vectors that probe each other's cells match twice, each with weight 0.5."""
        counter = LinkCounter(tile.num_rows)
        copies = np.asarray(tile["n_copies"])
        cell_ids = np.asarray(tile["home"])
        # A vector in an outer cell also matches itself in one of the cell's tiles, so subtract that once.
        is_first_tile = np.asarray(tile["visits"].is_valid()) & (
            np.asarray(tile["visitor_slice"]) == 0
        )
        counter.n_links -= copies * (is_first_tile & ~np.asarray(tile["is_core"]))
        for queries, members, matches in self._traversals(tile):
            cells, cell_indices = np.unique(cell_ids[queries], return_inverse=True)
            weights = 1 - _build_cell_probe_mask(
                cells, tile["visits"].take(members)
            ) / np.float32(2)
            for left, right, complete in matches:
                query_rows = queries[left]
                member_rows = members[right]
                if complete:
                    matched_cells, inverse = np.unique(
                        cell_indices[left], return_inverse=True
                    )
                    pair_weights = weights[np.ix_(matched_cells, right)]
                    counter.n_links[query_rows] += (pair_weights @ copies[member_rows])[
                        inverse
                    ]
                    counter.n_links[member_rows] += (
                        np.bincount(inverse, copies[query_rows]) @ pair_weights
                    )
                    matched_rows = np.concatenate([query_rows, member_rows])
                    counter.connect(
                        matched_rows, np.full_like(matched_rows, member_rows[0])
                    )
                else:
                    pair_weights = weights[cell_indices[left], right]
                    np.add.at(
                        counter.n_links, query_rows, pair_weights * copies[member_rows]
                    )
                    np.add.at(
                        counter.n_links, member_rows, pair_weights * copies[query_rows]
                    )
                    counter.connect(query_rows, member_rows)
        yield counter.table(tile["node"])


def _add_key_and_content_hash(embeddings: DataFrame) -> DataFrame:
    """Return each row's `key`, `vector` and 128-bit `content` hash, which is null for invalid vectors."""
    vector = F.col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    content_hash = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    return embeddings.select(
        row_key("vec_id", vector).alias("key"),
        F.when(is_valid, content_hash).alias("content"),
        vector.alias("vector"),
    )


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, min_dim: int = 1
) -> np.ndarray:
    """Return float64 unit vectors zero-padded to at least `min_dim`. Scaling first avoids norm overflow."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    points = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    points[np.arange(points.shape[1]) < lengths[:, None]] = values
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _build_cell_probe_mask(
    cells: np.ndarray, probe_lists: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask where [i, j] is true if `probe_lists[j]` contains `cells[i]`. `cells` must be sorted."""
    probed_cells, offsets = flatten_lists(probe_lists)
    in_cells = np.isin(probed_cells, cells)
    mask = np.zeros((len(cells), len(probe_lists)), bool)
    mask[
        np.searchsorted(cells, probed_cells[in_cells]),
        offsets_to_segment_ids(offsets)[in_cells],
    ] = True
    return mask
