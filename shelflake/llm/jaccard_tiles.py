"""Exact Jaccard similarity join within neighbourhoods of candidate sets, using tasks of bounded size.

Most neighbourhoods fit into one task. For a larger one, a centre is computed from the shingles that
occur in most sets of a block-sized sample. Jaccard distance is a metric, so the sets within half the
threshold distance of the centre (the *core*) are all linked, and are counted without being compared.
The remaining sets form the *rim*. Both are split into blocks, and two sets are compared only in the
*tile* for their pair of blocks. A set is replicated only to tiles that contain one of its candidates,
so the cost of a long chain is bounded by its number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.arrays import to_list_array, flatten_lists, offsets_to_segment_ids
from shelflake.llm.link_groups import NODE_TYPE, LINK_COUNTS_SCHEMA, LinkCounter
from shelflake.llm.workers import per_group, map_groups
from shelflake.operators.joins import skew_join
from shelflake.session import materialize

# A set occupies one block slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2048
_MAX_MATRIX_ELEMENTS = 1 << 22


@dataclass(frozen=True)
class JaccardTiles:
    threshold: float
    block_size: int

    def tallies(self, sets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compute partial link counts and component roots for the shingle sets.

        `sets` must be materialized, with columns `neighbourhood`, `node`, `n_copies`, `size` and `shingles`.
        In `candidates`, a `root` and every `node` with that root are candidates for each other.
        """
        block_counts = sets.groupBy("neighbourhood").agg(
            self._blocks(F.lit(True)).alias("blocks")
        )
        large_neighbourhoods = materialize(
            block_counts.where("blocks > 1"), "large-neighbourhoods"
        )
        if large_neighbourhoods.isEmpty():
            return self._compare(_assign_single_tile(sets))
        blocked_sets = self._placed(
            skew_join(sets, large_neighbourhoods, "neighbourhood")
        )
        core_counts = blocked_sets.where("is_core").selectExpr(
            "node", "double(core_copies - n_copies) AS n_links", "core_root AS root"
        )
        tiles = blocked_sets.select(*sets.columns, "block").join(
            _find_candidate_blocks(blocked_sets, candidates), "node"
        )
        single_tiles = _assign_single_tile(
            skew_join(sets, large_neighbourhoods, "neighbourhood", "left_anti")
        )
        return self._compare(tiles.unionByName(single_tiles)).unionByName(core_counts)

    def _blocks(self, condition: Column) -> Column:
        slots = F.when(condition, F.ceil(F.col("size") / _SHINGLES_PER_SLOT)).otherwise(
            0
        )
        return F.ceil(F.sum(slots) / self.block_size)

    def _placed(self, sets: DataFrame) -> DataFrame:
        """Add `is_core`, `block` and neighbourhood totals to each set. Rim blocks are numbered first."""
        sample = sets.where("pmod(xxhash64(node), blocks) = 0").select(
            "neighbourhood", "shingles"
        )
        schema = f"neighbourhood {NODE_TYPE}, centre array<long>"
        centres = materialize(
            map_groups(sample, ["neighbourhood"], per_group(_compute_centre), schema),
            "centres",
        )
        intersection_size = F.size(F.array_intersect("shingles", "centre"))
        is_near_centre = (
            F.col("shared")
            > (F.col("size") + F.size("centre") - F.col("shared"))
            * (1 + self.threshold)
            / 2
        )
        classified = (
            skew_join(sets, centres, "neighbourhood", "left")
            .withColumn("shared", intersection_size)
            .withColumn("is_core", F.col("centre").isNotNull() & is_near_centre)
        )
        classified = materialize(classified.drop("centre", "shared", "blocks"), "zoned")
        is_core = F.col("is_core")
        totals = classified.groupBy("neighbourhood").agg(
            self._blocks(~is_core).alias("rim_blocks"),
            self._blocks(is_core).alias("core_blocks"),
            F.sum(F.when(is_core, F.col("n_copies"))).alias("core_copies"),
            F.min(F.when(is_core, F.col("node"))).alias("core_root"),
        )
        block_expr = "if(is_core, rim_blocks, 0) + pmod(xxhash64(node), if(is_core, core_blocks, rim_blocks))"
        return skew_join(classified, totals, "neighbourhood").withColumn(
            "block", F.expr(block_expr)
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        tile_keys = (
            "least(block, other_block) AS low",
            "greatest(block, other_block) AS high",
        )
        tiles = tiles.selectExpr(
            "neighbourhood", *tile_keys, "block", "node", "n_copies", "shingles"
        )
        return map_groups(
            tiles,
            ["neighbourhood", "low", "high"],
            self._tally,
            LINK_COUNTS_SCHEMA,
            "node",
        )

    def _tally(self, tiles: pa.Table, offsets: np.ndarray) -> Iterator[pa.Table]:
        """Count links per tile. Two-block tiles report only cross-block links, to avoid double counting."""
        (shingles, set_offsets), counter = flatten_lists(
            tiles["shingles"]
        ), LinkCounter(tiles.num_rows)
        low, high, blocks, n_copies = (
            np.asarray(tiles[name]) for name in ("low", "high", "block", "n_copies")
        )
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            sizes = np.diff(set_offsets[start : end + 1])
            intersections = _compute_intersection_sizes(
                shingles[set_offsets[start] : set_offsets[end]],
                set_offsets[start : end + 1] - set_offsets[start],
            )
            np.fill_diagonal(intersections, 0)
            adjacency = (
                intersections / (sizes[:, None] + sizes - intersections)
                >= self.threshold
            )
            if low[start] != high[start]:
                adjacency &= blocks[start:end, None] != blocks[start:end]
            counter.n_links[start:end] = adjacency @ n_copies[start:end]
            tile_counter = LinkCounter(end - start)
            tile_counter.connect(*np.nonzero(adjacency))
            counter.roots[start:end] = start + tile_counter.roots
        yield counter.table(tiles["node"])


def _assign_single_tile(sets: DataFrame) -> DataFrame:
    return sets.selectExpr("*", "0L AS block", "0L AS other_block")


def _find_candidate_blocks(blocked_sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each `node` with every `other_block` containing a candidate, excluding core-to-core pairs."""
    members = candidates.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    ).distinct()
    members = materialize(
        members.join(blocked_sets.select("node", "block", "is_core"), "node"), "members"
    )
    core_flags_expr = (
        "explode(if(is_core, array(false), array(false, true))) AS is_core"
    )
    candidate_blocks = members.selectExpr(
        "root", "block AS other_block", core_flags_expr
    ).distinct()
    join_key = F.struct("root", "is_core").alias("wanted")
    joined = skew_join(
        members.select(join_key, "node"),
        candidate_blocks.select(join_key, "other_block"),
        "wanted",
    )
    return joined.select("node", "other_block").distinct()


def _compute_centre(sample: pa.Table) -> Iterator[pa.Table]:
    shingles, counts = np.unique(
        flatten_lists(sample["shingles"])[0], return_counts=True
    )
    majority_shingles = shingles[2 * counts > sample.num_rows]
    centre = to_list_array(majority_shingles, np.array([0, len(majority_shingles)]))
    yield pa.table({"neighbourhood": sample["neighbourhood"][:1], "centre": centre})


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes using matrix products over shingles that occur at least twice."""
    order = np.argsort(shingles)
    n_sets = len(offsets) - 1
    is_repeat = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_ids = offsets_to_segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersections = np.zeros((n_sets, n_sets))
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // n_sets)
    for first_column in range(0, columns.max(initial=-1) + 1, chunk_size):
        start, end = np.searchsorted(columns, [first_column, first_column + chunk_size])
        incidence = np.zeros((n_sets, columns[end - 1] + 1 - first_column), np.float32)
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        intersections += incidence @ incidence.T
    return intersections
