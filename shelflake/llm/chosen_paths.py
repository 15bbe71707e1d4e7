"""Candidate generation for a set similarity join, using Chosen Path locality-sensitive hashing (LSH).

Each repetition buckets all sets by one sampled token. Oversized buckets are split recursively on tokens
sampled per bucket, 1 / threshold of them on average, so a pair at the threshold is expected to collide
on one path. Small buckets are compared by brute force on their sketches. A large bucket with a high
mean similarity would never shrink, so all of its members are treated as candidates.
Spark splits buckets until they fit in a task, which then finishes locally without further shuffles.
Repetitions are added until a pair at the threshold meets the target recall at the depth reached.
See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from shelflake.llm.link_groups import NODE_TYPE, LinkCounter
from shelflake.llm.shingles import NUM_TOKENS, NUM_WIDE_TOKENS
from shelflake.llm.workers import map_groups
from shelflake.operators.frames import union_all
from shelflake.operators.joins import skew_join
from shelflake.session import materialize_and_measure

# The initial repetitions run in one batch, and are sufficient unless a bucket is split beyond this depth.
_DEFAULT_DEPTH = 5
_MAX_DEPTH = 32

# Number of tokens used to estimate a bucket's mean similarity.
_NUM_PROBES = 32

# Largest bucket a single task handles, as a multiple of the brute-force bucket size.
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class ChosenPathLSH:
    """Finds pairs at similarity `threshold` with probability `recall`; more similar pairs have higher recall.

    The false negative budget is split evenly between path sampling and sketch filtering.
    """

    threshold: float
    recall: float
    bucket_size: int

    def runs_needed(self, depth: int) -> int:
        min_branches, extra_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(depth - 1):
            extinction_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - extinction_prob**min_branches * (
                1 - extra_prob + extra_prob * extinction_prob
            )
        miss_prob = max(1 - self.threshold * survival_prob, 1e-300)
        return math.ceil(math.log((1 - self.recall) / 2) / math.log(miss_prob))

    @cached_property
    def least_shared_tokens(self) -> int:
        """Minimum number of matching sketch tokens for a candidate pair, given the false negative budget."""
        binomial_pmf = (
            math.comb(NUM_TOKENS, k)
            * self.threshold**k
            * (1 - self.threshold) ** (NUM_TOKENS - k)
            for k in range(NUM_TOKENS + 1)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(binomial_pmf))

    def links(self, sets: DataFrame) -> DataFrame:
        """Return materialized (`node`, `root`) links; every candidate pair shares a root or is a link itself.

        `sets` must have `node`, `tokens` and `sketch` columns. Each bucket yields fewer links than members.
        """
        link_dfs = []
        completed_runs = 0
        depth = _DEFAULT_DEPTH
        while completed_runs < (required_runs := self.runs_needed(depth)):
            levels = list(self._levels(sets, range(completed_runs, required_runs)))
            bucketed = union_all(levels)
            schema = f"node {NODE_TYPE}, root {NODE_TYPE}, depth long"
            local_links = map_groups(
                bucketed.where("fits").drop("root"),
                ["path"],
                self._search,
                schema,
                "node",
            )
            links = local_links.unionByName(
                bucketed.where("root IS NOT NULL").select(local_links.columns)
            )
            links, metrics = materialize_and_measure(
                links, "candidates", depth=F.max("depth")
            )
            link_dfs.append(links.select("node", "root").dropna())
            completed_runs = required_runs
            depth = max(depth, len(levels), metrics["depth"] or 0)
        return union_all(link_dfs)

    def _levels(self, sets: DataFrame, runs: range) -> Iterator[DataFrame]:
        """Yield the nodes that share a `path` at each depth. Bucket members are counted, never collected."""
        initial_paths = F.array(
            *(
                F.xxhash64(F.lit(run), F.col("tokens")[run % NUM_WIDE_TOKENS])
                for run in runs
            )
        )
        node_paths = sets.select("node", F.explode(initial_paths).alias("path"))
        fits_in_task = F.count("*") <= _BUCKETS_PER_TASK * self.bucket_size
        needs_split = F.expr("NOT fits AND root IS NULL")
        for depth in count(1):
            root = F.lit(None).cast(NODE_TYPE)
            if depth > 1:
                root = F.when(
                    ~fits_in_task & (self._is_dense() | (depth == _MAX_DEPTH)),
                    F.min("node"),
                )
            buckets = node_paths.groupBy("path").agg(
                F.count("*").alias("members"),
                fits_in_task.alias("fits"),
                root.alias("root"),
            )
            collisions = skew_join(
                node_paths, buckets.where("members > 1").drop("members"), "path"
            )
            if depth == 1:
                # Most sets land in singleton buckets, so join the sketches only after filtering those out.
                collisions = collisions.join(sets.select("node", "sketch"), "node")
            level, metrics = materialize_and_measure(
                collisions, "paths", open=F.count_if(needs_split)
            )
            yield level.withColumn("depth", F.lit(depth))
            if not metrics["open"]:
                return
            node_paths = level.where(needs_split).select(
                "node", "sketch", F.explode(self._children()).alias("path")
            )

    def _children(self) -> Column:
        """Return the child paths of `path`. All members of a bucket sample the same sketch positions."""
        uniform_sample = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
        branches = F.sequence(F.lit(1), F.floor(1 / self.threshold + uniform_sample))

        def extend_path(branch: Column) -> Column:
            position = F.pmod(F.xxhash64("path", branch), F.lit(NUM_TOKENS)).cast("int")
            return F.xxhash64("path", branch, F.substring("sketch", position + 1, 1))

        return F.transform(branches, extend_path)

    def _is_dense(self) -> Column:
        """Check for high mean similarity, estimated by the squared mean sign as token signs are independent."""
        sign_bits = (
            F.substring("sketch", NUM_TOKENS - probe, 1) >= F.lit(b"\x80")
            for probe in range(_NUM_PROBES)
        )
        squared_means = (
            F.avg(F.when(is_negative, -1).otherwise(1)) ** 2
            for is_negative in sign_bits
        )
        return sum(squared_means) / _NUM_PROBES >= self.least_shared_tokens / NUM_TOKENS

    def _search(self, buckets: pa.Table, offsets: np.ndarray) -> Iterator[pa.Table]:
        """Yield the links within each bucket plus a null sentinel row, all tagged with the maximum depth."""
        sketches = flatten_bytes(buckets["sketch"].chunk(0))[0].reshape(-1, NUM_TOKENS)
        paths = np.asarray(buckets["path"]).view(np.uint64)
        depths = np.asarray(buckets["depth"])
        counter = LinkCounter(buckets.num_rows)
        max_depth = int(depths.max())
        sizes = np.diff(offsets)
        is_small = sizes <= self.bucket_size
        leaves = [np.flatnonzero(is_small[offsets_to_segment_ids(offsets)])]
        leaf_sizes = sizes[is_small].tolist()
        for start, size in zip(offsets[:-1][~is_small], sizes[~is_small], strict=True):
            rng = np.random.default_rng(paths[start])
            for members, depth in self._split(
                sketches, start + np.arange(size), depths.item(start), rng
            ):
                max_depth = max(max_depth, depth)
                if len(members) > self.bucket_size:
                    counter.connect(members[1:], members[:-1])
                elif len(members) > 1:
                    leaves.append(members)
                    leaf_sizes.append(len(members))
        self._brute_force(
            sketches,
            np.concatenate(leaves),
            lengths_to_offsets(np.array(leaf_sizes)),
            counter,
        )
        links = counter.table(buckets["node"]).drop_columns("n_links")
        links = pa.concat_tables([links, pa.Table.from_pylist([{}], links.schema)])
        yield links.append_column("depth", pa.repeat(max_depth, links.num_rows))

    def _split(
        self,
        sketches: np.ndarray,
        members: np.ndarray,
        depth: int,
        rng: np.random.Generator,
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Recursively split a bucket into small or dense buckets, yielding each with its depth."""
        if (
            len(members) <= self.bucket_size
            or depth >= _MAX_DEPTH
            or self._are_alike(sketches[members])
        ):
            yield members, depth
            return
        for position in rng.integers(
            NUM_TOKENS, size=int(1 / self.threshold + rng.random())
        ):
            tokens = sketches[members, position]
            for token in np.unique(tokens):
                yield from self._split(
                    sketches, members[tokens == token], depth + 1, rng
                )

    def _are_alike(self, sketches: np.ndarray) -> bool:
        """Check whether sketches paired at an offset of half the bucket share enough tokens on average."""
        matches = sketches == np.roll(sketches, len(sketches) // 2, axis=0)
        return matches.sum() >= self.least_shared_tokens * len(sketches)

    def _brute_force(
        self,
        sketches: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
        counter: LinkCounter,
    ) -> None:
        """Compare all pairs within each bucket, one `lag` at a time, vectorised across buckets."""
        indices = np.arange(len(members))
        ends = offsets[1:][offsets_to_segment_ids(offsets)]
        for lag in range(1, np.diff(offsets).max(initial=0)):
            indices = indices[indices + lag < ends[indices]]
            left = members[indices]
            right = members[indices + lag]
            is_disconnected = counter.roots[left] != counter.roots[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            matches = (sketches[left] == sketches[right]).view(np.uint64)
            is_similar = (
                np.bitwise_count(matches).sum(axis=1, dtype=np.uint8)
                >= self.least_shared_tokens
            )
            counter.connect(left[is_similar], right[is_similar])
