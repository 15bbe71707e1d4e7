"""Duplicate groups and link counts for a similarity join, without enumerating the pairs in a group.

Rows with equal `content` are exact duplicates, represented by their minimum `row_key`, the `node`. Each
comparison task emits partial link counts: for each node, its number of links in that task and a `root`
it is connected to there. The output is linear in the task's input, however many pairs are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.operators.components import connected_components
from shelflake.operators.frames import union_all
from shelflake.operators.joins import skew_join
from shelflake.session import materialize

NODE_TYPE = "struct<id: long, hash: long>"
LINK_COUNTS_SCHEMA = f"node {NODE_TYPE}, n_links double, root {NODE_TYPE}"


class LinkCounter:
    """Link counts and a union-find forest over the rows of one task."""

    def __init__(self, size: int) -> None:
        self.n_links = np.zeros(size)
        self.roots = np.arange(size)

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def table(self, nodes: pa.ChunkedArray) -> pa.Table:
        linked_indices = np.flatnonzero(
            (self.n_links != 0) | (self.roots != np.arange(len(self.roots)))
        )
        roots = nodes.take(self.roots[linked_indices])
        return pa.table(
            {
                "node": nodes.take(linked_indices),
                "n_links": self.n_links[linked_indices],
                "root": roots,
            }
        )


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return one row per non-null `content`, with its `node`, `n_copies` and content-derived columns."""
    first_values = (
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("content", "key")
    )
    non_null_df = df.where(F.col("content").isNotNull())
    return non_null_df.groupBy("content").agg(
        F.min("key").alias("node"), F.count("*").alias("n_copies"), *first_values
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, omitting the minimum itself.

    `links` must be materialized, with one edge per `node` and `root` pair.
    """
    endpoints = F.greatest("node", "root").alias("high"), F.least("node", "root").alias(
        "low"
    )
    return connected_components(
        links.where("node != root").select(*endpoints), stored=True
    )


def assign_duplicate_groups(
    df: DataFrame, exact_groups: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return each row's `key`, `n_links`, `root` (its group's minimum key) and `kept` (key equals root)."""
    link_counts = materialize(link_counts, "tallies")
    exact_link_counts = exact_groups.selectExpr(
        "content", "node", "double(n_copies - 1) AS n_links", "node AS root"
    )
    totals = (
        union_all(
            [
                exact_link_counts,
                link_counts.drop("root"),
                find_connected_components(link_counts),
            ],
            fill_missing=True,
        )
        .groupBy("node")
        .agg(
            F.max("content").alias("content"),
            F.sum("n_links").alias("sum"),
            F.min("root").alias("root"),
        )
        .where("sum > 0")
    )
    return skew_join(df.select("key", "content"), totals, "content", "left").selectExpr(
        "key",
        "bigint(coalesce(sum, 0)) AS n_links",
        "coalesce(root, key) AS root",
        "coalesce(root, key) = key AS kept",
    )
