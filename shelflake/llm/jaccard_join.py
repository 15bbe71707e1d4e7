"""Near-duplicate document detection: a Chosen Path LSH join on the Jaccard similarity of word n-grams.

A first pass computes a fixed-size summary of each text and deduplicates identical shingle sets. LSH on
the summaries generates candidate pairs, grouped into connected components (`neighbourhood`). Only those
texts are read again and compared exactly, so there are no false positives and each link is counted once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.chosen_paths import ChosenPathLSH
from shelflake.llm.corpus import (
    document_key,
    id_from_key,
    sanitize_text,
    exclude_documents,
)
from shelflake.llm.jaccard_tiles import JaccardTiles
from shelflake.llm.link_groups import (
    group_exact_duplicates,
    find_connected_components,
    assign_duplicate_groups,
)
from shelflake.llm.shingles import SUMMARY_SCHEMA, shingle_lists, summaries
from shelflake.llm.workers import map_column
from shelflake.operators.joins import broadcast_if_small
from shelflake.session import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose lower-cased `width`-word shingles have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`; more similar pairs have higher recall.
    `bucket_size` and `block_size` limit how many sets a task compares by sketch and exactly, respectively.

    A text with fewer than `width` words forms a single shingle, and null or blank texts never match.
    Texts are never truncated. Repeated rows are treated as exact duplicates, a null `doc_id` sorts
    last, other columns are ignored, and empty input produces empty output.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 1024
    block_size: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1], and the recall in (0, 1)"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each `doc_id` with its component's minimum id, `n_links`, and `kept` if it is that minimum."""
        return self._linked(documents).select(
            id_from_key("key").alias("doc_id"),
            id_from_key("root").alias("class_id"),
            "n_links",
            "kept",
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per duplicate group, the one with the lowest `doc_id`, preserving all columns."""
        key_counts = self._linked(documents).groupBy("key", "kept").count()
        duplicates = materialize(key_counts.where("NOT kept OR count > 1"), "surplus")
        unique_docs = exclude_documents(documents, duplicates.select("key"))
        tied_keys = duplicates.where("kept")
        if tied_keys.isEmpty():
            return unique_docs
        join_key = f"_{uuid.uuid4().hex}"
        tied_docs = documents.join(
            tied_keys.select(F.col("key").alias(join_key)),
            document_key() == F.col(join_key),
        )
        return unique_docs.union(tied_docs.dropDuplicates([join_key]).drop(join_key))

    def _linked(self, documents: DataFrame) -> DataFrame:
        spark = documents.sparkSession
        texts = documents.select(
            document_key().alias("key"), sanitize_text().alias("text")
        )
        summary = map_column(
            spark, F.col("text"), partial(summaries, width=self.width), SUMMARY_SCHEMA
        )
        sets = materialize(
            texts.select("key", summary.alias("summary")).select("key", "summary.*"),
            "sets",
        )
        distinct_sets = materialize(group_exact_duplicates(sets), "distinct-sets")

        candidates = ChosenPathLSH(self.threshold, self.recall, self.bucket_size).links(
            distinct_sets
        )
        candidate_sets = self._candidate_sets(texts, distinct_sets, candidates)
        link_counts = JaccardTiles(self.threshold, self.block_size).tallies(
            candidate_sets, candidates
        )
        return assign_duplicate_groups(sets, distinct_sets, link_counts)

    def _candidate_sets(
        self, texts: DataFrame, distinct_sets: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Materialize each distinct set that is in a candidate pair, with its `neighbourhood` and shingles."""
        components = find_connected_components(candidates)
        endpoints = components.selectExpr(
            "explode(array(node, root)) AS node", "root AS neighbourhood"
        )
        members = broadcast_if_small(endpoints.distinct(), "members")
        candidate_texts = texts.withColumnRenamed("key", "node").join(members, "node")
        counts = distinct_sets.select("node", "n_copies", "size").join(members, "node")
        merged = (
            candidate_texts.unionByName(counts, allowMissingColumns=True)
            .groupBy(members.columns)
            .agg(*(F.max(name).alias(name) for name in ("n_copies", "size", "text")))
        )
        to_shingles = partial(shingle_lists, width=self.width)
        shingles = map_column(
            texts.sparkSession, F.col("text"), to_shingles, "array<long>"
        )
        return materialize(
            merged.withColumn("shingles", shingles).drop("text"), "shingles"
        )
