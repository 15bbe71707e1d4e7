"""Tests for the Chosen Path Jaccard join against a brute-force all-pairs reference."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflake.llm.chosen_paths import ChosenPathLSH
from shelflake.llm.corpus import document_key, read_table
from shelflake.llm.jaccard_join import JaccardJoin
from shelflake.llm.jaccard_tiles import JaccardTiles
from shelflake.llm.link_groups import find_connected_components
from shelflake.llm.queries import near_duplicates
from shelflake.llm.shingles import SUMMARY_SCHEMA, summaries
from shelflake.llm.workers import map_column
from tests.llm.brute_force import groups_of, jaccard_adjacency
from tests.llm.made_up import (
    edited,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)


def as_tuples(groups_df) -> list[tuple]:
    return sorted(
        map(tuple, groups_df.select("doc_id", "n_links", "class_id", "kept").collect())
    )


def make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(count))


def test_token_collision_rate_matches_jaccard_similarity():
    texts = [
        make_numbered_words(str(pair_id), num_words)
        for pair_id in range(200)
        for num_words in (84, 104)
    ]
    tokens = np.array(summaries(pa.array(texts), 5).field("tokens").to_pylist())
    assert (tokens[::2] == tokens[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    assert not (tokens[:-2] == tokens[2:]).any()


def test_required_runs_increase_with_path_depth_and_recall():
    base_lsh = ChosenPathLSH(0.8, 0.999, 10)
    high_recall_lsh = ChosenPathLSH(0.8, 0.99999, 10)
    assert base_lsh.runs_needed(1) == 5
    assert (
        base_lsh.runs_needed(1)
        < base_lsh.runs_needed(4)
        < base_lsh.runs_needed(9)
        < high_recall_lsh.runs_needed(9)
    )
    assert ChosenPathLSH(1.0, 0.999, 10).runs_needed(9) == 1


def test_groups_match_brute_force_for_clusters_chains_and_shared_passage(as_if_large):
    tight_base = generate_prose(1, 200)
    loose_base = generate_prose(2, 150)
    passage = generate_prose(3, 60)
    chain = [generate_prose(4, 100)]
    for step in range(25):
        chain.append(edited(chain[-1], 1, step))
    texts = [
        *(edited(tight_base, 1, seed) for seed in range(120)),
        *(edited(loose_base, 1 + seed % 4, seed) for seed in range(120)),
        *(f"{passage} {generate_prose(seed, 60)}" for seed in range(100, 220)),
        *chain,
    ]
    texts += (
        [edited(text, 1, 7) for text in texts[240:280]]
        + texts[::7]
        + [tight_base.upper()] * 50
    )
    groups_df = JaccardJoin(bucket_size=24, block_size=16).groups(
        make_dataframe(as_if_large, enumerate(texts))
    )
    assert as_tuples(groups_df) == groups_of(jaccard_adjacency(texts))


@pytest.mark.parametrize(
    "bucket_size", [50, 10], ids=["split within a task", "split by shuffles"]
)
def test_large_near_duplicate_cluster_yields_few_candidate_pairs(spark, bucket_size):
    documents_df = make_dataframe(
        spark, enumerate(edited(generate_prose(1, 200), 1, seed) for seed in range(600))
    )
    summary = map_column(
        spark, F.col("text"), partial(summaries, width=5), SUMMARY_SCHEMA
    )
    summaries_df = documents_df.select(
        document_key().alias("node"), summary.alias("summary")
    ).select("node", "summary.*")
    candidates_df = ChosenPathLSH(0.8, 0.999, bucket_size).links(summaries_df)
    assert candidates_df.count() < 600 * 25
    assert [
        row.root.id for row in find_connected_components(candidates_df).collect()
    ] == [0] * 599


def test_long_chain_and_tight_cluster_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_compare = JaccardTiles._compare

    def spy_compare(tiles, df):
        row_counts.append(df.count())
        return original_compare(tiles, df)

    monkeypatch.setattr(JaccardTiles, "_compare", spy_compare)
    words = make_numbered_words("chain", 4100).split()
    texts = [" ".join(words[10 * step : 10 * step + 100]) for step in range(400)]
    texts += [edited(generate_prose(1, 200), 1, seed) for seed in range(400)]
    groups_df = JaccardJoin(block_size=8).groups(
        make_dataframe(spark, enumerate(texts))
    )
    assert as_tuples(groups_df) == groups_of(jaccard_adjacency(texts))
    assert row_counts[0] < 400 * 20


def test_finds_pairs_at_threshold_but_not_below(spark):
    at_threshold = [
        make_numbered_words(f"a{pair_id}", num_words)
        for pair_id in range(500)
        for num_words in (84, 104)
    ]
    below_threshold = [
        make_numbered_words(f"b{pair_id}", num_words)
        for pair_id in range(200)
        for num_words in (83, 104)
    ]
    link_counts = [
        row[1]
        for row in as_tuples(
            JaccardJoin().groups(
                make_dataframe(spark, enumerate(at_threshold + below_threshold))
            )
        )
    ]
    assert np.mean(link_counts[: len(at_threshold)]) >= 0.995 and not any(
        link_counts[len(at_threshold) :]
    )


def test_corpus_groups_match_brute_force(spark, small_corpus):
    texts = [
        row.text
        for row in read_table(spark, small_corpus, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert as_tuples(near_duplicates(spark, small_corpus)) == groups_of(
        jaccard_adjacency(texts)
    )


def test_deduplicates_edge_case_rows_and_preserves_schema(spark):
    long_text = make_edge_case_documents()[5][1]
    variants = [
        (1, None),
        (2, " WORD\n"),
        (3, generate_prose(4)),
        (9500, edited(long_text, 300, 1)),
        (9501, long_text[:150_000]),
    ]
    documents_df = make_dataframe(spark, [*make_edge_case_documents(), *variants])
    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [1, 2, 3, 9000, 9001, 9002, *range(9004, 9010), 9100, 9101, 9501]
    assert (
        sorted(row.doc_id for row in deduplicated_df.select("doc_id").collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(make_dataframe(spark, [])).collect() == []
