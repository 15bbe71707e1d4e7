"""Tests for the cover-tree join against a brute-force all-pairs reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from shelflake.llm.cover_tree import Node, Siblings, find_similar_pairs
from shelflake.llm.embedding_dedup import CosineJoin
from shelflake.llm.queries import embedding_duplicates
from shelflake.llm.sql import EMBEDDING_DUPLICATES_SQL
from tests.llm.brute_force import cosine_adjacency, groups_of
from tests.llm.made_up import EMBEDDINGS_SCHEMA, make_dataframe, write_tables
from tests.support.compare import assert_matches_sql


def generate_clustered_vectors(dim: int, seed: int = 0) -> np.ndarray:
    """Generate scattered vectors, exact duplicates, and tight, near-threshold and loose clusters."""
    rng = np.random.default_rng(seed)
    cluster_specs = [(150, 0), (300, 0.03), (200, 0.2), (150, 0.3), (400, 50)]
    clusters = [
        rng.normal(size=dim) + rng.normal(0, stddev, (count, dim))
        for count, stddev in cluster_specs
    ]
    vectors = np.concatenate([*clusters, clusters[2][:40], 2 * clusters[3][:20]])
    return rng.permutation(vectors).astype(np.float32)


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )


def test_tree_levels_are_nested_and_radii_halve():
    def check_subtree(node: Node) -> int:
        assert sorted(node.children.members) == sorted(node.members)
        assert any(
            np.array_equal(centre, node.centre) for centre in node.children.centres
        )
        for child in node.children.nodes:
            assert child.radius <= 2 ** math.ceil(math.log2(node.radius)) / 2 + 1e-7
        return 1 + max(map(check_subtree, node.children.nodes), default=0)

    assert (
        check_subtree(Siblings.tree(units(generate_clustered_vectors(3))).nodes[0]) >= 5
    )


@pytest.mark.parametrize(
    "length, threshold", [(2, 0.9999), (3, 0.95), (16, 0.95), (64, 0.95), (8, 0.2)]
)
def test_traversal_finds_each_similar_pair_once(length, threshold):
    left, right = np.split(units(generate_clustered_vectors(length)), [500])
    match_counts = np.zeros((len(left), len(right)), int)
    for rows, columns, complete in find_similar_pairs(
        Siblings.tree(left), Siblings.tree(right), threshold
    ):
        np.add.at(
            match_counts, np.ix_(rows, columns) if complete else (rows, columns), 1
        )
    np.testing.assert_array_equal(match_counts, left @ right.T >= threshold)


def test_tight_clusters_are_matched_or_pruned_by_radius_bounds():
    rng = np.random.default_rng(1)
    clusters = (
        units(np.eye(8)[axis] + rng.normal(0, 0.01, (99, 8))) for axis in (0, 0, 1)
    )
    query_tree, near_tree, far_tree = map(Siblings.tree, clusters)
    assert [
        links.complete for links in find_similar_pairs(query_tree, near_tree, 0.95)
    ] == [True]
    assert list(find_similar_pairs(query_tree, far_tree, 0.95)) == []
    assert "children" not in vars(query_tree.nodes[0])


@pytest.mark.parametrize("length, cell_size", [(3, 40), (32, 100)])
def test_groups_match_brute_force(as_if_large, length, cell_size):
    vectors = generate_clustered_vectors(length)
    groups_df = CosineJoin(cell_size=cell_size).groups(
        make_dataframe(as_if_large, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    assert sorted(map(tuple, groups_df.collect())) == groups_of(
        cosine_adjacency(vectors)
    )


def test_large_tight_cluster_is_grouped_without_pairwise_comparison(spark):
    vectors = np.eye(8)[0] + np.random.default_rng(2).normal(0, 0.01, (3000, 8))
    join = CosineJoin(cell_size=20)
    df = make_dataframe(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert join._tiles(join._routed(df)[2]).count() == 0
    assert {
        tuple(row)
        for row in join.groups(df).select("n_links", "component_id").collect()
    } == {(2999, 0)}


def test_pairs_and_classes_reconstruct_adjacency_matrix(spark):
    vectors = generate_clustered_vectors(8)[:400]
    pairs_df, members_df = CosineJoin(cell_size=50).pairs(
        make_dataframe(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    class_ids = np.array(
        [row.class_id for row in members_df.orderBy("vec_id").collect()]
    )
    class_adjacency = np.eye(len(vectors), dtype=int)
    pairs_table = pairs_df.toArrow()
    np.add.at(class_adjacency, (pairs_table["low_id"], pairs_table["high_id"]), 1)
    adjacency = np.maximum(class_adjacency, class_adjacency.T)[
        np.ix_(class_ids, class_ids)
    ] - np.eye(len(vectors))
    np.testing.assert_array_equal(adjacency, cosine_adjacency(vectors))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e200, 1e199]),
        (11, [1e-200]),
        (None, [3.0, 0.0, 0.0]),
    ]
    rows += [(20, [0.0, -1.0])] * 2 + list(enumerate(invalid_vectors, start=30))
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    actual = [
        tuple(row)
        for row in CosineJoin()
        .groups(make_dataframe(spark, rows, schema))
        .orderBy("vec_id")
        .collect()
    ]
    assert actual == [
        (None, 2, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (10, 2, 10, True),
        (11, 2, 10, False),
        *[(20, 1, 20, True)] * 2,
        *((vec_id, 0, vec_id, True) for vec_id in range(30, 30 + len(invalid_vectors))),
    ]


@pytest.mark.parametrize("count", [200, 0])
def test_query_matches_reference_sql(spark, tmp_path, count):
    vectors = [None, [0.0] * 8, [math.nan] * 8, *generate_clustered_vectors(8).tolist()]
    data_dir = write_tables(tmp_path, embeddings=enumerate(vectors[:count]))
    assert_matches_sql(
        embedding_duplicates(spark, data_dir).toArrow(),
        EMBEDDING_DUPLICATES_SQL,
        data_dir,
    )
