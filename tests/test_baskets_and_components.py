"""Tests for frequent itemsets and connected components against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from shelflake.operators.baskets import frequent_pairs, frequent_sets
from shelflake.operators.components import connected_components
from shelflake.session import materialize
from tests.support.rows import to_multiset, make_dataframe, values


def make_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_dataframe(spark, "basket bigint, item bigint", rows)


def brute_force_frequent_itemsets(baskets, sizes, min_baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(1)
    return [
        rng.sample(range(-3, 27), size)
        for size in [1] * 5 + [2, 3, 4] * 12 + [8, 9, 12, 13]
    ]


@pytest.mark.parametrize(
    ("min_baskets", "largest_ordinary"), [(3, 100), (3, 4), (1, 4), (2, 1)]
)
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, baskets, min_baskets, largest_ordinary
):
    pairs_df = frequent_pairs(
        make_basket_items(spark, baskets), min_baskets, largest_ordinary
    )
    expected = brute_force_frequent_itemsets(baskets, [2], min_baskets)
    assert values(pairs_df) == to_multiset(
        *((*pair, count) for pair, count in expected.items())
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    """Exploding this basket would produce 20 billion pairs."""
    oversized_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    items_df = make_basket_items(spark, [[1, 2, 3], [1, 2], [2, 3], [4, 5]]).union(
        oversized_df
    )
    assert values(frequent_pairs(items_df, 3)) == to_multiset((1, 2, 3), (2, 3, 3))


def test_prunes_candidate_pairs_despite_oversized_basket(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr("shelflake.operators.baskets.materialize", materialize_spy)
    small_baskets = [*map(list, combinations(range(30), 2)), [0, 1]]
    assert values(
        frequent_pairs(make_basket_items(spark, [*small_baskets, range(-300, 3)]), 3)
    ) == to_multiset((0, 1, 3))
    assert materialized["candidate-pairs"].count() == 1


def test_finds_frequent_itemsets_of_every_size(spark, baskets):
    baskets = [*baskets, *[[1, 2, 3, 4, 5]] * 3]
    actual = frequent_sets(make_basket_items(spark, baskets), 3).collect()
    expected = brute_force_frequent_itemsets(baskets, range(1, 14), 3)
    assert sorted((tuple(row.item_set), row.baskets) for row in actual) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("most_broadcast_rows", [0, 1000])
def test_connected_components_of_shuffled_chain_star_and_cycle(
    spark, monkeypatch, most_broadcast_rows
):
    monkeypatch.setattr(
        "shelflake.operators.components.MOST_BROADCAST_ROWS", most_broadcast_rows
    )
    chain = random.Random(1).sample(range(100, 400), 300)
    star = [(50, leaf) for leaf in range(10, 50)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (1, 2)]
    edges_df = make_dataframe(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    assert values(connected_components(edges_df)) == to_multiset(
        *((node, 100) for node in range(101, 400)),
        *((node, 10) for node in range(11, 51)),
        (2, 1),
        (3, 1),
    )
