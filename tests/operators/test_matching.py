"""Tests for frequent itemsets, set similarity and nearest neighbor search against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pytest

from tallyard.operators.itemsets import (
    deduplicate_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from tallyard.operators.neighbors import approximate_neighbors, exact_neighbors
from tallyard.operators.similarity import find_similar_groups, find_similar_pairs
from tallyard.operators.spherical_hash import SphericalHash
from tallyard.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    count_records_shuffled,
    collect_sorted_rows,
)

SET_SCHEMA = "id int, tokens array<int>"
VECTOR_SCHEMA = "id long, vector array<double>"


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = random.Random(6)
    return [
        list(
            {
                int(rng.expovariate(0.06))
                for _ in range(rng.choice([0, 1, 2, 3, 4, 4, 14]))
            }
        )
        for _ in range(150)
    ] + [[1, 2, 3, 90], [2, 91, 92, 93, 94]] * 3


@pytest.fixture(scope="module")
def token_sets() -> list[list[int]]:
    """Groups of near-duplicate sets sharing a high-frequency token, plus exact duplicates and empty sets."""
    rng = random.Random(7)
    sets = [[], [], *[[1, 2, 2, 3, 4]] * 30]
    for _ in range(40):
        tokens = [0, *rng.sample(range(1, 80), rng.randint(1, 14))]
        for _ in range(rng.randint(1, 4)):
            sets.append(tokens)
            tokens = rng.sample(tokens, len(tokens) - rng.randint(0, 1)) + rng.sample(
                range(80), rng.randint(0, 1)
            )
    return sets


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Loosely clustered vectors of varying magnitude, plus many duplicates of one vector."""
    rng = np.random.default_rng(9)
    clustered = rng.normal(size=(6, 8)).repeat(40, axis=0) + 0.6 * rng.normal(
        size=(240, 8)
    )
    return rng.permutation(
        np.vstack([clustered * rng.uniform(0.1, 9, (240, 1)), np.ones((80, 8))])
    )


def make_baskets_df(spark, baskets: list[list[int]]):
    return deduplicate_baskets(
        create_local_df(spark, enumerate(baskets), "basket int, items array<int>")
    )


def brute_force_itemsets(
    baskets: list[list[int]], sizes: range, min_count: int
) -> list[tuple]:
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(sorted(basket), size)
    )
    return [
        (list(itemset), count)
        for itemset, count in counts.items()
        if count >= min_count
    ]


def brute_force_similar_pairs(sets: list[list[int]], threshold: str) -> list[tuple]:
    non_empty_sets = [
        (set_id, set(tokens)) for set_id, tokens in enumerate(sets) if tokens
    ]
    return [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(non_empty_sets, 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]


def brute_force_neighbors(vectors: np.ndarray, k: int) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors = []
    for query_id, cosines in enumerate((unit_vectors @ unit_vectors.T).tolist()):
        candidates = sorted(
            (-round(cosine, 9), neighbor_id)
            for neighbor_id, cosine in enumerate(cosines)
            if neighbor_id != query_id
        )
        neighbors += [
            (query_id, rank, neighbor_id, cosines[neighbor_id])
            for rank, (_, neighbor_id) in enumerate(candidates[:k], start=1)
        ]
    return neighbors


@pytest.mark.parametrize("short_basket", [4, 100])
def test_frequent_pairs_match_brute_force_for_short_and_long_baskets(
    spark, baskets, short_basket
):
    pairs_df = find_frequent_pairs(
        make_baskets_df(spark, baskets), 3, short_basket=short_basket
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df),
        [
            (*pair, count)
            for pair, count in brute_force_itemsets(baskets, range(2, 3), 3)
        ],
    )


def test_large_basket_is_fully_counted_without_pair_explosion(spark):
    df = make_baskets_df(spark, [list(range(200_000)), [5, 199_999], [-1, 5]])
    assert collect_sorted_rows(find_frequent_pairs(df, 2)) == [(5, 199_999, 2)]


@pytest.mark.parametrize("short_basket", [4, 100])
def test_frequent_itemsets_up_to_size_four_match_brute_force(
    spark, baskets, short_basket
):
    itemsets_df = find_frequent_itemsets(
        make_baskets_df(spark, baskets), 3, 4, short_basket=short_basket
    )
    assert_same_rows(
        collect_sorted_rows(itemsets_df), brute_force_itemsets(baskets, range(1, 5), 3)
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_similar_pairs_match_brute_force(spark, token_sets, splitting, threshold):
    pairs_df = find_similar_pairs(
        create_local_df(spark, enumerate(token_sets), SET_SCHEMA), float(threshold)
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df), brute_force_similar_pairs(token_sets, threshold)
    )


def test_dissimilar_pairs_sharing_rarest_token_are_not_shuffled(spark):
    rng = random.Random(8)
    sets = [rng.sample(range(30), 9) for _ in range(1000)]
    df = create_local_df(spark, enumerate(sets), SET_SCHEMA)
    actual = []
    shuffled_count = count_records_shuffled(
        spark, lambda: actual.extend(collect_sorted_rows(find_similar_pairs(df, 0.8)))
    )
    assert_same_rows(actual, brute_force_similar_pairs(sets, "0.8"))
    assert actual and shuffled_count < 40 * len(sets)


def test_finds_pairs_exactly_at_threshold_across_set_sizes(spark):
    sets = [
        list(range(start, start + 9 * step))
        for step in (1, 20, 400)
        for start in (0, step, step + 1)
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_similar_pairs(create_local_df(spark, enumerate(sets), SET_SCHEMA), 0.8)
        ),
        brute_force_similar_pairs(sets, "0.8"),
    )


def test_similar_groups_have_high_recall_and_no_false_merges(spark, token_sets):
    group_by_id = dict(
        collect_sorted_rows(
            find_similar_groups(
                create_local_df(spark, enumerate(token_sets), SET_SCHEMA), 0.8
            )
        )
    )
    expected_pairs = brute_force_similar_pairs(token_sets, "0.8")
    grouped_pairs = [
        (id_a, id_b)
        for id_a, id_b, _, _ in expected_pairs
        if group_by_id[id_a] == group_by_id[id_b]
    ]
    missed_similarities = [
        similarity
        for id_a, id_b, _, similarity in expected_pairs
        if group_by_id[id_a] != group_by_id[id_b]
    ]
    assert group_by_id == {
        set_id: set_id for set_id in range(len(token_sets))
    } | reference_connected_components(grouped_pairs)
    assert 1 not in missed_similarities
    assert len(missed_similarities) <= 0.05 * sum(
        similarity < 1 for *_, similarity in expected_pairs
    )


@pytest.mark.parametrize("tile_rows", [24, 2048])
def test_exact_neighbors_match_brute_force_across_cell_counts(
    spark, vectors, tile_rows
):
    neighbors_df = exact_neighbors(
        create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        5,
        tile_rows=tile_rows,
    )
    assert_same_rows(
        collect_sorted_rows(neighbors_df), brute_force_neighbors(vectors, 5)
    )


def test_vectors_are_not_shuffled_per_cell_when_no_cell_can_be_pruned(spark):
    unclustered_vectors = np.random.default_rng(3).normal(size=(800, 32))
    df = create_local_df(spark, enumerate(unclustered_vectors.tolist()), VECTOR_SCHEMA)
    actual = []
    shuffled_count = count_records_shuffled(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(exact_neighbors(df, 5, tile_rows=20))
        ),
    )
    assert_same_rows(actual, brute_force_neighbors(unclustered_vectors, 5))
    assert shuffled_count < 150 * len(unclustered_vectors)


def test_approximate_neighbors_have_high_recall_and_are_deterministic(spark, vectors):
    df = create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = collect_sorted_rows(approximate_neighbors(df, 5, recall=0.9, tile_rows=60))
    cosines = {
        (query_id, neighbor_id): cosine
        for query_id, _, neighbor_id, cosine in brute_force_neighbors(
            vectors, len(vectors)
        )
    }
    expected_pairs = {
        (query_id, neighbor_id)
        for query_id, _, neighbor_id, _ in brute_force_neighbors(vectors, 5)
    }
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual], abs=1e-8
    )
    assert sum(
        (query_id, neighbor_id) in expected_pairs
        for query_id, _, neighbor_id, _ in actual
    ) >= 0.85 * len(expected_pairs)
    assert (
        collect_sorted_rows(
            approximate_neighbors(df.repartition(3), 5, recall=0.9, tile_rows=60)
        )
        == actual
    )


def test_uniform_vectors_reach_target_recall_without_comparing_all_pairs(spark):
    unit_vectors = np.random.default_rng(5).normal(size=(6000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    actual = collect_sorted_rows(
        approximate_neighbors(
            create_local_df(spark, enumerate(unit_vectors.tolist()), VECTOR_SCHEMA),
            5,
            tile_rows=200,
        )
    )
    expected_neighbors = np.argpartition(-unit_vectors @ unit_vectors.T, 6, axis=1)[
        :, :6
    ]
    assert sum(
        neighbor_id in expected_neighbors[query_id]
        for query_id, _, neighbor_id, _ in actual
    ) >= 0.65 * 5 * len(unit_vectors)
    hasher = SphericalHash.with_buckets(10**6)
    assert (
        hasher.directions**hasher.digits
        >= 10**6
        > 1000 * hasher.tables_for(0.7, chance=0.7)
    )


@pytest.mark.parametrize("search", [exact_neighbors, approximate_neighbors])
@pytest.mark.parametrize("size", [0, 3])
def test_neighbor_search_handles_fewer_than_k_vectors(spark, vectors, search, size):
    neighbors_df = search(
        create_local_df(spark, enumerate(vectors[:size].tolist()), VECTOR_SCHEMA), 5
    )
    assert set(collect_sorted_rows(neighbors_df, "id", "neighbor")) == set(
        permutations(range(size), 2)
    )
