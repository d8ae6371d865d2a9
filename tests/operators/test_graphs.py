"""Tests for graph operators against reference graph traversal and linear algebra implementations."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyard.operators.communities import modularity_communities
from tallyard.operators.components import connected_components
from tallyard.operators.forests import find_ancestors, find_roots
from tallyard.operators.markov import compute_expected_visits
from tallyard.operators.pagerank import pagerank
from tallyard.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    collect_sorted_rows,
)

WEIGHTED_EDGE_SCHEMA = "src int, dst int, weight long"
# A 40-edge chain, a high fan-out tree, a cycle with an attached node, a self-loop, and a missing parent.
PARENTS = (
    {node: node + 1 for node in range(40)}
    | {40: None, 41: None}
    | {node: 20 for node in range(50, 80)}
    | {80: 81, 81: 82, 82: 80, 83: 80, 84: 84, 85: 999, 86: 85}
)


def get_ancestor_path(node: int) -> list[int]:
    path = []
    while node in PARENTS and node not in path:
        path.append(node)
        node = PARENTS[node]
    return path


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain_edges = list(pairwise(rng.sample(range(400), 400)))
    star_edges = [(700, leaf) for leaf in range(400, 700)]
    random_edges = [tuple(rng.sample(range(800, 1000), 2)) for _ in range(90)]
    edges = chain_edges + star_edges + random_edges
    edges_df = create_local_df(
        spark, edges + edges[::5] + [(3, 3), (2000, 2000)], "src int, dst int"
    )
    assert dict(
        collect_sorted_rows(connected_components(edges_df))
    ) == reference_connected_components(edges)


def test_find_roots_returns_root_depth_and_descendant_count(spark):
    paths = {node: get_ancestor_path(node) for node in PARENTS}
    expected = [
        (
            (
                node,
                path[-1],
                len(path) - 1,
                sum(node in other_path[1:] for other_path in paths.values()),
            )
            if PARENTS[path[-1]] is None
            else (node, None, None, None)
        )
        for node, path in paths.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_roots(create_local_df(spark, PARENTS.items(), "node int, parent int"))
        ),
        expected,
    )


def test_find_ancestors_lists_each_ancestor_once_even_in_cycles(spark):
    expected = [
        (node, ancestor, distance, PARENTS[ancestor] is None)
        for node in PARENTS
        for distance, ancestor in enumerate(get_ancestor_path(node))
    ]
    assert_same_rows(
        collect_sorted_rows(
            find_ancestors(
                create_local_df(spark, PARENTS.items(), "node int, parent int")
            )
        ),
        expected,
    )


def test_pagerank_is_within_tolerance_for_every_node(spark):
    rng, n_nodes = random.Random(4), 80
    weights = {
        (rng.randrange(60), rng.randrange(75)): rng.randint(1, 9) for _ in range(150)
    }
    # Add a hub and a two-node rank sink that the random walk can only leave by teleporting.
    weights |= {(node, 0): 1 for node in range(1, 30)} | {
        (0, node): 1 for node in range(1, 79)
    }
    weights |= {(78, 79): 5, (79, 78): 1}
    adjacency = np.zeros((n_nodes, n_nodes))
    for (src, dst), weight in weights.items():
        adjacency[src, dst] = weight
    transition_matrix = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
    transition_matrix = (
        0.85 * transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
        + 0.15 / n_nodes
    )
    expected_ranks = np.linalg.matrix_power(transition_matrix, 500)[0]

    ranks = collect_sorted_rows(
        pagerank(
            create_local_df(
                spark,
                [(*edge, weight) for edge, weight in weights.items()],
                WEIGHTED_EDGE_SCHEMA,
            )
        )
    )
    assert [row[:3] for row in ranks] == list(
        zip(range(n_nodes), adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in ranks] == pytest.approx(expected_ranks, rel=0.001)
    assert sum(row[3] for row in ranks) == pytest.approx(1)


def test_recovers_planted_communities_regardless_of_edge_order_and_partitioning(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(5, 6, 1), (11, 12, 1), (17, 18, 1)]
    edges_df = create_local_df(
        spark, random.Random(1).sample(edges, len(edges)), WEIGHTED_EDGE_SCHEMA
    )
    communities = collect_sorted_rows(
        modularity_communities(edges_df.repartition(3)), "node", "community"
    )
    assert communities == [(node, clique[0]) for clique in cliques for node in clique]


@pytest.mark.parametrize("operator", [pagerank, modularity_communities])
def test_empty_edge_list_gives_empty_result(spark, operator):
    assert operator(create_local_df(spark, [], WEIGHTED_EDGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize("chains", [1, 120])
def test_expected_visits_match_sum_of_transition_matrix_powers(spark, chains):
    transition_matrix = np.kron(
        np.identity(chains), [[0.1, 0.2, 0.0], [0.0, 0.0, 0.3], [0.2, 0.0, 0.0]]
    )
    transitions = [
        (*edge, value) for edge, value in np.ndenumerate(transition_matrix) if value
    ]
    visits = compute_expected_visits(
        create_local_df(spark, zip(range(len(transition_matrix))), "state int"),
        create_local_df(spark, transitions, "src int, dst int, probability double"),
    )
    fundamental_matrix = sum(
        np.linalg.matrix_power(transition_matrix, n_steps) for n_steps in range(60)
    )
    assert_same_rows(
        collect_sorted_rows(visits),
        [
            (*edge, float(value))
            for edge, value in np.ndenumerate(fundamental_matrix)
            if value
        ],
    )
