"""Test graph algorithms on topologies rare in trip data: chains, hubs, cycles and dangling nodes."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from curbpulse.graphs.communities import find_communities
from curbpulse.graphs.components import connected_components
from curbpulse.graphs.pagerank import page_rank
from curbpulse.graphs.shortest_paths import shortest_paths
from tests import brute_force
from tests.support import to_multiset


def make_edges_df(spark, edges):
    columns = dict(
        zip(("source", "target", "weight"), zip(*edges, strict=True), strict=False)
    )
    return spark.createDataFrame(pa.table(columns))


def make_adjacency_matrix(edges, num_nodes):
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    return weights


def test_connected_components_with_long_chains_and_hubs(spark):
    chain_nodes = random.Random(3).sample(range(100), 100)
    hub_edges = [(500, leaf) for leaf in range(200, 400)]
    degenerate_edges = [(900, 900), (None, 901), (902, 903), (903, 902), (902, 903)]
    expected = [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in [*range(201, 400), 500]),
    ]
    components_df = connected_components(
        make_edges_df(spark, [*pairwise(chain_nodes), *hub_edges, *degenerate_edges])
    )
    assert to_multiset(components_df) == to_multiset([*expected, (903, 902)])


def test_shortest_paths_on_chain_with_shortcuts(spark):
    rng = random.Random(5)
    costs = {tuple(rng.sample(range(40), 2)): rng.randint(1, 60) for _ in range(30)}
    costs |= dict.fromkeys(pairwise(range(40)), 2)
    edges_df = make_edges_df(spark, [(*edge, cost) for edge, cost in costs.items()])
    paths_df = shortest_paths(edges_df.withColumnRenamed("weight", "cost"))
    assert to_multiset(paths_df) == to_multiset(brute_force.shortest_paths(costs))


def test_page_rank_with_cycle_self_loop_and_dangling_nodes(spark):
    cycle_edges = [(source, target, 1) for source, target in pairwise([*range(11), 0])]
    edges = [
        *cycle_edges,
        (11, 0, 1),
        (11, 12, 5),
        (13, 13, 2),
        (14, 13, 1),
        (14, 15, 1000),
    ]
    scores = page_rank(make_edges_df(spark, edges)).orderBy("node").toArrow()["score"]
    np.testing.assert_allclose(
        scores, brute_force.page_rank(make_adjacency_matrix(edges, 16)), rtol=1e-7
    )


@pytest.mark.parametrize(
    "seed_of", [lambda node: node, lambda node: (node + 1) // 4 % 4]
)
def test_community_detection_recovers_ring_of_cliques(spark, seed_of):
    cliques = [range(start, start + 4) for start in range(0, 16, 4)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 16, 1) for clique in cliques]
    seeds = np.array([seed_of(node) for node in range(16)])
    seeds_df = spark.createDataFrame(pa.table({"node": range(16), "seed": seeds}))
    communities = (
        find_communities(make_edges_df(spark, edges), seeds_df)
        .orderBy("node")
        .toPandas()
    )
    assert list(communities.community) == [node // 4 * 4 for node in range(16)]
    weights = make_adjacency_matrix(edges, 16)
    labels = communities.community.to_numpy()
    brute_force.assert_near_optimal_communities(
        weights + weights.T, labels, communities.modularity[0], seeds
    )
