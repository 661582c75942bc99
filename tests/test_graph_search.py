"""Compare in-task and join-based searches with brute force on graphs with ties, cycles and one-way branches."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests import brute_force
from tests.comparing import count_rows
from tests.feeds import make_df
from timepoint.operators.graph import search
from timepoint.operators.graph.components import (
    count_reachable_nodes,
    find_strong_components,
)
from timepoint.operators.graph.islands import find_connected_components
from timepoint.operators.graph.network import Network
from timepoint.scratch import IterationLimitError
from timepoint.settings import ROWS_PER_GROUP, MAX_COMPONENT_EDGES, MAX_SEARCH_STEPS

EDGE_COLUMNS = "source string, target string, weight double"


def _make_test_edges():
    """Build a few tiny components and a larger one whose IDs sort differently as text, numbers and UTF-16."""
    rng = random.Random(3)
    ids = ["", "007", "7", "9", "10", "a", "B", "é", "\uff5e", "\U0001f68c", "x", "y"]
    edges = sorted({(rng.choice(ids), rng.choice(ids)) for _ in range(34)})
    edges += [
        ("in1", "in2"),
        ("in2", "in1"),
        ("in2", "a"),
        ("x", "out1"),
        ("out1", "out2"),
        ("y", "out2"),
    ]
    edges += [("p", "q"), ("q", "p"), ("q", "r"), ("loop", "loop")]
    return [(source, target, rng.choice([0.5, 1.0, 1.5])) for source, target in edges]


EDGES = _make_test_edges()
NODES = brute_force.get_nodes(EDGES)
SHORTEST_PATHS = {origin: brute_force.shortest_paths(EDGES, origin) for origin in NODES}
EXPECTED_PATH_ROWS = [
    (origin, dest, cost, path)
    for origin in NODES
    for dest, (cost, path) in SHORTEST_PATHS[origin].items()
]


@pytest.fixture(params=[1000, 8], ids=["in tasks", "by joins"])
def island_limit(request, configure):
    configure(MAX_COMPONENT_EDGES.key, request.param)
    return request.param


@pytest.fixture(scope="module")
def networks():
    return {}


@pytest.fixture
def network(spark, island_limit, networks):
    if island_limit not in networks:
        networks[island_limit] = Network.of(make_df(spark, EDGE_COLUMNS, EDGES))
    assert (networks[island_limit].oversized is None) == (island_limit > len(EDGES))
    return networks[island_limit]


@pytest.fixture
def origins(spark):
    return make_df(
        spark, "origin string", [(node,) for node in [*NODES, "unknown", None]]
    )


@pytest.fixture
def pairs(spark):
    endpoints = [*NODES, "unknown", None]
    return make_df(
        spark,
        "origin string, dest string",
        [(a, b) for a in endpoints for b in endpoints] * 2,
    )


def test_component_id_is_minimum_node_id(network):
    undirected_edges = EDGES + [
        (target, source, weight) for source, target, weight in EDGES
    ]
    assert count_rows(network.nodes) == Counter(
        (node, min(brute_force.shortest_paths(undirected_edges, node)))
        for node in NODES
    )


def test_shortest_paths_break_ties_by_length_then_node_ids(network, pairs):
    expected = Counter(
        (*row, tuple(SHORTEST_PATHS[row[0]][node][0] for node in row[3]))
        for row in EXPECTED_PATH_ROWS
    )
    assert count_rows(search.find_shortest_paths(network, pairs)) == expected


def test_toll_is_minimum_among_shortest_paths(network, pairs):
    tolled_network = network.changed(
        lambda edges_df: edges_df.selectExpr("*", "1L AS toll")
    )
    expected = Counter(
        (origin, dest, cost, len(path) - 1)
        for origin, dest, cost, path in EXPECTED_PATH_ROWS
    )
    assert (
        count_rows(
            search.compute_shortest_path_costs(tolled_network, pairs, tolled=True)
        )
        == expected
    )


def test_cost_limit_is_inclusive(network, origins, monkeypatch):
    monkeypatch.setattr(search, "ORIGINS_PER_TASK", 4)
    expected = Counter(row[:3] for row in EXPECTED_PATH_ROWS if row[2] <= 2)
    assert (
        count_rows(search.compute_costs_from_origins(network, origins, limit=2.0))
        == expected
    )


def test_strongly_connected_components_match_brute_force(spark):
    expected = Counter(
        (
            node,
            min(
                other for other in SHORTEST_PATHS[node] if node in SHORTEST_PATHS[other]
            ),
        )
        for node in NODES
    )
    assert (
        count_rows(
            find_strong_components(Network.of(make_df(spark, EDGE_COLUMNS, EDGES)))
        )
        == expected
    )


def test_finds_connected_components_of_long_path_and_hub_across_small_partitions(
    spark, configure
):
    configure(ROWS_PER_GROUP.key, 400)
    path = random.Random(1).sample(range(2000), 2000)
    edges = [
        *pairwise(path),
        *((-1, spoke) for spoke in range(2000, 3000)),
        (5000, 5001),
        (6000, 6000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component_id in find_connected_components(
        make_df(spark, "source bigint, target bigint", edges), len(edges)
    ).collect():
        nodes_by_component[component_id].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {6000},
        {5000, 5001},
        {-1, *range(2000, 3000)},
        set(path),
    ]
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )


def test_counts_reachable_nodes_in_graph_with_few_cycles(spark, island_limit):
    edges = [(a, b, 1.0) for a, b in "ab ba ac ad ce de ef fe cg dh gi hi ji".split()]
    expected = Counter(
        (node, len(brute_force.shortest_paths(edges, node)) - 1)
        for node in brute_force.get_nodes(edges)
    )
    assert (
        count_rows(
            count_reachable_nodes(Network.of(make_df(spark, EDGE_COLUMNS, edges)))
        )
        == expected
    )


def test_partial_betweenness_sums_to_total_betweenness(network, origins):
    totals = dict(
        search.compute_partial_betweenness(network, origins)
        .groupBy("node")
        .sum("total")
        .collect()
    )
    assert {node: totals.get(node, 0) for node in NODES} == pytest.approx(
        brute_force.betweenness(EDGES)
    )


@pytest.fixture
def chain(spark):
    return make_df(spark, EDGE_COLUMNS, [(str(n), str(n + 1), 2.5) for n in range(300)])


def test_shortest_path_has_no_length_limit(spark, chain):
    result = search.find_shortest_paths(
        Network.of(chain), make_df(spark, "origin string, dest string", [("0", "300")])
    ).first()
    assert (result.cost, result.path) == (750, [str(n) for n in range(301)])


def test_search_stops_at_destination_and_raises_at_iteration_limit(
    spark, configure, chain
):
    configure(MAX_COMPONENT_EDGES.key, 100)
    configure(MAX_SEARCH_STEPS.key, 2)
    network = Network.of(chain)
    assert count_rows(network.nodes, "island") == {("0",): 301}
    single_hop_df = search.compute_shortest_path_costs(
        network, make_df(spark, "origin string, dest string", [("0", "1")])
    )
    assert single_hop_df.collect() == [("0", "1", 2.5)]
    with pytest.raises(IterationLimitError):
        search.compute_shortest_path_costs(
            network, make_df(spark, "origin string, dest string", [("0", "300")])
        )
