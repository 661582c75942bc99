"""Shortest-path searches over a network whose edges have a non-negative ``weight``.

Results exclude unreachable destinations and origins that have no edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.graph import frontier, kernels
from timepoint.operators.graph.network import Network
from timepoint.operators.graph.tasks import Kernel, in_tasks
from timepoint.operators.skew import salt_join_inputs
from timepoint.settings import ROWS_PER_GROUP, parallelism

# Approximate number of origins that justifies replicating a component to another task.
ORIGINS_PER_TASK = 32

# Components vary in size, so create a few batches of origins per task slot to balance the load.
BATCHES_PER_TASK = 2

COSTS = "origin string, dest string, cost double"


def _run_search(
    network: Network,
    searches: DataFrame,
    schema: str,
    kernel: Kernel,
    join_fallback: Callable[..., DataFrame],
    **options,
) -> DataFrame:
    spark = searches.sparkSession
    min_shards = F.ceil(F.count("*") / ROWS_PER_GROUP.get(spark))

    def run_kernel(edges: DataFrame, assigned: DataFrame) -> DataFrame:
        # Components share the cluster, so replicate each only in proportion to its share of the searches.
        fair_share = F.ceil(
            F.count("*")
            * BATCHES_PER_TASK
            * parallelism(spark)
            / max(assigned.count(), 1)
        )
        target_shards = F.least(
            F.ceil(F.count_distinct("origin") / ORIGINS_PER_TASK),
            F.lit(parallelism(spark)),
            fair_share,
        )
        batches, replicated_edges = salt_join_inputs(
            assigned,
            edges,
            ["island"],
            F.greatest(target_shards, min_shards),
            ["origin"],
        )
        return in_tasks(
            partial(kernel, **options),
            schema,
            ["island", "shard"],
            replicated_edges,
            batches,
        )

    return network.by_island_size(
        run_kernel, partial(join_fallback, **options), network.place(searches)
    )


def _select_edge_attributes(network: Network, *attributes: str) -> Network:
    return network.changed(
        lambda edges: edges.select("island", "source", "target", "weight", *attributes)
    )


def compute_shortest_path_costs(
    network: Network, pairs: DataFrame, tolled: bool = False
) -> DataFrame:
    """Return the shortest-path ``cost`` for each distinct ``origin`` and ``dest`` pair.

    If ``tolled``, edges must have an integer ``toll``, and the result includes its minimum sum among shortest paths.
    """
    network, schema = (
        (_select_edge_attributes(network, "toll"), f"{COSTS}, toll bigint")
        if tolled
        else (_select_edge_attributes(network), COSTS)
    )
    return _run_search(
        network,
        pairs.select("origin", "dest"),
        schema,
        kernels.best_routes,
        frontier.best_routes,
    )


def find_shortest_paths(network: Network, pairs: DataFrame) -> DataFrame:
    """Return the ``cost`` and ``path`` of each distinct pair, with the cumulative cost at each node as ``elapsed``.

    Ties are broken by fewest edges, then by the lexicographically smallest list of ids.
    """
    searches = pairs.select("origin", "dest")
    schema = f"{COSTS}, path array<string>, elapsed array<double>"
    return _run_search(
        _select_edge_attributes(network),
        searches,
        schema,
        kernels.best_routes,
        frontier.best_routes,
        with_paths=True,
    )


def compute_costs_from_origins(
    network: Network, origins: DataFrame, limit: float = math.inf
) -> DataFrame:
    """Return the ``cost`` from each ``origin`` to every ``dest`` within ``limit``, including the origin itself."""
    searches = origins.select("origin")
    return _run_search(
        _select_edge_attributes(network),
        searches,
        COSTS,
        kernels.all_costs,
        frontier.all_costs,
        limit=limit,
    )


def compute_reachability_totals(network: Network, origins: DataFrame) -> DataFrame:
    """Return the total ``cost`` and total size (``reached``) of all other nodes reachable from each ``origin``.

    Each edge must provide the size of its target node as ``target_size``.
    """
    sized_network = _select_edge_attributes(network, "target_size")
    schema = "origin string, reached bigint, cost double"
    return _run_search(
        sized_network,
        origins.select("origin"),
        schema,
        kernels.reach_totals,
        frontier.reach_totals,
    )


def compute_partial_betweenness(network: Network, origins: DataFrame) -> DataFrame:
    """Return partial betweenness sums for the given origins, which the caller must aggregate by ``node``.

    Tied shortest paths split their destination's contribution equally. ``total`` sums the per-origin dependencies
    and ``squares`` sums their squares. Weights must be positive.
    """
    schema = "node string, total double, squares double"
    return _run_search(
        _select_edge_attributes(network),
        origins.select("origin"),
        schema,
        kernels.path_shares,
        frontier.path_shares,
    )
