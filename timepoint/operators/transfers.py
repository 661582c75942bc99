"""Journey routing with transfer penalties.

Each stop has a platform node for every route serving it. Ride edges connect platform nodes, and transfers pass
through the stop node, so an interchange needs two edges per route rather than one per pair of routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from timepoint.operators.graph.network import Network
from timepoint.operators.graph.search import compute_shortest_path_costs
from timepoint.operators.relational import select_distinct_non_null
from timepoint.operators.routing import (
    PAIR_KEYS,
    to_request_columns,
    to_search_pairs,
    stop_node_sql,
    tag_stop_nodes,
    untag_stop_nodes,
)
from timepoint.operators.stop_graph import EDGE_KEYS, build_weighted_edges

TRANSFER_PENALTY_SEC = 300


def _platform_node_sql(stop_column: str) -> str:
    """Return the SQL expression for a route's platform node ID at a stop.

    The length prefix prevents key collisions, such as route 1 at stop 23 with route 12 at stop 3.
    """
    return f"concat('p', length(route_id), ':', route_id, {stop_column})"


def _with_min_journey_cost(
    requests: DataFrame, ride_edges: DataFrame, boarding_cost: float, tolled: bool
) -> DataFrame:
    """Add each request's minimum ``cost``, including boarding costs. If ``tolled``, count boardings in ``toll``."""
    edges = ride_edges.selectExpr(f"""stack(3,
            {stop_node_sql("source")}, {_platform_node_sql("source")}, double({boarding_cost}), 1L,
            {_platform_node_sql("source")}, {_platform_node_sql("target")}, weight, 0L,
            {_platform_node_sql("target")}, {stop_node_sql("target")}, 0D, 0L
        ) AS (source, target, weight, toll)""")
    path_costs = compute_shortest_path_costs(
        Network.of(edges), tag_stop_nodes(to_search_pairs(requests)), tolled
    )
    return requests.join(
        to_request_columns(untag_stop_nodes(path_costs)), PAIR_KEYS, "left"
    )


def _routed(trip_hops: DataFrame, trips: DataFrame) -> DataFrame:
    return trip_hops.join(
        select_distinct_non_null(trips, "trip_id", "route_id"), "trip_id"
    )


def with_fewest_transfers(
    requests: DataFrame, trip_hops: DataFrame, trips: DataFrame
) -> DataFrame:
    """Add the minimum number of ``transfers`` for each request, regardless of travel time."""
    ride_edges = (
        _routed(trip_hops, trips)
        .selectExpr("route_id", *EDGE_KEYS, "0D AS weight")
        .distinct()
    )
    return _with_min_journey_cost(requests, ride_edges, 1, tolled=False).selectExpr(
        *requests.columns,
        "int(if(origin_stop_id = dest_stop_id, 0, cost - 1)) AS transfers",
    )


def with_penalised_time(
    requests: DataFrame,
    trip_hops: DataFrame,
    trips: DataFrame,
    penalty_sec: float = TRANSFER_PENALTY_SEC,
) -> DataFrame:
    """Add the minimum ``total_sec`` including transfer penalties, and the fewest ``transfers`` at that cost."""
    ride_edges = build_weighted_edges(_routed(trip_hops, trips), by=["route_id"])
    return _with_min_journey_cost(
        requests, ride_edges, penalty_sec, tolled=True
    ).selectExpr(
        *requests.columns,
        f"if(origin_stop_id = dest_stop_id, 0, cost - {penalty_sec}) AS total_sec",
        "int(if(origin_stop_id = dest_stop_id, 0, toll - 1)) AS transfers",
    )
