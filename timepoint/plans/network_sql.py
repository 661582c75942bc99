"""Stop graph construction and connectivity analysis in DuckDB SQL, using brute-force all-pairs shortest paths."""

from __future__ import annotations

from timepoint.plans.shared_sql import (
    CURRENT_STOPS,
    EDGES,
    HOPS,
    LOCATED,
    NEXT_VISITS,
    shortest_path_costs_sql,
    distance_metres_sql,
    with_graph_ctes,
    with_ctes,
)

_ALL_TIMES = shortest_path_costs_sql("edges", "FROM nodes")

HUB = "SELECT stop_id FROM stop_times WHERE stop_id IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, stop_id LIMIT 1"

STOP_GRAPH_BUILD = f"SELECT source, target, weight FROM ({EDGES})"

NEXT_STOP = NEXT_VISITS

STOP_PAIRS = f"SELECT trip_id, source AS stop_id, target AS next_stop_id, departure_sec, travel_sec FROM ({HOPS})"

GRAPH_NODES = with_graph_ctes(f"""
    SELECT n.stop_id, stop_name, s.stop_id IS NOT NULL AS listed,
           (SELECT count(*) FROM edges WHERE source = n.stop_id) AS out_degree,
           (SELECT count(*) FROM edges WHERE target = n.stop_id) AS in_degree
    FROM nodes n LEFT JOIN ({CURRENT_STOPS}) s ON s.stop_id = n.stop_id""")

GRAPH_SIZE = with_graph_ctes("""
    SELECT (SELECT count(*) FROM nodes) AS node_count,
           (SELECT count(*) FROM (SELECT source FROM edges UNION SELECT target FROM edges)) AS connected_node_count,
           (SELECT count(*) FROM edges) AS edge_count""")

EDGE_TIMES_BY_HOUR = f"""
    SELECT source, target, (departure_sec // 3600 % 24)::INT AS hour_of_day, count(*) AS hop_count,
           median(travel_sec)::DOUBLE AS median_sec, median(travel_sec) / max(weight) AS slowdown
    FROM ({HOPS}) JOIN ({EDGES}) USING (source, target) GROUP BY ALL"""

CORRIDOR_SPEEDS = with_ctes(
    f"""
    SELECT source, target, weight, trip_count, route_count, {distance_metres_sql("a", "b")} AS distance_m,
           3.6 * distance_m / weight AS speed_kmh
    FROM ({EDGES}) JOIN traffic USING (source, target)
    LEFT JOIN located a ON a.stop_id = source LEFT JOIN located b ON b.stop_id = target""",
    located=LOCATED,
    traffic=f"""
        SELECT source, target, count(DISTINCT trip_id) AS trip_count, count(DISTINCT route_id) AS route_count
        FROM ({HOPS}) LEFT JOIN trips USING (trip_id) GROUP BY ALL""",
)

NETWORK_ISLANDS = with_graph_ctes(
    "SELECT origin AS stop_id, min(dest) AS island_id, count(*) AS island_size FROM joined GROUP BY origin",
    links="SELECT source, target, 0 AS weight FROM edges UNION SELECT target, source, 0 FROM edges",
    joined=shortest_path_costs_sql("links", "FROM nodes"),
)

ROUND_TRIP_GROUPS = with_graph_ctes(
    """
    SELECT origin AS stop_id, min(dest) AS group_id, count(*) AS group_size
    FROM (SELECT origin, dest FROM times INTERSECT SELECT dest, origin FROM times) GROUP BY origin""",
    times=_ALL_TIMES,
)

REACHABLE_STOP_COUNTS = with_graph_ctes(
    """
    SELECT origin AS stop_id, count(*) - 1 AS reachable_stops,
           (count(*) - 1) / nullif(count(*) OVER () - 1, 0) AS reachable_share
    FROM times GROUP BY origin""",
    times=_ALL_TIMES,
)

HUB_TRAVEL_TIMES = with_graph_ctes(
    """
    SELECT stop_id, (FROM hub) AS hub_stop_id, outward.cost AS from_hub_sec, inward.cost AS to_hub_sec
    FROM nodes LEFT JOIN outward ON outward.dest = stop_id LEFT JOIN inward ON inward.dest = stop_id""",
    hub=HUB,
    reversed="SELECT target AS source, source AS target, weight FROM edges",
    outward=shortest_path_costs_sql("edges", "FROM hub"),
    inward=shortest_path_costs_sql("reversed", "FROM hub"),
)

STOP_ACCESSIBILITY = with_graph_ctes(
    """
    SELECT origin AS stop_id, count(*) FILTER (cost <= 600) - 1 AS within_10_min,
           count(*) FILTER (cost <= 1200) - 1 AS within_20_min, count(*) - 1 AS within_30_min,
           avg(cost / 60) FILTER (origin != dest) AS avg_eta_min
    FROM times WHERE cost <= 1800 GROUP BY origin""",
    times=_ALL_TIMES,
)
