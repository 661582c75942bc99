"""Brute-force reference implementations used to verify the distributed graph searches."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Sequence

Edges = Sequence[tuple[str, str, float]]

# A call (stop time) is (trip, stop, sequence, arrival, departure); a leg is (trip, from, to, departure, arrival).
Calls = Sequence[tuple]
TripLeg = tuple[str, str, str, int, int]


def _build_adjacency_list(edges: Edges) -> dict[str, list[tuple[str, float]]]:
    adjacency = defaultdict(list)
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    return adjacency


def get_nodes(edges: Edges) -> list[str]:
    return sorted({node for edge in edges for node in edge[:2]})


def shortest_paths(
    edges: Edges, origin: str
) -> dict[str, tuple[float, tuple[str, ...]]]:
    """Return (cost, path) per reachable node in cost order, breaking ties by hop count, then lexicographically."""
    adjacency = _build_adjacency_list(edges)
    settled = {}
    queue = [(0.0, 0, (origin,))]
    while queue:
        cost, hops, path = heapq.heappop(queue)
        if path[-1] not in settled:
            settled[path[-1]] = cost, path
            for target, weight in adjacency[path[-1]]:
                if target not in settled:
                    heapq.heappush(queue, (cost + weight, hops + 1, (*path, target)))
    return settled


def betweenness(edges: Edges) -> dict[str, float]:
    adjacency = _build_adjacency_list(edges)
    centrality = dict.fromkeys(get_nodes(edges), 0.0)
    for origin in centrality:
        cost = {
            node: result[0] for node, result in shortest_paths(edges, origin).items()
        }
        shortest_path_edges = [
            (u, v)
            for u in cost
            for v, weight in adjacency[u]
            if cost[u] + weight == cost[v]
        ]
        path_counts = Counter({origin: 1})
        dependency = Counter()
        for u, v in shortest_path_edges:
            path_counts[v] += path_counts[u]
        for u, v in reversed(shortest_path_edges):
            dependency[u] += path_counts[u] / path_counts[v] * (1 + dependency[v])
        for node in cost.keys() - {origin}:
            centrality[node] += dependency[node]
    return centrality


def enumerate_trip_legs(stop_times: Calls) -> list[TripLeg]:
    """Return every leg from a stop to a later stop on the same trip, sorted by departure time."""
    stops_by_trip = defaultdict(set)
    for stop_time in stop_times:
        if None not in stop_time[:3]:
            stops_by_trip[stop_time[0]].add(tuple(stop_time[1:]))
    legs = {
        (trip_id, from_stop, to_stop, departure, arrival)
        for trip_id, stops in stops_by_trip.items()
        for from_stop, from_sequence, _, departure in stops
        for to_stop, to_sequence, arrival, _ in stops
        if from_sequence < to_sequence
        and None not in (departure, arrival)
        and departure <= arrival
    }
    return sorted(legs, key=lambda leg: leg[3])


def earliest_arrivals(
    legs: Sequence[TripLeg], origin: str, start_time: int
) -> dict[str, int]:
    arrivals, improved = {origin: start_time}, True
    while improved:
        improved = False
        for _, from_stop, to_stop, departure, arrival in legs:
            if arrivals.get(
                from_stop, math.inf
            ) <= departure and arrival < arrivals.get(to_stop, math.inf):
                arrivals[to_stop], improved = arrival, True
    return arrivals


def pareto_frontiers(
    legs: Sequence[TripLeg], footpaths: Edges, origin: str, start_time: int
) -> dict[str, list[tuple]]:
    """Return the Pareto-optimal (arrival, transfers, walking time) labels for each stop.

    At most one footpath is allowed before the first leg, between consecutive legs and after the last leg.
    """
    labels_by_stop, active, visited, num_legs = (
        defaultdict(set),
        {(origin, start_time, 0)},
        set(),
        0,
    )
    while active:
        visited |= active
        states = active | {
            (v, time + w, walk_time + w)
            for stop, time, walk_time in active
            for u, v, w in footpaths
            if u == stop
        }
        for stop, time, walk_time in states:
            labels_by_stop[stop].add((time, max(num_legs - 1, 0), walk_time))
        active = {
            (to_stop, arrival, walk_time)
            for stop, time, walk_time in states
            for _, from_stop, to_stop, departure, arrival in legs
            if from_stop == stop and time <= departure
        } - visited
        num_legs += 1

    def dominates(label: tuple, other: tuple) -> bool:
        return label != other and all(a <= b for a, b in zip(label, other))

    return {
        stop: sorted(x for x in labels if not any(dominates(y, x) for y in labels))
        for stop, labels in labels_by_stop.items()
    }
