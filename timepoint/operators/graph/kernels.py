"""Vectorized kernels that run within a task on one connected component's edges and a batch of its searches.

Several origins are searched at once. A *cell* is an (origin, node) pair with the flat index
``origin * nodes + node``, so advancing all searches by one step takes only a few operations on flat arrays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Origins are processed in chunks of about this many cells, so the arrays fit in the CPU cache.
CHUNK_CELLS = 250_000

KernelResult = Iterator[dict[str, object]]


def get_sorted_node_ids(*columns: pa.ChunkedArray) -> pa.Array:
    """Return the distinct ids in code-point order, so that node indices sort the same way as ids."""
    return pc.unique(
        pa.chunked_array(
            [chunk for column in columns for chunk in column.chunks], columns[0].type
        )
    ).sort()


def encode_node_ids(column: pa.ChunkedArray, ids: pa.Array) -> np.ndarray:
    return pc.index_in(column, ids).to_numpy().astype(np.int64)


class Island:
    """An in-memory connected component: its edges sorted by source and target, and the origins to search from."""

    def __init__(self, edges: pa.Table, searches: pa.Table) -> None:
        self.ids = get_sorted_node_ids(
            edges["source"], edges["target"], *searches.columns
        )
        self.size = len(self.ids)
        source = encode_node_ids(edges["source"], self.ids)
        target = encode_node_ids(edges["target"], self.ids)
        order = np.lexsort((target, source))
        self.edges = edges.take(order)
        self.target = target[order]
        self.step = (target - source)[order]
        self.weight = self.edges["weight"].to_numpy()
        self.degree = np.bincount(source, minlength=self.size)
        self.end = np.cumsum(self.degree)
        self.origins = np.unique(encode_node_ids(searches["origin"], self.ids))

    def leave(
        self, cells: np.ndarray, cost: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the outgoing edges of ``cells``, in order, as arrays of tail cells, edge indices and head cells.

        If ``cost`` is given, only edges on shortest paths are returned.
        """
        node = cells % self.size
        degree = self.degree[node]
        tail = np.repeat(cells, degree)
        edge = np.repeat(self.end[node] - np.cumsum(degree), degree) + np.arange(
            len(tail)
        )
        head = tail + self.step[edge]
        if cost is None:
            return tail, edge, head
        on_shortest_path = np.flatnonzero(cost[tail] + self.weight[edge] == cost[head])
        return tail[on_shortest_path], edge[on_shortest_path], head[on_shortest_path]

    def relax(
        self,
        start: np.ndarray,
        weight_col: str = "weight",
        limit: float = np.inf,
        ends: np.ndarray | None = None,
        cost: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the shortest distance to each cell, weighted by ``weight_col``, or infinity if it is not reached.

        Each search is pruned beyond ``limit`` or the furthest of its ``ends``. If ``cost`` is given, only edges on
        shortest paths are followed.
        """
        weight = self.edges[weight_col].to_numpy()
        distance = np.full(len(start) * self.size, np.inf)
        distance[start] = 0
        last_write = np.empty(len(distance), np.int64)
        frontier = start
        while len(frontier):
            tail, edge, head = self.leave(frontier, cost)
            candidate = distance[tail] + weight[edge]
            improved = np.flatnonzero(
                (candidate < distance[head]) & (candidate <= limit)
            )
            head = head[improved]
            np.minimum.at(distance, head, candidate[improved])
            # Only one write per cell is retained, which deduplicates the frontier without sorting.
            last_write[head] = positions = np.arange(len(head))
            frontier = head[last_write[head] == positions]
            if ends is not None:
                upper_bound = np.zeros(len(start))
                np.maximum.at(upper_bound, ends // self.size, distance[ends])
                frontier = frontier[
                    distance[frontier] <= upper_bound[frontier // self.size]
                ]
        return distance

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk of origins to search together, along with their start cells."""
        chunk_size = max(1, CHUNK_CELLS // self.size)
        for offset in range(0, len(self.origins), chunk_size):
            origins = self.origins[offset : offset + chunk_size]
            yield origins, np.arange(len(origins)) * self.size + origins

    def paths(
        self, start: np.ndarray, cost: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated cells of the shortest paths to ``ends``, and the offset of each path.

        The breadth-first search keeps its frontier in path order, so ties are broken by fewest edges and then by
        lexicographically smallest ids.
        """
        parent = np.full(len(cost), -1)
        length = np.zeros(len(cost), np.int64)
        length[start] = 1
        frontier = start
        while len(frontier):
            tail, _, head = self.leave(frontier, cost)
            first_visit = np.sort(np.unique(head, return_index=True)[1])
            first_visit = first_visit[length[head[first_visit]] == 0]
            frontier = head[first_visit]
            parent[frontier], length[frontier] = (
                tail[first_visit],
                length[tail[first_visit]] + 1,
            )
        offsets = np.concatenate(([0], np.cumsum(length[ends])))
        cells = np.empty(offsets[-1], np.int64)
        write_idx = offsets[1:] - 1
        while len(ends):
            cells[write_idx] = ends
            has_parent = parent[ends] >= 0
            ends = parent[ends[has_parent]]
            write_idx = write_idx[has_parent] - 1
        return cells, offsets


def best_routes(
    edges: pa.Table, pairs: pa.Table, with_paths: bool = False
) -> KernelResult:
    """Yield each reachable pair's shortest-path cost, plus its toll if edges have one and its path if requested."""
    component = Island(edges, pairs)
    origin = encode_node_ids(pairs["origin"], component.ids)
    dest = encode_node_ids(pairs["dest"], component.ids)
    for origins, start in component.chunks():
        in_chunk = (origin >= origins[0]) & (origin <= origins[-1])
        ends = (
            np.searchsorted(origins, origin[in_chunk]) * component.size + dest[in_chunk]
        )
        cost = component.relax(start, ends=ends)
        ends = ends[np.isfinite(cost[ends])]
        batch = _build_cost_batch(component, origins, cost, ends)
        if "toll" in edges.column_names:
            batch["toll"] = component.relax(start, "toll", ends=ends, cost=cost)[
                ends
            ].astype(np.int64)
        if with_paths:
            cells, offsets = component.paths(start, cost, ends)
            batch["path"] = pa.ListArray.from_arrays(
                offsets, component.ids.take(cells % component.size)
            )
            batch["elapsed"] = pa.ListArray.from_arrays(offsets, cost[cells])
        yield batch


def all_costs(
    edges: pa.Table, searches: pa.Table, limit: float = np.inf
) -> KernelResult:
    """Yield the shortest-path cost from each origin to every node within ``limit``."""
    component = Island(edges, searches)
    for origins, start in component.chunks():
        cost = component.relax(start, limit=limit)
        yield _build_cost_batch(
            component, origins, cost, np.flatnonzero(np.isfinite(cost))
        )


def _build_cost_batch(
    component: Island, origins: np.ndarray, cost: np.ndarray, cells: np.ndarray
) -> dict[str, object]:
    origin_idx, node = np.divmod(cells, component.size)
    return {
        "origin": component.ids.take(origins[origin_idx]),
        "dest": component.ids.take(node),
        "cost": cost[cells],
    }


def reach_totals(edges: pa.Table, searches: pa.Table) -> KernelResult:
    """Sum the sizes and costs of the nodes reachable from each origin, excluding the origin itself."""
    component = Island(edges, searches)
    sizes = np.zeros(component.size, np.int64)
    sizes[component.target] = component.edges["target_size"].to_numpy()
    for origins, start in component.chunks():
        cost = component.relax(start)
        cost[start] = np.inf
        cost = cost.reshape(len(origins), -1)
        reached = np.isfinite(cost)
        yield {
            "origin": component.ids.take(origins),
            "reached": reached @ sizes,
            "cost": cost.sum(1, where=reached),
        }


def path_shares(edges: pa.Table, searches: pa.Table) -> KernelResult:
    """Compute the sum and sum of squares of each node's Brandes dependencies over the origins."""
    component = Island(edges, searches)
    total = np.zeros(component.size)
    sum_squares = np.zeros(component.size)
    for origins, start in component.chunks():
        cost = component.relax(start)
        path_counts = np.zeros(len(cost))
        reverse_flow = np.zeros(len(cost))
        levels = []
        frontier, inflow = start, np.ones(len(start))
        while len(frontier):
            path_counts[frontier] += inflow
            tail, _, head = component.leave(frontier, cost)
            tail_idx = np.searchsorted(frontier, tail)
            levels.append((frontier, tail_idx, head))
            frontier, head_idx = np.unique(head, return_inverse=True)
            inflow = np.bincount(head_idx, inflow[tail_idx])
        for frontier, tail_idx, head in reversed(levels):
            reverse_flow[frontier] = np.bincount(
                tail_idx, 1 / path_counts[head] + reverse_flow[head], len(frontier)
            )
        reverse_flow[start] = 0
        dependency = (path_counts * reverse_flow).reshape(len(origins), -1)
        total = total + dependency.sum(0)
        sum_squares = sum_squares + (dependency * dependency).sum(0)
    yield {"node": component.ids, "total": total, "squares": sum_squares}
