"""A graph partitioned into weakly connected components, identified by the ``island`` column."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.graph.islands import find_connected_components
from timepoint.operators.skew import prepare_skew_lookup
from timepoint.scratch import pin, materialize_with_count
from timepoint.settings import MAX_COMPONENT_EDGES

log = logging.getLogger(__name__)


def get_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is the source or target of an edge."""
    return edges.selectExpr("explode(array(source, target)) AS node").distinct()


def reverse(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def with_endpoint_values(
    edges: DataFrame, node_values: DataFrame, column: str
) -> DataFrame:
    """Join each endpoint to ``node_values`` on ``node``, adding ``source_<column>`` and ``target_<column>``."""
    for endpoint in ("source", "target"):
        edges = edges.join(
            node_values.selectExpr(
                f"node AS {endpoint}", f"{column} AS {endpoint}_{column}"
            ),
            endpoint,
        )
    return edges


def relabel_by_min_node(members: DataFrame, group_col: str) -> DataFrame:
    """Relabel each group in ``group_col`` with its minimum ``node`` id."""
    labels = members.groupBy(group_col).agg(F.min("node").alias("smallest"))
    return members.join(prepare_skew_lookup(labels), group_col).selectExpr(
        "node", f"smallest AS {group_col}"
    )


@dataclass(frozen=True)
class Network:
    """Materialized edges (``source``, ``target``, ``island`` and any attributes) that can be reused across searches.

    ``nodes`` maps each ``node`` with an edge to its component (``island``). ``oversized`` lists the components that
    are too large for a single task, or is None if there are none.
    """

    edges: DataFrame
    nodes: DataFrame
    oversized: DataFrame | None

    @classmethod
    def of(cls, edges: DataFrame) -> Network:
        """Materialize the edges, find their connected components and flag those above the per-task edge limit."""
        max_edges = MAX_COMPONENT_EDGES.get(edges.sparkSession)
        materialized, edge_count = materialize_with_count(edges)
        nodes = pin(
            relabel_by_min_node(
                find_connected_components(materialized, edge_count), "island"
            )
        )
        labeled_edges = materialized.join(
            nodes.withColumnRenamed("node", "source"), "source"
        )
        if edge_count <= max_edges:
            return cls(labeled_edges, nodes, None)
        oversized, oversized_count = materialize_with_count(
            labeled_edges.groupBy("island").count().filter(F.col("count") > max_edges)
        )
        log.info(
            "%d islands have over %d edges and will be searched by joins.",
            oversized_count,
            max_edges,
        )
        return cls(labeled_edges, nodes, oversized if oversized_count else None)

    def changed(self, transform: Callable[[DataFrame], DataFrame]) -> Network:
        """Return a copy with transformed edges. They may be removed, reversed or reweighted, but not join components."""
        return replace(self, edges=transform(self.edges))

    def by_island_size(
        self,
        small_fn: Callable[..., DataFrame],
        large_fn: Callable[..., DataFrame],
        *other_dfs: DataFrame,
    ) -> DataFrame:
        """Split the edges and ``other_dfs`` by component size, process each part and union the results.

        Components that fit in a single task go to ``small_fn``, and oversized ones to ``large_fn``.
        """
        dfs = (self.edges, *other_dfs)
        if self.oversized is None:
            return small_fn(*dfs)
        small_dfs = (df.join(self.oversized, "island", "left_anti") for df in dfs)
        large_dfs = (pin(df.join(self.oversized, "island", "left_semi")) for df in dfs)
        return small_fn(*small_dfs).unionByName(large_fn(*large_dfs))

    def place(self, searches: DataFrame) -> DataFrame:
        """Deduplicate the searches and assign each to the component (``island``) of its ``origin``.

        Searches are dropped if the origin is not in the graph, or if they have a ``dest`` outside its component.
        """
        assigned = searches.distinct().join(
            self.nodes.withColumnRenamed("node", "origin"), "origin"
        )
        if "dest" in searches.columns:
            assigned = assigned.join(
                self.nodes.withColumnRenamed("node", "dest"),
                ["dest", "island"],
                "left_semi",
            )
        return pin(assigned)
