"""Connectivity metrics for the stop graph. ``nodes`` lists the ``stop_id`` of every stop to report on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.graph.centrality import betweenness, estimate_mean_costs
from timepoint.operators.graph.components import (
    count_reachable_nodes,
    find_strong_components,
)
from timepoint.operators.graph.network import Network, reverse
from timepoint.operators.graph.search import compute_costs_from_origins
from timepoint.operators.skew import prepare_skew_lookup

# Travel-time thresholds, in minutes, for counting reachable stops.
REACH_MINUTES = (10, 20, 30)


def _join_node_metrics(nodes: DataFrame, metrics: DataFrame) -> DataFrame:
    return nodes.join(metrics.withColumnRenamed("node", "stop_id"), "stop_id", "left")


def _with_component_sizes(
    nodes: DataFrame, components: DataFrame, prefix: str
) -> DataFrame:
    """Return each stop's component id and size. A stop without edges is a singleton component."""
    components = components.toDF("node", "name")
    components_with_size = components.join(
        prepare_skew_lookup(components.groupBy("name").count()), "name"
    )
    return _join_node_metrics(nodes, components_with_size).selectExpr(
        "stop_id",
        f"coalesce(name, stop_id) AS {prefix}_id",
        f"coalesce(count, 1) AS {prefix}_size",
    )


def find_weak_stop_components(network: Network, nodes: DataFrame) -> DataFrame:
    """Return each stop's weakly connected component as ``island_id`` and ``island_size``."""
    return _with_component_sizes(nodes, network.nodes, "island")


def find_strong_stop_components(network: Network, nodes: DataFrame) -> DataFrame:
    """Return each stop's strongly connected component as ``group_id`` and ``group_size``."""
    return _with_component_sizes(nodes, find_strong_components(network), "group")


def reachable_stops(network: Network, nodes: DataFrame) -> DataFrame:
    """Return the number and fraction of other stops reachable from each stop."""
    counts = _join_node_metrics(nodes, count_reachable_nodes(network)).selectExpr(
        "stop_id", "coalesce(reached, 0) AS reachable_stops"
    )
    return counts.withColumn(
        "reachable_share",
        F.try_divide("reachable_stops", nodes.agg(F.count("*") - 1).scalar()),
    )


def compute_hub_times(network: Network, nodes: DataFrame, hub: str | None) -> DataFrame:
    """Return each stop's shortest travel time from and to the hub."""
    hub_id = F.lit(hub).cast("string")
    origin = network.nodes.filter(F.col("node") == hub_id).selectExpr("node AS origin")
    times = nodes.withColumn("hub_stop_id", hub_id)
    for column, graph in (
        ("from_hub_sec", network),
        ("to_hub_sec", network.changed(reverse)),
    ):
        times = _join_node_metrics(
            times,
            compute_costs_from_origins(graph, origin).selectExpr(
                "dest AS node", f"cost AS {column}"
            ),
        )
        times = times.withColumn(
            column, F.when(F.col("stop_id") == hub_id, 0.0).otherwise(F.col(column))
        )
    return times


def travel_matrix(network: Network, max_minutes: int = max(REACH_MINUTES)) -> DataFrame:
    """Return travel times between distinct stops at most ``max_minutes`` apart. Searches are pruned at that limit."""
    costs = compute_costs_from_origins(
        network, network.nodes.selectExpr("node AS origin"), limit=max_minutes * 60.0
    )
    return costs.filter("origin != dest").toDF(
        "origin_stop_id", "dest_stop_id", "total_sec"
    )


def accessibility(
    matrix: DataFrame,
    nodes: DataFrame,
    threshold_minutes: Sequence[int] = REACH_MINUTES,
) -> DataFrame:
    """Return each stop's reachable stop count per threshold and its mean time to the destinations in the matrix."""
    count_exprs = {
        f"within_{limit}_min": F.count_if(F.col("total_sec") <= limit * 60)
        for limit in threshold_minutes
    }
    metrics = matrix.groupBy(F.col("origin_stop_id").alias("node")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        (F.avg("total_sec") / 60).alias("avg_eta_min"),
    )
    return _join_node_metrics(nodes, metrics).fillna(0, list(count_exprs))


def estimate_mean_travel_times(network: Network, nodes: DataFrame) -> DataFrame:
    """Estimate each stop's mean travel time to all reachable stops; null if there are none."""
    return _join_node_metrics(
        nodes,
        estimate_mean_costs(network).selectExpr(
            "node", "mean_cost / 60 AS mean_eta_min"
        ),
    )


def estimate_stop_betweenness(network: Network) -> DataFrame:
    """Estimate the number of shortest paths through each stop that has at least one edge."""
    return betweenness(network).withColumnRenamed("node", "stop_id")
