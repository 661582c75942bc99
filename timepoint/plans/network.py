"""Stop graph construction and connectivity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.jobs.graph import export_graph
from timepoint.operators import connectivity, stop_graph
from timepoint.operators.star import build_stop_dimension
from timepoint.operators.stops import find_busiest_stop
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path
from timepoint.sources.csv_files import read_edges
from timepoint.sources.parquet import overwrite_table


def stop_graph_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the stop graph, weighted by median scheduled travel time, and read back the exported edges."""
    data = Dataset(spark, folder)
    export_dir = output or new_scratch_path(spark, "exports")
    export_graph(data.hops, build_stop_dimension(data["stops"]), export_dir)
    return read_edges(spark, export_dir)


def next_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with its trip's next stop and travel time, including pairs excluded from the graph."""
    return stop_graph.pair_consecutive_visits(Dataset(spark, folder).fact)


def stop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's consecutive stop pairs with their scheduled travel times."""
    return Dataset(spark, folder).hops.withColumnsRenamed(
        {"source": "stop_id", "target": "next_stop_id"}
    )


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's name, in-degree and out-degree to identify isolated, dead-end and unlisted stops."""
    data = Dataset(spark, folder)
    return stop_graph.describe_nodes(data.edges, data["stops"])


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the graph's nodes, edges and non-isolated nodes (those recoverable from the edge list alone)."""
    return graph_nodes(spark, folder).agg(
        F.count("*").alias("node_count"),
        F.count_if(F.expr("out_degree + in_degree > 0")).alias("connected_node_count"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edge_count"),
    )


def edge_times_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each edge's hourly scheduled travel time with its all-day weight."""
    return stop_graph.compute_hourly_edge_times(Dataset(spark, folder).hops)


def approx_edge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles for each edge's typical and upper-tail travel times."""
    return stop_graph.estimate_edge_quantiles(Dataset(spark, folder).hops)


def corridor_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edge's traffic, length and scheduled speed to identify slow corridors and implausible timings."""
    data = Dataset(spark, folder)
    return stop_graph.summarize_corridors(data.hops, data["trips"], data.located)


def network_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Find weakly connected components. Disconnected components are the primary cause of unroutable requests."""
    data = Dataset(spark, folder)
    return connectivity.find_weak_stop_components(data.network, data.nodes)


def round_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find strongly connected components to identify stops connected in only one direction."""
    data = Dataset(spark, folder)
    return connectivity.find_strong_stop_components(data.network, data.nodes)


def reachable_stop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact number of stops reachable from each stop."""
    data = Dataset(spark, folder)
    return connectivity.reachable_stops(data.network, data.nodes)


def hub_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stop's shortest travel time to and from the network's busiest stop."""
    data = Dataset(spark, folder)
    return connectivity.compute_hub_times(
        data.network, data.nodes, find_busiest_stop(data["stop_times"])
    )


def stop_accessibility(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the 30-minute travel-time matrix and use it to count the stops reachable from each stop."""
    data = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "accessibility")
    matrix = overwrite_table(
        connectivity.travel_matrix(data.network),
        f"{output}/travel_matrix",
        compression="zstd",
    )
    return connectivity.accessibility(matrix, data.nodes)


def approx_mean_eta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean travel time from each stop to all reachable stops."""
    data = Dataset(spark, folder)
    return connectivity.estimate_mean_travel_times(data.network, data.nodes)


def approx_stop_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate betweenness centrality (shortest paths through each stop) to identify critical interchanges."""
    return connectivity.estimate_stop_betweenness(Dataset(spark, folder).network)
