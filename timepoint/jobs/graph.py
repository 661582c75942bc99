"""Export the stop graph and answer routing requests using only the exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.graph.network import Network, get_edge_endpoints
from timepoint.operators.routing import answer_requests_by_name
from timepoint.operators.stop_graph import (
    EDGE_KEYS,
    build_stop_nodes,
    build_weighted_edges,
)
from timepoint.scratch import materialize_with_metrics, run_concurrently
from timepoint.sources.csv_files import read_edges, read_export, write_export
from timepoint.sources.files import write_json


def export_graph(
    trip_hops: DataFrame, dim_stops: DataFrame, folder: str
) -> dict[str, int]:
    """Export ``stop_graph_edges`` and ``stop_graph_nodes``; write and return the counts of hops, nodes and edges."""
    spark = trip_hops.sparkSession
    edges, counts = materialize_with_metrics(
        build_weighted_edges(trip_hops),
        hops=F.coalesce(F.sum("hop_count"), F.lit(0)),
        edges=F.count("*"),
    )
    counts["nodes"], *_ = run_concurrently(
        spark,
        [
            build_stop_nodes(get_edge_endpoints(edges), dim_stops).count,
            lambda: write_export(edges, folder, "stop_graph_edges"),
            lambda: write_export(dim_stops, folder, "stop_graph_nodes"),
        ],
    )
    write_json(spark, f"{folder}/graph_report.json", counts)
    return counts


def load_exported_network(spark: SparkSession, folder: str) -> Network:
    """Load the network from the exported edge list. A null, negative or non-finite weight fails the read."""
    edges = read_edges(spark, folder)
    weight_error = F.raise_error(
        F.format_string("The edge from %s to %s has no usable weight.", *EDGE_KEYS)
    )
    is_valid = (F.col("weight") >= 0) & (F.col("weight") < float("inf"))
    return Network.of(
        edges.withColumn(
            "weight", F.when(is_valid, F.col("weight")).otherwise(weight_error)
        )
    )


def answer_from_exports(requests: DataFrame, folder: str) -> DataFrame:
    """Answer routing requests by stop name using the exported edge list and stop dimension."""
    spark = requests.sparkSession
    stops = read_export(spark, folder, "dim_stops", line_numbers=True)
    return answer_requests_by_name(
        requests, load_exported_network(spark, folder), stops
    )
