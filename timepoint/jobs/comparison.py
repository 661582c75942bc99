"""Analyse multiple feeds independently in a single job and compare their networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.jobs.ingest import FeedStore
from timepoint.operators.graph.components import count_reachable_nodes
from timepoint.operators.graph.network import Network
from timepoint.operators.headways import (
    ROUTE_COLUMNS,
    compute_peak_arrivals,
    join_trips_to_routes,
)
from timepoint.operators.relational import select_distinct_non_null
from timepoint.operators.risk import rank_routes_by_risk, aggregate_route_headways
from timepoint.operators.star import build_visit_facts
from timepoint.operators.stop_graph import EDGE_KEYS, hops, build_weighted_edges
from timepoint.scratch import run_concurrently
from timepoint.sources.parquet import overwrite_table

ID_COLUMNS = ("route_id", "trip_id", "stop_id")


def _prefix_ids_with_feed(df: DataFrame) -> DataFrame:
    """Prefix route, trip and stop IDs with ``feed_id`` to prevent key collisions across feeds."""
    return df.withColumns(
        {
            name: F.concat("feed_id", F.lit(":"), name)
            for name in ID_COLUMNS
            if name in df.columns
        }
    )


def _extract_feed_id(own_id: str) -> Column:
    return F.substring_index(own_id, ":", 1).cast("bigint").alias("feed_id")


def _strip_feed_prefix(own_id: str) -> Column:
    return F.substr(own_id, F.instr(own_id, ":") + 1).alias(own_id)


def compare_feeds(store: FeedStore, output_folder: str) -> DataFrame:
    """Write ``feed_risk`` and ``feed_edges`` for all loaded feeds and return summary metrics per feed."""
    routes, stops, trips, visits = (
        _prefix_ids_with_feed(store.read(name))
        for name in ("routes", "stops", "trips", "stop_times")
    )
    fact = build_visit_facts(visits)
    feed_keys = ["feed_id"]

    def compute_risk_metrics() -> DataFrame:
        arrivals = compute_peak_arrivals(
            fact,
            join_trips_to_routes(
                trips.drop("feed_id"), routes, [*feed_keys, *ROUTE_COLUMNS]
            ),
        )
        risk = rank_routes_by_risk(
            aggregate_route_headways(arrivals, feed_keys), by=feed_keys
        ).withColumn("route_id", _strip_feed_prefix("route_id"))
        # Each feed's routes were ingested from a single column value, which bounds the median's aggregation buffer.
        return (
            overwrite_table(risk, f"{output_folder}/feed_risk")
            .groupBy("feed_id")
            .agg(
                F.count("*").alias("scored_routes"),
                F.median("avg_headway_min").alias("median_wait_min"),
                F.min_by("route_id", "risk_rank").alias("riskiest_route_id"),
            )
        )

    def compute_graph_metrics() -> DataFrame:
        network = Network.of(build_weighted_edges(hops(fact)))
        edges = network.edges.select(
            _extract_feed_id("source"),
            *map(_strip_feed_prefix, EDGE_KEYS),
            "hop_count",
            "weight",
        )
        edge_counts = (
            overwrite_table(edges, f"{output_folder}/feed_edges")
            .groupBy("feed_id")
            .agg(F.count("*").alias("graph_edges"))
        )
        reachable_counts = count_reachable_nodes(
            network, select_distinct_non_null(stops, "stop_id").toDF("node")
        )
        return edge_counts.join(
            reachable_counts.groupBy(_extract_feed_id("node")).agg(
                F.sum("reached").alias("pairs")
            ),
            "feed_id",
            "left",
        )

    metric_dfs = [
        routes.groupBy("feed_id").agg(
            F.count_distinct("route_id").alias("route_count")
        ),
        stops.groupBy("feed_id").agg(F.count_distinct("stop_id").alias("stop_count")),
        trips.groupBy("feed_id").agg(F.count_distinct("trip_id").alias("trip_count")),
        visits.groupBy("feed_id").agg(F.count("*").alias("visits")),
        *run_concurrently(store.spark, [compute_risk_metrics, compute_graph_metrics]),
    ]
    feeds = store.read("loaded_feeds")
    for metric_df in metric_dfs:
        feeds = feeds.join(metric_df, "feed_id", "left")
    count_cols = ["route_count", "stop_count", "trip_count", "visits", "scored_routes"]
    return feeds.fillna(0, [*count_cols, "graph_edges", "pairs"]).selectExpr(
        "feed_id",
        *count_cols,
        "median_wait_min",
        "riskiest_route_id",
        "graph_edges",
        "try_divide(pairs, stop_count * (stop_count - 1)) AS reachable_share",
    )
