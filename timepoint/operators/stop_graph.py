"""Build the stop graph, with stops as nodes and edges weighted by median scheduled travel time.

Edges have no route or time of day, so path costs exclude transfer penalties and waiting time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.durations import approx_quantiles, exact_median
from timepoint.functions.geo import distance_m
from timepoint.functions.times import hour_of_day
from timepoint.operators.ordering import nulls_last, with_lag_lead
from timepoint.operators.relational import select_distinct_non_null, filled
from timepoint.operators.skew import prepare_skew_lookup, repartition_by_row_count
from timepoint.operators.stops import get_names_by_id
from timepoint.scratch import materialize_with_count

EDGE_KEYS = ["source", "target"]


def pair_consecutive_visits(fact: DataFrame) -> DataFrame:
    """Pair each visit with its trip's next stop and the departure-to-departure time, including dwell time."""
    return with_lag_lead(
        filled(fact, "trip_id").select(
            "trip_id", "stop_id", "stop_sequence", "departure_sec"
        ),
        ["trip_id"],
        nulls_last("stop_sequence", "departure_sec", "stop_id"),
        lambda trip_window: {
            "next_stop_id": F.lead("stop_id").over(trip_window),
            "travel_sec": F.lead("departure_sec").over(trip_window)
            - F.col("departure_sec"),
        },
    )


def hops(fact: DataFrame) -> DataFrame:
    """Return consecutive visit pairs with non-null stop IDs and a positive travel time.

    Invalid pairs are dropped without connecting the visits on either side.
    """
    valid_pairs = filled(
        pair_consecutive_visits(fact), "stop_id", "next_stop_id"
    ).filter("travel_sec > 0")
    return valid_pairs.selectExpr(
        "trip_id",
        "stop_id AS source",
        "next_stop_id AS target",
        "departure_sec",
        "travel_sec",
    )


def build_travel_histogram(trip_hops: DataFrame) -> DataFrame:
    """Count hops by edge and ``travel_sec``. Unlike medians, counts can be added and subtracted incrementally."""
    return trip_hops.groupBy(*EDGE_KEYS, "travel_sec").count()


def build_weighted_edges(trip_hops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``hop_count`` and median travel time (``weight``), grouped by edge and the ``by`` columns."""
    weight = exact_median("travel_sec")
    return trip_hops.groupBy(*EDGE_KEYS, *by).agg(
        F.count("*").alias("hop_count"), weight.alias("weight")
    )


def build_edges_from_histogram(histogram: DataFrame) -> DataFrame:
    """Aggregate a travel-time histogram into weighted edges."""
    weight = exact_median("travel_sec", "count")
    return histogram.groupBy(*EDGE_KEYS).agg(
        F.sum("count").alias("hop_count"), weight.alias("weight")
    )


def build_stop_nodes(endpoints: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the distinct non-null stop IDs from ``stops`` and the ``node`` column of ``endpoints``."""
    return select_distinct_non_null(
        endpoints.selectExpr("node AS stop_id").unionByName(stops.select("stop_id")),
        "stop_id",
    )


def describe_nodes(edges: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each node's name, out-degree, in-degree and whether it appears in ``stops``."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (stop_id, leaves)"
    )
    degrees = endpoints.groupBy("stop_id").agg(
        F.count_if("leaves").alias("out_degree"),
        F.count_if(~F.col("leaves")).alias("in_degree"),
    )
    known_stops = get_names_by_id(stops).withColumn("listed", F.lit(True))
    return known_stops.join(degrees, "stop_id", "full").fillna(
        {"listed": False, "out_degree": 0, "in_degree": 0}
    )


def compute_hourly_edge_times(trip_hops: DataFrame) -> DataFrame:
    """Compute each edge's hourly median travel time and its ratio to the all-day median (``slowdown``)."""
    hours = F.array(hour_of_day("departure_sec"), F.lit(None))
    edge_times = build_weighted_edges(
        trip_hops.withColumn("hour_of_day", F.explode(hours)), by=["hour_of_day"]
    )
    # Each window partition has at most 25 rows: one per hour, plus the all-day aggregate with a null hour.
    all_day_median = F.max(F.when(F.isnull("hour_of_day"), F.col("weight"))).over(
        Window.partitionBy(*EDGE_KEYS)
    )
    edge_slowdowns = edge_times.withColumn("slowdown", F.col("weight") / all_day_median)
    return filled(edge_slowdowns, "hour_of_day").withColumnRenamed(
        "weight", "median_sec"
    )


def estimate_edge_quantiles(trip_hops: DataFrame) -> DataFrame:
    """Estimate each edge's median and 90th-percentile travel time using bounded-size quantile sketches."""
    edge_quantiles = trip_hops.groupBy(*EDGE_KEYS).agg(
        F.count("*").alias("hop_count"),
        approx_quantiles("travel_sec", [0.5, 0.9]).alias("quantiles"),
    )
    return edge_quantiles.selectExpr(
        *EDGE_KEYS, "hop_count", "quantiles[0] AS p50_sec", "quantiles[1] AS p90_sec"
    )


def with_distance(edges: DataFrame, stop_locations: DataFrame) -> DataFrame:
    """Add ``distance_m`` between ``source`` and ``target``, or null if either stop has no coordinates."""
    edges_with_coords = edges
    for endpoint in EDGE_KEYS:
        edges_with_coords = edges_with_coords.join(
            prepare_skew_lookup(stop_locations).toDF(
                endpoint, f"{endpoint}_lat", f"{endpoint}_lon"
            ),
            endpoint,
            "left",
        )
    distance = distance_m("source_lat", "source_lon", "target_lat", "target_lon")
    return edges_with_coords.select(*edges.columns, distance.alias("distance_m"))


def summarize_corridors(
    trip_hops: DataFrame, trips: DataFrame, stop_locations: DataFrame
) -> DataFrame:
    """Compute each edge's trip count, route count, distance and scheduled speed."""
    materialized_hops, hop_count = materialize_with_count(
        trip_hops.drop("departure_sec")
    )
    trip_edges = repartition_by_row_count(
        materialized_hops.select("trip_id", *EDGE_KEYS), ["trip_id"], hop_count
    ).distinct()
    # To avoid double counting, a trip mapped to multiple routes is counted only under the first.
    is_duplicate_trip = (
        F.row_number().over(Window.partitionBy("trip_id").orderBy("route_id")) > 1
    )
    trip_routes = repartition_by_row_count(
        filled(trips, "trip_id", "route_id").select("trip_id", "route_id"),
        ["trip_id"],
        hop_count,
    )
    edges_with_routes = trip_edges.join(
        trip_routes.distinct().withColumn("again", is_duplicate_trip), "trip_id", "left"
    )
    trips_per_route = edges_with_routes.groupBy(*EDGE_KEYS, "route_id").agg(
        F.expr("count_if(again IS NOT TRUE) AS trips")
    )
    traffic = trips_per_route.groupBy(*EDGE_KEYS).agg(
        F.sum("trips").alias("trip_count"), F.count("route_id").alias("route_count")
    )
    edges = (
        build_weighted_edges(materialized_hops)
        .drop("hop_count")
        .join(traffic, EDGE_KEYS)
    )
    return with_distance(edges, stop_locations).withColumn(
        "speed_kmh", F.col("distance_m") * 3.6 / F.col("weight")
    )
