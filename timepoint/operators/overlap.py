"""Compute the overlap between routes from their shared edges.

Edges used by exactly the same set of routes form a *corridor*, and a route's *trunk* is its corridor with the most
routes. Route pairs are enumerated only on non-trunk corridors. Routes that overlap only on the trunk are counted
instead, so the cost of a widely shared street is linear in its number of routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.operators.relational import select_distinct_non_null
from timepoint.operators.skew import prepare_skew_lookup
from timepoint.operators.stop_graph import EDGE_KEYS
from timepoint.scratch import pin


def _build_route_corridors(trip_hops: DataFrame, trips: DataFrame) -> DataFrame:
    """Count ``edges`` per route and ``corridor``. A corridor is keyed by its route count and hashes of its route IDs."""
    route_hops = trip_hops.filter("source != target").join(
        select_distinct_non_null(trips, "trip_id", "route_id"), "trip_id"
    )
    route_edges = pin(route_hops.select("route_id", *EDGE_KEYS).distinct())
    corridor_key = "struct(count(*) AS routes, bit_xor(xxhash64(route_id)) AS high, bit_xor(xxhash64(1, route_id)) AS low)"
    corridor_edges = route_edges.join(
        prepare_skew_lookup(
            route_edges.groupBy(*EDGE_KEYS).agg(F.expr(corridor_key).alias("corridor"))
        ),
        EDGE_KEYS,
    )
    return pin(
        corridor_edges.groupBy("route_id", "corridor").agg(F.count("*").alias("edges"))
    )


def compute_route_overlaps(trip_hops: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each route's total and exclusive edge counts, overlapping route count, and the route it overlaps most."""
    route_corridors = _build_route_corridors(trip_hops, trips)
    routes = route_corridors.groupBy("route_id").agg(
        F.sum("edges").alias("edge_count"),
        F.expr("sum(if(corridor.routes = 1, edges, 0)) AS exclusive_edges"),
        F.max("corridor").alias("trunk"),
        F.max_by("edges", "corridor").alias("trunk_edges"),
    )
    routes = pin(routes)
    other_routes = route_corridors.selectExpr("corridor", "route_id AS other")

    branches = route_corridors.join(routes, "route_id").filter("corridor != trunk")
    route_pairs = (
        branches.join(other_routes, "corridor")
        .filter("other != route_id")
        .groupBy("route_id", "trunk", "other")
    )
    trunk_lookup = route_corridors.toDF("other", "trunk", "trunk_edges")
    branch_overlaps = route_pairs.agg(F.sum("edges").alias("edges")).join(
        trunk_lookup, ["other", "trunk"], "left"
    )
    branch_overlaps = branch_overlaps.selectExpr(
        "route_id",
        "other",
        "edges + coalesce(trunk_edges, 0) AS shared",
        "trunk_edges IS NULL AS new",
    )

    # Routes that overlap only on the trunk tie on shared edges, so only the lowest other route ID can be the closest.
    route_rank = F.row_number().over(Window.partitionBy("corridor").orderBy("other"))
    trunk_candidates = (
        other_routes.withColumn("place", route_rank)
        .filter("place <= 2")
        .withColumnRenamed("corridor", "trunk")
    )
    trunk_overlaps = routes.join(prepare_skew_lookup(trunk_candidates), "trunk").filter(
        "other != route_id"
    )
    overlaps = branch_overlaps.unionByName(
        trunk_overlaps.selectExpr(
            "route_id", "other", "trunk_edges AS shared", "false AS new"
        )
    )
    overlap_summary = overlaps.groupBy("route_id").agg(
        F.count_if("new").alias("further"),
        F.expr("min(struct(-shared AS lack, other)) AS closest"),
    )
    return routes.join(overlap_summary, "route_id", "left").selectExpr(
        "route_id",
        "edge_count",
        "exclusive_edges",
        "trunk.routes - 1 + coalesce(further, 0) AS overlapping_routes",
        "closest.other AS closest_route_id",
        "coalesce(-closest.lack, 0) AS shared_edges",
        "shared_edges / edge_count AS shared_share",
    )
