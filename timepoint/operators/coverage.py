"""Geographic coverage of the network, by 0.01-degree grid cell and by route shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.geo import (
    cell_centre,
    distance_m,
    has_valid_coordinates,
    grid_cell,
)
from timepoint.operators.ordering import with_lag_lead
from timepoint.operators.relational import filled
from timepoint.sources.schemas import FEED_SCHEMAS

CELL_KEYS = ["cell_lat", "cell_lon"]
POINT_COLUMNS = ["sequence", "lat", "lon"]


def _with_grid_cell(stop_locations: DataFrame) -> DataFrame:
    return stop_locations.withColumns(grid_cell("lat", "lon"))


def build_density_grid(stop_locations: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Count the stops, served stops and scheduled visits in each grid cell."""
    stop_visit_counts = _with_grid_cell(stop_locations).join(
        stop_times.groupBy("stop_id").count(), "stop_id", "left"
    )
    return stop_visit_counts.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("stop_count"),
        F.count("count").alias("served_stops"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("visits"),
    )


def find_coverage_gaps(stop_locations: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return unserved cells adjacent to a served cell, with the distance from the cell centre to the nearest stop."""
    served_stops = _with_grid_cell(stop_locations).join(
        stop_times.select("stop_id").distinct(), "stop_id"
    )
    # Explode each stop to its 3x3 cell neighbourhood, indexed in row-major order; 4 is the stop's own cell.
    neighbourhoods = served_stops.withColumn(
        "side", F.explode(F.sequence(F.lit(0), F.lit(8)))
    ).withColumns(
        {
            "cell_lat": F.expr("int(cell_lat + side div 3 - 1)"),
            "cell_lon": F.expr("cell_lon + side % 3 - 1"),
        }
    )
    cells = neighbourhoods.groupBy(*CELL_KEYS).agg(
        F.bit_count(F.expr("bit_or(shiftleft(1, side))")).alias("served_neighbours"),
        F.min(
            distance_m(cell_centre("cell_lat"), cell_centre("cell_lon"), "lat", "lon")
        ).alias("nearest_stop_m"),
        F.some(F.col("side") == 4).alias("served"),
    )
    return cells.filter("NOT served").drop("served")


def compute_crowding_exposure(
    stop_locations: DataFrame, peak_visits: DataFrame, risk_scores: DataFrame
) -> DataFrame:
    """Aggregate the risk scores of the routes serving each cell at peak times, counting each route once."""
    route_stops = (
        peak_visits.select("route_id", "stop_id")
        .distinct()
        .join(_with_grid_cell(stop_locations), "stop_id")
    )
    cell_routes = (
        route_stops.select(*CELL_KEYS, "route_id")
        .distinct()
        .join(risk_scores, "route_id")
    )
    return cell_routes.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("scored_routes"),
        F.avg("crowding_risk_score").alias("avg_risk"),
        F.min("crowding_risk_score").alias("min_risk"),
        F.max("crowding_risk_score").alias("max_risk"),
        F.min_by("route_id", "risk_rank").alias("riskiest_route_id"),
    )


def build_shape_segments(shapes: DataFrame) -> DataFrame:
    """Pair each valid shape point with the ``next`` one, which is null at the end and identical for a duplicate."""
    points = (
        filled(shapes, *FEED_SCHEMAS["shapes"])
        .select(*FEED_SCHEMAS["shapes"])
        .toDF("shape_id", "lat", "lon", "sequence")
    )
    valid_points = points.filter(has_valid_coordinates("lat", "lon"))
    return with_lag_lead(
        valid_points,
        ["shape_id"],
        POINT_COLUMNS,
        lambda window: {"next": F.lead(F.struct(*POINT_COLUMNS)).over(window)},
    )


def compute_shape_lengths(shapes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each shape's distinct valid point count, its length and the total scheduled distance of its trips."""
    lengths = (
        build_shape_segments(shapes)
        .groupBy("shape_id")
        .agg(
            F.count_if(~F.struct(*POINT_COLUMNS).eqNullSafe(F.col("next"))).alias(
                "point_count"
            ),
            F.coalesce(
                F.sum(distance_m("lat", "lon", "next.lat", "next.lon")), F.lit(0.0)
            ).alias("length_m"),
        )
    )
    trip_counts = trips.groupBy("shape_id").agg(
        F.count_distinct("trip_id").alias("trip_count")
    )
    shape_stats = lengths.join(trip_counts, "shape_id", "left").fillna(
        0, ["trip_count"]
    )
    return shape_stats.withColumn(
        "scheduled_km", F.expr("length_m * trip_count / 1000")
    )
