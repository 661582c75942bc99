"""Compute dashboard metrics using only the exported CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timepoint.operators.graph.network import get_edge_endpoints
from timepoint.operators.relational import union_all
from timepoint.operators.risk import compute_network_median, get_top_risk_routes
from timepoint.sources.csv_files import read_edges, read_export

# Allowed range and default for the number of highest-risk routes to display.
TOP_ROUTES_RANGE = range(5, 51)
DEFAULT_TOP_ROUTES = 15

# Display labels for the risk table's columns.
COLUMN_LABELS = {
    "avg_headway_min": "Avg Wait (min)",
    "headway_std": "Wait Variability",
    "peak_trip_count": "Peak Trips",
    "crowding_risk_score": "Risk Score",
}


def _get_top_routes(risk: DataFrame, top_routes: int) -> DataFrame:
    if top_routes not in TOP_ROUTES_RANGE:
        raise ValueError(
            f"Show from {TOP_ROUTES_RANGE[0]} to {TOP_ROUTES_RANGE[-1]} routes, not {top_routes}."
        )
    return get_top_risk_routes(risk, top_routes)


def risk_table(
    spark: SparkSession, folder: str, top_routes: int = DEFAULT_TOP_ROUTES
) -> DataFrame:
    """Return the highest-risk routes in rank order, with columns renamed for display."""
    return _get_top_routes(
        read_export(spark, folder, "route_crowding_risk"), top_routes
    ).withColumnsRenamed(COLUMN_LABELS)


def read_stop_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported stop's ``lat`` and ``lon`` for the coverage map, plus ``stop_total`` for its caption."""
    points = read_export(spark, folder, "dim_stops").selectExpr(
        "latitude AS lat", "longitude AS lon"
    )
    return points.withColumn("stop_total", points.agg(F.count("*")).scalar())


def _build_section(
    name: str, df: DataFrame, metric_expr: str, position: str = "1", label: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS section",
        f"int({position}) AS position",
        f"string({label}) AS label",
        f"double({metric_expr}) AS figure",
    )


def figures(
    spark: SparkSession, folder: str, top_routes: int = DEFAULT_TOP_ROUTES
) -> DataFrame:
    """Return one metric (``figure``) per ``section`` and ``position``. Rows in list sections also have a ``label``."""
    export_names = ("dim_stops", "dim_routes", "route_crowding_risk")
    stops, routes, risk = (read_export(spark, folder, name) for name in export_names)
    edges = read_edges(spark, folder)
    top_risk = _get_top_routes(risk, top_routes)
    # An unpartitioned window is safe here: there is only a small, fixed set of route types.
    type_rank = F.row_number().over(Window.orderBy(F.desc("count"), "route_type_desc"))
    type_counts = (
        routes.groupBy("route_type_desc").count().withColumn("place", type_rank)
    )
    return union_all(
        [
            _build_section(
                "top_risk",
                top_risk,
                "crowding_risk_score",
                position="risk_rank",
                label="route_short_name",
            ),
            _build_section(
                "median_wait_min", compute_network_median(risk), "network_median_min"
            ),
            _build_section("stops", stops, "count(*)"),
            _build_section(
                "route_types",
                type_counts,
                "count",
                position="place",
                label="route_type_desc",
            ),
            _build_section("graph_nodes", get_edge_endpoints(edges), "count(*)"),
            _build_section("graph_edges", edges, "count(*)"),
        ]
    )
