"""DuckDB SQL queries for the star schema, its exports and the refresh job's row counts."""

from __future__ import annotations

from timepoint.plans.audit_sql import FEED_QUALITY_AUDIT
from timepoint.plans.crowding_sql import (
    PEAK_HEADWAYS,
    PEAK_STOP_TIMES,
    ROUTE_CROWDING_RISK,
)
from timepoint.plans.shared_sql import (
    DIM_ROUTES,
    EDGES,
    FACT,
    HOPS,
    with_graph_ctes,
    with_ctes,
)
from timepoint.sources.schemas import WAREHOUSE_SCHEMAS

FACT_STOP_TIMES = FACT

DIM_TRIPS = "SELECT * FROM trips"

STAR_SCHEMA_QUERIES = {
    "dim_stops": "SELECT stop_id, stop_name, stop_lat AS latitude, stop_lon AS longitude FROM stops",
    "dim_routes": DIM_ROUTES,
    "dim_calendar": "SELECT * FROM calendar",
    "dim_trips": DIM_TRIPS,
    "fact_stop_times": FACT,
}

BUILD_STAR_SCHEMA = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, {list(WAREHOUSE_SCHEMAS[name])} AS column_names,
               {" + ".join(f"count(*) - count({column})" for column in WAREHOUSE_SCHEMAS[name])} AS null_cells
        FROM ({query})"""
    for name, query in STAR_SCHEMA_QUERIES.items()
)

EXPORT_DIM_STOPS = """
    SELECT nullif(stop_id, '') AS stop_id, nullif(stop_name, '') AS stop_name,
           stop_lat AS latitude, stop_lon AS longitude
    FROM stops"""

EXPORT_DIM_ROUTES = f"SELECT nullif(COLUMNS(*), '') FROM ({DIM_ROUTES})"

COUNT_ROUTES_BY_TYPE = (
    f"SELECT route_type_desc, count(*) AS route_count FROM ({DIM_ROUTES}) GROUP BY ALL"
)

STAR_TIMETABLE_VIEW = with_ctes(
    """
    SELECT f.trip_id, f.stop_id, stop_sequence, arrival_sec, departure_sec, stop_name, t.route_id, t.service_id,
           trip_headsign, direction_id, route_short_name, route_type_desc, start_date, end_date
    FROM fact_stop_times f
    LEFT JOIN dim_trips t ON t.trip_id = f.trip_id
    LEFT JOIN dim_stops s ON s.stop_id = f.stop_id
    LEFT JOIN dim_routes r ON r.route_id = t.route_id
    LEFT JOIN dim_calendar c ON c.service_id = t.service_id""",
    **STAR_SCHEMA_QUERIES,
)

TRIP_SUMMARY_FROM_KEYED_TABLES = f"""
    SELECT t.trip_id, route_id, count(f.trip_id) AS visits, count(DISTINCT stop_id) AS stop_count,
           min(departure_sec) AS start_sec, max(arrival_sec) AS end_sec, end_sec - start_sec AS duration_sec
    FROM (SELECT DISTINCT trip_id, route_id FROM trips WHERE trip_id IS NOT NULL) t
    LEFT JOIN ({FACT}) f ON f.trip_id = t.trip_id GROUP BY t.trip_id, route_id"""

WAREHOUSE_SQL_ACCESS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, {list(WAREHOUSE_SCHEMAS[name])} AS column_names,
               {list(WAREHOUSE_SCHEMAS[name].values())} AS column_types, count(*) AS row_count,
               count(DISTINCT {next(iter(WAREHOUSE_SCHEMAS[name]))}) AS distinct_ids
        FROM ({query})""" for name, query in STAR_SCHEMA_QUERIES.items()
)

BUILD_DASHBOARD_RISK_TABLE = f"""
    SELECT risk_rank, nullif(route_short_name, '') AS route_short_name, nullif(route_long_name, '') AS route_long_name,
           avg_headway_min AS avg_wait_min, headway_std AS wait_variability, peak_trip_count AS peak_trips,
           crowding_risk_score AS risk_score
    FROM ({ROUTE_CROWDING_RISK}) WHERE risk_rank <= 15"""

BUILD_DASHBOARD_MAP_POINTS = (
    "SELECT stop_lat AS lat, stop_lon AS lon, count(*) OVER () AS stop_total FROM stops"
)

COMPUTE_DASHBOARD_METRICS = with_ctes(
    """
    SELECT 'top_risk' AS section, risk_rank::INT AS position, nullif(route_short_name, '') AS label,
           crowding_risk_score AS figure
    FROM risk WHERE risk_rank <= 15
    UNION ALL SELECT 'route_types', (row_number() OVER (ORDER BY route_count DESC, route_type_desc))::INT, * FROM types
    UNION ALL SELECT 'median_wait_min', 1, NULL, median(avg_headway_min) FROM risk
    UNION ALL SELECT 'stops', 1, NULL, count(*) FROM stops
    UNION ALL SELECT 'graph_nodes', 1, NULL, count(*) FROM (SELECT source FROM edges UNION SELECT target FROM edges)
    UNION ALL SELECT 'graph_edges', 1, NULL, count(*) FROM edges""",
    risk=ROUTE_CROWDING_RISK,
    types=COUNT_ROUTES_BY_TYPE,
    edges=EDGES,
)

FULL_REFRESH_WITH_RESTART = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({query})"
    for name, query in {
        **STAR_SCHEMA_QUERIES,
        "feed_quality_audit": FEED_QUALITY_AUDIT,
        "peak_stop_times": PEAK_STOP_TIMES,
        "peak_headways": PEAK_HEADWAYS,
        "route_crowding_risk": ROUTE_CROWDING_RISK,
        "stop_pairs": HOPS,
        "graph_nodes": with_graph_ctes("FROM nodes"),
        "graph_edges": EDGES,
    }.items()
)
