"""DuckDB SQL reference implementations of the coverage queries.

Distances are computed by brute force to validate the grid-based spatial searches.
"""

from __future__ import annotations

from timepoint.plans.crowding_sql import PEAK_STOP_TIMES, ROUTE_CROWDING_RISK
from timepoint.plans.shared_sql import (
    CURRENT_STOPS,
    LOCATED,
    distance_metres_sql,
    with_ctes,
)

STOP_LOCATIONS = CURRENT_STOPS

STOP_NAME_DIRECTORY = """
    SELECT stop_name, row_number() OVER (ORDER BY stop_name) AS position,
           last(stop_id ORDER BY line_no) AS stop_id, count(DISTINCT stop_id) AS stop_count
    FROM stops WHERE stop_name IS NOT NULL GROUP BY stop_name"""

STOP_DENSITY_GRID = f"""
    SELECT cell_lat, cell_lon, count(DISTINCT s.stop_id) AS stop_count, count(DISTINCT v.stop_id) AS served_stops,
           count(v.stop_id) AS visits
    FROM ({LOCATED}) s LEFT JOIN stop_times v ON v.stop_id = s.stop_id GROUP BY ALL"""

COVERAGE_GAPS = with_ctes(
    f"""
    SELECT g.cell_lat, g.cell_lon, count(DISTINCT row(s.cell_lat, s.cell_lon))::INT AS served_neighbours,
           min({distance_metres_sql("g", "s")}) AS nearest_stop_m
    FROM (SELECT *, (cell_lat + 0.5::DOUBLE) / 100 AS lat, (cell_lon + 0.5::DOUBLE) / 100 AS lon FROM gaps) g
    JOIN served s ON abs(s.cell_lat - g.cell_lat) <= 1 AND abs(s.cell_lon - g.cell_lon) <= 1 GROUP BY ALL""",
    served=f"FROM ({LOCATED}) SEMI JOIN stop_times USING (stop_id)",
    gaps="""
        SELECT (cell_lat + i)::INT AS cell_lat, (cell_lon + j)::INT AS cell_lon
        FROM served, range(-1, 2) north(i), range(-1, 2) east(j)
        EXCEPT SELECT cell_lat, cell_lon FROM served""",
)

AREA_CROWDING_EXPOSURE = f"""
    SELECT cell_lat, cell_lon, count(*) AS scored_routes, avg(crowding_risk_score) AS avg_risk,
           min(crowding_risk_score) AS min_risk, max(crowding_risk_score) AS max_risk,
           arg_min(route_id, risk_rank) AS riskiest_route_id
    FROM (SELECT DISTINCT cell_lat, cell_lon, route_id FROM ({PEAK_STOP_TIMES}) JOIN ({LOCATED}) USING (stop_id))
    JOIN ({ROUTE_CROWDING_RISK}) USING (route_id) GROUP BY ALL"""

STOP_DISTANCES = with_ctes(
    f"""SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, {distance_metres_sql("a", "b")} AS distance_m
        FROM located a JOIN located b ON a.stop_id != b.stop_id""",
    located=LOCATED,
)

NEAREST_STOP_DISTANCE = f"""
    SELECT stop_id, first(to_stop_id ORDER BY distance_m, to_stop_id) AS nearest_stop_id, min(distance_m) AS distance_m
    FROM ({LOCATED}) LEFT JOIN ({STOP_DISTANCES}) ON from_stop_id = stop_id GROUP BY stop_id"""

WALKING_LINKS = f"""
    SELECT *, greatest(ceil(distance_m / 1.25), 1)::INT AS walk_sec FROM ({STOP_DISTANCES}) WHERE distance_m <= 250"""

DENSE_STOP_ZONES = with_ctes(
    """
    SELECT c.stop_id, neighbours,
           CASE WHEN neighbours >= 4 THEN 'core' WHEN count(zone_id) > 0 THEN 'border' ELSE 'sparse' END AS role,
           min(zone_id) AS zone_id
    FROM counted c
    JOIN (FROM near UNION ALL SELECT stop_id, stop_id FROM counted) ON from_stop_id = c.stop_id
    LEFT JOIN zones z ON z.stop_id = to_stop_id GROUP BY c.stop_id, neighbours""",
    near=f"SELECT from_stop_id, to_stop_id FROM ({STOP_DISTANCES}) WHERE distance_m <= 500",
    counted=f"""
        SELECT stop_id, count(to_stop_id) AS neighbours
        FROM ({LOCATED}) LEFT JOIN near ON from_stop_id = stop_id GROUP BY stop_id""",
    cores="SELECT stop_id FROM counted WHERE neighbours >= 4",
    zones="""
        WITH RECURSIVE joined(stop_id, zone_id) AS (
            SELECT stop_id, stop_id FROM cores
            UNION
            SELECT to_stop_id, zone_id FROM joined JOIN near ON from_stop_id = stop_id
            WHERE to_stop_id IN (FROM cores) AND zone_id < to_stop_id)
        SELECT stop_id, min(zone_id) AS zone_id FROM joined GROUP BY stop_id""",
)

SHAPE_LENGTHS = with_ctes(
    f"""
    SELECT *, length_m * trip_count / 1000 AS scheduled_km FROM (
        SELECT a.shape_id, count(*) AS point_count, coalesce(sum({distance_metres_sql("a", "b")}), 0) AS length_m,
               (SELECT count(DISTINCT trip_id) FROM trips WHERE trips.shape_id = a.shape_id) AS trip_count
        FROM points a LEFT JOIN points b ON b.shape_id = a.shape_id AND b.n = a.n + 1 GROUP BY a.shape_id)""",
    points="""
        SELECT *, row_number() OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence, lat, lon) AS n
        FROM (SELECT DISTINCT shape_id, shape_pt_sequence, shape_pt_lat AS lat, shape_pt_lon AS lon FROM shapes)
        WHERE shape_id IS NOT NULL AND shape_pt_sequence IS NOT NULL
              AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)""",
)
