"""DuckDB SQL helpers and derived tables shared across queries."""

from __future__ import annotations


def with_ctes(query: str, **tables: str) -> str:
    """Wrap ``query`` in a WITH statement that defines one CTE per keyword argument."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def is_parseable_time_sql(time_expr: str) -> str:
    return f"coalesce(regexp_full_match({time_expr}, ' *[0-9]{{1,9}} *: *[0-9]{{1,9}} *: *[0-9]{{1,9}} *'), false)"


def seconds(time_expr: str) -> str:
    parts = (
        f"trim(split_part({time_expr}, ':', {n}))::BIGINT * {factor}"
        for n, factor in enumerate((3600, 60, 1), 1)
    )
    return f"CASE WHEN {is_parseable_time_sql(time_expr)} THEN {' + '.join(parts)} END"


def distance_metres_sql(a: str, b: str) -> str:
    """Build SQL for the haversine distance in metres between the ``lat``/``lon`` columns of two table aliases."""
    lat_term = f"sin(radians({b}.lat - {a}.lat) / 2)"
    lon_term = f"sin(radians({b}.lon - {a}.lon) / 2)"
    haversine = f"pow({lat_term}, 2) + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow({lon_term}, 2)"
    return f"(2 * 6371000 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END)))"


def shortest_path_costs_sql(edges_table: str, origins_query: str) -> str:
    """Build SQL for the minimum ``cost`` from each ``origin`` in ``origins_query`` to every reachable ``dest``."""
    return f"""
        WITH RECURSIVE best(origin, dest, cost) USING KEY (origin, dest) AS (
            SELECT DISTINCT id, id, 0::DOUBLE FROM ({origins_query}) starts(id)
            UNION ALL
            SELECT offer.* FROM (
                SELECT origin, target AS dest, min(cost + weight) AS cost
                FROM best JOIN {edges_table} ON source = dest GROUP BY ALL
            ) offer LEFT JOIN recurring.best known USING (origin, dest)
            WHERE known.cost IS NULL OR offer.cost < known.cost
        )
        SELECT * FROM best"""


FACT = f"""
    SELECT *, (arrival_sec // 3600 % 24)::INT AS hour_of_day FROM (
        SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time,
               {seconds("arrival_time")} AS arrival_sec, {seconds("departure_time")} AS departure_sec
        FROM stop_times)"""

TRIP_ROUTES = "SELECT DISTINCT trip_id, route_id FROM trips WHERE trip_id IS NOT NULL AND route_id IS NOT NULL"

DIM_ROUTES = """
    SELECT route_id, route_short_name, route_long_name,
           CASE WHEN route_type = 3 THEN 'Bus' ELSE 'Other' END AS route_type_desc
    FROM routes"""

CURRENT_STOPS = """
    SELECT stop_id, stop_name, stop_lat AS lat, stop_lon AS lon,
           coalesce(abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0), false)
               AS located
    FROM stops WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY line_no DESC) = 1"""

LOCATED = f"""
    SELECT stop_id, lat, lon, floor(100 * lat)::INT AS cell_lat, floor(100 * lon)::INT AS cell_lon
    FROM ({CURRENT_STOPS}) WHERE located"""

NEXT_VISITS = f"""
    SELECT trip_id, stop_id, stop_sequence, departure_sec, lead(stop_id) OVER trip AS next_stop_id,
           lead(departure_sec) OVER trip - departure_sec AS travel_sec
    FROM ({FACT}) WHERE trip_id IS NOT NULL
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence, departure_sec, stop_id)"""

HOPS = f"""
    SELECT trip_id, stop_id AS source, next_stop_id AS target, departure_sec, travel_sec
    FROM ({NEXT_VISITS}) WHERE stop_id IS NOT NULL AND next_stop_id IS NOT NULL AND travel_sec > 0"""

EDGES = f"SELECT source, target, count(*) AS hop_count, median(travel_sec)::DOUBLE AS weight FROM ({HOPS}) GROUP BY ALL"

REQUESTS = "SELECT DISTINCT * FROM eta_requests"


def with_graph_ctes(query: str, **tables: str) -> str:
    """Wrap ``query`` with the stop graph's ``edges`` and ``nodes`` CTEs, followed by those in ``tables``."""
    nodes_query = """
        SELECT stop_id FROM stops WHERE stop_id IS NOT NULL
        UNION SELECT source FROM edges UNION SELECT target FROM edges"""
    return with_ctes(query, edges=EDGES, nodes=nodes_query, **tables)
