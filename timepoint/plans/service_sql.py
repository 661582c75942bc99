"""The service summaries in DuckDB SQL."""

from __future__ import annotations

from timepoint.plans.shared_sql import DIM_ROUTES, FACT, HOPS, TRIP_ROUTES, with_ctes
from timepoint.sources.schemas import WEEKDAYS

TRIPS_PER_ROUTE = """
    SELECT route_id, count(DISTINCT trip_id) AS trip_count
    FROM routes LEFT JOIN trips USING (route_id) WHERE route_id IS NOT NULL GROUP BY route_id"""

ROUTE_STOP_PATTERNS = f"""
    SELECT route_id,
           (row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, min(trip_id)))::INT AS pattern_rank,
           stop_ids, count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY route_id) AS trip_share
    FROM (SELECT trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stop_ids
          FROM (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times)
          WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL GROUP BY trip_id)
    JOIN ({TRIP_ROUTES}) USING (trip_id) GROUP BY route_id, stop_ids"""

SERVICE_DATES = f"""
    SELECT DISTINCT service_id, service_date FROM (
        SELECT *, unnest(generate_series(
            try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'), INTERVAL 1 DAY))::DATE AS service_date
        FROM calendar WHERE regexp_full_match(start_date || '-' || end_date, '[0-9]{{8}}-[0-9]{{8}}'))
    WHERE service_id IS NOT NULL AND [{", ".join(WEEKDAYS)}][isodow(service_date)] = 1"""

DAILY_SCHEDULED_TRIPS = f"""
    SELECT service_date, count(DISTINCT service_id) AS service_count, count(DISTINCT trip_id) AS trip_count,
           count(DISTINCT route_id) AS route_count
    FROM ({SERVICE_DATES}) LEFT JOIN trips USING (service_id) GROUP BY service_date"""

SERVICE_ROLLUP = f"""
    SELECT route_type_desc, hour_of_day, count(*) AS visits, count(DISTINCT trip_id) AS trip_count,
           count(DISTINCT route_id) AS route_count, count(DISTINCT stop_id) AS stop_count
    FROM ({FACT}) JOIN trips USING (trip_id) JOIN ({DIM_ROUTES}) USING (route_id)
    WHERE hour_of_day IS NOT NULL GROUP BY CUBE (route_type_desc, hour_of_day) HAVING count(*) > 0"""

ROUTE_HOURLY_SERVICE = f"""
    SELECT route_id, hour_of_day, count(*) AS visits, count(DISTINCT trip_id) AS trip_count,
           avg(gap) AS avg_headway_min, max(gap) AS max_headway_min
    FROM (SELECT *, (arrival_sec - lag(arrival_sec) OVER series) / 60 AS gap
          FROM (SELECT DISTINCT route_id, stop_id, trip_id, arrival_sec, hour_of_day
                FROM ({FACT}) JOIN ({TRIP_ROUTES}) USING (trip_id)
                WHERE stop_id IS NOT NULL AND arrival_sec IS NOT NULL)
          WINDOW series AS (PARTITION BY route_id, stop_id ORDER BY arrival_sec))
    GROUP BY ALL"""

STOP_SERVICE_PROFILE = with_ctes(
    """
    SELECT stop_id, count(arrival_sec) AS visits,
           count(*) FILTER (hour_of_day IN (7, 8, 9, 17, 18, 19)) AS peak_visits,
           coalesce(max(route_count), 0) AS route_count,
           min(arrival_sec) AS first_arrival_sec, max(arrival_sec) AS last_arrival_sec, max(gap) AS longest_gap_sec
    FROM (SELECT DISTINCT stop_id FROM stops WHERE stop_id IS NOT NULL)
    LEFT JOIN calls USING (stop_id) LEFT JOIN served USING (stop_id) GROUP BY stop_id""",
    calls=f"""
        SELECT *, arrival_sec - lag(arrival_sec) OVER (PARTITION BY stop_id ORDER BY arrival_sec) AS gap
        FROM (SELECT DISTINCT stop_id, trip_id, arrival_sec, hour_of_day FROM ({FACT}))
        WHERE trip_id IS NOT NULL AND arrival_sec IS NOT NULL""",
    served="SELECT stop_id, count(DISTINCT route_id) AS route_count FROM calls JOIN trips USING (trip_id) GROUP BY ALL",
)

TRANSFER_WAITS = with_ctes(
    """
    SELECT stop_id, count(DISTINCT route_id) AS route_count, count(*) AS arrivals, count(wait) AS connected,
           avg(wait) AS avg_wait_sec, max(wait) AS max_wait_sec
    FROM (SELECT a.* EXCLUDE (other), min(d.departure_sec) - a.arrival_sec AS wait
          FROM choices a ASOF LEFT JOIN calls d
              ON d.stop_id = a.stop_id AND d.route_id = a.other AND d.departure_sec >= a.arrival_sec
          GROUP BY a.stop_id, a.trip_id, a.route_id, a.arrival_sec, a.departure_sec)
    GROUP BY stop_id""",
    calls=f"""
        SELECT DISTINCT stop_id, trip_id, route_id, arrival_sec, departure_sec
        FROM ({FACT}) JOIN ({TRIP_ROUTES}) USING (trip_id)
        WHERE stop_id IS NOT NULL AND arrival_sec + departure_sec IS NOT NULL""",
    choices="""
        SELECT * FROM calls JOIN (SELECT DISTINCT stop_id, route_id AS other FROM calls) USING (stop_id)
        WHERE other != route_id""",
)

PEAK_VEHICLE_NEED = with_ctes(
    """
    SELECT route_id, runs, seconds / 3600 AS vehicle_hours, vehicles::BIGINT AS peak_vehicles,
           DATE '1970-01-01' + floor(moment / 86400)::INT AS peak_date,
           (moment - 86400 * floor(moment / 86400))::INT AS peak_sec
    FROM (SELECT route_id AS route, count(*) AS runs, sum(stop - start) AS seconds FROM dated GROUP BY ALL)
    JOIN levels ON route IS NOT DISTINCT FROM route_id
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY vehicles DESC, moment) = 1""",
    dated=f"""
        SELECT DISTINCT unnest([route_id, NULL]) AS route_id, trip_id,
               epoch(service_date)::BIGINT + first AS start, epoch(service_date)::BIGINT + last AS stop
        FROM (SELECT trip_id, min(departure_sec) AS first, max(arrival_sec) AS last FROM ({FACT}) GROUP BY ALL)
        JOIN trips USING (trip_id) JOIN ({SERVICE_DATES}) USING (service_id)
        WHERE first < last AND trips.route_id IS NOT NULL""",
    levels="""
        SELECT route_id, moment, sum(sum(change)) OVER (PARTITION BY route_id ORDER BY moment) AS vehicles
        FROM (SELECT route_id, unnest([start, stop]) AS moment, unnest([1, -1]) AS change FROM dated)
        GROUP BY route_id, moment""",
)

ROUTE_OVERLAP = with_ctes(
    """
    SELECT route_id, edge_count, exclusive_edges, count(other) AS overlapping_routes,
           first(other ORDER BY shared DESC, other) AS closest_route_id, coalesce(max(shared), 0) AS shared_edges,
           shared_edges / edge_count AS shared_share
    FROM own LEFT JOIN pairs USING (route_id) GROUP BY route_id, edge_count, exclusive_edges""",
    uses=f"""
        SELECT DISTINCT route_id, source, target FROM ({HOPS}) JOIN ({TRIP_ROUTES}) USING (trip_id)
        WHERE source != target""",
    own="""
        SELECT route_id, count(*) AS edge_count, count(*) FILTER (routes = 1) AS exclusive_edges
        FROM (SELECT route_id, count(*) OVER (PARTITION BY source, target) AS routes FROM uses) GROUP BY route_id""",
    pairs="""
        SELECT a.route_id, b.route_id AS other, count(*) AS shared
        FROM uses a JOIN uses b USING (source, target) WHERE a.route_id != b.route_id GROUP BY ALL""",
)
