"""Expected final results of the streaming jobs, as DuckDB SQL batch queries over the full input."""

from __future__ import annotations

from timepoint.plans.corrections_sql import LATEST_CHANGES
from timepoint.plans.crowding_sql import PEAK_HEADWAYS
from timepoint.plans.journeys_sql import SHORTEST_PATH_ETA
from timepoint.plans.shared_sql import EDGES, FACT

STREAM_FACT_LOAD = FACT

STREAM_QUALITY_MONITOR = """
    SELECT 'rows' AS check_name, count(*) AS result FROM stop_times
    UNION ALL SELECT 'rows_with_nulls', count(*) FROM stop_times
              WHERE trip_id || stop_id || stop_sequence || arrival_time || departure_time IS NULL
    UNION ALL SELECT 'duplicate_rows', count(*) - count(DISTINCT stop_times) FROM stop_times
    UNION ALL SELECT 'duplicate_keys', count(*) - count(DISTINCT row(trip_id, stop_sequence)) FROM stop_times
    UNION ALL SELECT 'orphan_stops', count(*) FROM (SELECT stop_id FROM stop_times EXCEPT SELECT stop_id FROM stops)
    UNION ALL SELECT 'orphan_trips', count(*) FROM (SELECT trip_id FROM stop_times EXCEPT SELECT trip_id FROM trips)"""

STREAM_ROUTE_HEADWAYS = f"""
    SELECT route_id, stop_id, count(*) AS gaps, avg(headway_min) AS avg_headway_min,
           coalesce(stddev_samp(headway_min), 0) AS headway_std
    FROM ({PEAK_HEADWAYS}) GROUP BY ALL"""

STREAM_EDGE_WEIGHTS = EDGES

STREAM_TIMETABLE_UPSERT = f"""
    SELECT trip_id, stop_sequence, change_id, change_type = 'delete' AS deleted,
           if(deleted, NULL, stop_id) AS stop_id, if(deleted, NULL, arrival_time) AS arrival_time,
           if(deleted, NULL, departure_time) AS departure_time
    FROM ({LATEST_CHANGES})"""

STREAM_ETA_ANSWERS = f"SELECT request_id, total_sec IS NOT NULL AS found, total_sec FROM ({SHORTEST_PATH_ETA})"

STREAM_REQUEST_DEMAND = """
    SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS hour_of_day, origin_stop_id,
           count(DISTINCT request_id) AS request_count, count(DISTINCT dest_stop_id) AS destination_count
    FROM eta_requests WHERE origin_stop_id IS NOT NULL GROUP BY ALL"""
