"""Headways and crowding risk in DuckDB SQL."""

from __future__ import annotations

from timepoint.plans.shared_sql import FACT, TRIP_ROUTES, with_ctes
from timepoint.sources.schemas import WEEKDAYS

_ROUTE_COLUMNS = "route_id, route_short_name, route_long_name"
_PEAK_PARTITION_KEYS = "route_id, stop_id, arrival_sec // 43200"

PEAK_STOP_TIMES = f"""
    SELECT trip_id, stop_id, arrival_sec, hour_of_day, {_ROUTE_COLUMNS}
    FROM ({FACT}) JOIN trips USING (trip_id) JOIN routes USING (route_id)
    WHERE hour_of_day IN (7, 8, 9, 17, 18, 19)"""


def _headways_sql(partition_keys: str) -> str:
    return f"""
        SELECT *, (arrival_sec - prev_arrival) / 60 AS headway_min FROM (
            SELECT *, lag(arrival_sec) OVER (
                PARTITION BY {partition_keys} ORDER BY arrival_sec, trip_id, route_short_name, route_long_name) AS prev_arrival
            FROM ({PEAK_STOP_TIMES}) WHERE stop_id IS NOT NULL)
        WHERE prev_arrival IS NOT NULL"""


def _statistics(headways_query: str) -> str:
    return f"""
        SELECT {_ROUTE_COLUMNS}, avg(headway_min) AS avg_headway_min, coalesce(stddev_samp(headway_min), 0) AS headway_std,
               count(DISTINCT trip_id) AS peak_trip_count, count(DISTINCT stop_id) AS stops_served
        FROM ({headways_query}) WHERE route_short_name IS NOT NULL AND route_long_name IS NOT NULL GROUP BY ALL"""


def _ranking_sql(stats_query: str) -> str:
    min_max_scale = (
        "({0} - min({0}) OVER ()) / (max({0}) OVER () - min({0}) OVER () + 1e-9)".format
    )
    return f"""
        SELECT *, row_number() OVER (ORDER BY round(crowding_risk_score, 9) DESC, {_ROUTE_COLUMNS}) AS risk_rank FROM (
            SELECT *, 0.7 * headway_score + 0.3 * variability_score AS crowding_risk_score FROM (
                SELECT *, {min_max_scale("avg_headway_min")} AS headway_score, {min_max_scale("headway_std")} AS variability_score
                FROM ({stats_query})))"""


PEAK_HEADWAYS = _headways_sql("route_id, stop_id")

ROUTE_HEADWAY_STATS = _statistics(PEAK_HEADWAYS)

ROUTE_CROWDING_RISK = _ranking_sql(ROUTE_HEADWAY_STATS)

ROUTE_RISK_SPLIT_PEAKS = _ranking_sql(_statistics(_headways_sql(_PEAK_PARTITION_KEYS)))

ROUTE_RISK_BY_WEEKDAY = with_ctes(
    "\nUNION ALL\n".join(
        "SELECT '{}' AS day_name, * FROM ({})".format(
            day,
            with_ctes(
                ROUTE_CROWDING_RISK,
                trips=f"FROM all_trips WHERE service_id IN (SELECT service_id FROM calendar WHERE {day} = 1)",
            ),
        )
        for day in WEEKDAYS
    ),
    all_trips="FROM trips",
)

NETWORK_MEDIAN_HEADWAY = f"""
    SELECT count(*) AS routes_analyzed, median(avg_headway_min) AS network_median_min FROM ({ROUTE_HEADWAY_STATS})"""

TOP_RISK_ROUTES = f"""
    SELECT risk_rank, route_short_name, route_long_name, avg_headway_min, headway_std, peak_trip_count,
           crowding_risk_score, count(*) OVER () AS routes_analyzed,
           median(avg_headway_min) OVER () AS network_median_min
    FROM ({ROUTE_CROWDING_RISK}) QUALIFY risk_rank <= 10"""

HEADWAY_PER_STOP = f"""
    SELECT stop_id, count(*) AS gaps, count(DISTINCT route_id) AS route_count,
           avg(headway_min) AS avg_headway_min, median(headway_min) AS median_headway_min
    FROM ({PEAK_HEADWAYS}) GROUP BY stop_id"""

ROUTE_EXPECTED_WAIT = f"""
    SELECT route_id, count(gap) AS gaps, avg(gap) AS avg_headway_min,
           sum(gap * gap) / (2 * sum(gap)) AS expected_wait_min, expected_wait_min / (avg_headway_min / 2) AS wait_ratio
    FROM (SELECT route_id, (arrival_sec - lag(arrival_sec) OVER series) / 60 AS gap
          FROM (SELECT DISTINCT route_id, stop_id, trip_id, arrival_sec FROM ({PEAK_STOP_TIMES}))
          WHERE stop_id IS NOT NULL WINDOW series AS (PARTITION BY {_PEAK_PARTITION_KEYS} ORDER BY arrival_sec))
    GROUP BY route_id HAVING sum(gap) > 0"""

RISK_WEIGHT_SENSITIVITY = f"""
    SELECT {_ROUTE_COLUMNS}, risk_rank, min(place) AS best_rank, max(place) AS worst_rank,
           count(*) FILTER (place <= 10)::INT AS top_ten_count
    FROM (SELECT *, row_number() OVER (
              PARTITION BY w ORDER BY round(w * headway_score + (1 - w) * variability_score, 9) DESC, {_ROUTE_COLUMNS}) AS place
          FROM (SELECT *, unnest(range(11)) / 10 AS w FROM ({ROUTE_CROWDING_RISK})))
    GROUP BY ALL"""

RISK_RIDERSHIP_VALIDATION = with_ctes(
    "\nUNION ALL\n".join(
        f"""SELECT '{measure}' AS measure, count(*) AS route_count,
                   CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
                   nullif(corr(x_rank, y_rank), 'NaN'::DOUBLE) AS spearman
            FROM (SELECT x, y,
                         rank() OVER (ORDER BY round(x, 9)) + count(*) OVER (PARTITION BY round(x, 9)) / 2 AS x_rank,
                         rank() OVER (ORDER BY round(y, 9)) + count(*) OVER (PARTITION BY round(y, 9)) / 2 AS y_rank
                  FROM (SELECT {measure} AS x, mean_load AS y FROM risk JOIN loads USING (route_id)))"""
        for measure in ("crowding_risk_score", "headway_score", "variability_score")
    ),
    risk=ROUTE_CROWDING_RISK,
    loads=f"""
        SELECT route_id, avg(max_load / capacity) AS mean_load
        FROM (SELECT DISTINCT * FROM trip_loads) JOIN ({TRIP_ROUTES}) USING (trip_id)
        WHERE max_load >= 0 AND capacity > 0 GROUP BY route_id""",
)
