"""DuckDB SQL reference implementations of the audit queries."""

from __future__ import annotations

from collections.abc import Iterable

from timepoint.plans.shared_sql import FACT, is_parseable_time_sql, with_ctes
from timepoint.sources.schemas import FEED_SCHEMAS

_PRIMARY_KEYS = {
    "stops": "stop_id",
    "routes": "route_id",
    "trips": "trip_id",
    "stop_times": "trip_id,stop_sequence",
}
_FOREIGN_KEYS = [
    ("stop_times", "stops", "stop_id"),
    ("stop_times", "trips", "trip_id"),
    ("trips", "routes", "route_id"),
    ("trips", "calendar", "service_id"),
    ("trips", "shapes", "shape_id"),
]


def _union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _nan_to_null(table: str, column: str) -> str:
    return (
        f"nullif({column}, 'NaN'::DOUBLE)"
        if FEED_SCHEMAS[table][column] == "double"
        else column
    )


TABLE_SHAPES = _union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, {list(columns)} AS column_names FROM {table}"
    for table, columns in FEED_SCHEMAS.items()
)

COLUMN_PROFILE = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, '{dtype}' AS data_type,
               count({column}) {f"FILTER (NOT isnan({column}))" if dtype == "double" else ""} AS non_null_count,
               count(*) AS row_count
        FROM {table}"""
    for table, columns in FEED_SCHEMAS.items()
    for position, (column, dtype) in enumerate(columns.items())
)

NULL_COUNTS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS null_count
        FROM {table} WHERE {_nan_to_null(table, column)} IS NULL HAVING count(*) > 0"""
    for table, columns in FEED_SCHEMAS.items()
    for column in columns
)

DUPLICATE_ROWS = _union_all(f"""SELECT '{table}' AS table_name,
               count(*) - count(DISTINCT row({", ".join(_nan_to_null(table, column) for column in columns)})) AS duplicates
        FROM {table}""" for table, columns in FEED_SCHEMAS.items())

DUPLICATE_KEYS = _union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) - count(DISTINCT row({key})) AS duplicates
        FROM {table}"""
    for table, key in _PRIMARY_KEYS.items()
)

REPEATED_KEYS = _union_all(
    f"""SELECT '{table}' AS table_name, {key.split(",")[0]} AS key_id,
               {"stop_sequence" if table == "stop_times" else "NULL::INT"} AS stop_sequence,
               count(*) AS row_count, count(DISTINCT row({", ".join(FEED_SCHEMAS[table])})) AS versions
        FROM {table} GROUP BY {key} HAVING count(*) > 1"""
    for table, key in _PRIMARY_KEYS.items()
)

ORPHAN_KEYS = _union_all(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, {key} AS orphan_key, count(*) AS child_rows
        FROM {child} c WHERE NOT EXISTS (FROM {parent} p WHERE p.{key} IS NOT DISTINCT FROM c.{key})
             {"AND shape_id IS NOT NULL" if parent == "shapes" else ""}
        GROUP BY {key}"""
    for child, parent, key in _FOREIGN_KEYS
)

LINK_INTEGRITY = with_ctes(
    _union_all(
        f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, '{key}' AS key_column,
                   count(DISTINCT {key if parent == "shapes" else f"row({key})"}) AS child_keys,
                   (SELECT count(*) FROM orphans WHERE orphans.parent_table = '{parent}') AS orphan_keys
            FROM {child}"""
        for child, parent, key in _FOREIGN_KEYS
    ),
    orphans=ORPHAN_KEYS,
)

UNUSED_KEYS = _union_all(
    f"""SELECT '{parent}' AS table_name, {key} AS key_id, count(*) AS row_count
        FROM {parent} ANTI JOIN {child} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, parent, key in _FOREIGN_KEYS
)

COVERAGE_SUMMARY = """
    SELECT *, visits / nullif(trip_count, 0) AS stops_per_trip FROM (
        SELECT (SELECT count(DISTINCT route_id) FROM routes) AS route_count,
               (SELECT count(DISTINCT stop_id) FROM stops) AS stop_count,
               (SELECT count(DISTINCT trip_id) FROM trips) AS trip_count,
               (SELECT count(*) FROM stop_times) AS visits)"""

STOP_BOUNDING_BOX = """
    SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
    FROM (SELECT nullif(stop_lat, 'NaN'::DOUBLE) AS lat, nullif(stop_lon, 'NaN'::DOUBLE) AS lon FROM stops)"""

FEED_QUALITY_AUDIT = with_ctes(
    """
    SELECT 'rows' AS check_name, table_name, '' AS subject, row_count::DOUBLE AS result FROM sizes
    UNION ALL SELECT 'nulls', * FROM blanks
    UNION ALL SELECT 'duplicate_rows', table_name, '', duplicates FROM copies
    UNION ALL SELECT 'duplicate_keys', * FROM repeats
    UNION ALL SELECT 'child_keys', child_table, key_column, child_keys FROM links
    UNION ALL SELECT 'orphan_keys', child_table, key_column, orphan_keys FROM links
    UNION ALL SELECT 'distinct_ids', 'routes', '', route_count FROM totals
    UNION ALL SELECT 'distinct_ids', 'stops', '', stop_count FROM totals
    UNION ALL SELECT 'distinct_ids', 'trips', '', trip_count FROM totals
    UNION ALL SELECT 'stops_per_trip', 'stop_times', '', stops_per_trip FROM totals
    UNION ALL SELECT 'min', 'stops', 'stop_lat', min_lat FROM box
    UNION ALL SELECT 'max', 'stops', 'stop_lat', max_lat FROM box
    UNION ALL SELECT 'min', 'stops', 'stop_lon', min_lon FROM box
    UNION ALL SELECT 'max', 'stops', 'stop_lon', max_lon FROM box""",
    sizes=TABLE_SHAPES,
    blanks=NULL_COUNTS,
    copies=DUPLICATE_ROWS,
    repeats=DUPLICATE_KEYS,
    links=LINK_INTEGRITY,
    totals=COVERAGE_SUMMARY,
    box=STOP_BOUNDING_BOX,
)

UNREADABLE_TIMES = _union_all(
    f"""SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS row_count,
               count(DISTINCT trip_id) AS trip_count
        FROM stop_times WHERE NOT {is_parseable_time_sql(column)} GROUP BY {column}"""
    for column in ("arrival_time", "departure_time")
)

STOP_TIMES_QUARANTINE = f"""
    SELECT * EXCLUDE (copies), CASE
               WHEN trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL THEN 'missing_key'
               WHEN NOT ({is_parseable_time_sql("arrival_time")} AND {is_parseable_time_sql("departure_time")}) THEN 'unreadable_time'
               WHEN NOT EXISTS (FROM trips WHERE trips.trip_id = visit.trip_id) THEN 'unknown_trip'
               WHEN NOT EXISTS (FROM stops WHERE stops.stop_id = visit.stop_id) THEN 'unknown_stop'
               WHEN count(*) OVER (PARTITION BY trip_id, stop_sequence) > 1 THEN 'conflicting_key'
           END AS reason, copies
    FROM (SELECT *, count(*) AS copies FROM stop_times GROUP BY ALL) visit
    QUALIFY reason IS NOT NULL"""

TRIP_TIMING_FAULTS = f"""
    SELECT trip_id, count(*) AS visits,
           count(*) FILTER (next_sec = departure_sec) AS zero_hops,
           count(*) FILTER (next_sec < departure_sec) AS backward_hops,
           count(*) FILTER (has_next AND next_sec - departure_sec IS NULL) AS untimed_hops,
           count(*) FILTER (departure_sec < arrival_sec) AS negative_dwells
    FROM (SELECT *, lead(departure_sec) OVER trip AS next_sec, lead(true) OVER trip AS has_next
          FROM (SELECT DISTINCT * FROM ({FACT}) WHERE trip_id IS NOT NULL)
          WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence, departure_sec, stop_id))
    GROUP BY trip_id HAVING zero_hops + backward_hops + untimed_hops + negative_dwells > 0"""

STOP_TIME_INTERPOLATION = with_ctes(
    """
    SELECT trip_id, stop_sequence, stop_id,
           coalesce(a, estimate) AS arrival_sec, coalesce(d, estimate) AS departure_sec,
           CASE WHEN whole THEN 'given' WHEN a IS NOT NULL THEN 'copied'
                WHEN estimate IS NOT NULL THEN 'interpolated' ELSE 'unfilled' END AS method
    FROM (SELECT v.*, floor(e.d + (l.a - e.d) * (v.n - e.n) / (l.n - e.n))::BIGINT AS estimate
          FROM visits v
          ASOF LEFT JOIN timed e ON v.trip_id = e.trip_id AND v.n > e.n
          ASOF LEFT JOIN timed l ON v.trip_id = l.trip_id AND v.n < l.n)""",
    visits=f"""
        SELECT trip_id, stop_sequence, stop_id, arrival_sec + departure_sec IS NOT NULL AS whole,
               coalesce(arrival_sec, departure_sec) AS a, coalesce(departure_sec, arrival_sec) AS d,
               row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, departure_sec, stop_id, arrival_sec) AS n
        FROM (SELECT DISTINCT trip_id, stop_sequence, stop_id, arrival_sec, departure_sec FROM ({FACT}))
        WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL""",
    timed="SELECT * FROM visits WHERE a IS NOT NULL",
)
