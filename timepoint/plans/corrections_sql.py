"""DuckDB SQL reference implementations of the correction queries, fully recomputed from the corrected visits."""

from __future__ import annotations

from timepoint.plans.crowding_sql import ROUTE_CROWDING_RISK
from timepoint.plans.shared_sql import EDGES, with_ctes

LATEST_CHANGES = """
    FROM stop_time_changes WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence ORDER BY published_at DESC, change_id DESC) = 1"""

TIMETABLE_CHANGE_MERGE = with_ctes(
    """
    SELECT *, NULL::BIGINT AS change_id FROM stop_times ANTI JOIN latest USING (trip_id, stop_sequence)
    UNION ALL
    SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time, change_id
    FROM latest WHERE change_type = 'upsert'""",
    latest=LATEST_CHANGES,
)


def with_changes_applied(query: str) -> str:
    """Wrap the query in CTEs that replace ``stop_times`` with the corrected visits."""
    return with_ctes(
        with_ctes(query, stop_times="FROM merged"), merged=TIMETABLE_CHANGE_MERGE
    )


RISK_AFTER_CHANGES = f"""
    SELECT route_id, route_short_name, route_long_name, b.crowding_risk_score AS score_before,
           a.crowding_risk_score AS score_after, b.risk_rank AS rank_before, a.risk_rank AS rank_after,
           b.risk_rank - a.risk_rank AS rank_change
    FROM ({ROUTE_CROWDING_RISK}) b
    FULL JOIN ({with_changes_applied(ROUTE_CROWDING_RISK)}) a USING (route_id, route_short_name, route_long_name)"""

GRAPH_EDGE_REFRESH = f"""
    SELECT source, target,
           CASE WHEN b.weight IS NULL THEN 'added' WHEN a.weight IS NULL THEN 'removed' ELSE 'retimed' END AS status,
           b.weight AS old_weight, a.weight AS new_weight
    FROM ({EDGES}) b FULL JOIN ({with_changes_applied(EDGES)}) a USING (source, target)
    WHERE b.weight IS DISTINCT FROM a.weight"""
