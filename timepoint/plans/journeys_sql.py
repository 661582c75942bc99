"""Journey planning and ETA queries in DuckDB SQL."""

from __future__ import annotations

from timepoint.plans.coverage_sql import STOP_NAME_DIRECTORY, WALKING_LINKS
from timepoint.plans.network_sql import HUB
from timepoint.plans.shared_sql import (
    CURRENT_STOPS,
    EDGES,
    FACT,
    HOPS,
    REQUESTS,
    TRIP_ROUTES,
    shortest_path_costs_sql,
    with_graph_ctes,
    with_ctes,
)

_ORIGINS = "SELECT stop_id FROM nodes WHERE stop_id IN (SELECT origin_stop_id FROM eta_requests)"


def _request_join_sql(costs_table: str) -> str:
    return f"{costs_table} ON {costs_table}.origin = origin_stop_id AND {costs_table}.dest = dest_stop_id"


def _shortest_paths_sql(origins_query: str) -> str:
    """Build SQL for the shortest path to each ``dest``, breaking cost ties by fewest edges, then smallest IDs."""
    return f"""
        WITH RECURSIVE best(origin, dest, cost, path) USING KEY (origin, dest) AS (
            SELECT DISTINCT id, id, 0::DOUBLE, [id] FROM ({origins_query}) starts(id)
            UNION ALL
            SELECT origin, dest, offer.cost, offer.path FROM (
                SELECT origin, target AS dest, min({{cost: cost + weight, path: list_append(path, target)}}) AS offer
                FROM best JOIN edges ON source = dest GROUP BY ALL
            ) LEFT JOIN recurring.best known USING (origin, dest)
            WHERE known.cost IS NULL OR offer.cost < known.cost
        )
        SELECT * FROM best"""


SHORTEST_PATH_ETA = with_graph_ctes(
    f"""
    SELECT request_id, origin_stop_id, dest_stop_id, cost AS total_sec, cost / 60 AS eta_min, path,
           len(path)::INT AS stop_count
    FROM ({REQUESTS}) LEFT JOIN {_request_join_sql("paths")}""",
    paths=_shortest_paths_sql(_ORIGINS),
)

RESOLVE_STOP_NAMES = with_ctes(
    f"""
    SELECT request_id, origin_name, dest_name, o.stop_id AS origin_id, d.stop_id AS dest_id FROM ({REQUESTS})
    LEFT JOIN directory o ON o.stop_name = origin_name LEFT JOIN directory d ON d.stop_name = dest_name""",
    directory=STOP_NAME_DIRECTORY,
)

ETA_BY_STOP_NAME = with_graph_ctes(
    """
    SELECT request_id, origin_id, dest_id, cost IS NOT NULL AS found, cost / 60 AS eta_min,
           len(names)::INT AS stop_count, array_to_string(names, ' → ') AS path_text,
           array_to_string(names[:5], ' -> ') || if(len(names) > 5, ' ...', '') AS path_preview
    FROM asked LEFT JOIN named USING (request_id)""",
    asked=RESOLVE_STOP_NAMES,
    paths=_shortest_paths_sql(
        "SELECT origin_id FROM asked INTERSECT (SELECT source FROM edges UNION SELECT target FROM edges)"
    ),
    named=f"""
        SELECT request_id, cost, list(coalesce(stop_name, stop_id) ORDER BY n) AS names
        FROM (SELECT request_id, cost, unnest(path) AS stop_id, unnest(range(len(path))) AS n
              FROM asked JOIN paths ON origin = origin_id AND dest = dest_id)
        LEFT JOIN ({CURRENT_STOPS}) USING (stop_id) GROUP BY ALL""",
)

PATH_STOP_NAMES = with_graph_ctes(
    f"""
    SELECT request_id, position, stop_id, coalesce(stop_name, stop_id) AS stop_name, cost AS elapsed_sec
    FROM (SELECT request_id, origin_stop_id, unnest(path) AS stop_id, unnest(range(len(path)))::INT AS position
          FROM ({REQUESTS}) JOIN {_request_join_sql("paths")})
    JOIN paths ON origin = origin_stop_id AND dest = stop_id LEFT JOIN ({CURRENT_STOPS}) USING (stop_id)""",
    paths=_shortest_paths_sql(_ORIGINS),
)

EDGE_REQUEST_LOAD = f"""
    SELECT source, target, count(*) AS request_count, hop_count, count(*) / hop_count AS requests_per_hop
    FROM (SELECT unnest(path) AS source, unnest(path[2:]) AS target FROM ({SHORTEST_PATH_ETA}))
    JOIN ({EDGES}) USING (source, target) GROUP BY source, target, hop_count"""

HUB_CLOSURE_IMPACT = with_graph_ctes(
    f"""
    SELECT request_id, usual.cost AS open_sec, diverted.cost AS closed_sec,
           CASE WHEN closed_sec IS NULL THEN 'cut_off' WHEN closed_sec > open_sec THEN 'delayed'
                ELSE 'unaffected' END AS outcome
    FROM ({REQUESTS}) JOIN {_request_join_sql("usual")} LEFT JOIN {_request_join_sql("diverted")} WHERE origin_stop_id != dest_stop_id""",
    around=f"FROM edges WHERE ({HUB}) NOT IN (source, target)",
    usual=shortest_path_costs_sql("edges", _ORIGINS),
    diverted=shortest_path_costs_sql("around", _ORIGINS),
)

ETA_WITH_WALKING = with_graph_ctes(
    f"""
    SELECT request_id, riding.cost AS bus_only_sec, mixed.cost AS with_walking_sec
    FROM ({REQUESTS}) LEFT JOIN {_request_join_sql("riding")} LEFT JOIN {_request_join_sql("mixed")}""",
    ways=f"""
        SELECT source, target, weight FROM edges
        UNION ALL SELECT from_stop_id, to_stop_id, walk_sec FROM ({WALKING_LINKS})""",
    riding=shortest_path_costs_sql("edges", _ORIGINS),
    mixed=shortest_path_costs_sql("ways", _ORIGINS),
)


def _transfer_costs_sql(weight_expr: str, penalty_sec: int) -> str:
    """Build SQL minimizing cost, then transfers, for each request, tracking state per stop and arriving route."""
    return with_ctes(
        f"""
        SELECT request_id, if(origin_stop_id = dest_stop_id, 0, state.cost) AS total_sec,
               if(origin_stop_id = dest_stop_id, 0, state.transfers) AS transfers
        FROM ({REQUESTS}) LEFT JOIN {_request_join_sql("reached")}""",
        rides=f"""
            SELECT route_id, source, target, {weight_expr}::DOUBLE AS weight
            FROM ({HOPS}) JOIN ({TRIP_ROUTES}) USING (trip_id) GROUP BY route_id, source, target""",
        reached=f"""
            WITH RECURSIVE best(origin, dest, aboard, state) USING KEY (origin, dest, aboard) AS (
                SELECT source, target, route_id, {{cost: weight, transfers: 0}}
                FROM rides WHERE source IN (SELECT origin_stop_id FROM eta_requests)
                UNION ALL
                SELECT origin, dest, aboard, offer FROM (
                    SELECT origin, target AS dest, route_id AS aboard, min({{
                        cost: state.cost + weight + if(route_id = best.aboard, 0, {penalty_sec}),
                        transfers: state.transfers + if(route_id = best.aboard, 0, 1)}}) AS offer
                    FROM best JOIN rides ON source = best.dest GROUP BY origin, target, route_id
                ) LEFT JOIN recurring.best known USING (origin, dest, aboard)
                WHERE known.state IS NULL OR offer < known.state
            )
            SELECT origin, dest, min(state) AS state FROM best GROUP BY ALL""",
    )


FEWEST_TRANSFERS = f"SELECT request_id, transfers FROM ({_transfer_costs_sql('0', 0)})"

TRANSFER_PENALTY_ETA = _transfer_costs_sql("median(travel_sec)", 300)

DIRECT_TRIP_ETA = with_ctes(
    """
    SELECT request_id, count(ride_sec) AS direct_trips, min(ride_sec) AS fastest_sec,
           median(ride_sec)::DOUBLE AS median_sec
    FROM requests LEFT JOIN rides USING (origin_stop_id, dest_stop_id) GROUP BY request_id""",
    requests=REQUESTS,
    fact=FACT,
    rides="""
        SELECT a.stop_id AS origin_stop_id, b.stop_id AS dest_stop_id, min(b.arrival_sec - a.departure_sec) AS ride_sec
        FROM fact a JOIN fact b USING (trip_id)
        WHERE b.stop_sequence > a.stop_sequence AND b.arrival_sec > a.departure_sec
              AND a.stop_id IN (SELECT origin_stop_id FROM requests)
        GROUP BY trip_id, a.stop_id, b.stop_id""",
)
