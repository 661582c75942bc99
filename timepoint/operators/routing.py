"""Travel-time queries over the stop graph.

A request is a row with ``origin_stop_id`` and ``dest_stop_id``. Each distinct pair is searched once, and every
request row is preserved, with null results if a stop is unknown or no path exists.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.labels import path_preview, path_text
from timepoint.operators.graph.network import Network
from timepoint.operators.graph.search import (
    find_shortest_paths,
    compute_shortest_path_costs,
)
from timepoint.operators.ordering import with_row_number
from timepoint.operators.relational import select_distinct_non_null
from timepoint.operators.stop_graph import EDGE_KEYS
from timepoint.operators.stops import with_resolved_names, with_stop_names
from timepoint.scratch import pin

PAIR_KEYS = ["origin_stop_id", "dest_stop_id"]

# Prefix for stop ids in graphs with multiple node types, to prevent id collisions between types.
STOP_TAG = "s"


def stop_node_sql(stop_col: str) -> str:
    """Return a SQL expression that converts a stop id column to a tagged node id."""
    return f"concat('{STOP_TAG}', {stop_col})"


def tag_stop_nodes(pairs: DataFrame) -> DataFrame:
    """Convert the ``origin`` and ``dest`` stop ids to tagged node ids."""
    return pairs.withColumns(
        {endpoint: F.expr(stop_node_sql(endpoint)) for endpoint in ("origin", "dest")}
    )


def untag_stop_nodes(results: DataFrame) -> DataFrame:
    """Strip the prefix added by ``tag_stop_nodes`` from search results."""
    return results.withColumns(
        {
            endpoint: F.substr(endpoint, F.lit(len(STOP_TAG) + 1))
            for endpoint in ("origin", "dest")
        }
    )


def to_search_pairs(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert requests to ``origin`` and ``dest`` search pairs, keeping only those between different stops."""
    return requests.selectExpr(
        "origin_stop_id AS origin", "dest_stop_id AS dest", *extra_cols
    ).filter("origin != dest")


def to_request_columns(results: DataFrame) -> DataFrame:
    """Rename ``origin`` and ``dest`` in search results to the request column names."""
    return results.withColumnsRenamed(dict(zip(["origin", "dest"], PAIR_KEYS)))


def _join_search_results(
    requests: DataFrame,
    results: DataFrame,
    nodes: DataFrame,
    same_stop_exprs: Mapping[str, str],
) -> DataFrame:
    """Left-join results to requests. ``same_stop_exprs`` gives the zero-edge result from a node to itself."""
    same_stop_ids = (
        requests.filter("origin_stop_id = dest_stop_id")
        .selectExpr("origin_stop_id AS stop_id")
        .distinct()
    )
    same_stop_results = same_stop_ids.join(nodes, "stop_id", "left_semi").selectExpr(
        "stop_id AS origin",
        "stop_id AS dest",
        *(f"{expr} AS {name}" for name, expr in same_stop_exprs.items()),
    )
    return requests.join(
        to_request_columns(results.unionByName(same_stop_results)), PAIR_KEYS, "left"
    ).select(*requests.columns, *same_stop_exprs)


def with_travel_time(
    requests: DataFrame,
    network: Network,
    nodes: DataFrame,
    output_col: str = "total_sec",
) -> DataFrame:
    """Add the shortest travel time in seconds."""
    results = _join_search_results(
        requests,
        compute_shortest_path_costs(network, to_search_pairs(requests)),
        nodes,
        {"cost": "0D"},
    )
    return results.withColumnRenamed("cost", output_col)


def with_fastest_path(
    requests: DataFrame, network: Network, nodes: DataFrame
) -> DataFrame:
    """Add ``total_sec``, ``eta_min``, the ``path`` of stop ids, its ``stop_count`` and the seconds ``elapsed``."""
    same_stop_exprs = {"cost": "0D", "path": "array(stop_id)", "elapsed": "array(0D)"}
    output_exprs = (
        "cost AS total_sec",
        "cost / 60 AS eta_min",
        "path",
        "array_size(path) AS stop_count",
        "elapsed",
    )
    paths = find_shortest_paths(network, to_search_pairs(requests))
    return _join_search_results(requests, paths, nodes, same_stop_exprs).selectExpr(
        *requests.columns, *output_exprs
    )


def build_itineraries(
    paths: DataFrame, stops: DataFrame, *extra_cols: str
) -> DataFrame:
    """Explode each path into one row per stop, with its ``position``, name and elapsed seconds."""
    visits = paths.selectExpr(
        *extra_cols, "posexplode(arrays_zip(path, elapsed)) AS (position, visit)"
    )
    visits = visits.selectExpr(
        *extra_cols, "position", "visit.path AS stop_id", "visit.elapsed AS elapsed_sec"
    )
    return with_stop_names(visits, stops).select(
        *extra_cols, "position", "stop_id", "stop_name", "elapsed_sec"
    )


def answer_requests_by_name(
    requests: DataFrame, network: Network, stops: DataFrame
) -> DataFrame:
    """Find the fastest path from ``origin_name`` to ``dest_name``. Only stops with an edge are routable."""
    endpoint_cols = ["origin_id", "dest_id"]
    resolved = pin(
        with_resolved_names(requests, stops).drop("origin_name", "dest_name")
    )
    pairs = resolved.select(*endpoint_cols).distinct().toDF(*PAIR_KEYS)
    paths = with_fastest_path(
        pairs, network, network.nodes.selectExpr("node AS stop_id")
    )
    metric_cols = ["eta_min", "stop_count"]
    ordered_names = F.sort_array(F.collect_list(F.struct("position", "stop_name")))[
        "stop_name"
    ]
    named_paths = (
        build_itineraries(paths, stops, *PAIR_KEYS, *metric_cols)
        .groupBy(*PAIR_KEYS, *metric_cols)
        .agg(ordered_names.alias("names"))
    )
    return resolved.join(
        named_paths.withColumnsRenamed(dict(zip(PAIR_KEYS, endpoint_cols))),
        endpoint_cols,
        "left",
    ).select(
        *resolved.columns,
        F.isnotnull("eta_min").alias("found"),
        *metric_cols,
        path_text("names").alias("path_text"),
        path_preview("names").alias("path_preview"),
    )


def compute_edge_demand(requests: DataFrame, network: Network) -> DataFrame:
    """Count the requests whose fastest path uses each edge, and compare with the edge's scheduled hop count."""
    demand = to_search_pairs(requests).groupBy("origin", "dest").count()
    paths = find_shortest_paths(network, demand).join(demand, ["origin", "dest"])
    edges_sql = "arrays_zip(slice(path, 1, size(path) - 1), slice(path, 2, size(path)))"
    path_edges = paths.selectExpr(f"inline({edges_sql}) AS (source, target)", "count")
    edge_demand = (
        path_edges.groupBy(*EDGE_KEYS)
        .agg(F.sum("count").alias("request_count"))
        .join(network.edges, EDGE_KEYS)
    )
    return edge_demand.selectExpr(
        *EDGE_KEYS,
        "request_count",
        "hop_count",
        "request_count / hop_count AS requests_per_hop",
    )


def _with_travel_time_per_network(
    requests: DataFrame, nodes: DataFrame, **networks: Network
) -> DataFrame:
    """Add a shortest travel time column for each network, named after its keyword argument."""
    pairs = pin(requests.select(*PAIR_KEYS).distinct())
    results = requests
    for name, network in networks.items():
        results = results.join(
            with_travel_time(pairs, network, nodes, name), PAIR_KEYS, "left"
        )
    return results.select(*requests.columns, *networks)


def with_walking_edges(edges: DataFrame, walking_links: DataFrame) -> DataFrame:
    """Union bus edges and walking links into one edge list with a ``walked`` flag."""
    walking_edges = walking_links.selectExpr(
        "from_stop_id AS source", "to_stop_id AS target", "double(walk_sec) AS weight"
    )
    return edges.selectExpr(*walking_edges.columns, "false AS walked").unionByName(
        walking_edges.withColumn("walked", F.lit(True))
    )


def compute_walking_gains(
    requests: DataFrame, network: Network, nodes: DataFrame
) -> DataFrame:
    """Compute each request's travel time with and without walking, on a network from ``with_walking_edges``."""
    bus_network = network.changed(lambda edges: edges.filter("NOT walked"))
    return _with_travel_time_per_network(
        requests, nodes, bus_only_sec=bus_network, with_walking_sec=network
    )


def compute_closure_impact(
    requests: DataFrame, network: Network, closed_stop: str | None
) -> DataFrame:
    """Classify each feasible journey as cut off, delayed or unaffected when a stop's edges are removed."""
    closed_id = F.lit(closed_stop).cast("string")
    closure_network = network.changed(
        lambda edges: edges.filter(
            (F.col("source") != closed_id) & (F.col("target") != closed_id)
        )
    )
    journeys = requests.filter("origin_stop_id != dest_stop_id")
    travel_times = _with_travel_time_per_network(
        journeys,
        network.nodes.selectExpr("node AS stop_id"),
        open_sec=network,
        closed_sec=closure_network,
    )
    outcome = (
        F.when(F.isnull("closed_sec"), "cut_off")
        .when(F.col("closed_sec") > F.col("open_sec"), "delayed")
        .otherwise("unaffected")
    )
    return travel_times.filter("open_sec IS NOT NULL").withColumn("outcome", outcome)


def sample_pairs(stops: DataFrame, count: int = 300, seed: int = 42) -> DataFrame:
    """Sample pairs of distinct stops uniformly with replacement. The result depends only on the ids and the seed."""
    indexed_stops = with_row_number(
        select_distinct_non_null(stops, "stop_id"), ["stop_id"], "place"
    )
    stop_count = indexed_stops.count()
    pair_ids = stops.sparkSession.range(
        1, count + 1 if stop_count > 1 else 1, numPartitions=1
    )
    origin_index = f"pmod(xxhash64({seed}, id, 0), {stop_count})"
    pairs = pair_ids.selectExpr(
        "int(id) AS pair_no",
        f"{origin_index} + 1 AS origin_place",
        f"({origin_index} + 1 + pmod(xxhash64({seed}, id, 1), {stop_count - 1})) % {stop_count} + 1 AS dest_place",
    )
    for endpoint in ("origin", "dest"):
        pairs = pairs.join(
            indexed_stops.toDF(f"{endpoint}_stop_id", f"{endpoint}_place"),
            f"{endpoint}_place",
        )
    return pairs.select("pair_no", *PAIR_KEYS)


def compute_reachability_rate(results: DataFrame) -> DataFrame:
    """Return one row with the pair count, the reachable pair count and the reachability ``rate``."""
    counts = results.selectExpr(
        "count(*) AS pair_count", "count(total_sec) AS reachable_pairs"
    )
    return counts.withColumn("rate", F.try_divide("reachable_pairs", "pair_count"))
