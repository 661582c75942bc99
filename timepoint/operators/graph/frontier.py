"""Join-based graph searches for components too large for a single task. Each iteration is materialized."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.graph.network import get_edge_endpoints, reverse
from timepoint.operators.skew import prepare_skew_lookup
from timepoint.scratch import iterate_until_converged, pin

# Hops per iteration before the result is merged into the materialized state, for searching and for path
# reconstruction respectively. Reconstruction can take more hops because it never fans out.
EDGES_PER_STEP, TRACED_PER_STEP = 4, 12


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a zero-cost self-loop to each node, so that it retains its label when labels are propagated."""
    loops = get_edge_endpoints(edges).selectExpr("node AS source", "node AS target")
    return pin(edges.unionByName(loops, allowMissingColumns=True).fillna(0))


def _prune_frontier(
    state: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the improved labels. Once a search reaches every ``dest``, keep only labels below its furthest one."""
    search_keys = [key for key in keys if key != "dest"]
    upper_bound = F.when(F.count("label") == F.count("*"), F.max("label")).alias(
        "bound"
    )
    bounds = (
        targets.join(state, list(keys), "left").groupBy(*search_keys).agg(upper_bound)
    )
    return (
        state.filter("improved")
        .join(prepare_skew_lookup(bounds), search_keys)
        .filter("bound IS NULL OR label < bound")
    )


def relax_until_converged(
    seeds: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
    targets: DataFrame | None = None,
) -> DataFrame:
    """Compute the minimum ``label`` per key by propagating improved labels until convergence.

    ``expand`` must follow edges from ``with_self_loops``. If ``targets`` lists the keys of interest, the search stops
    shortly after reaching them, so other labels may not be final.
    """

    def relax_step(state: DataFrame) -> DataFrame:
        frontier = (
            state.filter("improved")
            if targets is None
            else _prune_frontier(state, targets, keys)
        )
        for _ in range(EDGES_PER_STEP - 1):
            frontier = (
                expand(frontier).groupBy(*keys).agg(F.min("label").alias("label"))
            )
        candidates = expand(frontier).select(*keys, F.col("label").alias("offer"))
        combined = state.drop("improved").unionByName(
            candidates, allowMissingColumns=True
        )
        best = combined.groupBy(*keys).agg(
            F.min("label").alias("held"), F.min("offer").alias("offer")
        )
        return best.selectExpr(
            *keys,
            "least(held, offer) AS label",
            "NOT least(held, offer) <=> held AS improved",
        )

    return iterate_until_converged(
        seeds.withColumn("improved", F.lit(True)), relax_step, F.col("improved")
    ).drop("improved")


def all_costs(
    edges: DataFrame, searches: DataFrame, limit: float = math.inf
) -> DataFrame:
    """Compute the minimum ``cost`` from each ``origin`` to each ``dest``, breaking ties by lowest ``toll`` if present.

    Searches that specify a ``dest`` terminate early once it is settled.
    """
    initial_label, next_label, cost_col, result_expr = (
        "0D",
        "label + weight",
        "label",
        "label AS cost",
    )
    if "toll" in edges.columns:
        initial_label = "struct(0D AS cost, 0L AS toll)"
        next_label = "struct(label.cost + weight AS cost, label.toll + toll AS toll)"
        cost_col, result_expr = "label.cost", "label.*"
    edges_with_loops = with_self_loops(edges)

    def expand(frontier: DataFrame) -> DataFrame:
        hops = frontier.withColumnRenamed("dest", "source").join(
            edges_with_loops, "source"
        )
        return hops.selectExpr(
            "origin", "target AS dest", f"{next_label} AS label"
        ).filter(F.col(cost_col) <= limit)

    seeds = searches.selectExpr(
        "origin", "origin AS dest", f"{initial_label} AS label"
    ).distinct()
    targets = searches if "dest" in searches.columns else None
    return relax_until_converged(seeds, ["origin", "dest"], expand, targets).selectExpr(
        "origin", "dest", result_expr
    )


def _find_shortest_path_edges(edges: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the edges on each origin's shortest paths, with the ``cost`` of reaching their source."""
    sum_exprs = {
        "cost": "cost + weight",
        **({"toll": "toll + edge_toll"} if "toll" in edges.columns else {}),
    }
    hops = costs.withColumnRenamed("dest", "source").join(
        edges.withColumnRenamed("toll", "edge_toll"), "source"
    )
    candidates = hops.selectExpr(
        "origin",
        "source",
        "target AS dest",
        "cost AS before",
        *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
    )
    path_edges = candidates.join(costs, ["origin", "dest", *sum_exprs], "left_semi")
    return pin(
        path_edges.selectExpr("origin", "source", "dest AS target", "before AS cost")
    )


def best_routes(
    edges: DataFrame, pairs: DataFrame, with_paths: bool = False
) -> DataFrame:
    """Compute each pair's shortest-path cost. Paths are reconstructed afterwards to keep them out of the search."""
    if not with_paths:
        return all_costs(edges, pairs).join(pairs, ["origin", "dest"], "left_semi")

    unit_toll_edges = edges.withColumn("toll", F.lit(1))
    costs = all_costs(unit_toll_edges, pairs)
    path_edges = _find_shortest_path_edges(unit_toll_edges, costs)
    is_incomplete = F.expr("path[0] != origin")

    def backtrack(paths: DataFrame) -> DataFrame:
        extended_path = "struct(array_prepend(path, source) AS path, array_prepend(elapsed, cost) AS elapsed)"
        min_path = F.expr(
            f"min(if(source IS NULL, struct(path, elapsed), {extended_path})) AS trace"
        )
        for _ in range(TRACED_PER_STEP):
            hops = paths.withColumn("target", F.col("path")[0]).join(
                path_edges, ["origin", "target"], "left"
            )
            paths = (
                hops.groupBy("origin", "dest", "source")
                .agg(min_path)
                .select("origin", "dest", "trace.*")
            )
        return paths

    reached = costs.join(pairs, ["origin", "dest"], "left_semi")
    seeds = reached.selectExpr(
        "origin", "dest", "array(dest) AS path", "array(cost) AS elapsed"
    )
    return iterate_until_converged(seeds, backtrack, is_incomplete).withColumn(
        "cost", F.element_at("elapsed", -1)
    )


def reach_totals(edges: DataFrame, searches: DataFrame) -> DataFrame:
    """Sum the sizes and costs of the nodes reachable from each origin, excluding the origin itself."""
    sizes = edges.selectExpr("target AS dest", "target_size").distinct()
    reachable = all_costs(edges, searches).filter("origin != dest").join(sizes, "dest")
    totals = reachable.groupBy("origin").agg(
        F.sum("target_size").alias("reached"), F.sum("cost").alias("cost")
    )
    return searches.select("origin").join(totals, "origin", "left").fillna(0)


def _accumulate_path_flow(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Sum the seeds' ``flow`` over all paths to each node as ``total``. Each origin's ``edges`` must form a DAG."""

    def propagate(state: DataFrame) -> DataFrame:
        hops = (
            state.filter("flow > 0")
            .withColumnRenamed("node", "source")
            .join(edges, ["origin", "source"])
        )
        inflow = hops.selectExpr("origin", "target AS node", "flow", "flow AS total")
        combined = inflow.unionByName(state.withColumn("flow", F.lit(0.0)))
        return combined.groupBy("origin", "node").agg(
            F.sum("flow").alias("flow"), F.sum("total").alias("total")
        )

    return iterate_until_converged(
        seeds.withColumn("total", F.col("flow")), propagate, F.col("flow") > 0
    ).drop("flow")


def path_shares(edges: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute partial betweenness by counting shortest paths forwards, then accumulating dependencies backwards."""
    dag = _find_shortest_path_edges(edges, all_costs(edges, searches))
    path_counts = _accumulate_path_flow(
        dag, searches.selectExpr("origin", "origin AS node", "1D AS flow")
    )
    last_hops = dag.join(
        path_counts.withColumnRenamed("node", "target"), ["origin", "target"]
    )
    seeds = last_hops.groupBy("origin", F.col("source").alias("node")).agg(
        F.sum(1 / F.col("total")).alias("flow")
    )
    reverse_flow = _accumulate_path_flow(reverse(dag), seeds).withColumnRenamed(
        "total", "onward"
    )
    dependencies = (
        path_counts.join(reverse_flow, ["origin", "node"])
        .filter("origin != node")
        .selectExpr("node", "total * onward AS share")
    )
    return dependencies.groupBy("node").agg(
        F.sum("share").alias("total"), F.sum(F.pow("share", 2)).alias("squares")
    )
