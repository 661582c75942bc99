"""Approximate all-pairs centrality metrics from a few hundred searches per weakly connected component.

Sampling is based on hashed node ids, so estimates are deterministic. Each estimator checks its standard error
and runs more searches where it is too large. Results for small components are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.operators.graph.network import Network, reverse
from timepoint.operators.graph.search import (
    compute_costs_from_origins,
    compute_partial_betweenness,
    compute_reachability_totals,
)
from timepoint.operators.skew import prepare_skew_lookup
from timepoint.scratch import pin, materialize_with_metrics

# Floating-point sums vary in their last bits between runs, so estimates are rounded to this many decimal places.
ESTIMATE_DECIMALS = 3

# Mean costs: pilot searches per component to find remote nodes, and the minimum sample size for a reliable error estimate.
PILOT_SAMPLES = 8
MIN_SAMPLES = 64

# Betweenness: the error tolerance, as fractions of the node's own value and of the maximum value, and the number
# of standard errors that must fit within it.
PER_NODE_TOLERANCE = 0.1
TOP_TOLERANCE = 0.05
SAFETY_FACTOR = 5


def _uniform_hash(seed: int) -> Column:
    """Hash the node id and seed to a deterministic uniform value in [0, 1)."""
    return F.expr(f"shiftrightunsigned(xxhash64(node, {seed}), 11) / pow(2, 53)")


def _with_component_size(network: Network) -> DataFrame:
    return network.nodes.join(
        prepare_skew_lookup(
            network.nodes.groupBy("island").agg(F.count("*").alias("size"))
        ),
        "island",
    )


def estimate_mean_costs(
    network: Network, samples: int = 320, relative_error: float = 0.033
) -> DataFrame:
    """Estimate the ``mean_cost`` from each ``node`` to all other reachable nodes, omitting nodes that reach none.

    One backward search from a sampled destination gives every node's cost to it. Remote destinations affect the mean
    most, so they are oversampled and down-weighted (Chechik, Cohen and Kaplan, "Average distance queries through
    weighted samples", 2015). Nodes whose relative standard error exceeds ``relative_error`` fall back to an exact search.
    """
    nodes = _with_component_size(network)
    pilot_costs = pin(
        compute_costs_from_origins(
            network,
            nodes.filter(_uniform_hash(1) * F.col("size") < PILOT_SAMPLES).selectExpr(
                "node AS origin"
            ),
        )
    )
    costs_with_totals = pilot_costs.join(
        prepare_skew_lookup(
            pilot_costs.groupBy("origin").agg(F.sum("cost").alias("total"))
        ),
        "origin",
    )
    max_cost_shares = costs_with_totals.groupBy(F.col("dest").alias("node")).agg(
        F.max(F.try_divide("cost", "total")).alias("share")
    )
    inclusion_prob = F.expr(f"least(1, {samples} * greatest(share, 1 / size))")
    sampled_nodes = nodes.join(max_cost_shares, "node", "left").filter(
        _uniform_hash(2) < inclusion_prob
    )
    sampled_nodes = pin(
        sampled_nodes.select(
            F.col("node").alias("origin"), (1 / inclusion_prob).alias("stands_for")
        )
    )

    sampled_costs = (
        compute_costs_from_origins(network.changed(reverse), sampled_nodes)
        .filter("origin != dest")
        .join(sampled_nodes, "origin")
    )
    sample_stats = sampled_costs.groupBy(F.col("dest").alias("node")).agg(
        F.count("*").alias("samples"),
        F.sum("stands_for").alias("reached"),
        F.expr("sum(stands_for * cost) / sum(stands_for)").alias("mean_cost"),
        *(
            F.expr(f"sum(stands_for * (stands_for - 1) * pow(cost, {n})) AS moment_{n}")
            for n in range(3)
        ),
    )
    variance = F.expr(
        "(moment_2 - 2 * mean_cost * moment_1 + pow(mean_cost, 2) * moment_0) / pow(reached, 2)"
    )
    is_reliable = (F.col("samples") >= MIN_SAMPLES) & (
        variance <= F.pow(F.col("mean_cost") * relative_error, 2)
    )
    estimated_means = pin(sample_stats.filter(is_reliable).select("node", "mean_cost"))

    fallback_origins = network.nodes.join(
        estimated_means, "node", "left_anti"
    ).selectExpr("node AS origin")
    totals = compute_reachability_totals(
        network.changed(lambda edges: edges.withColumn("target_size", F.lit(1))),
        fallback_origins,
    )
    exact_means = totals.filter("reached > 0").selectExpr(
        "origin AS node", "cost / reached AS mean_cost"
    )
    return estimated_means.unionByName(exact_means).withColumn(
        "mean_cost", F.round("mean_cost", ESTIMATE_DECIMALS)
    )


def betweenness(network: Network, pilot_size: int = 256) -> DataFrame:
    """Estimate the number of shortest paths between other nodes that pass through each ``node``.

    A pilot sample of about ``pilot_size`` origins per component estimates each node's variance across origins. The
    sample is then extended to the size needed for every node in the component to be within tolerance.
    """
    nodes = pin(
        _with_component_size(network).withColumn(
            "turn", _uniform_hash(3) * F.col("size")
        )
    )

    def compute_estimates(origins: DataFrame, contributions: DataFrame) -> DataFrame:
        sums = contributions.groupBy("node").agg(
            F.sum("total").alias("total"), F.sum("squares").alias("squares")
        )
        sample_sizes = origins.groupBy("island").agg(F.count("*").alias("drawn"))
        node_stats = (
            nodes.join(sums, "node", "left")
            .fillna(0)
            .join(prepare_skew_lookup(sample_sizes), "island")
        )
        return node_stats.withColumn("estimate", F.expr("total * size / drawn"))

    def compute_contributions(origins: DataFrame) -> DataFrame:
        return compute_partial_betweenness(
            network, origins.selectExpr("node AS origin")
        )

    pilot_origins = nodes.filter(F.col("turn") < pilot_size)
    pilot_estimates, metrics = materialize_with_metrics(
        compute_estimates(pilot_origins, compute_contributions(pilot_origins)),
        top=F.max("estimate"),
    )

    # Inflate the variance to allow for one origin outside the pilot sample whose paths all pass through the node.
    variance = F.expr("(squares + pow(size, 2)) / drawn - pow(total / drawn, 2)")
    tolerance = (
        F.col("estimate") * PER_NODE_TOLERANCE + (metrics["top"] or 0.0) * TOP_TOLERANCE
    )
    required_samples = 1 / (
        F.pow(tolerance / F.col("size") / SAFETY_FACTOR, 2) / variance
        + 1 / F.col("size")
    )
    target_sample_sizes = pilot_estimates.groupBy("island").agg(
        F.greatest(F.ceil(F.max(required_samples)), F.lit(pilot_size)).alias("quota")
    )
    sampled_origins = nodes.join(
        prepare_skew_lookup(target_sample_sizes), "island"
    ).filter("turn < quota")

    contributions = compute_contributions(
        sampled_origins.filter(F.col("turn") >= pilot_size)
    ).unionByName(pilot_estimates.select("node", "total", "squares"))
    return compute_estimates(sampled_origins, contributions).select(
        "node", F.round("estimate", ESTIMATE_DECIMALS).alias("betweenness")
    )
