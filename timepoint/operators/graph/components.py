"""Strongly connected components and exact reachability counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.graph.frontier import relax_until_converged, with_self_loops
from timepoint.operators.graph.islands import find_connected_components
from timepoint.operators.graph.network import (
    Network,
    get_edge_endpoints,
    relabel_by_min_node,
    reverse,
    with_endpoint_values,
)
from timepoint.operators.graph.search import compute_reachability_totals
from timepoint.operators.skew import prepare_skew_lookup
from timepoint.scratch import pin, materialize_with_metrics

# Contracting bidirectional edges is worthwhile as long as they make up at least this fraction of the edges.
BIDIRECTIONAL_FRACTION = 0.2


def find_strong_components(network: Network) -> DataFrame:
    """Return each ``node`` with its strongly connected ``component``, labelled by the component's smallest node id."""
    components = network.nodes.join(
        _find_cyclic_components(network.edges), "node", "left"
    )
    return pin(
        relabel_by_min_node(
            components.selectExpr("node", "coalesce(component, node) AS component"),
            "component",
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumn("ahead", F.lit(True)).unionByName(
        reverse(edges).withColumn("ahead", F.lit(False))
    )


def _find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return a superset of the nodes on cycles, each with a representative node of its ``component``.

    Source and sink nodes are trimmed and bidirectional edges are contracted. This leaves only a small part of a
    transit network, however large its weakly connected components, for the slower label propagation.
    """
    node_pairs = _symmetrize_edges(
        edges.select("source", "target").filter("source != target")
    ).groupBy("source", "target")
    node_pairs = node_pairs.agg(
        F.some("ahead").alias("real"), (~F.every("ahead")).alias("two_way")
    )
    distinct_edges = pin(node_pairs.filter("real").drop("real"))
    trimmed_edges = distinct_edges.join(
        reverse(distinct_edges), "source", "left_semi"
    ).join(reverse(distinct_edges), "target", "left_semi")
    trimmed_edges, metrics = materialize_with_metrics(
        trimmed_edges, links=F.count("*"), two_way=F.count_if("two_way")
    )
    if not metrics["links"]:
        return trimmed_edges.selectExpr("source AS node", "target AS component")
    if metrics["two_way"] < BIDIRECTIONAL_FRACTION * metrics["links"]:
        return _find_components_by_min_labels(trimmed_edges.drop("two_way"))

    bidirectional_components = find_connected_components(
        trimmed_edges.filter("two_way AND source < target"), metrics["two_way"] // 2
    )
    node_groups = pin(
        get_edge_endpoints(trimmed_edges)
        .join(bidirectional_components, "node", "left")
        .selectExpr("node", "coalesce(island, node) AS group")
    )
    contracted_edges = with_endpoint_values(
        trimmed_edges, node_groups, "group"
    ).selectExpr("source_group AS source", "target_group AS target")
    components = node_groups.join(
        _find_cyclic_components(contracted_edges).withColumnRenamed("node", "group"),
        "group",
        "left",
    )
    return components.selectExpr("node", "coalesce(component, group) AS component")


def _find_components_by_min_labels(edges: DataFrame) -> DataFrame:
    """Find components by labelling each node with its minimum ancestor and minimum descendant in hash order.

    Nodes whose two labels are the same node form that node's component. Nodes with different label pairs never share
    a component, so dropping the edges between them splits the rest into smaller subgraphs that are solved recursively.
    """
    symmetric_edges = _symmetrize_edges(with_self_loops(edges))

    def propagate_labels(frontier: DataFrame) -> DataFrame:
        messages = frontier.withColumnRenamed("node", "source").join(
            symmetric_edges, ["source", "ahead"]
        )
        return messages.withColumnRenamed("target", "node")

    initial_labels = get_edge_endpoints(edges).selectExpr(
        "node",
        "explode(array(true, false)) AS ahead",
        "struct(xxhash64(node) AS turn, node AS id) AS label",
    )
    label_pair = F.struct(
        F.max_by("label.id", "ahead").alias("ancestor"),
        F.min_by("label.id", "ahead").alias("descendant"),
    )
    labels = pin(
        relax_until_converged(initial_labels, ["node", "ahead"], propagate_labels)
        .groupBy("node")
        .agg(label_pair.alias("mark"))
    )

    is_resolved = F.expr("mark.ancestor = mark.descendant")
    remaining_edges = with_endpoint_values(
        edges, labels.filter(~is_resolved), "mark"
    ).filter("source_mark = target_mark")
    return (
        labels.filter(is_resolved)
        .selectExpr("node", "mark.ancestor AS component")
        .unionByName(_find_cyclic_components(remaining_edges))
    )


def count_reachable_nodes(
    network: Network, node_subset: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with the number of other nodes reachable from it as ``reached``.

    If ``node_subset`` is given, only its nodes are returned and counted; it should list each node once.
    All nodes in a component reach the same nodes, so only the much smaller condensation graph is searched.
    """
    components = find_strong_components(network)
    members = (
        components
        if node_subset is None
        else components.join(node_subset, "node", "left_semi")
    )
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    cross_component_edges = with_endpoint_values(
        network.edges, components, "component"
    ).filter("source_component != target_component")
    condensed_edges = cross_component_edges.selectExpr(
        "source_component AS source", "target_component AS target", "1D AS weight"
    ).distinct()
    condensation = Network.of(
        condensed_edges.join(
            prepare_skew_lookup(sizes).toDF("target", "target_size"), "target", "left"
        ).fillna(0)
    )
    downstream_totals = compute_reachability_totals(
        condensation, condensation.edges.selectExpr("source AS origin")
    )
    totals = sizes.join(
        downstream_totals.withColumnRenamed("origin", "component"), "component", "left"
    )
    return members.join(prepare_skew_lookup(totals), "component").selectExpr(
        "node", "size - 1 + coalesce(reached, 0) AS reached"
    )
