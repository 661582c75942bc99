"""Connected components by iterative contraction: each task merges the nodes connected within its partition."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.scratch import pin, materialize_with_metrics
from timepoint.settings import ROWS_PER_GROUP, parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum number of edges that justifies the overhead of a separate task.
LINKS_PER_TASK = 4096


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its ``root``, the node with the lowest hash in its local component."""
    if not (batches := list(batches)):
        return
    source, target, *hashes = pa.concat_batches(batches).columns
    endpoints = pa.concat_arrays([source, target])
    order = np.argsort(np.concatenate(hashes))
    nodes = endpoints.take(order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[order] = nodes.indices
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(0), edges.min(0))
        while not np.array_equal(root, ancestor := root[root]):
            root = ancestor
        edges = root[edges]
    yield pa.record_batch(
        {"node": nodes.dictionary, "root": nodes.dictionary.take(root)}
    )


def _dealt(edges: DataFrame, edge_count: int) -> DataFrame:
    """Range-partition edges into even, bounded partitions. Ranges co-locate a node's edges but still split a hub's."""
    spark = edges.sparkSession
    parallel_tasks = min(parallelism(spark), math.ceil(edge_count / LINKS_PER_TASK))
    num_partitions = max(
        parallel_tasks, math.ceil(edge_count / ROWS_PER_GROUP.get(spark))
    )
    pairs = edges.select("source", "target")
    return (
        pairs.repartitionByRange(num_partitions, "source", "target")
        if num_partitions > 1
        else pairs.coalesce(1)
    )


def _merge_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per node and partition, with its local ``root`` and its lowest-hash root as ``leader``."""
    node_type = edges.schema["source"].dataType.simpleString()
    hashes = (
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_turn")
        for endpoint in ("source", "target")
    )
    roots = edges.select("source", "target", *hashes).mapInArrow(
        _find_local_roots, f"node {node_type}, root {node_type}"
    )
    window = Window.partitionBy("node").orderBy(F.xxhash64("root", F.lit(seed)), "root")
    return roots.withColumns(
        {
            "leader": F.first("root").over(window),
            "first": F.row_number().over(window) == 1,
        }
    )


def find_connected_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Label each ``node`` with its connected component (``island``), identified by one of the component's nodes.

    ``edges`` (``source``, ``target``) must already be materialized, and ``edge_count`` may be approximate.

    A node that appears in several partitions connects their roots, and only those edges enter the next iteration.
    Roots are chosen in a new pseudo-random order each time, so the node count shrinks by a steady factor regardless
    of path length.
    """
    mappings = []
    while edge_count or not mappings:
        next_edge_hash = F.when(
            F.col("root") != F.col("leader"), F.xxhash64("root", "leader")
        )
        merged, metrics = materialize_with_metrics(
            _merge_local_components(_dealt(edges, edge_count), len(mappings)),
            links=F.approx_count_distinct(next_edge_hash),
        )
        mappings.append(merged.filter("first").select("node", "leader"))
        edges = (
            merged.filter("root != leader")
            .selectExpr("leader AS source", "root AS target")
            .distinct()
        )
        edge_count = metrics["links"]

    nodes = mappings.pop().toDF("node", "island")
    while mappings:
        joined = mappings.pop().join(nodes.toDF("leader", "island"), "leader", "left")
        nodes = joined.selectExpr("node", "coalesce(island, leader) AS island")
        nodes = pin(nodes) if mappings else nodes
    return nodes
