"""Earliest-arrival search that scans timetable connections in time order, one bounded time slice per task.

Based on Dibbelt, Pajor, Strasser and Wagner, "Connection scan algorithm", 2018. Searches are grouped into batches (the
``party`` column) and tracked in bitsets with one bit per search, so each connection is processed once for thousands of
searches without creating a row per search and stop. Spark partitions the timetable by connected component (``island``)
and time, and carries the search state from one slice to the next.

A *connection* leaves a ``source`` stop at ``departure`` and reaches a ``target`` by ``arrival``, which is never
earlier. An endpoint with a ``source_call`` or ``target_call`` is an on-vehicle node rather than a stop, and has a
single timestamp.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.operators.graph.kernels import (
    KernelResult,
    get_sorted_node_ids,
    encode_node_ids,
)
from timepoint.operators.graph.network import Network
from timepoint.operators.graph.tasks import in_tasks
from timepoint.operators.relational import filled, union_all
from timepoint.scratch import pin, materialize_with_metrics
from timepoint.settings import ROWS_PER_GROUP

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of searches per batch within a connected component.
PARTY_SIZE = 4096

# Each row holds either the bitset of searches (``riders``) that reach ``node`` by ``sec``, or a single ``search`` that
# reaches its destination by then.
PROGRESS = "of_party string, node string, sec bigint, riders binary, search bigint"


def _scan_connection_slice(
    connections: pa.Table, carried: pa.Table, searches: pa.Table
) -> KernelResult:
    """Scan one time slice for a batch of searches, resuming from the state ``carried`` over from the previous slice."""
    searches = searches.sort_by([("start", "ascending"), ("search", "ascending")])
    id_cols = (
        connections["source"],
        connections["target"],
        carried["node"],
        searches["origin"],
        searches["dest"],
    )
    ids = get_sorted_node_ids(*id_cols)
    source, target, carried_nodes, origin, dest = (
        encode_node_ids(column, ids) for column in id_cols
    )
    departure = connections["departure"].to_numpy()
    arrival = connections["arrival"].to_numpy()
    start = searches["start"].to_numpy()
    slice_end = int(departure.max())
    is_instant = departure == arrival

    node_ids = ids.to_pylist()
    dest_masks = [0] * len(ids)
    instant_targets = defaultdict(list)
    for bit, node in enumerate(dest.tolist()):
        dest_masks[node] |= 1 << bit
    for tail, head, sec in zip(
        *(column[is_instant].tolist() for column in (source, target, departure))
    ):
        instant_targets[tail, sec].append(head)
    masks = [0] * len(source) + [
        int.from_bytes(encoded, "little") for encoded in carried["riders"].to_pylist()
    ]
    masks += [int(sec <= slice_end) << bit for bit, sec in enumerate(start)]

    # Event order within a second: arrivals (0), zero-duration departures (1) and arrivals (2), other departures (3).
    phases = np.concatenate(
        [
            3 - 2 * is_instant,
            2 * is_instant,
            np.zeros(len(carried_nodes) + len(origin), int),
        ]
    )
    seconds = np.concatenate([departure, arrival, carried["sec"].to_numpy(), start])
    events = (
        phases % 2,
        np.concatenate([source, target, carried_nodes, origin]),
        seconds,
        np.r_[: len(source), : len(masks)],
    )
    order = np.lexsort((phases, seconds))
    reached = [0] * len(ids)
    next_state = {}
    arrivals = {}
    for is_departure, node, sec, mask_idx in zip(
        *(column[order].tolist() for column in events)
    ):
        mask, masks[mask_idx] = masks[mask_idx], reached[node] if is_departure else 0
        queue = [node] if mask else ()
        for current in queue:
            if (merged := reached[current] | mask) != reached[current]:
                finished, reached[current] = (merged ^ reached[current]) & dest_masks[
                    current
                ], merged
                while finished:
                    arrivals[(finished & -finished).bit_length() - 1], finished = (
                        sec,
                        finished & (finished - 1),
                    )
                if sec > slice_end or node_ids[current][0] == "s":
                    next_state[current, max(sec, slice_end)] = merged
                queue += instant_targets.get((current, sec), ())

    yield {
        "of_party": [searches["of_party"][0].as_py()]
        * (len(next_state) + len(arrivals)),
        "node": [node_ids[node] for node, _ in next_state] + [None] * len(arrivals),
        "sec": [sec for _, sec in next_state] + list(arrivals.values()),
        "riders": [
            bits.to_bytes(bits.bit_length() // 8 + 1, "little")
            for bits in next_state.values()
        ]
        + [None] * len(arrivals),
        "search": [None] * len(next_state)
        + searches["search"].to_numpy()[list(arrivals)].tolist(),
    }


def _node_id_sql(stop_col: str, call_col: str = "bigint(NULL)") -> str:
    """Build the SQL expression for a node id, using the on-vehicle call if present and the stop otherwise."""
    return (
        f"coalesce(concat('c', hex({call_col})), concat('s', {stop_col})) AS {stop_col}"
    )


def _build_time_slices(connections: DataFrame) -> DataFrame:
    """Split each component's departures into minute-aligned slices of bounded size, numbered from 1 in ``turn``."""
    minute_counts = connections.groupBy(
        "island", F.expr("departure - pmod(departure, 60) AS minute")
    ).count()
    prior_count = F.sum("count").over(
        Window.partitionBy("island").orderBy("minute")
    ) - F.col("count")
    binned = minute_counts.withColumn(
        "slice", F.floor(prior_count / ROWS_PER_GROUP.get(connections.sparkSession))
    )
    slices = binned.groupBy("island", "slice").agg(
        F.min("minute").alias("opens"), (F.max("minute") + 59).alias("closes")
    )
    return slices.withColumn(
        "turn", F.row_number().over(Window.partitionBy("island").orderBy("slice"))
    )


def compute_earliest_arrivals(connections: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` for each distinct ``origin``, ``dest`` and ``start`` that has a journey.

    ``connections`` must already be materialized, and ``dest`` must differ from ``origin``.
    """
    network = Network.of(connections.select("source", "target").distinct())
    assigned = network.place(searches.select("origin", "dest", "start"))
    batch_counts = pin(
        assigned.groupBy("island").agg(
            F.ceil(F.count("*") / PARTY_SIZE).alias("parties")
        )
    )
    batch_key = (
        "concat(pmod(xxhash64(origin, dest, start), parties), ':', island) AS party"
    )
    batched = pin(
        assigned.join(batch_counts, "island").selectExpr(
            "*", batch_key, "monotonically_increasing_id() AS search"
        )
    )
    queries = batched.selectExpr(
        "party",
        "party AS of_party",
        "search",
        "start",
        _node_id_sql("origin"),
        _node_id_sql("dest"),
    )

    timetable = pin(
        connections.join(network.nodes.withColumnRenamed("node", "source"), "source")
    )
    slices = (
        _build_time_slices(timetable)
        .join(batch_counts, "island")
        .selectExpr("*", "explode(sequence(0L, parties - 1)) AS number")
    )
    slices, metrics = materialize_with_metrics(
        slices.selectExpr("*", "concat(number, ':', island) AS party"),
        last=F.max("turn"),
    )
    state, results = (
        queries.selectExpr(
            "party", "origin AS node", "start AS sec", "binary(NULL) AS riders"
        ).limit(0),
        [],
    )
    for slice_number in range(1, (metrics["last"] or 1) + 1):
        active_slices = slices.filter(F.col("turn") == slice_number)
        departures = timetable.join(active_slices, "island").filter(
            "departure BETWEEN opens AND closes"
        )
        endpoint_exprs = _node_id_sql("source", "source_call"), _node_id_sql(
            "target", "target_call"
        )
        active_inputs = (
            df.join(active_slices, "party", "left_semi") for df in (state, queries)
        )
        inputs = (
            departures.selectExpr("party", *endpoint_exprs, "departure", "arrival"),
            *active_inputs,
        )
        results.append(
            pin(in_tasks(_scan_connection_slice, PROGRESS, ["party"], *inputs))
        )
        state = filled(results[-1], "node").selectExpr(
            "of_party AS party", "node", "sec", "riders"
        )
    earliest_arrivals = (
        filled(union_all(results), "search")
        .groupBy("search")
        .agg(F.min("sec").alias("arrival"))
    )
    return batched.join(earliest_arrivals, "search").select(
        "origin", "dest", "start", "arrival"
    )
