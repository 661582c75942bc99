"""Exact median edge weights for the stop graph, updated incrementally as partial trips arrive.

Two streaming queries are chained because they use different state keys. The first stores each trip's visits and
emits a delta of the hops each batch retracts and adds. The second stores each edge's travel-time histogram. A batch
therefore touches only its own trips and the affected edge groups, and writes only the changed edges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.changes import compute_histogram_delta
from timepoint.operators.relational import filled
from timepoint.operators.star import build_visit_facts
from timepoint.operators.stop_graph import EDGE_KEYS
from timepoint.scratch import pin
from timepoint.sources.batches import KeyedTable, latest_by
from timepoint.sources.files import exists, move
from timepoint.sources.parquet import overwrite_table
from timepoint.sources.schemas import TRAVEL_HISTOGRAM_SCHEMA, to_ddl
from timepoint.streaming.job import StreamJob

EDGES = {
    "source": "string",
    "target": "string",
    "hop_count": "bigint",
    "weight": "double",
}

# All files of a delta must be read in the same batch, or a partially updated edge could be published.
ALL_FILES = 2**31 - 1

# Edges are hashed into this many state keys, as each key costs a Python call. Checkpoints depend on this value.
EDGE_GROUPS = 2048


class _EdgeMedianAggregator(StreamJob):
    """Applies deltas to each edge's histogram (one bin per distinct second) and stores its median."""

    input_schema = TRAVEL_HISTOGRAM_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._edges = KeyedTable(spark, f"{folder}/edges", EDGES, latest_by(*EDGE_KEYS))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        def update_medians(group_key, deltas, state):
            def sum_by_keys(rows, keys):
                sums = rows.group_by(keys, use_threads=False).aggregate(
                    [("count", "sum"), ("news", "sum")]
                )
                return sums.rename_columns([*keys, "count", "news"]).sort_by(
                    [(key, "ascending") for key in keys]
                )

            parts = [
                (
                    pa.table(
                        {
                            name: delta[name].to_numpy()
                            for name in TRAVEL_HISTOGRAM_SCHEMA
                        }
                    ),
                    1,
                )
                for delta in deltas
            ]
            if state.exists:
                parts.append((pa.ipc.open_stream(state.get[0]).read_all(), 0))
            rows = pa.concat_tables(
                part.append_column("news", pa.repeat(is_new, len(part)))
                for part, is_new in parts
            )
            histogram = sum_by_keys(rows, [*EDGE_KEYS, "travel_sec"])
            counts = histogram["count"].to_numpy()
            seconds = histogram["travel_sec"].to_numpy()
            nonempty_bins = histogram.drop_columns("news").filter(counts > 0)
            state_buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(state_buffer, nonempty_bins.schema) as writer:
                writer.write(nonempty_bins)
            state.update((state_buffer.getvalue().to_pybytes(),))

            edges = sum_by_keys(histogram, EDGE_KEYS)
            hops = edges["count"].to_numpy()
            median_bins = np.searchsorted(
                np.cumsum(counts),
                np.cumsum(hops) - hops + [(hops + 1) // 2, hops // 2 + 1],
            )
            weights = np.where(
                hops > 0, seconds.take(median_bins, mode="clip").mean(0), np.nan
            )
            columns = [*(edges[key].to_numpy() for key in EDGE_KEYS), hops, weights]
            is_changed = edges["news"].to_numpy() > 0
            yield pd.DataFrame(
                {name: column[is_changed] for name, column in zip(EDGES, columns)}
            )

        groups = stream_df.withColumn(
            "group", F.pmod(F.xxhash64(*EDGE_KEYS), EDGE_GROUPS)
        ).groupBy("group")
        return groups.applyInPandasWithState(
            update_medians, to_ddl(EDGES), "histograms binary", "update", "NoTimeout"
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self._edges.write(batch, rows)

    def result(self) -> DataFrame:
        return self._edges.read().where("hop_count > 0")


class EdgeWeights(StreamJob):
    """Maintains the weighted edge list for all visits received, using one state store entry per trip."""

    reads = "stop_times"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._medians = _EdgeMedianAggregator(spark, f"{folder}/medians")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # current_timestamp() is constant within a micro-batch and stays the same if the batch is retried.
        visits_df = filled(build_visit_facts(stream_df), "trip_id").withColumn(
            "seen", F.current_timestamp()
        )
        visit_struct = F.struct("stop_id", "stop_sequence", "departure_sec", "seen")
        trips_df = visits_df.groupBy("trip_id").agg(
            F.collect_set(visit_struct).alias("visits")
        )
        return trips_df.select("trip_id", F.inline("visits")).withColumn(
            "new", F.col("seen") == F.current_timestamp()
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        visits_df = pin(rows)
        deltas_path = f"{self.folder}/shifts"
        staging_path = f"{self.folder}/next_shift"
        # Stage and then move each delta so it is published atomically and exactly once, even if the batch is retried.
        if not exists(self.spark, f"{deltas_path}/{batch}"):
            overwrite_table(
                compute_histogram_delta(visits_df.where("NOT new"), visits_df),
                staging_path,
            )
            move(self.spark, staging_path, f"{deltas_path}/{batch}")
        self._medians.catch_up(deltas_path, ALL_FILES)

    def result(self) -> DataFrame:
        return self._medians.result()
