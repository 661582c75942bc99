"""Streaming jobs for travel-time requests. Redelivered requests are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.graph.network import Network
from timepoint.operators.relational import filled
from timepoint.operators.routing import PAIR_KEYS, with_travel_time
from timepoint.scratch import pin
from timepoint.sources.batches import AppendedTable, KeyedTable, summed_by
from timepoint.streaming.job import StreamJob
from timepoint.streaming.sightings import deduplicate_with_counts


class EtaAnswers(StreamJob):
    """Computes the travel time for each new request using a prebuilt network."""

    reads = "eta_requests"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, network: Network, nodes: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._network, self._nodes = network, nodes
        schema = {"request_id": "bigint", "found": "boolean", "total_sec": "double"}
        self._answers = AppendedTable(spark, f"{folder}/answers", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_with_counts(stream_df.select("request_id", *PAIR_KEYS))

    def store(self, rows: DataFrame, batch: int) -> None:
        responses_df = with_travel_time(pin(rows), self._network, self._nodes)
        self._answers.write(
            batch, responses_df.withColumn("found", F.isnotnull("total_sec"))
        )

    def result(self) -> DataFrame:
        return self._answers.read()


class RequestDemand(StreamJob):
    """Counts requests and distinct destinations per origin stop, date and hour."""

    reads = "eta_requests"
    output_mode = "update"

    WINDOW = {"request_date": "date", "hour_of_day": "int", "origin_stop_id": "string"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = {
            **self.WINDOW,
            "request_count": "bigint",
            "destination_count": "bigint",
        }
        self._counts = KeyedTable(
            spark, f"{folder}/demand", schema, summed_by(*self.WINDOW)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        stacked_df = filled(stream_df, "origin_stop_id").selectExpr(
            "date(requested_at) AS request_date",
            "hour(requested_at) AS hour_of_day",
            "origin_stop_id",
            "stack(2, request_id, NULL, NULL, dest_stop_id) AS (request, destination)",
        )
        return deduplicate_with_counts(stacked_df)

    def store(self, rows: DataFrame, batch: int) -> None:
        increments_df = rows.groupBy(*self.WINDOW).agg(
            F.count("request").alias("request_count"),
            F.count("destination").alias("destination_count"),
        )
        self._counts.write(batch, increments_df)

    def result(self) -> DataFrame:
        return self._counts.read()
