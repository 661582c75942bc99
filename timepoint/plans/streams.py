"""Plans that backfill each streaming job by replaying a full stored table in several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path
from timepoint.streaming.corrections import TimetableUpsert
from timepoint.streaming.edges import EdgeWeights
from timepoint.streaming.job import StreamJob
from timepoint.streaming.replay import replay
from timepoint.streaming.requests import EtaAnswers, RequestDemand
from timepoint.streaming.visits import FactLoad, QualityMonitor, RouteHeadways


def _run_backfill(
    data: Dataset, job: type[StreamJob], *static_inputs: object
) -> DataFrame:
    return replay(
        job(data.spark, new_scratch_path(data.spark, "stream"), *static_inputs),
        data[job.reads],
    )


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming stop visit files to the fact table with exactly-once semantics."""
    return _run_backfill(Dataset(spark, folder), FactLoad)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update data quality counts for stop visits as the feed arrives."""
    data = Dataset(spark, folder)
    return _run_backfill(data, QualityMonitor, data["trips"], data["stops"])


def stream_route_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update peak headway statistics per route and stop, handling out-of-order visits."""
    data = Dataset(spark, folder)
    return _run_backfill(data, RouteHeadways, data["trips"], data["routes"])


def stream_edge_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stop graph's median edge weights, handling trips split across micro-batches."""
    return _run_backfill(Dataset(spark, folder), EdgeWeights)


def stream_timetable_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest state of each corrected visit, handling late, duplicate and out-of-order corrections."""
    return _run_backfill(Dataset(spark, folder), TimetableUpsert)


def stream_eta_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Emit exactly one response per ETA request as requests arrive."""
    data = Dataset(spark, folder)
    return _run_backfill(data, EtaAnswers, data.network, data.nodes)


def stream_request_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming requests per origin stop and hour."""
    return _run_backfill(Dataset(spark, folder), RequestDemand)
