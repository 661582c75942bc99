"""Queries that apply published timetable corrections and report their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.corrections import GraphStore, VisitStore
from timepoint.operators.changes import apply_changes
from timepoint.operators.risk import (
    aggregate_peak_headways,
    compare_risk_rankings,
    rank_routes_by_risk,
)
from timepoint.operators.star import build_visit_facts
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path, run_concurrently


def timetable_change_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the stop visits, merge the corrections into them, and return the merged table."""
    dataset = Dataset(spark, folder)
    store = VisitStore(spark, output or new_scratch_path(spark, "timetable"))
    store.load(dataset["stop_times"])
    store.merge(dataset["stop_time_changes"])
    return store.read()


def risk_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each route's crowding score and rank before and after the corrections."""
    dataset = Dataset(spark, folder)
    original_visits = dataset["stop_times"]
    trips = dataset["trips"]
    routes = dataset["routes"]

    def rank_routes(visits: DataFrame) -> DataFrame:
        return rank_routes_by_risk(
            aggregate_peak_headways(build_visit_facts(visits), trips, routes)
        )

    corrected_visits = apply_changes(original_visits, dataset["stop_time_changes"])
    return compare_risk_rankings(
        *run_concurrently(
            spark,
            [
                lambda: rank_routes(original_visits),
                lambda: rank_routes(corrected_visits),
            ],
        )
    )


def graph_edge_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the stop graph, refresh it with the corrections, and return the changed edges."""
    dataset = Dataset(spark, folder)
    store = GraphStore(spark, output or new_scratch_path(spark, "graph"))
    store.load(dataset["stop_times"])
    return store.refresh(dataset["stop_times"], dataset["stop_time_changes"])
