"""Summaries of scheduled service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators import service
from timepoint.operators.calendar import daily_service
from timepoint.operators.fleet import compute_vehicle_requirements
from timepoint.operators.headways import summarize_hourly_service
from timepoint.operators.overlap import compute_route_overlaps
from timepoint.operators.star import build_route_dimension
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path
from timepoint.sources.parquet import overwrite_table


def trips_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Count scheduled trips per route, including routes with no trips."""
    data = Dataset(spark, folder)
    return service.trips_per_route(data["routes"], data["trips"])


def route_stop_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each route's stop patterns by trip count, from the main pattern to rare short turns."""
    data = Dataset(spark, folder)
    return service.rank_stop_patterns(data["stop_times"], data["trips"])


def daily_scheduled_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count the services, trips and routes scheduled on each service date."""
    data = Dataset(spark, folder)
    return daily_service(data["calendar"], data["trips"])


def service_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate scheduled service by route type and hour of day, with subtotals for each and a grand total."""
    data = Dataset(spark, folder)
    return service.compute_service_totals(
        data.fact, data["trips"], build_route_dimension(data["routes"])
    )


def route_hourly_service(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each route's service frequency by hour of day."""
    data = Dataset(spark, folder)
    return summarize_hourly_service(data.fact, data["trips"])


def stop_service_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stop's route and visit counts, first and last arrivals, and longest service gap."""
    data = Dataset(spark, folder)
    return service.build_stop_profiles(data["stops"], data.fact, data["trips"])


def transfer_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transfer waits per stop, from each arrival to the next departure on another route."""
    data = Dataset(spark, folder)
    return service.transfer_waits(data.fact, data["trips"])


def approx_hourly_coverage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write hourly sketches and use them to estimate the number of distinct trips and stops in service."""
    sketches = service.hourly_sketches(Dataset(spark, folder).fact)
    output = output or new_scratch_path(spark, "coverage")
    return service.estimate_coverage(
        overwrite_table(sketches, f"{output}/hourly_sketches")
    )


def peak_vehicle_need(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak vehicle requirement, peak time and total vehicle hours per route and for the network."""
    data = Dataset(spark, folder)
    return compute_vehicle_requirements(data.fact, data["trips"], data["calendar"])


def route_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure route overlap by shared edges, including routes with no overlap."""
    data = Dataset(spark, folder)
    return compute_route_overlaps(data.hops, data["trips"])
