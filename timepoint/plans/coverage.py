"""Queries for stop locations and spatial coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators import coverage, offsets, proximity, stops
from timepoint.operators.headways import peak_visits
from timepoint.plans.dataset import Dataset


def stop_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stop's latest name and coordinates, with a flag for coordinate validity."""
    return stops.get_current_stops(Dataset(spark, folder)["stops"])


def stop_name_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stop name with its sort position and the stop ID it resolves to."""
    return stops.build_name_directory(Dataset(spark, folder)["stops"])


def stop_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count stops and scheduled visits in each grid cell."""
    dataset = Dataset(spark, folder)
    return coverage.build_density_grid(dataset.located, dataset["stop_times"])


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find unserved grid cells adjacent to the served area, with the distance to the nearest served stop."""
    dataset = Dataset(spark, folder)
    return coverage.find_coverage_gaps(dataset.located, dataset["stop_times"])


def area_crowding_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the crowding risk of the routes serving each grid cell during peak hours."""
    dataset = Dataset(spark, folder)
    return coverage.compute_crowding_exposure(
        dataset.located, peak_visits(dataset.fact, dataset.routed), dataset.risk
    )


def nearest_stop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each stop to its nearest neighbour as a measure of isolation."""
    return proximity.nearest_stops(Dataset(spark, folder).located)


def walking_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of stops within walking distance."""
    return proximity.walking_links(Dataset(spark, folder).located)


def dense_stop_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stops into zones by density and identify the stops outside any zone."""
    return proximity.dense_zones(Dataset(spark, folder).located)


def shape_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route shape's length and the total scheduled distance of its trips."""
    dataset = Dataset(spark, folder)
    return coverage.compute_shape_lengths(dataset["shapes"], dataset["trips"])


def stop_shape_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stop's distance from the shapes of the trips serving it, to detect misplaced stops."""
    dataset = Dataset(spark, folder)
    return offsets.compute_shape_offsets(
        dataset["stop_times"], dataset["trips"], dataset.located, dataset["shapes"]
    )
