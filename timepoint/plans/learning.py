"""Model training plans for timetable and passenger count data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.training import cluster_routes, train_edge_times, train_trip_loads
from timepoint.models import edge_times, trip_loads
from timepoint.models.service_clusters import build_daily_profiles
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path


def edge_time_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a travel-time model on stop coordinates, save it, and return a prediction for every edge."""
    data = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "model")
    return train_edge_times(edge_times.build_examples(data.edges, data.located), output)


def trip_load_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a passenger load model on earlier counts, save it, and return a prediction for every count record."""
    data = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "model")
    examples = trip_loads.examples(data["trip_loads"], data.fact, data["trips"])
    predictions = train_trip_loads(examples, output)
    return predictions.select(
        "count_id", "start_hour", "max_load", "held_out", "predicted_load"
    )


def route_service_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster routes by daily service profile, such as all-day, peak-heavy or night service."""
    data = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "model")
    return cluster_routes(build_daily_profiles(data.fact, data["trips"]), output)
