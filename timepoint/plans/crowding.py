"""Queries for peak-hour headways and the crowding risk derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.scoring import score_routes
from timepoint.operators import headways, risk
from timepoint.operators.calendar import trips_by_weekday
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path, pin


def route_crowding_risk(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank routes by the length and variability of their peak headways, and export the ranking."""
    dataset = Dataset(spark, folder)
    return score_routes(
        dataset.fact,
        dataset["trips"],
        dataset["routes"],
        output or new_scratch_path(spark, "scoring"),
    ).risk


def peak_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return stop visits that arrive during peak hours, with their route."""
    dataset = Dataset(spark, folder)
    return headways.peak_visits(dataset.fact, dataset.routed)


def peak_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headways between consecutive peak arrivals for each route and stop."""
    return headways.headways(Dataset(spark, folder).arrivals)


def route_headway_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's peak headway mean and standard deviation, trip count and stop count before scoring."""
    return risk.filter_scorable_routes(
        risk.aggregate_route_headways(Dataset(spark, folder).arrivals)
    )


def network_median_headway(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median of the per-route mean peak headways."""
    return risk.compute_network_median(pin(route_headway_stats(spark, folder)))


def top_risk_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-risk routes with the network's median peak headway."""
    ranking = Dataset(spark, folder).risk
    return risk.with_network_stats(risk.get_top_risk_routes(ranking), ranking)


def headway_per_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stop's typical peak headway between buses on the same route."""
    return headways.compute_stop_headways(peak_headways(spark, folder))


def approx_headway_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each route's median and 95th-percentile peak headway to show variation the mean doesn't capture."""
    return headways.estimate_headway_quantiles(peak_headways(spark, folder))


def route_expected_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's expected peak wait for random rider arrivals, and the excess due to irregular headways."""
    dataset = Dataset(spark, folder)
    return headways.compute_expected_waits(dataset.fact, dataset.routed)


def route_risk_split_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank routes by risk, measuring each peak separately so the gap between peaks isn't counted as a headway."""
    dataset = Dataset(spark, folder)
    return risk.rank_routes_by_risk(
        risk.aggregate_peak_headways(
            dataset.fact, dataset["trips"], dataset["routes"], split_peaks=True
        )
    )


def route_risk_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Rank routes by risk for each day of the week to avoid mixing weekday and weekend timetables."""
    dataset = Dataset(spark, folder)
    group_columns = ["day_name"]
    trips = trips_by_weekday(dataset["trips"], dataset["calendar"])
    return risk.rank_routes_by_risk(
        risk.aggregate_peak_headways(
            dataset.fact, trips, dataset["routes"], by=group_columns
        ),
        by=group_columns,
    )


def risk_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how sensitive each route's rank is to the relative weights of wait time and variability."""
    return risk.compute_weight_sensitivity(Dataset(spark, folder).risk)


def risk_ridership_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate schedule-based risk scores with observed passenger loads."""
    dataset = Dataset(spark, folder)
    return risk.correlate_risk_with_load(
        dataset.risk,
        risk.compute_route_load_factors(dataset["trip_loads"], dataset["trips"]),
    )
