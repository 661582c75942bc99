"""Headways: the gaps between consecutive arrivals of one route at one stop."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.durations import approx_quantiles, exact_median
from timepoint.functions.times import (
    PEAKS,
    Peaks,
    hour_of_day,
    is_peak_hour,
    peak_window_id,
)
from timepoint.operators.ordering import nulls_last, with_lag_lead
from timepoint.operators.relational import select_distinct_non_null, filled
from timepoint.operators.skew import sample_for_skew
from timepoint.scratch import pin

# Each direction of a line has its own id, and a feed may list one id under several names.
ROUTE_COLUMNS = ("route_id", "route_short_name", "route_long_name")


def join_trips_to_routes(
    trips: DataFrame, routes: DataFrame, columns: Sequence[str] = ROUTE_COLUMNS
) -> DataFrame:
    """Join trips to routes and select ``trip_id`` and ``columns``. Unmatched trips are dropped and duplicates fan out.

    Joining these first avoids shuffling visits by route id, their most skewed key. The result is materialized
    because Spark overestimates the size of a join and would otherwise prefer to broadcast the visits.
    """
    return pin(trips.join(routes, "route_id").select("trip_id", *columns))


def peak_visits(
    fact: DataFrame, trip_routes: DataFrame, peaks: Peaks = PEAKS
) -> DataFrame:
    """Return peak-hour visits, once per matching row in ``trip_routes`` (see ``join_trips_to_routes``)."""
    visits = fact.filter(is_peak_hour(F.col("hour_of_day"), peaks))
    return visits.select("trip_id", "stop_id", "arrival_sec", "hour_of_day").join(
        trip_routes, "trip_id"
    )


def compute_peak_arrivals(
    fact: DataFrame,
    trip_routes: DataFrame,
    peaks: Peaks = PEAKS,
    split_peaks: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return every peak visit with ``prev_arrival`` and ``headway_min``, both null if there is no previous arrival.

    By default all of a route's peak arrivals at a stop share one window partition, so the gap between the last
    morning bus and the first evening bus counts as a headway. ``split_peaks`` also partitions by peak, and ``by``
    names additional partition columns from ``trip_routes``. Its remaining columns break ties between equal arrivals.
    """
    visits = pin(peak_visits(fact, trip_routes, peaks))
    keys = ["route_id", "stop_id", *by, *(["peak"] if split_peaks else [])]
    arrivals = with_lag_lead(
        (
            visits.withColumn("peak", peak_window_id("arrival_sec", peaks))
            if split_peaks
            else visits
        ),
        keys,
        nulls_last(
            "arrival_sec", "trip_id", *trip_routes.drop("trip_id", *keys).columns
        ),
        lambda window: {
            "prev_arrival": F.when(
                F.col("stop_id").isNotNull(), F.lag("arrival_sec").over(window)
            )
        },
        together=["route_id"],
    )
    return arrivals.drop("peak").withColumn(
        "headway_min", F.expr("(arrival_sec - prev_arrival) / 60")
    )


def headways(arrivals: DataFrame) -> DataFrame:
    """Filter peak arrivals to those with a stop and a previous arrival."""
    return filled(arrivals, "stop_id", "prev_arrival")


def compute_arrival_gaps(
    fact: DataFrame, get_visits: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the distinct trip arrivals in ``get_visits(fact)``, with ``gap_sec`` since the previous arrival per key.

    Duplicates are adjacent after sorting, so deduplication needs no extra shuffle.
    """
    columns = [*keys, "arrival_sec", "trip_id"]

    def select_arrivals(df: DataFrame) -> DataFrame:
        return filled(get_visits(df), *columns).select(*columns)

    gaps = with_lag_lead(
        select_arrivals(fact),
        keys,
        ["arrival_sec", "trip_id"],
        lambda window: {
            "gap_sec": F.col("arrival_sec") - F.lag("arrival_sec").over(window),
            "prev_trip": F.lag("trip_id").over(window),
        },
        sample=select_arrivals(sample_for_skew(fact)),
    )
    return gaps.filter("NOT (gap_sec <=> 0 AND prev_trip <=> trip_id)").drop(
        "prev_trip"
    )


def compute_stop_headways(gaps: DataFrame) -> DataFrame:
    """Compute the mean and median headway at each stop, pooled across its routes."""
    histogram = gaps.groupBy("stop_id", "route_id", "headway_min").count()
    return histogram.groupBy("stop_id").agg(
        F.sum("count").alias("gaps"),
        F.count_distinct("route_id").alias("route_count"),
        F.expr("sum(headway_min * count) / sum(count)").alias("avg_headway_min"),
        exact_median("headway_min", "count").alias("median_headway_min"),
    )


def estimate_headway_quantiles(gaps: DataFrame) -> DataFrame:
    """Estimate each route's median and 95th-percentile headway using bounded-size quantile sketches."""
    quantiles = gaps.groupBy("route_id").agg(
        F.count("*").alias("gaps"),
        approx_quantiles("headway_min", [0.5, 0.95]).alias("quantiles"),
    )
    return quantiles.selectExpr(
        "route_id", "gaps", "quantiles[0] AS p50_min", "quantiles[1] AS p95_min"
    )


def compute_expected_waits(
    fact: DataFrame, trip_routes: DataFrame, peaks: Peaks = PEAKS
) -> DataFrame:
    """Compute each route's expected peak wait for a rider who arrives at a random time.

    Riders are more likely to arrive during a long gap than a short one, so the wait is half the headway only when
    buses are evenly spaced. ``wait_ratio`` is 1 in that case and increases with bus bunching.
    """

    def get_visits(df: DataFrame) -> DataFrame:
        return peak_visits(df, trip_routes, peaks).withColumn(
            "peak", peak_window_id("arrival_sec", peaks)
        )

    gaps = compute_arrival_gaps(
        fact, get_visits, ["route_id", "stop_id", "peak"]
    ).selectExpr("route_id", "gap_sec / 60 AS gap")
    waits = gaps.groupBy("route_id").agg(
        F.count("gap").alias("gaps"),
        F.avg("gap").alias("avg_headway_min"),
        F.expr("try_divide(sum(gap * gap), 2 * sum(gap))").alias("expected_wait_min"),
    )
    return waits.filter("avg_headway_min > 0").withColumn(
        "wait_ratio", F.expr("try_divide(expected_wait_min, avg_headway_min / 2)")
    )


def summarize_hourly_service(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate visit counts, trip counts and headways by route and hour of day."""
    trip_routes = pin(select_distinct_non_null(trips, "trip_id", "route_id"))
    gaps = compute_arrival_gaps(
        fact, lambda df: df.join(trip_routes, "trip_id"), ["route_id", "stop_id"]
    )
    return gaps.groupBy(
        "route_id", hour_of_day("arrival_sec").alias("hour_of_day")
    ).agg(
        F.count("*").alias("visits"),
        F.count_distinct("trip_id").alias("trip_count"),
        (F.avg("gap_sec") / 60).alias("avg_headway_min"),
        (F.max("gap_sec") / 60).alias("max_headway_min"),
    )
