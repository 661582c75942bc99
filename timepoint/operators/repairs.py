"""Detect, quarantine and repair invalid stop visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.times import is_valid_service_time
from timepoint.operators.ordering import (
    nulls_last,
    with_nearest_non_null,
    with_lag_lead,
)
from timepoint.operators.relational import select_distinct_non_null, filled
from timepoint.operators.skew import repartition_by_row_count, sample_for_skew
from timepoint.scratch import pin
from timepoint.sources.schemas import STOP_TIME_COLUMNS, STOP_TIME_KEY

TIME_COLUMNS = ["arrival_time", "departure_time"]


def filter_unparseable_visits(stop_times: DataFrame) -> DataFrame:
    """Return visits with an unparseable arrival or departure time, which would fail a strict build."""
    return stop_times.filter(
        ~is_valid_service_time("arrival_time")
        | ~is_valid_service_time("departure_time")
    )


def summarize_unparseable_times(stop_times: DataFrame) -> DataFrame:
    """Each distinct unreadable time, null included, with the rows and trips that hold it."""
    times = filter_unparseable_visits(stop_times).unpivot(
        "trip_id", TIME_COLUMNS, "column_name", "raw_value"
    )
    return (
        times.filter(~is_valid_service_time("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trip_id").alias("trip_count"),
        )
    )


def screened_visits(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Deduplicate visits, adding the first failed check (``reason``, null if valid) and the row count (``copies``)."""
    row_count = stop_times.count()
    distinct_visits = (
        repartition_by_row_count(stop_times, list(STOP_TIME_COLUMNS), row_count)
        .groupBy(*STOP_TIME_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    keyed_visits = repartition_by_row_count(
        filled(stop_times, *STOP_TIME_KEY), STOP_TIME_KEY, row_count
    )
    key_counts = keyed_visits.groupBy(*STOP_TIME_KEY).agg(
        F.count("*").alias("key_rows")
    )
    flagged = distinct_visits.join(
        pin(key_counts.filter("key_rows > 1")), STOP_TIME_KEY, "left"
    )
    # Orphan IDs are usually far fewer than valid IDs, so joining against them rarely requires shuffling the visits.
    for entity, parent in (("trip", trips), ("stop", stops)):
        orphan_ids = pin(
            select_distinct_non_null(stop_times, f"{entity}_id").join(
                parent, f"{entity}_id", "left_anti"
            )
        )
        flagged = flagged.join(
            orphan_ids.withColumn(f"{entity}_unlisted", F.lit(True)),
            f"{entity}_id",
            "left",
        )
    reason = (
        F.when(
            F.expr("trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL"),
            "missing_key",
        )
        .when(
            ~is_valid_service_time("arrival_time")
            | ~is_valid_service_time("departure_time"),
            "unreadable_time",
        )
        .when(F.col("trip_unlisted"), "unknown_trip")
        .when(F.col("stop_unlisted"), "unknown_stop")
        .when(F.col("key_rows") > F.col("copies"), "conflicting_key")
    )
    return flagged.select(*STOP_TIME_COLUMNS, reason.alias("reason"), "copies")


def find_timing_faults(fact: DataFrame) -> DataFrame:
    """Return trips with non-advancing, decreasing or missing times, which the stop graph silently skips."""
    raw_visit = F.struct("stop_sequence", "stop_id", *TIME_COLUMNS)
    visit_pairs = with_lag_lead(
        filled(fact, "trip_id"),
        ["trip_id"],
        nulls_last("stop_sequence", "departure_sec", "stop_id", *TIME_COLUMNS),
        lambda window: {
            "next_visit": F.lead(raw_visit).over(window),
            "next_sec": F.lead("departure_sec").over(window),
        },
    )
    fault_conditions = {
        "zero_hops": "next_sec = departure_sec",
        "backward_hops": "next_sec < departure_sec",
        "untimed_hops": "next_visit IS NOT NULL AND (next_sec IS NULL OR departure_sec IS NULL)",
        "negative_dwells": "departure_sec < arrival_sec",
    }
    deduplicated = visit_pairs.filter(~raw_visit.eqNullSafe(F.col("next_visit")))
    fault_counts = deduplicated.groupBy("trip_id").agg(
        F.count("*").alias("visits"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in fault_conditions.items()
        ),
    )
    return fault_counts.filter(F.greatest(*fault_conditions) > 0)


def interpolate_times(fact: DataFrame) -> DataFrame:
    """Deduplicate visits and impute missing times, recording the ``method`` used.

    If only one of arrival and departure is known, it is copied to the other. Visits with neither are linearly
    interpolated by position between the surrounding timed visits, and stay null at the start or end of a trip.
    """
    keyed_visits = filled(fact, *STOP_TIME_KEY)
    visits = keyed_visits.select(
        *STOP_TIME_KEY, "stop_id", "arrival_sec", "departure_sec"
    ).distinct()
    arrival = F.coalesce("arrival_sec", "departure_sec")
    departure = F.coalesce("departure_sec", "arrival_sec")
    with_nearest_times = with_nearest_non_null(
        visits,
        ["trip_id"],
        nulls_last("stop_sequence", "departure_sec", "stop_id", "arrival_sec"),
        F.when(
            arrival.isNotNull(),
            F.struct(arrival.alias("arrival"), departure.alias("departure")),
        ),
        sample=sample_for_skew(keyed_visits),
    )
    interpolation_inputs = with_nearest_times.selectExpr(
        "*",
        "CAST(after.value.arrival - before.value.departure AS decimal(14)) * before.distance AS part",
        "nullif(before.distance + after.distance, 0) AS steps",
    )
    # Integer arithmetic keeps the division exact, and pmod makes it round down even when times decrease.
    interpolated_time = F.expr(
        "before.value.departure + (part - pmod(part, steps)) div steps"
    )
    method = (
        F.when(F.isnotnull("arrival_sec") & F.isnotnull("departure_sec"), "given")
        .when(arrival.isNotNull(), "copied")
        .when(F.isnotnull("steps"), "interpolated")
        .otherwise("unfilled")
    )
    return interpolation_inputs.select(
        *STOP_TIME_KEY,
        "stop_id",
        F.coalesce(arrival, interpolated_time).alias("arrival_sec"),
        F.coalesce(departure, interpolated_time).alias("departure_sec"),
        method.alias("method"),
    )
