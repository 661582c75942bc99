"""Fleet requirements: the number of vehicles concurrently in service under the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from timepoint.operators.calendar import service_dates
from timepoint.operators.relational import filled
from timepoint.operators.skew import repartition_by_row_count
from timepoint.scratch import pin, materialize_with_metrics


def _group_service_days(shifts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Group each ``pattern``'s ``days`` into day types by active ``shifts``. The earliest day is the type's id, ``kind``."""
    services = (
        shifts.select("pattern", "shift")
        .distinct()
        .withColumn("service_id", F.explode("shift.services"))
    )
    shift_dates = services.join(service_dates(calendar), "service_id")
    active_shifts = shift_dates.selectExpr(
        "pattern", "shift", "unix_date(service_date) + shift.nights AS day"
    ).distinct()
    daily_shifts = active_shifts.groupBy("pattern", "day").agg(
        F.sort_array(F.collect_list("shift")).alias("shifts")
    )
    return daily_shifts.groupBy("pattern", "shifts").agg(
        F.min("day").alias("kind"), F.collect_list("day").alias("days")
    )


def compute_vehicle_requirements(
    fact: DataFrame, trips: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each route's runs, vehicle hours and earliest peak over the calendar. A null route is the whole network.

    A ``shift`` groups the trip start and end events with the same services and day offset from the service date.
    Days on which a route runs the same shifts share a day type (``kind``), and the running total is computed once per
    type. Only its peak and net change are expanded to each date, with the net change carried over from day to day.
    """
    trip_spans = fact.groupBy("trip_id").agg(
        F.min("departure_sec").alias("start"), F.max("arrival_sec").alias("end")
    )
    # Each trip row yields a start and an end event, once for its route and once for the network.
    max_events = 4 * trips.count()
    route_trips = repartition_by_row_count(
        filled(trips, "trip_id", "route_id"), ["trip_id"], max_events
    )
    route_trips = route_trips.withColumn(
        "route_id", F.explode(F.array("route_id", F.lit(None)))
    )
    route_trips = route_trips.groupBy("trip_id", "route_id").agg(
        F.sort_array(F.collect_set("service_id")).alias("services")
    )
    events = route_trips.join(trip_spans.filter("start < end"), "trip_id").selectExpr(
        "route_id",
        "services",
        "stack(2, start, 1, 1, end - start, end, -1, 0, 0L) AS (moment, change, runs, seconds)",
    )
    # Wrap the route in a struct to make the join key null-safe for the network's null route.
    events = events.selectExpr(
        "*",
        "struct(route_id) AS route",
        f"struct(services, moment div {SECONDS_PER_DAY} nights) shift",
        f"moment % {SECONDS_PER_DAY} AS sec",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "runs", "seconds")]
    event_totals = pin(
        repartition_by_row_count(events, ["route", "shift"], max_events)
        .groupBy("route", "shift", "sec")
        .agg(*sum_exprs)
    )

    # Routes with the same shifts share day types. A pattern hash collision only makes the day types more granular.
    pattern_hash = F.bit_xor(F.xxhash64("shift")).over(Window.partitionBy("route"))
    shifts = pin(
        event_totals.groupBy("route", "shift")
        .count()
        .withColumn("pattern", pattern_hash)
    )
    day_types = pin(_group_service_days(shifts, calendar))
    active_shifts = day_types.selectExpr(
        "pattern", "kind", "size(days) AS dates", "explode(shifts) AS shift"
    )
    active_shifts, row_counts = materialize_with_metrics(
        shifts.join(active_shifts, ["pattern", "shift"]),
        secs=F.sum("count"),
        days=F.sum("dates"),
    )

    day_type_keys = ["route", "pattern", "kind"]
    day_type_events = repartition_by_row_count(
        event_totals.join(active_shifts, ["route", "shift"]),
        day_type_keys,
        row_counts["secs"] or 0,
    )
    running_total = F.sum("change").over(
        Window.partitionBy(*day_type_keys).orderBy("sec")
    )
    timeline = (
        day_type_events.groupBy(*day_type_keys, "sec")
        .agg(*sum_exprs)
        .withColumn("level", running_total)
    )
    first_peak_sec = F.max_by("sec", F.expr(f"level * {SECONDS_PER_DAY} - sec")).alias(
        "sec"
    )
    day_type_stats = (
        timeline.groupBy(*day_type_keys)
        .agg(*sum_exprs, F.max("level"), first_peak_sec)
        .join(day_types, ["pattern", "kind"])
    )
    daily_stats = repartition_by_row_count(
        day_type_stats, ["route"], row_counts["days"] or 0
    ).withColumn("day", F.explode("days"))
    carryover = F.sum("change").over(
        Window.partitionBy("route").orderBy("day")
    ) - F.col("change")
    # Days are less than 2**32 apart, so this key ranks by vehicle count and breaks ties by earliest day.
    peak_sort_key = F.expr("shiftleft(vehicles, 32) - day")
    peak_exprs = [
        F.max_by(name, peak_sort_key).alias(name) for name in ("vehicles", "day", "sec")
    ]
    route_stats = (
        daily_stats.withColumn("vehicles", carryover + F.col("max(level)"))
        .groupBy("route")
        .agg(*sum_exprs, *peak_exprs)
    )
    return route_stats.selectExpr(
        "route.route_id",
        "runs",
        f"seconds / {SECONDS_PER_HOUR} AS vehicle_hours",
        "vehicles AS peak_vehicles",
        "date_from_unix_date(int(day)) AS peak_date",
        "int(sec) AS peak_sec",
    )
