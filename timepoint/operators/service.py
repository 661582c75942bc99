"""Scheduled service metrics by trip, route, stop and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.times import hour_of_day, is_peak_hour
from timepoint.operators.headways import compute_arrival_gaps, join_trips_to_routes
from timepoint.operators.ordering import with_row_number
from timepoint.operators.relational import select_distinct_non_null, filled
from timepoint.operators.skew import prepare_skew_lookup, repartition_by_row_count

# A sketch with 2**14 registers takes about 8 KB and has a standard error of under 1%.
SKETCH_BITS = 14

ALL_HOURS = -1


def trips_per_route(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Count distinct trips for every route in ``routes``, returning 0 for routes with none."""
    counts = trips.groupBy("route_id").agg(
        F.count_distinct("trip_id").alias("trip_count")
    )
    return (
        select_distinct_non_null(routes, "route_id")
        .join(counts, "route_id", "left")
        .fillna(0)
    )


def summarize_trips(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each trip's visit count, stop count and duration. Needs no shuffle on bucketed warehouse tables."""
    trip_stats = fact.groupBy("trip_id").agg(
        F.count("*").alias("visits"),
        F.count_distinct("stop_id").alias("stop_count"),
        F.min("departure_sec").alias("start_sec"),
        F.max("arrival_sec").alias("end_sec"),
    )
    trip_routes = filled(trips, "trip_id").select("trip_id", "route_id").distinct()
    summaries = trip_routes.join(trip_stats, "trip_id", "left").fillna(
        0, ["visits", "stop_count"]
    )
    return summaries.withColumn("duration_sec", F.col("end_sec") - F.col("start_sec"))


def rank_stop_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Rank each route's stop patterns by descending trip count.

    Calls are deduplicated before ``collect_list``, so no array grows longer than the resulting pattern.
    """
    calls = select_distinct_non_null(stop_times, "trip_id", "stop_sequence", "stop_id")
    ordered_calls = F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id")))
    trip_patterns = calls.groupBy("trip_id").agg(
        ordered_calls["stop_id"].alias("stop_ids")
    )
    patterns = (
        trip_patterns.join(
            select_distinct_non_null(trips, "trip_id", "route_id"), "trip_id"
        )
        .groupBy("route_id", "stop_ids")
        .agg(F.count("*").alias("trip_count"), F.min("trip_id").alias("first_trip"))
    )
    ranked = with_row_number(
        patterns, [F.desc("trip_count"), "first_trip"], "rank", by=["route_id"]
    )
    totals = ranked.groupBy("route_id").agg(F.sum("trip_count").alias("route_trips"))
    return ranked.join(prepare_skew_lookup(totals), "route_id").selectExpr(
        "route_id",
        "int(rank) AS pattern_rank",
        "stop_ids",
        "trip_count",
        "trip_count / route_trips AS trip_share",
    )


def compute_service_totals(
    fact: DataFrame, trips: DataFrame, dim_routes: DataFrame
) -> DataFrame:
    """Count visits and distinct trips, routes and stops by route type and hour, with all cube subtotals.

    Visits are pre-aggregated to one row per type and id, with an hour bitmask, before being exploded for subtotals.
    Visit counts are handled as an extra entity type whose id is the hour.
    """
    entities = ("trip", "route", "stop")
    trip_routes = join_trips_to_routes(
        trips, dim_routes, ["route_id", "route_type_desc"]
    )
    timed_visits = filled(fact, "trip_id", "arrival_sec").select(
        "trip_id", "stop_id", "hour_of_day"
    )
    stack_args = ", ".join(f"'{entity}', {entity}_id" for entity in entities)
    visits = repartition_by_row_count(timed_visits, ["trip_id"], fact.count()).join(
        trip_routes, "trip_id"
    )
    unpivoted = visits.selectExpr(
        "route_type_desc",
        "shiftleft(1, hour_of_day) AS hours",
        f"stack(4, {stack_args}, 'visit', string(hour_of_day)) AS (kind, id)",
    )
    hour_mask = F.bit_or("hours").alias("hours")
    by_route_type = (
        filled(unpivoted, "id")
        .groupBy("kind", "id", "route_type_desc")
        .agg(hour_mask, F.count("*").alias("rows"))
    )
    with_all_types = by_route_type.withColumn(
        "route_type_desc", F.explode(F.array("route_type_desc", F.lit(None)))
    )
    entity_masks = with_all_types.groupBy("kind", "id", "route_type_desc").agg(
        hour_mask, F.sum("rows").alias("rows")
    )
    mask_counts = entity_masks.groupBy("kind", "route_type_desc", "hours").agg(
        F.expr("sum(if(kind = 'visit', rows, 1)) AS count")
    )
    by_hour = mask_counts.withColumn(
        "hour_of_day", F.expr("explode(array_append(sequence(0, 23), int(NULL)))")
    )
    total_sql = "sum(if(kind = '{}', count, 0)) AS {}".format
    return (
        by_hour.filter("hour_of_day IS NULL OR getbit(hours, hour_of_day) = 1")
        .groupBy("route_type_desc", "hour_of_day")
        .agg(
            F.expr(total_sql("visit", "visits")),
            *(F.expr(total_sql(entity, f"{entity}_count")) for entity in entities),
        )
    )


def build_stop_profiles(
    stops: DataFrame, fact: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return visit and route counts, first and last arrival, and longest arrival gap for every stop in ``stops``."""
    gaps = compute_arrival_gaps(fact, lambda df: df, ["stop_id"])
    arrival_stats = gaps.groupBy("stop_id").agg(
        F.count("*").alias("visits"),
        F.count_if(is_peak_hour(hour_of_day("arrival_sec"))).alias("peak_visits"),
        F.min("arrival_sec").alias("first_arrival_sec"),
        F.max("arrival_sec").alias("last_arrival_sec"),
        F.max("gap_sec").alias("longest_gap_sec"),
    )
    route_visits = filled(fact, "arrival_sec").join(
        select_distinct_non_null(trips, "trip_id", "route_id"), "trip_id"
    )
    route_counts = route_visits.groupBy("stop_id").agg(
        F.count_distinct("route_id").alias("route_count")
    )
    profiles = (
        select_distinct_non_null(stops, "stop_id")
        .join(arrival_stats, "stop_id", "left")
        .join(route_counts, "stop_id", "left")
    )
    count_cols = ["visits", "peak_visits", "route_count"]
    return profiles.fillna(0, count_cols).select(
        "stop_id",
        *count_cols,
        "first_arrival_sec",
        "last_arrival_sec",
        "longest_gap_sec",
    )


def transfer_waits(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute wait times for the next departure on a different route, at each stop served by multiple routes.

    To avoid joining arrivals to departures, events are aggregated into a timeline with one row per stop, route and
    event second, regardless of the number of buses. A rider takes the next departure, unless only their own
    route departs in that second; in that case they wait for the next second in which another route departs.
    """
    call_cols = ["trip_id", "stop_id", "arrival_sec", "departure_sec"]
    row_count = fact.count()
    calls = repartition_by_row_count(
        filled(fact, *call_cols).select(*call_cols), ["trip_id"], row_count
    ).distinct()
    events = calls.join(
        select_distinct_non_null(trips, "trip_id", "route_id"), "trip_id"
    ).withColumn(
        "sec", F.explode(F.array_distinct(F.array("arrival_sec", "departure_sec")))
    )
    events = events.selectExpr(
        "stop_id",
        "sec",
        "route_id",
        "sec = arrival_sec arrives",
        "sec = departure_sec departs",
    )
    per_second = repartition_by_row_count(
        events, ["stop_id", "sec"], row_count
    ).groupBy("stop_id", "sec", "route_id")
    per_second = per_second.agg(
        F.count_if("arrives").alias("arrivals"), F.some("departs").alias("departs")
    )

    desc_window = Window.partitionBy("stop_id").orderBy(F.desc("sec"))
    departing_route = F.when(F.col("departs"), F.col("route_id"))
    min_route, max_route = (
        agg_fn(departing_route).over(desc_window.rangeBetween(0, 0))
        for agg_fn in (F.min, F.max)
    )
    # Null if nothing departs in this second; otherwise a struct that holds the route id if only one route departs.
    departure_summary = F.when(
        min_route.isNotNull(),
        F.struct(F.when(min_route == max_route, min_route).alias("only_route")),
    )

    def next_non_null(value: Column | str, offset_sec: int = 0) -> Column:
        return F.last(value, ignorenulls=True).over(
            desc_window.rangeBetween(Window.unboundedPreceding, -offset_sec)
        )

    departure = F.when(F.isnotnull("leaves"), F.struct("sec", "leaves"))
    timeline = (
        repartition_by_row_count(per_second, ["stop_id"], row_count)
        .withColumn("leaves", departure_summary)
        .withColumn("later", next_non_null(departure, offset_sec=1))
        .withColumn("next", F.coalesce(departure, "later"))
        .withColumn(
            "change_sec",
            next_non_null(
                F.when(F.col("later.leaves") != F.col("leaves"), F.col("later.sec"))
            ),
        )
    )
    wait_sec = F.expr(
        "if(next.leaves.only_route <=> route_id, change_sec, next.sec) - sec"
    )
    connected_count = F.expr("sum(if(wait IS NULL, 0, arrivals))")
    return (
        timeline.filter("arrivals > 0")
        .withColumn("wait", wait_sec)
        .groupBy("stop_id")
        .agg(
            F.count_distinct("route_id").alias("route_count"),
            F.sum("arrivals").alias("arrivals"),
            connected_count.alias("connected"),
            F.try_divide(F.expr("sum(double(wait) * arrivals)"), connected_count).alias(
                "avg_wait_sec"
            ),
            F.max("wait").alias("max_wait_sec"),
        )
        .filter("route_count > 1")
    )


def hourly_sketches(fact: DataFrame) -> DataFrame:
    """Build hourly visit counts and HyperLogLog sketches of trips and stops, mergeable across feed deliveries."""

    def build_sketch(column: str) -> Column:
        # Hash the ids first, because HLL sketches ignore empty strings, which are valid ids.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        )

    return (
        filled(fact, "hour_of_day")
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("visits"),
            build_sketch("trip_id").alias("trips"),
            build_sketch("stop_id").alias("stops"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct trips and stops per hour, with the overall total as hour -1."""
    with_all_hours = sketches.withColumn(
        "hour_of_day", F.explode(F.array("hour_of_day", F.lit(ALL_HOURS)))
    )
    return with_all_hours.groupBy("hour_of_day").agg(
        F.sum("visits").alias("visits"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(column)).alias(f"approx_{column}")
            for column in ("trips", "stops")
        ),
    )
