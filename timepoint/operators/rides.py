"""Timetable-based journey queries. A ride boards a trip at one stop call and alights at any later call.

A full self-join of a trip's calls is avoided. Where adjacent calls are not enough to determine the valid rides,
the stop sequence range is bisected recursively. Each pair of earlier and later calls is separated by exactly one
of these *splits*, so a call belongs to at most a few dozen splits, regardless of trip length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.durations import exact_median
from timepoint.functions.times import second_of_day
from timepoint.operators.graph.connections import compute_earliest_arrivals
from timepoint.operators.ordering import with_nearest_non_null, with_lag_lead
from timepoint.operators.relational import (
    select_distinct_non_null,
    filled,
    with_bloom_filter_flag,
)
from timepoint.operators.routing import PAIR_KEYS, to_request_columns, to_search_pairs
from timepoint.operators.runs import paired_calls, usable_calls
from timepoint.operators.skew import (
    prepare_skew_lookup,
    repartition_by_row_count,
    repartition_fixed,
)
from timepoint.scratch import pin, materialize_with_count, materialize_with_metrics

SEQUENCE_BITS = 32
UNSIGNED_SEQUENCE = f"stop_sequence + {2 ** (SEQUENCE_BITS - 1)}L"

# Trips with up to this many calls at an origin use a direct join; trips with more use bisection.
MAX_CALLS_FOR_JOIN = 8


def _bisection_depth() -> Column:
    """Return an aggregate for the number of bisection levels needed to separate the min and max stop sequence."""
    return F.expr(f"length(bin(min({UNSIGNED_SEQUENCE}) ^ max({UNSIGNED_SEQUENCE})))")


def _with_splits(calls: DataFrame, levels: Column) -> DataFrame:
    """Explode each call into one row per ``split``, flagging whether it falls in the ``later`` half."""
    by_level = calls.withColumn("level", F.explode(F.sequence(F.lit(0), levels - 1)))
    return by_level.selectExpr(
        *calls.columns,
        f"shiftright({UNSIGNED_SEQUENCE}, level + 1) * {SEQUENCE_BITS} + level AS split",
        f"getbit({UNSIGNED_SEQUENCE}, level) = 1 AS later",
    )


def _build_runs_across_faults(calls: DataFrame) -> DataFrame:
    """Build synthetic runs that allow exactly the rides across a call with an out-of-order or duplicate time.

    Each split that spans such a fault becomes a run: the departures of its earlier half and the arrivals of its
    later half, ordered by time.
    """
    candidate_calls = pin(
        with_bloom_filter_flag(
            calls.drop("prev"), calls.filter("faulty"), ["trip_id"]
        ).filter("suspect")
    )
    trip_stats = candidate_calls.groupBy("trip_id").agg(
        _bisection_depth().alias("levels"),
        F.some("faulty").alias("unsound"),
        F.count("*").alias("calls"),
    )
    trip_stats, metrics = materialize_with_metrics(
        trip_stats.filter("unsound"), halves=F.expr("sum(levels * calls)")
    )
    faulty_trip_calls = repartition_by_row_count(
        candidate_calls.join(trip_stats, "trip_id"), ["trip_id"], metrics["halves"] or 0
    )
    split_calls = _with_splits(faulty_trip_calls, F.col("levels"))
    departure = F.expr("if(later, NULL, departure_sec)")
    arrival = F.expr("if(later, arrival_sec, NULL)")
    split_stats = split_calls.groupBy("trip_id", "split").agg(
        F.some("faulty").alias("spans"),
        F.min(departure).alias("opens"),
        F.max(arrival).alias("closes"),
    )
    faulty_split_calls = split_calls.join(
        prepare_skew_lookup(split_stats.filter("spans")), ["trip_id", "split"]
    )
    event_time = F.coalesce(departure, arrival)
    # Calls with the same event time still need distinct positions.
    tiebreaker = F.expr(
        "shiftleft(bigint(later), 19) + shiftrightunsigned(xxhash64(stop_id), 45)"
    )
    return faulty_split_calls.filter(
        event_time.between(F.col("opens"), F.col("closes"))
    ).select(
        "trip_id",
        F.xxhash64("trip_id", "split").alias("run"),
        (F.shiftleft(event_time, 20) + tiebreaker).alias("position"),
        F.col("stop_id").alias("stop"),
        arrival.alias("arrival"),
        departure.alias("departure"),
    )


def _build_call_struct(
    stop_col: str, arrival_col: str, departure_col: str, *key_cols: str
) -> Column:
    """Build a call struct for connections, with an ``aboard`` node id where riders can't both alight and reboard."""
    can_alight = f"{arrival_col} IS NOT NULL"
    can_board = (
        f"coalesce({departure_col} >= {arrival_col}, {departure_col} IS NOT NULL)"
    )
    effective_arrival = f"coalesce({arrival_col}, {departure_col})"
    onboard_id = f"if({can_alight} AND {can_board}, NULL, xxhash64({', '.join(key_cols)}, {stop_col}, {effective_arrival}))"
    return F.expr(
        f"""struct({stop_col} AS stop, {effective_arrival} AS reached, greatest({arrival_col}, {departure_col}) AS leaves,
            {can_alight} AS alights, {can_board} AS boards, {onboard_id} AS aboard)"""
    )


def _build_connections(fact: DataFrame) -> DataFrame:
    """Build connections between each run's consecutive calls. Chaining them yields exactly the valid rides."""
    calls, call_count = materialize_with_count(paired_calls(fact))
    trip_pairs = calls.select(
        _build_call_struct(
            "stop_id", "arrival_sec", "departure_sec", "trip_id", "stop_sequence"
        ).alias("here"),
        _build_call_struct(
            "prev.stop_id",
            "prev.arrival_sec",
            "prev.departure_sec",
            "trip_id",
            "prev.stop_sequence",
        ).alias("prev"),
    )
    current_call = _build_call_struct("stop", "arrival", "departure", "run", "position")
    synthetic_runs = pin(_build_runs_across_faults(calls).drop("trip_id"))
    synthetic_pairs = with_lag_lead(
        synthetic_runs,
        ["run"],
        ["position", "stop"],
        lambda window: {"prev": F.lag(current_call).over(window)},
    )
    connections = trip_pairs.unionByName(
        synthetic_pairs.select(current_call.alias("here"), "prev")
    ).selectExpr(
        """stack(3,
            prev.stop IS NOT NULL, prev.stop, prev.aboard, here.stop, here.aboard, prev.leaves, here.reached,
            NOT here.alights, here.stop, bigint(NULL), here.stop, here.aboard, here.leaves, here.leaves,
            NOT here.boards, here.stop, here.aboard, here.stop, bigint(NULL), here.reached, here.reached
        ) AS (needed, source, source_call, target, target_call, departure, arrival)"""
    )
    by_edge = repartition_by_row_count(
        connections.filter("needed"), ["source", "target"], call_count
    )
    by_departure = by_edge.groupBy(
        "source", "source_call", "target", "target_call", "departure"
    )
    return pin(
        by_departure.agg(F.min("arrival").alias("arrival")).sortWithinPartitions(
            "source", "target"
        )
    )


def with_earliest_arrival(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Add the earliest arrival for a journey starting at ``requested_at``, including waits. Assumes all trips run."""
    timed_requests = requests.withColumn("start", second_of_day("requested_at"))
    results = to_request_columns(
        compute_earliest_arrivals(
            _build_connections(fact), to_search_pairs(timed_requests, "start")
        )
    )
    arrival_sql = "if(origin_stop_id = dest_stop_id, start, arrival)"
    return timed_requests.join(
        prepare_skew_lookup(results), [*PAIR_KEYS, "start"], "left"
    ).selectExpr(
        *requests.columns,
        "start AS start_sec",
        f"{arrival_sql} AS arrival_sec",
        f"{arrival_sql} - start AS journey_sec",
    )


def _find_shortest_rides(pairs: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the shortest ``ride_sec`` for each stop pair and each trip that serves it.

    Candidate trips come from the stop with fewer trips, so a hub's trips don't fan out to all of its pairs.
    """
    requested_stops = pairs.selectExpr(
        "explode(array(origin_stop_id, dest_stop_id)) AS stop_id"
    ).distinct()
    calls = (
        usable_calls(fact)
        .join(prepare_skew_lookup(requested_stops), "stop_id", "left_semi")
        .distinct()
    )
    calls, sequence_metrics = materialize_with_metrics(calls, levels=_bisection_depth())
    call_counts, count_metrics = materialize_with_metrics(
        calls.groupBy("trip_id", "stop_id").count(), most=F.max("count")
    )
    trips_per_stop = prepare_skew_lookup(call_counts.groupBy("stop_id").count())
    for stop_col in PAIR_KEYS:
        pairs = pairs.join(trips_per_stop.toDF(stop_col, f"{stop_col}_trips"), stop_col)
    least_served_stop = "if(origin_stop_id_trips <= dest_stop_id_trips, origin_stop_id, dest_stop_id) AS stop_id"
    candidates = (
        pairs.selectExpr(*PAIR_KEYS, least_served_stop)
        .join(call_counts, "stop_id")
        .select(*PAIR_KEYS, "trip_id")
    )

    boardings = calls.selectExpr(
        "trip_id", "stop_id AS origin_stop_id", "stop_sequence", "departure_sec AS sec"
    )
    alightings = calls.selectExpr(
        "trip_id", "stop_id AS dest_stop_id", "stop_sequence", "arrival_sec AS sec"
    )
    if (count_metrics["most"] or 0) <= MAX_CALLS_FOR_JOIN:
        rides = _find_rides_by_join(candidates, boardings, alightings)
    else:
        hot_keys = call_counts.filter(F.col("count") > MAX_CALLS_FOR_JOIN).selectExpr(
            "trip_id", "stop_id AS origin_stop_id"
        )
        joined_rides = _find_rides_by_join(
            candidates.join(hot_keys, hot_keys.columns, "left_anti"),
            boardings,
            alightings,
        )
        hot_candidates = candidates.join(hot_keys, hot_keys.columns, "left_semi")
        rides = joined_rides.unionByName(
            _find_rides_by_bisection(
                hot_candidates, boardings, alightings, sequence_metrics["levels"]
            )
        )
    return (
        rides.filter("ride_sec > 0")
        .groupBy(*PAIR_KEYS, "trip_id")
        .agg(F.min("ride_sec").alias("ride_sec"))
    )


def _find_rides_by_join(
    candidates: DataFrame, boardings: DataFrame, alightings: DataFrame
) -> DataFrame:
    origin_calls = candidates.join(boardings, ["trip_id", "origin_stop_id"])
    origin_calls = origin_calls.withColumnsRenamed(
        {"stop_sequence": "boarded_sequence", "sec": "boarded_sec"}
    )
    rides = origin_calls.join(alightings, ["trip_id", "dest_stop_id"]).filter(
        "stop_sequence > boarded_sequence"
    )
    return rides.selectExpr(*PAIR_KEYS, "trip_id", "sec - boarded_sec AS ride_sec")


def _find_rides_by_bisection(
    candidates: DataFrame, boardings: DataFrame, alightings: DataFrame, levels: int
) -> DataFrame:
    """Find each alighting's shortest ride per split with an as-of match to the latest earlier boarding."""
    origin_keys = ["trip_id", "origin_stop_id"]
    split_boardings = _with_splits(
        boardings.join(candidates, origin_keys, "left_semi"), F.lit(levels)
    ).filter("NOT later")
    dest_calls = repartition_fixed(candidates, candidates.columns).join(
        alightings, ["trip_id", "dest_stop_id"]
    )
    split_alightings = _with_splits(dest_calls, F.lit(levels)).filter("later")
    events = pin(
        filled(
            split_alightings.unionByName(split_boardings, allowMissingColumns=True),
            "sec",
        )
    )
    rides = with_nearest_non_null(
        events,
        [*origin_keys, "split"],
        ["sec", F.desc("later")],
        F.when(~F.col("later"), F.col("sec")),
    )
    return rides.filter("later").selectExpr(
        *PAIR_KEYS, "trip_id", "sec - before.value AS ride_sec"
    )


def with_direct_rides(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Add the number of direct trips (no transfers) for each request, with their fastest and median ride time."""
    rides = _find_shortest_rides(
        pin(select_distinct_non_null(requests, *PAIR_KEYS)), fact
    )
    ride_stats = rides.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("direct_trips"),
        F.min("ride_sec").alias("fastest_sec"),
        exact_median("ride_sec").alias("median_sec"),
    )
    return requests.join(prepare_skew_lookup(ride_stats), PAIR_KEYS, "left").fillna(
        0, ["direct_trips"]
    )
