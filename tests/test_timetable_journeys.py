"""Check timetable routing against a brute-force search over all possible trip legs."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests import brute_force
from tests.comparing import count_rows
from tests.feeds import format_time, make_df
from timepoint import scratch
from timepoint.operators import rides
from timepoint.operators.graph import connections
from timepoint.operators.star import build_visit_facts
from timepoint.plans.dataset import Dataset
from timepoint.settings import ROWS_PER_GROUP

STOPS = "abcdefg"
MONDAY = datetime(2025, 3, 3)
CALENDAR = [
    ("weekdays", 1, 1, 1, 1, 1, 0, 0, "20250101", "20251231"),
    ("sundays", 0, 0, 0, 0, 0, 0, 1, "20250101", "20251231"),
]


def random_calls(seed, trips, length, faults):
    """Generate random stop visits with frequent tied times, corrupting each with probability ``faults``."""
    rng, visits = random.Random(seed), []
    for trip_index in range(trips):
        current_sec = rng.randrange(0, 9000, 600)
        sequence = rng.choice([-3, 0, 1, 250])
        for _ in range(length):
            arrival = current_sec = current_sec + rng.choice([0, 600, 1200])
            current_sec += rng.choice([0, 0, 300])
            visit = [
                f"t{trip_index}",
                rng.choice(STOPS),
                sequence,
                arrival,
                current_sec,
            ]
            if rng.random() < faults:
                column_index = rng.randrange(1, 5)
                visit[column_index] = rng.choice(
                    [None, ["a", sequence - 1, 1200, 4800][column_index - 1]]
                )
            visits += [tuple(visit)] * rng.choice([1, 1, 1, 2])
            sequence += rng.choice([1, 1, 5])
    return visits


def make_visit_facts(spark, visits):
    return build_visit_facts(
        make_df(
            spark,
            "stop_times",
            [
                (*visit[:3], format_time(visit[3]), format_time(visit[4]))
                for visit in visits
            ],
        )
    )


def make_requests(spark, searches):
    rows = [
        (n, MONDAY + timedelta(seconds=start + 0.9), a, b)
        for n, (a, b, start) in enumerate(searches)
    ]
    return make_df(spark, "eta_requests", rows)


def overtaking_calls(seed, trips):
    """Generate stop visits for trips that serve the same stops at different speeds and overtake one another."""
    rng, visits = random.Random(seed), []
    for trip_index in range(trips):
        current_sec = rng.randrange(0, 9000, 300)
        for sequence, stop in enumerate("gcae"):
            arrival = current_sec = current_sec + rng.choice([0, 300, 2400])
            current_sec += rng.choice([0, 600])
            visits.append((f"o{trip_index}", stop, sequence, arrival, current_sec))
    return visits


def test_earliest_arrivals_propagate_across_timetable_slices_with_multiple_search_batches(
    spark, configure, monkeypatch
):
    configure(ROWS_PER_GROUP.key, 60)
    monkeypatch.setattr(connections, "PARTY_SIZE", 50)
    visits = random_calls(5, trips=20, length=6, faults=0.4) + overtaking_calls(
        5, trips=12
    )
    searches = [
        (a, b, start) for a in STOPS for b in STOPS for start in range(0, 13000, 600)
    ]
    legs = brute_force.enumerate_trip_legs(visits)
    expected = {
        n: brute_force.earliest_arrivals(legs, a, start).get(b)
        for n, (a, b, start) in enumerate(searches)
    }
    result = rides.with_earliest_arrival(
        make_requests(spark, searches), make_visit_facts(spark, visits)
    )
    assert count_rows(result, "request_id", "arrival_sec") == Counter(expected.items())


def test_earliest_arrival_does_not_materialize_a_row_per_request_and_stop(
    spark, monkeypatch
):
    materialized, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda *args: materialized.append(original_store(*args)) or materialized[-1],
    )
    visits = [("line", f"s{n}", n, 1000 + n, 1000 + n) for n in range(50)]
    searches = [("s0", "s49", start) for start in range(100)]
    result = rides.with_earliest_arrival(
        make_requests(spark, searches), make_visit_facts(spark, visits)
    )
    assert count_rows(result, "arrival_sec") == {(1049,): 100}
    assert max(df.count() for df, _ in materialized) <= 2 * (
        len(visits) + len(searches)
    )


@pytest.fixture(scope="module")
def town_rides(spark, messy_town):
    visits = Dataset(spark, messy_town).fact.drop(
        "arrival_time", "departure_time", "hour_of_day"
    )
    return brute_force.enumerate_trip_legs(visits.collect())


def test_direct_rides_on_trips_that_revisit_stops(spark):
    visits = random_calls(2, trips=3, length=60, faults=0.3)
    min_durations = defaultdict(dict)
    for trip_id, a, b, departure, arrival in brute_force.enumerate_trip_legs(visits):
        if arrival > departure:
            min_durations[a, b][trip_id] = min(
                arrival - departure, min_durations[a, b].get(trip_id, math.inf)
            )
    requests = make_df(
        spark,
        "origin_stop_id string, dest_stop_id string",
        [*min_durations, ("a", "z"), (None, "a")],
    )
    expected = [
        (
            *pair,
            len(by_trip),
            min(by_trip.values()),
            statistics.median(by_trip.values()),
        )
        for pair, by_trip in min_durations.items()
    ]
    expected += [("a", "z", 0, None, None), (None, "a", 0, None, None)]
    assert count_rows(
        rides.with_direct_rides(requests, make_visit_facts(spark, visits))
    ) == Counter(expected)
