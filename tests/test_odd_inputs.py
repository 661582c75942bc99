"""Test edge-case coordinates, calendars and IDs against the brute-force reference SQL."""

import random

import pytest

from tests.comparing import assert_same_table, database, get_reference_sql
from tests.feeds import trip, write_tables
from timepoint.plans.catalog import QUERIES
from timepoint.plans.coverage_sql import STOP_DISTANCES


@pytest.fixture(scope="module")
def globe(tmp_path_factory):
    """Write a feed with stop clusters at both poles, the antimeridian and (0, 0), plus co-located and isolated stops."""
    rng = random.Random(5)

    def jitter(degrees=0.008):
        return rng.uniform(-degrees, degrees)

    points = [
        (sign * (90 - abs(jitter())), jitter(180))
        for sign in (1, -1)
        for _ in range(25)
    ]
    points += [(10 + jitter(), (jitter() + 360) % 360 - 180) for _ in range(40)]
    points += [(jitter(), jitter()) for _ in range(30)]
    points += [(48 + jitter(1e-6), 11 + jitter(1e-6)) for _ in range(20)]
    points += [(-33.5, 151.2)] * 7 + [
        (60, -100),
        (-45, 70),
        (90, 0),
        (5, 180),
        (0, 0),
        (95, 3),
        (None, 3),
    ]
    points += [(20 + step * 0.002, 30) for step in range(30)]
    stops = [
        (index, str(index), "Stop", lat, lon) for index, (lat, lon) in enumerate(points)
    ]
    visits = [("t", stop[1]) for stop in stops[::2]]
    return write_tables(
        tmp_path_factory.mktemp("globe"), stops=stops, stop_times=visits
    )


def test_finds_nearest_stop_at_any_distance(spark, globe):
    distances = {}
    for stop_id, other_id, distance_m in database(globe).sql(STOP_DISTANCES).fetchall():
        distances.setdefault(stop_id, {})[other_id] = distance_m
    actual = QUERIES["nearest_stop_distance"](spark, globe).collect()
    assert sorted(row.stop_id for row in actual) == sorted(distances)
    for stop_id, nearest_id, distance_m in actual:
        assert [distance_m, distances[stop_id][nearest_id]] == pytest.approx(
            [min(distances[stop_id].values())] * 2, abs=1e-6
        )


def test_nearest_stop_is_null_for_single_valid_stop(spark, tmp_path):
    feed_dir = write_tables(
        tmp_path, stops=[(1, "a", "Stop", 1.0, 1.0), (2, "b", "Stop", 0.0, 0.0)]
    )
    assert QUERIES["nearest_stop_distance"](spark, feed_dir).collect() == [
        ("a", None, None)
    ]


def test_trip_with_two_services_is_counted_once_per_date(spark, tmp_path):
    calendar = [
        ("old", 1, 1, 1, 1, 1, 1, 1, "19691101", "19700301"),
        ("some", 1, 0, None, 2, 1, 0, 1, "19691220", "19700601"),
        ("idle", 1, 1, 1, 1, 1, 1, 1, "20240227", "20240302"),
        ("backwards", 1, 1, 1, 1, 1, 1, 1, "20250301", "20250201"),
        ("unreal", 1, 1, 1, 1, 1, 1, 1, "20250201", "20250230"),
    ]
    trips = [
        ("a", "r", "old"),
        ("a", "r", "some"),
        ("b", "r", "some"),
        ("c", None, "old"),
        (None, "s", "old"),
    ]
    feed_dir = write_tables(tmp_path, calendar=calendar, trips=trips)
    query_name = "daily_scheduled_trips"
    assert_same_table(
        QUERIES[query_name](spark, feed_dir).toArrow(),
        database(feed_dir).sql(get_reference_sql(query_name)).to_arrow_table(),
    )


def test_graph_export_preserves_empty_ids_and_extreme_times(spark, tmp_path):
    visits = trip("t", '@0:0:0 007@0:0:1 7@0:0:2 a,"b@999999999:0:0') + trip(
        "", "7@0:0:0 @0:0:5"
    )
    feed_dir = write_tables(tmp_path, stop_times=visits)
    query_name = "stop_graph_build"
    assert_same_table(
        QUERIES[query_name](spark, feed_dir).toArrow(),
        database(feed_dir).sql(get_reference_sql(query_name)).to_arrow_table(),
    )
