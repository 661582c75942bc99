"""Check results against hand-computed values for a feed of 21 visits."""

import pytest

from tests.comparing import count_rows
from tests.feeds import make_df, trip
from timepoint.operators import headways, risk, routing
from timepoint.operators.star import build_visit_facts
from timepoint.plans.dataset import Dataset


@pytest.fixture(scope="module")
def data(spark, village):
    return Dataset(spark, village)


def test_ranking_includes_midday_gap_and_excludes_routes_without_headways(data):
    columns = (
        "avg_headway_min",
        "headway_std",
        "peak_trip_count",
        "stops_served",
        "crowding_risk_score",
        "risk_rank",
    )
    assert {
        row.route_id: [row[column] for column in columns] for row in data.risk.collect()
    } == {
        "10": pytest.approx([301.666667, 307.823759, 2, 3, 1.0, 1], abs=1e-6),
        "30": pytest.approx([45.0, 0.0, 1, 1, 0.037010, 2], abs=1e-6),
        "20": pytest.approx([30.672222, 1.164323, 1, 3, 0.001135, 3], abs=1e-6),
    }
    assert tuple(risk.compute_network_median(data.risk).first()) == (3, 45.0)


def test_split_peaks_excludes_midday_gap(data):
    arrivals = headways.compute_peak_arrivals(data.fact, data.routed, split_peaks=True)
    assert risk.aggregate_route_headways(arrivals).filter(
        "route_id = '10'"
    ).first().avg_headway_min == pytest.approx(62 / 3)


def test_peak_windows_are_half_open_and_configurable(data):
    assert headways.peak_visits(data.fact, data.routed).count() == 18
    night_visits = headways.peak_visits(data.fact, data.routed, peaks=[(1, 2)])
    assert list(count_rows(night_visits, "trip_id", "arrival_sec")) == [("n1", 90600)]


def test_tied_routes_score_zero_and_rank_by_id_and_unnamed_route_is_excluded(spark):
    trips = [(f"{route}{hour}", route) for route in "bac" for hour in (7, 8)]
    visits = [
        visit
        for trip_id, _ in trips
        for visit in trip(trip_id, f"1@{trip_id[1]}:00:00")
    ]
    routes = make_df(
        spark,
        "routes",
        [("a", None, "A", "A"), ("b", None, "B", "B"), ("c", None, "C", None)],
    )
    fact = build_visit_facts(make_df(spark, "stop_times", visits))
    arrivals = headways.compute_peak_arrivals(
        fact, headways.join_trips_to_routes(make_df(spark, "trips", trips), routes)
    )
    ranking = risk.rank_routes_by_risk(risk.aggregate_route_headways(arrivals))
    assert set(count_rows(ranking, "route_id", "crowding_risk_score", "risk_rank")) == {
        ("a", 0.0, 1),
        ("b", 0.0, 2),
    }


def test_edge_weight_is_median_departure_to_departure_time(data):
    weights = {
        (source + target): weight
        for source, target, weight in data.edges.drop("hop_count").collect()
    }
    assert weights == {
        "12": 360,
        "13": 900,
        "23": 300,
        "34": 240.5,
        "45": 120,
        "54": 1200,
    }


def test_fastest_paths_minimize_travel_time_without_transfer_penalty(spark, data):
    expected = {
        ("1", "3", 660.0, ("1", "2", "3")),
        ("1", "5", 1020.5, ("1", "2", "3", "4", "5")),
        ("6", "6", 0.0, ("6",)),
        ("5", "1", None, None),
        ("1", "99", None, None),
        ("99", "99", None, None),
        (None, "1", None, None),
    }
    requests = make_df(
        spark, "origin_stop_id string, dest_stop_id string", list(expected)
    )
    result = routing.with_fastest_path(requests, data.network, data.nodes)
    assert set(count_rows(result, *routing.PAIR_KEYS, "total_sec", "path")) == expected


def test_stop_name_resolves_to_last_occurrence_and_isolated_stops_are_not_found(
    spark, data
):
    requests = make_df(
        spark,
        "origin_name string, dest_name string",
        [("Alpha", "Beta"), ("Island", "Island")],
    )
    result = routing.answer_requests_by_name(requests, data.network, data["stops"])
    assert set(count_rows(result, "dest_id", "found", "path_text")) == {
        ("5", True, "Alpha → Beta → Gamma → Delta → Beta"),
        ("6", False, None),
    }


def test_sampled_pairs_are_uniform_and_independent_of_partitioning(data):
    stops = data["stops"]
    sampled_pairs = routing.sample_pairs(stops, count=3000)
    assert count_rows(sampled_pairs) == count_rows(
        routing.sample_pairs(stops.union(stops).repartition(5), count=3000)
    )
    pair_counts = count_rows(sampled_pairs, *routing.PAIR_KEYS)
    assert set(pair_counts) == {(a, b) for a in "123456" for b in "123456" if a != b}
    assert 60 < min(pair_counts.values()) <= max(pair_counts.values()) < 140

    reachability = routing.compute_reachability_rate(
        routing.with_travel_time(sampled_pairs, data.network, data.nodes)
    ).first()
    assert (reachability.pair_count, reachability.rate) == (
        3000,
        pytest.approx(11 / 30, abs=0.03),
    )


def test_single_stop_yields_no_pairs(data):
    assert routing.sample_pairs(data["stops"].filter("stop_id = '1'")).isEmpty()
