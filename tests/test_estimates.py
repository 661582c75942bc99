"""Tests that approximate results stay within their stated error bounds and are deterministic."""

import math
import statistics

import pytest

from tests import brute_force
from tests.comparing import database, count_rows
from tests.feeds import make_df
from timepoint.operators import service
from timepoint.operators.graph.centrality import betweenness, estimate_mean_costs
from timepoint.operators.graph.network import Network
from timepoint.plans.catalog import QUERIES
from timepoint.plans.crowding_sql import PEAK_HEADWAYS
from timepoint.plans.shared_sql import EDGES, FACT, HOPS


def assert_near_quantile(estimate, sorted_values, quantile):
    min_rank = max(1, math.floor((quantile - 0.01) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + 0.01) * len(sorted_values))
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize(
    ("name", "values", "shares"),
    [
        (
            "approx_edge_quantiles",
            f"SELECT source, target, list(travel_sec) FROM ({HOPS})",
            (0.5, 0.9),
        ),
        (
            "approx_headway_quantiles",
            f"SELECT route_id, list(headway_min) FROM ({PEAK_HEADWAYS})",
            (0.5, 0.95),
        ),
    ],
    ids=["edges", "headways"],
)
def test_quantiles_are_within_one_percent_rank_error(spark, city, name, values, shares):
    exact = {
        row[:-1]: sorted(row[-1])
        for row in database(city).sql(f"{values} GROUP BY ALL").fetchall()
    }
    actual = {row[:-3]: row[-3:] for row in QUERIES[name](spark, city).collect()}
    assert actual.keys() == exact.keys()
    for key, (count, *estimates) in actual.items():
        assert count == len(exact[key])
        for estimate, quantile in zip(estimates, shares):
            assert_near_quantile(estimate, exact[key], quantile)


def test_hourly_coverage_is_within_five_percent(spark, city):
    exact = database(city).sql(
        f"""SELECT coalesce(hour_of_day, -1), count(*), count(DISTINCT trip_id), count(DISTINCT stop_id)
            FROM ({FACT}) WHERE hour_of_day IS NOT NULL GROUP BY ROLLUP (hour_of_day) ORDER BY 1"""
    )
    estimated = sorted(QUERIES["approx_hourly_coverage"](spark, city).collect())
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sketches_merge_across_deliveries_and_count_empty_but_not_null_ids(spark):
    schema = "trip_id string, stop_id string, hour_of_day int"
    deliveries = [("a", "", 7), ("b", None, 7), (None, None, 9), ("c", "y", None)], [
        ("a", "x", 7)
    ]
    first_df, second_df = (
        service.hourly_sketches(make_df(spark, schema, rows)) for rows in deliveries
    )
    assert set(count_rows(service.estimate_coverage(first_df.union(second_df)))) == {
        (7, 3, 2, 2),
        (9, 1, 0, 0),
        (-1, 4, 2, 2),
    }


@pytest.fixture(scope="module")
def edges(city):
    return (
        database(city).sql(f"SELECT source, target, weight FROM ({EDGES})").fetchall()
    )


def assert_near_means(estimates, edges, unit):
    paths_by_node = {
        node: list(brute_force.shortest_paths(edges, node).values())[1:]
        for node in brute_force.get_nodes(edges)
    }
    exact = {
        node: statistics.fmean(cost for cost, _ in paths) / unit
        for node, paths in paths_by_node.items()
        if paths
    }
    assert {
        node for node, mean in estimates.items() if mean is not None
    } == exact.keys()
    assert (
        statistics.fmean(
            abs(estimates[node] / mean - 1) <= 0.1 for node, mean in exact.items()
        )
        >= 0.95
    )


def test_mean_travel_times_are_within_ten_percent(spark, city, edges):
    assert_near_means(
        dict(QUERIES["approx_mean_eta"](spark, city).collect()), edges, unit=60
    )


def test_mean_cost_estimates_account_for_dominant_outlier_stop(spark, edges):
    edges_with_outlier = [*edges, ("1", "far away", 3e6)]
    network = Network.of(
        make_df(
            spark, "source string, target string, weight double", edges_with_outlier
        )
    )
    assert_near_means(
        dict(estimate_mean_costs(network, samples=100).collect()),
        edges_with_outlier,
        unit=1,
    )


def test_betweenness_is_within_tolerance_and_deterministic(spark, city, edges):
    exact = brute_force.betweenness(edges)
    estimates = dict(QUERIES["approx_stop_betweenness"](spark, city).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[node] - value) <= 0.1 * value + 0.05 * max(exact.values())
        for node, value in exact.items()
    )
    reordered_df = make_df(
        spark, "source string, target string, weight double", edges[::-1]
    ).repartition(3)
    assert dict(betweenness(Network.of(reordered_df)).collect()) == estimates
