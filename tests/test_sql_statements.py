"""Check each query against its reference SQL, if it has any, on a feed with many nulls and duplicates."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_table,
    database,
    get_initial_plan,
    get_reference_sql,
    watched_writes,
)
from timepoint.plans.catalog import QUERIES
from timepoint.settings import ROWS_PER_GROUP


@pytest.fixture(scope="module", autouse=True)
def stored_plans():
    with watched_writes(UNSCALABLE_PLAN_PATTERN) as plans:
        yield plans


def computed(spark, folder, name):
    result = QUERIES[name](spark, folder)
    return result, result.toArrow()


def check(spark, folder, name, precomputed=None):
    result, arrow_table = precomputed or computed(spark, folder, name)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_initial_plan(result))
    assert_same_table(
        arrow_table, database(folder).sql(get_reference_sql(name)).to_arrow_table()
    )


def test_audit_scans_visits_twice_and_ranking_materializes_routes_twice(
    spark, village, stored_plans
):
    stored_plans.clear()
    QUERIES["feed_quality_audit"](spark, village)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(stored_plans))
    assert (
        sum(
            "trip_id" in columns and "stop_" in columns or not columns
            for columns in scans
        )
        == 2
    )
    assert len(scans) <= 2 * 8
    QUERIES["route_crowding_risk"](spark, village)
    assert sum("avg_headway_min" in plan for plan in stored_plans) == len(
        ["totals", "ranks", "the export"]
    )


@pytest.fixture(scope="module")
def running(request, spark, messy_town):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "running" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(computed, spark, messy_town, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, messy_town, running, name):
    check(spark, messy_town, name, running[name].result())


@pytest.mark.parametrize("name", ["route_crowding_risk", "dense_stop_zones"])
def test_query_matches_reference_sql_on_larger_feed(spark, city, name):
    check(spark, city, name)


@pytest.mark.parametrize(
    "name",
    ["peak_headways", "stop_pairs", "stop_time_interpolation", "stop_service_profile"],
)
def test_query_matches_reference_sql_when_hot_keys_are_split(
    spark, configure, monkeypatch, messy_town, name
):
    configure(ROWS_PER_GROUP.key, 7)
    monkeypatch.setattr("timepoint.operators.skew.parallelism", lambda spark: 500)
    check(spark, messy_town, name)


@pytest.mark.parametrize(
    "name",
    "full_refresh_with_restart warehouse_sql_access top_risk_routes shortest_path_eta stream_quality_monitor".split(),
)
def test_query_matches_reference_sql_on_empty_tables(spark, nowhere, name):
    check(spark, nowhere, name)
