"""Test that shuffles and task sizes stay bounded as the feed grows, and that results remain exact."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_table,
    database,
    get_initial_plan,
    get_reference_sql,
    watched_writes,
)
from tests.feeds import format_time, make_df, write_tables
from timepoint.operators.graph import search
from timepoint.operators.graph.network import Network
from timepoint.operators.relational import with_bloom_filter_flag
from timepoint.operators.skew import SAMPLED_ROWS_AT_LIMIT
from timepoint.plans.catalog import QUERIES
from timepoint.plans.dataset import Dataset
from timepoint.settings import ROWS_PER_GROUP, TASK_ROWS
from timepoint.sources.warehouse import Warehouse
from timepoint.streaming import replay

VISITS, ROWS_PER_TASK = 120, 5


@pytest.fixture(scope="module")
def suburb(tmp_path_factory):
    """Write a synthetic feed with night trips, a route with two names, and intentional duplicate and malformed rows."""
    visits = [
        (
            f"t{n}",
            f"s{(n % 3 + stop_seq) % 7}",
            stop_seq,
            format_time(sec),
            format_time(sec + 30 * (stop_seq % 2)),
        )
        for n in range(VISITS // 5)
        for stop_seq in range(5)
        for sec in [
            (25200 if n < 20 else 79000) + 300 * n + (200 + n % 4 * 50) * stop_seq
        ]
    ]
    visits += [
        visits[0],
        ("t1", "s1", 2, " 7:15:00", "tbc"),
        ("t2", "s9", 251, "107:00:00", None),
        ("zz", "s1", 1),
    ]
    visits += [(None, "s1", 1), ("t3", "s2", None)] * 2
    trips = [
        (f"t{n}", f"r{n % 3}", "daily" if n % 4 else "weekend", None, 0, "path")
        for n in range(VISITS // 5)
    ]
    return write_tables(
        tmp_path_factory.mktemp("suburb"),
        stop_times=visits,
        trips=[*trips, trips[0], ("t1", "r2", "weekend"), ("t2", "r2", "weekend")],
        routes=[(f"r{n}", None, str(n), "Line", 2 + n) for n in range(3)]
        + [("r1", None, "1", "Another name", 3)],
        stops=[
            (n, f"s{n}", f"Stop {n}", 10 + n * n / 1000, 20.0)
            for n in range(VISITS)
            if n != 9
        ],
        shapes=[("path", 10.0, 20.0, 1), ("path", 11.0, 20.0, 2)],
        calendar=[
            ("daily", *[1] * 7, "20250301", "20251231"),
            ("weekend", *[0] * 5, 1, 1, "20250401", "20260131"),
        ],
        stop_time_changes=[
            (1, datetime(2025, 3, 1), "upsert", "t0", 0, "s0", "07:50:00", "07:50:00"),
            (2, datetime(2025, 3, 2), "delete", "t1", 2),
        ],
    )


@pytest.fixture
def planned(spark, suburb, configure):
    """Provide a function that runs a query with tiny tasks, checks it against any reference SQL, and returns all plans."""
    configure(TASK_ROWS.key, ROWS_PER_TASK)
    # At this limit, the samples used for size estimation include every row.
    configure(ROWS_PER_GROUP.key, SAMPLED_ROWS_AT_LIMIT)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def run_query(query_name):
        with watched_writes(UNSCALABLE_PLAN_PATTERN) as plans:
            result_df = QUERIES[query_name](spark, suburb)
        if reference_sql := get_reference_sql(query_name):
            assert_same_table(
                result_df.toArrow(),
                database(suburb).sql(reference_sql).to_arrow_table(),
            )
        return "".join([*plans, get_initial_plan(result_df)])

    return run_query


def max_shuffle_partitions(plan, key):
    """Return the largest partition count among fixed-size hash repartitions whose first column is ``key``."""
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM", plan
            ),
        ),
        default=0,
    )


def test_peak_vehicle_need_aggregates_seconds_by_day_type_not_date(planned, configure):
    configure(TASK_ROWS.key, 100)
    plan = planned("peak_vehicle_need")
    assert not re.search(r"keys=\[[^]]*\bday#[^]]*\bsec#", plan)
    assert max_shuffle_partitions(plan, "route") > 10


def test_audit_compares_visits_only_for_trips_with_possible_duplicate_sequences(
    planned,
):
    assert re.search(r"keys=\[single#", planned("feed_quality_audit"))


def test_times_are_formatted_after_bucket_shuffle_and_nonstandard_values_are_preserved(
    spark, suburb, tmp_path
):
    fact_df = Dataset(spark, suburb).fact
    with watched_writes(UNSCALABLE_PLAN_PATTERN) as plans:
        warehouse = Warehouse.write(spark, {"fact_stop_times": fact_df}, str(tmp_path))
    assert "AS arrival_time" in plans[0].partition("Exchange")[0]
    assert_same_table(warehouse.tables["fact_stop_times"].toArrow(), fact_df.toArrow())


def test_stop_shape_offsets_bounds_partition_size(planned):
    assert (
        max_shuffle_partitions(planned("stop_shape_offsets"), "trip_id")
        >= VISITS / ROWS_PER_TASK
    )


def plan_has_denormalised_visits(plan):
    return any(
        "arrival_sec#" in line and "route_long_name#" in line
        for line in plan.splitlines()
    )


def test_route_risk_by_weekday_does_not_denormalise_visits(planned):
    assert not plan_has_denormalised_visits(planned("route_risk_by_weekday"))


def test_risk_after_changes_does_not_denormalise_visits(planned):
    assert not plan_has_denormalised_visits(planned("risk_after_changes"))


def test_many_components_are_not_replicated_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(search, "ORIGINS_PER_TASK", 1)
    monkeypatch.setattr(search, "parallelism", lambda spark: 8)
    ring_edges = [
        (f"{ring}/{n}", f"{ring}/{(n + 1) % 8}", 1.0)
        for ring in range(20)
        for n in range(8)
    ]
    network = Network.of(
        make_df(spark, "source string, target string, weight double", ring_edges)
    )
    edge_counts = []
    original_in_tasks = search.in_tasks
    monkeypatch.setattr(
        search,
        "in_tasks",
        lambda *args: edge_counts.append(args[3].count()) or original_in_tasks(*args),
    )
    assert (
        search.compute_costs_from_origins(
            network, network.nodes.selectExpr("node AS origin")
        ).count()
        == 20 * 8 * 8
    )
    assert edge_counts == [len(ring_edges)]


def test_corridor_speeds_bounds_partition_size_without_expand(planned):
    plan = planned("corridor_speeds")
    assert (
        max_shuffle_partitions(plan, "trip_id") >= VISITS / 2 / ROWS_PER_TASK
        and "Expand" not in plan
    )


def test_transfer_waits_bounds_partition_size(planned):
    plan = planned("transfer_waits")
    assert (
        min(
            max_shuffle_partitions(plan, "trip_id"),
            max_shuffle_partitions(plan, "stop_id"),
        )
        >= VISITS / ROWS_PER_TASK
    )


def test_route_crowding_risk_does_not_denormalise_visits(planned):
    assert not plan_has_denormalised_visits(planned("route_crowding_risk"))


def test_stop_times_quarantine_bounds_partition_size(planned):
    assert (
        max_shuffle_partitions(planned("stop_times_quarantine"), "trip_id")
        >= VISITS / ROWS_PER_TASK
    )


def test_stops_are_repartitioned_before_grid_assignment(planned, configure):
    configure(TASK_ROWS.key, 20)
    assert (
        max_shuffle_partitions(planned("nearest_stop_distance"), "first_id")
        >= 2 * VISITS / 20
    )


def test_service_rollup_bounds_partition_size_without_expand(planned):
    plan = planned("service_rollup")
    assert (
        max_shuffle_partitions(plan, "trip_id") >= VISITS / ROWS_PER_TASK
        and "Expand" not in plan
    )


def test_timetable_view_joins_stops_before_calendar(planned):
    join_keys = re.findall(r"Join \[(\w+)#", planned("star_timetable_view"))
    assert join_keys.index("service_id") < join_keys.index("stop_id")


def test_route_risk_split_peaks_bounds_partition_size(planned):
    plan = planned("route_risk_split_peaks")
    assert max_shuffle_partitions(
        plan, "route_id"
    ) >= VISITS / 2 / ROWS_PER_TASK and not plan_has_denormalised_visits(plan)


def test_bucket_count_respects_task_row_limit(planned, configure):
    configure(TASK_ROWS.key, 1)
    assert (
        max_shuffle_partitions(planned("trip_summary_from_keyed_tables"), "trip_id")
        >= VISITS / 5
    )


def test_input_batches_use_concurrent_writers_and_restore_session_config(
    spark, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    batch_dirs = replay._write_input_batches(spark.range(30, numPartitions=1), 3)
    assert sorted(row.id for row in spark.read.parquet(*batch_dirs).collect()) == list(
        range(30)
    )
    assert writer_limits[0] > len(batch_dirs) == 3 and spark.conf.get(config_key) == "0"


def test_change_merge_applies_bloom_filter_before_anti_join(planned):
    assert "getbit" in planned("timetable_change_merge").partition("LeftAnti")[2]


def test_bloom_filter_matches_all_keys_across_types_with_few_false_positives(spark):
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(id) AS id")
    flagged_ids = {
        row.id
        for row in with_bloom_filter_flag(spark.range(10_000), keys_df, ["id"])
        .filter("suspect")
        .collect()
    }
    assert set(range(0, 10_000, 10)) <= flagged_ids and len(flagged_ids) < 1010
