"""Test batch job outputs, reruns and failure recovery."""

import csv
import json
import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, explain_plan, count_rows
from tests.feeds import SAMPLE_FEED, make_df, write_table, write_tables
from timepoint import cli, scratch
from timepoint.jobs import dashboard, refresh
from timepoint.jobs.audit import validate_visits
from timepoint.jobs.corrections import GraphStore, VisitStore
from timepoint.jobs.graph import load_exported_network
from timepoint.jobs.warehouse import build_warehouse
from timepoint.operators import changes
from timepoint.operators.headways import peak_visits
from timepoint.operators.service import summarize_trips
from timepoint.operators.star import SOURCE_TABLES, build_visit_facts
from timepoint.operators.stop_graph import hops, build_weighted_edges
from timepoint.plans.dataset import Dataset
from timepoint.settings import ROWS_PER_GROUP
from timepoint.sources.warehouse import Warehouse, read_warehouse


@pytest.fixture(scope="module")
def output(spark, village, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    cli.main(["refresh", village, str(output_dir)])
    return output_dir


def test_refresh_writes_reports_and_sorted_ranking(output):
    report = json.loads((output / "risk_report.json").read_text())
    assert [route["route_short_name"] for route in report.pop("top_routes")] == [
        "R10",
        "R30",
        "R20",
    ]
    assert report == {
        "peak_visits": 18,
        "headways": 10,
        "scored_routes": 3,
        "network_median_min": 45,
    }
    assert json.loads((output / "graph_report.json").read_text()) == {
        "hops": 12,
        "edges": 6,
        "nodes": 6,
    }
    assert (
        json.loads((output / "feed_columns.json").read_text())["stops"][0] == "stop_id"
    )
    part_files = sorted(output.glob("route_crowding_risk.csv/*.csv"))
    assert [
        row["risk_rank"]
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ] == list("123")


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["eta", "Alpha", "Gamma"], "Alpha → Beta → Gamma"),
        (["dashboard", "--panel", "risk", "--top", "5"], "Avg Wait (min)"),
        (["dashboard", "--panel", "map"], "|50.06|8.0|"),
        (
            ["sql", "SELECT count(*) FROM timetable JOIN dim_routes USING (route_id)"],
            "|21 ",
        ),
    ],
)
def test_cli_commands_require_only_stored_output(output, capsys, arguments, shown):
    cli.main([arguments[0], str(output), *arguments[1:]])
    assert shown in capsys.readouterr().out


def test_cli_query_saves_result(spark, village, tmp_path):
    cli.main(["query", village, "trips_per_route", "--save", str(tmp_path / "result")])
    assert dict(spark.read.parquet(str(tmp_path / "result")).collect()) == {
        "10": 3,
        "20": 2,
        "30": 2,
        "40": 1,
    }


def test_cli_query_writes_tables_to_output_dir(spark, village, tmp_path):
    cli.main(["query", village, "stop_accessibility", "--output", str(tmp_path)])
    matrix_df = spark.read.parquet(str(tmp_path / "travel_matrix"))
    assert matrix_df.count() == 11
    assert matrix_df.filter("origin_stop_id = '5'").collect() == [("5", "4", 1200)]


@pytest.mark.parametrize("count", [4, 51])
def test_dashboard_rejects_out_of_range_route_count(spark, output, count):
    with pytest.raises(ValueError, match="from 5 to 50"):
        dashboard.risk_table(spark, str(output), count)


def test_reopened_warehouse_avoids_shuffle_for_trip_joins_and_hops(
    spark, configure, output
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = read_warehouse(spark, output.as_uri())
    fact_df = tables["fact_stop_times"]
    trips_df = tables["dim_trips"]
    assert "Exchange" not in explain_plan(
        summarize_trips(fact_df, trips_df)
    ) + explain_plan(hops(fact_df))
    assert hops(fact_df).count() == 12
    assert "PushedFilters: [In(hour_of_day" in explain_plan(
        peak_visits(fact_df, trips_df)
    )


def test_bucketed_tables_support_relative_paths(spark, village, tmp_path):
    relative_dir = os.path.relpath(tmp_path / "city's warehouse")
    Warehouse.write(
        spark, {"fact_stop_times": Dataset(spark, village).fact}, relative_dir
    )
    assert list(tmp_path.glob("*/warehouse/*/fact_stop_times/*.parquet"))
    assert read_warehouse(spark, relative_dir)["fact_stop_times"].count() == 21


def test_unskewed_trips_stay_bucketed_despite_hot_and_null_keys(
    spark, configure, village, tmp_path
):
    configure(ROWS_PER_GROUP.key, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    visits = (
        SAMPLE_FEED["stop_times"]
        + SAMPLE_FEED["stop_times"][:1] * 30
        + [(None, "1", 1)] * 30
    )
    fact_df = build_visit_facts(make_df(spark, "stop_times", visits))
    trips_df = Dataset(spark, village)["trips"]
    Warehouse.write(
        spark, {"fact_stop_times": fact_df, "dim_trips": trips_df}, str(tmp_path)
    )
    warehouse = Warehouse.open(spark, str(tmp_path))
    summary_dfs = []

    def summarize_and_capture(tables):
        summary_dfs.append(
            summarize_trips(tables["fact_stop_times"], tables["dim_trips"])
        )
        return summary_dfs[-1]

    assert_same_rows(warehouse.tables["fact_stop_times"], fact_df)
    assert_same_rows(
        warehouse.per_trip(summarize_and_capture), summarize_trips(fact_df, trips_df)
    )
    assert "Exchange" not in explain_plan(summary_dfs[0])
    assert [df.count() for df in summary_dfs] == [7, 1]


def test_published_table_exposes_last_successful_build_to_other_sessions(
    spark, village, tmp_path
):
    fact_df = Dataset(spark, village).fact
    other_session = spark.newSession()
    output_dir = str(tmp_path)

    def get_visible_row_counts():
        catalog_df = other_session.table("village.fact_stop_times")
        path_df = read_warehouse(spark, output_dir)["fact_stop_times"]
        return {catalog_df.count(), path_df.count()}

    Warehouse.write(spark, {"fact_stop_times": fact_df}, output_dir)
    cli.main(["publish", output_dir, "village"])
    failing_df = fact_df.withColumn(
        "stop_id", F.raise_error("storage is gone").cast("string")
    )
    with pytest.raises(PySparkException, match="storage is gone"):
        Warehouse.write(spark, {"fact_stop_times": failing_df}, output_dir)
    assert get_visible_row_counts() == {21}
    for trip_id, visit_count in (("n1", 2), ("a1", 3)):
        Warehouse.write(
            spark,
            {"fact_stop_times": fact_df.filter(F.col("trip_id") == trip_id)},
            output_dir,
        )
        assert get_visible_row_counts() == {visit_count}


def test_rerun_detects_feed_changes_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    feed_dir = write_tables(tmp_path / "feed", **SAMPLE_FEED)
    output_dir = str(tmp_path / "output")
    job = refresh.Refresh(spark, feed_dir, output_dir)
    assert job.run(["warehouse", "graph"]) == ["warehouse", "graph"]
    write_table(
        tmp_path / "feed" / "agency.parquet", "agency", [("not in the warehouse",)]
    )
    assert job.run(["warehouse", "graph"]) == []
    write_table(
        tmp_path / "feed" / "stop_times.parquet",
        "stop_times",
        SAMPLE_FEED["stop_times"][:6],
    )
    assert job.run(["warehouse", "graph"]) == ["warehouse", "graph"]
    assert (
        dict(job.row_counts().collect()).items()
        >= {"fact_stop_times": 6, "graph_edges": 2}.items()
    )
    assert refresh.Refresh(spark, feed_dir, output_dir, strict=True).run(
        ["warehouse"]
    ) == ["warehouse"]
    assert not list((tmp_path / "shared").rglob("*.parquet"))


def test_rebuild_overwrites_all_tables_unless_strict_validation_fails(
    spark, village, town, tmp_path
):
    small_feed, large_feed = (
        Dataset(spark, feed_dir).tables(*SOURCE_TABLES) for feed_dir in (village, town)
    )
    build_warehouse(spark, large_feed, str(tmp_path))
    build_warehouse(spark, small_feed, str(tmp_path), strict=True)
    with pytest.raises(ValueError, match="unreadable time"):
        build_warehouse(spark, large_feed, str(tmp_path), strict=True)
    assert [df.count() for df in read_warehouse(spark, str(tmp_path)).values()] == [
        6,
        4,
        1,
        8,
        21,
    ]


def test_restart_skips_completed_stages_and_resumes_from_failed_stage(
    spark, village, output, monkeypatch
):
    def fail_after_partial_write(fact, trips, routes, folder):
        (output / "route_crowding_risk.csv" / "part-broken.csv").write_text(
            "route_id\nhalf"
        )
        raise OSError("storage is gone")

    job = refresh.Refresh(spark, village, str(output))
    initial_counts = count_rows(job.row_counts())
    assert job.run() == []
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(refresh, "score_routes", fail_after_partial_write)
        job.run(["warehouse", "scoring"], redo=True)
    assert job.run() == ["scoring", "graph"]
    assert count_rows(job.row_counts()) == initial_counts
    assert not list(output.glob("*/part-broken.csv"))


def test_scoring_requires_completed_warehouse(spark, village, tmp_path):
    with pytest.raises(FileNotFoundError, match="warehouse"):
        refresh.Refresh(spark, village, str(tmp_path)).run(["scoring"])


def test_load_exported_network_rejects_negative_weight(spark, tmp_path):
    (tmp_path / "stop_graph_edges.csv").write_text("weight,target,source\n-1,a,b\n")
    with pytest.raises(PySparkException, match="from b to a has no usable weight"):
        load_exported_network(spark, str(tmp_path))


def test_validation_accounts_for_every_row_and_rerun_overwrites_both_tables(
    spark, messy_town, village, tmp_path
):
    def validate_feed(feed_dir):
        dataset = Dataset(spark, feed_dir)
        return validate_visits(
            dataset["stop_times"], dataset["trips"], dataset["stops"], str(tmp_path)
        )

    first_run = validate_feed(messy_town)
    copy_counts = [
        row.copies
        for df in (first_run.accepted, first_run.quarantined)
        for row in df.collect()
    ]
    assert sum(copy_counts) == Dataset(spark, messy_town)["stop_times"].count()
    assert set(count_rows(first_run.accepted, "trip_id", "stop_sequence").values()) == {
        1
    }
    second_run = validate_feed(village)
    assert (second_run.accepted.count(), second_run.quarantined.count()) == (21, 0)


DELETE = (1, datetime(2025, 3, 9), "delete", "a1", 2)
OLDER_UPSERT = (2, datetime(2025, 3, 1), "upsert", "a1", 2, "6", "07:04:00", "07:04:00")
TRIP_EXTENSION_UPSERT = (
    3,
    datetime(2025, 3, 2),
    "upsert",
    "n1",
    3,
    "6",
    "25:20:00",
    "25:20:00",
)
UNKNOWN_OP_CHANGE = (4, datetime(2025, 3, 2), "DELETE", "a2", 1)


def test_merges_are_commutative_idempotent_and_recover_from_failure(
    spark, village, tmp_path
):
    store = VisitStore(spark, str(tmp_path))
    visits_df = Dataset(spark, village)["stop_times"]
    store.load(visits_df)
    # Simulate the partial output of a merge that failed mid-write; the file content is arbitrary.
    (tmp_path / "visits" / "batch=1").mkdir()
    (tmp_path / "visits" / "batch=1" / "part-0.parquet").write_text("cut off")
    assert_same_rows(store.read().drop("change_id"), visits_df)

    store.merge(make_df(spark, "stop_time_changes", [DELETE, TRIP_EXTENSION_UPSERT]))
    store.merge(
        make_df(
            spark,
            "stop_time_changes",
            [OLDER_UPSERT, TRIP_EXTENSION_UPSERT, UNKNOWN_OP_CHANGE],
        )
    )
    unchanged_rows = [
        (*visit, None)
        for visit in SAMPLE_FEED["stop_times"]
        if visit[:3] != ("a1", "2", 2)
    ]
    assert sorted(store.read().collect()) == sorted(
        [*unchanged_rows, ("n1", "6", 3, "25:20:00", "25:20:00", 3)]
    )


def test_graph_refresh_matches_full_rebuild_and_is_idempotent(spark, village, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    visits_df = Dataset(spark, village)["stop_times"]
    changes_df = make_df(spark, "stop_time_changes", [DELETE, TRIP_EXTENSION_UPSERT])
    store.load(visits_df)
    assert set(count_rows(store.refresh(visits_df, changes_df))) == {
        ("1", "2", "retimed", 360, 480),
        ("4", "6", "added", None, 600),
    }
    rebuilt_df = build_weighted_edges(
        hops(build_visit_facts(changes.apply_changes(visits_df, changes_df)))
    )
    assert_same_rows(store.read(), rebuilt_df.drop("hop_count"))
    assert store.refresh(visits_df, changes_df).isEmpty()
