"""Check that streaming jobs publish after every batch and reach the same result despite late data and failures."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.feeds import format_time, make_df, trip, write_table
from timepoint import cli
from timepoint.plans.dataset import Dataset
from timepoint.scratch import materialize_with_count
from timepoint.settings import ROWS_PER_GROUP
from timepoint.sources.batches import KeyedTable, latest_by, summed_by
from timepoint.streaming import edges
from timepoint.streaming.corrections import TimetableUpsert
from timepoint.streaming.edges import EdgeWeights
from timepoint.streaming.requests import EtaAnswers, RequestDemand
from timepoint.streaming.visits import FactLoad, QualityMonitor, RouteHeadways


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Run a job on one new file and return its result. With ``crash``, fail after the batch write, then restart."""
    input_dir = tmp_path / "inbox"

    def run_batch(job, rows, crash=False):
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", job.reads, rows
        )
        if crash:
            original_store = job.store

            def store_then_fail(batch_df, batch_id):
                original_store(batch_df, batch_id)
                raise OSError("the job was killed")

            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="was killed"
            ):
                patched.setattr(job, "store", store_then_fail)
                job.catch_up(str(input_dir))
        job.catch_up(str(input_dir))
        return sorted(map(tuple, job.result().collect()))

    return run_batch


def test_facts_are_appended_exactly_once(spark, folder, deliver):
    job = FactLoad(spark, folder)
    visit = ("t", "1", 1, "25:00:00", "tbc")
    assert deliver(job, [visit]) == [(*visit, 90000, None, 1)]
    assert deliver(job, [visit], crash=True) == [(*visit, 90000, None, 1)] * 2


def test_duplicates_are_counted_across_batches(spark, village, folder, deliver):
    data = Dataset(spark, village)
    job = QualityMonitor(spark, folder, data["trips"], data["stops"])
    visit = ("a1", "9", 1, "7:0:0", "7:0:0")
    assert dict(deliver(job, [visit, visit]))["duplicate_rows"] == 1
    assert dict(
        deliver(job, [visit, ("a1", None, 1), ("zz", "1", 1, "", "")], crash=True)
    ) == {
        "rows": 5,
        "rows_with_nulls": 1,
        "duplicate_rows": 2,
        "duplicate_keys": 3,
        "orphan_stops": 2,
        "orphan_trips": 1,
    }


def test_quality_monitor_uses_few_state_rows_per_trip(spark, village, folder, tmp_path):
    data = Dataset(spark, village)
    visits = [("a1", "1", n, format_time(n), format_time(n)) for n in range(200)]
    invalid_visits = [
        visits[0],
        ("a1", "1", 1, "", None),
        ("a1", "1", 1, None, ""),
        (None, "1", 1),
        (None, "1", 1),
    ]
    write_table(
        tmp_path / "inbox" / "visits.parquet", "stop_times", visits + invalid_visits
    )
    job = QualityMonitor(spark, folder, data["trips"], data["stops"])
    query = job.start(str(tmp_path / "inbox"), availableNow=True)
    query.awaitTermination()
    assert (
        0
        < sum(state.numRowsUpdated for state in query.recentProgress[0].stateOperators)
        < 20
    )
    counts = dict(job.result().collect())
    assert (counts["rows"], counts["duplicate_rows"], counts["duplicate_keys"]) == (
        205,
        2,
        4,
    )


def test_late_visit_splits_existing_headway(spark, village, folder, deliver):
    data = Dataset(spark, village)
    job = RouteHeadways(spark, folder, data["trips"], data["routes"])
    assert deliver(job, trip("a1", "1@07:00:00") + trip("a3", "1@09:00:00")) == [
        ("10", "1", 1, 120, 0)
    ]
    assert deliver(job, trip("a2", "1@07:30:00"), crash=True) == [
        ("10", "1", 2, 60, pytest.approx(1800**0.5))
    ]


def test_late_visit_retracts_the_hop_it_splits_even_for_skewed_trip(
    spark, configure, folder, deliver
):
    job, (first, middle, last) = EdgeWeights(spark, folder), trip(
        "t", "a@07:00:00 b@07:01:00 c@07:05:00"
    )
    assert deliver(job, [first, last], crash=True) == [("a", "c", 1, 300)]
    configure(ROWS_PER_GROUP.key, 2)
    assert deliver(job, [middle]) == [("a", "b", 1, 60), ("b", "c", 1, 240)]


def test_edges_sharing_a_state_row_keep_separate_medians(
    spark, monkeypatch, folder, deliver
):
    monkeypatch.setattr(edges, "EDGE_GROUPS", 1)
    job, (first, middle, last) = EdgeWeights(spark, folder), trip(
        "t", "x@07:00:00 a@07:01:00 z@07:05:00"
    )
    other_visits = trip("u", "a@08:00:00 z@08:00:45") + trip(
        "v", "c@08:00:00 d@08:00:10"
    )
    assert deliver(job, [first, last, *other_visits]) == [
        ("a", "z", 1, 45),
        ("c", "d", 1, 10),
        ("x", "z", 1, 300),
    ]
    assert deliver(job, [middle]) == [
        ("a", "z", 2, 142.5),
        ("c", "d", 1, 10),
        ("x", "a", 1, 60),
    ]
    assert spark.read.parquet(f"{folder}/medians/edges/batch=1").count() == 3


def test_rows_per_batch_do_not_grow_with_history(
    spark, configure, tmp_path, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 1)
    for batch_id in range(20):
        schedule = f"hub@{format_time(25200 + 60 * batch_id)} own{batch_id}@09:00:00"
        write_table(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            "stop_times",
            trip(f"t{batch_id}", schedule) * 2,
        )
    trips = make_df(spark, "trips", [(f"t{n}", "r") for n in range(20)])
    routes = make_df(spark, "routes", [("r",)])
    jobs = [
        EdgeWeights(spark, str(tmp_path / "edges")),
        RouteHeadways(spark, str(tmp_path / "headways"), trips, routes),
        QualityMonitor(
            spark,
            str(tmp_path / "monitor"),
            trips,
            make_df(spark, "stops", [(1, "hub")]),
        ),
    ]
    reread_paths = set()
    original_read = KeyedTable._since_compaction
    monkeypatch.setattr(
        KeyedTable,
        "_since_compaction",
        lambda t, **kwargs: reread_paths.add(t.path) or original_read(t, **kwargs),
    )

    def count_rows_per_batch(job):
        row_counts, original_store = [], job.store

        def count_and_store(batch_df, batch_id):
            materialized_df, count = materialize_with_count(batch_df)
            row_counts.append(count)
            original_store(materialized_df, batch_id)

        job.store = count_and_store
        job.catch_up(str(tmp_path / "inbox"), files_per_batch=1)
        return row_counts

    with ThreadPoolExecutor() as pool:
        assert all(
            row_counts[1:] == [row_counts[1]] * 19
            for row_counts in pool.map(count_rows_per_batch, jobs)
        )
    # The monitor's six totals are the only output of earlier batches that is read back.
    assert reread_paths == {f"{tmp_path}/monitor/counts"}
    assert [job.result().count() for job in jobs] == [20, 21, 6]


def test_older_upsert_does_not_undo_delete(spark, folder, deliver):
    job = TimetableUpsert(spark, folder)
    tombstones = [("t", 1, 5, True, None, None, None)]
    assert (
        deliver(job, [(5, datetime(2025, 3, 9), "delete", "t", 1, "left over")])
        == tombstones
    )
    assert (
        deliver(job, [(6, datetime(2025, 3, 1), "upsert", "t", 1, "s")], crash=True)
        == tombstones
    )


FIRST_EVENT = (1, datetime(2025, 3, 3, 7, 59, 59), "1", "3")
LATE_EVENT = (2, datetime(2025, 3, 3, 7), "1", "3")
NEXT_WEEK_EVENT = (3, datetime(2025, 3, 10), "5", None)


def test_each_request_is_answered_once(spark, village, folder, deliver):
    data = Dataset(spark, village)
    job = EtaAnswers(spark, folder, data.network, data.nodes)
    assert deliver(job, [FIRST_EVENT, FIRST_EVENT]) == [(1, True, 660)]
    assert deliver(job, [FIRST_EVENT, NEXT_WEEK_EVENT], crash=True) == [
        (1, True, 660),
        (3, False, None),
    ]


def test_late_request_is_counted_in_its_event_time_hour(spark, folder, deliver):
    job = RequestDemand(spark, folder)
    deliver(job, [FIRST_EVENT, NEXT_WEEK_EVENT])
    counts = deliver(job, [LATE_EVENT, FIRST_EVENT], crash=True)
    assert counts == [
        (FIRST_EVENT[1].date(), 7, "1", 2, 1),
        (NEXT_WEEK_EVENT[1].date(), 0, "5", 1, 0),
    ]


def test_streaming_job_runs_from_cli(spark, village, tmp_path, capsys):
    write_table(
        tmp_path / "inbox" / "visits.parquet", "stop_times", trip("t", "a@25:10:00")
    )
    cli.main(
        ["stream", village, str(tmp_path / "inbox"), str(tmp_path / "job"), "fact-load"]
    )
    assert "|90600 " in capsys.readouterr().out


@pytest.mark.parametrize(("combine", "value"), [(latest_by, 4), (summed_by, 10)])
def test_compaction_preserves_results_even_when_batch_is_replayed(
    spark, folder, combine, value
):
    table = KeyedTable(
        spark,
        folder,
        {"key": "string", "value": "bigint"},
        combine("key"),
        compact_every=3,
    )
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.write(
            batch_id,
            make_df(
                spark,
                "key string, value bigint",
                [("every", batch_id), (f"only {batch_id}", 1)],
            ),
        )
    assert dict(table.read().collect()) == {
        "every": value,
        **{f"only {batch_id}": 1 for batch_id in range(5)},
    }
    assert not [path for path in table.read().inputFiles() if "batch=2" in path]
