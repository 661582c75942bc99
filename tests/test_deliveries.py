"""Tests that parsing of delivered CSV files matches Python's csv module and that loads are idempotent."""

import csv
import io
import re
from collections import Counter

import pytest

from tests.comparing import count_rows
from tests.feeds import make_df, read_rows, write_tables
from timepoint.jobs.ingest import FeedStore
from timepoint.operators.deliveries import REQUIRED_FILES
from timepoint.plans.ingest import feed_csv_ingest, feed_file_inventory
from timepoint.sources.batches import AppendedTable
from timepoint.sources.schemas import FEED_SCHEMAS

# Synthetic file contents covering CSV parsing edge cases.
EDGE_CASE_CSV_BODIES = [
    "",
    "\ufeff",
    "\n\r\n",
    "trip_id,stop_id",
    '\ufeff\r\n\n"stop_id","trip_id"\r\n\r\n"a,""b""\r\n\nc",007\r\n"",NA',
    'trip_id\n""\n \n,\n""""\n',
    "stop_sequence,other,trip_id,\n+1,x, a\\ ,\n1234567890,,b\r c\n 2,,\n003\n4,x,y,z,too many\n",
    'trip_id,stop_id\n"' + 'long ""text"",\n' * 20_000 + '",5\n\ufeffx,5" pipe\n',
]


def delivery(feed_id, **bodies):
    return [
        (feed_id * 10 + n, feed_id, f"{name}.txt", bodies.get(name, ""))
        for n, name in enumerate(FEED_SCHEMAS)
    ]


def parse_csv(body):
    csv.field_size_limit(10**7)
    # Mask bare carriage returns, which the csv module would treat as line terminators.
    text = re.sub("\r(?!\n)", "\0", body).removeprefix("\ufeff")
    records = filter(None, csv.reader(io.StringIO(text)))
    header, *data_rows = [
        [field.replace("\0", "\r") for field in record] for record in records
    ] or [[]]
    return header, data_rows


@pytest.fixture(scope="module")
def files(city):
    edge_case_files = [
        file
        for n, body in enumerate(EDGE_CASE_CSV_BODIES)
        for file in delivery(1000 + n, stop_times=body)
    ]
    return read_rows(city, "feed_files") + edge_case_files


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("deliveries"), feed_files=files)


def find_missing_files(files):
    delivered = {file[1:3] for file in files}
    return {
        (feed_id, name) for feed_id, _ in delivered for name in REQUIRED_FILES
    } - delivered


def test_inventory_reports_file_status_headers_and_record_counts(spark, files, folder):
    expected = [
        (*file, "missing", None, None, None, None) for file in find_missing_files(files)
    ]
    for _, feed_id, name, body in files:
        header, records = parse_csv(body)
        field_count_diffs = [len(record) - len(header) for record in records]
        counts = (
            len(records),
            sum(n < 0 for n in field_count_diffs),
            sum(n > 0 for n in field_count_diffs),
        )
        expected.append(
            (
                feed_id,
                name,
                "present" if name in REQUIRED_FILES else "extra",
                tuple(header),
                *counts,
            )
        )
    assert count_rows(feed_file_inventory(spark, folder)) == Counter(expected)


def test_ingest_resolves_columns_by_name_and_preserves_text(spark, files, folder):
    rejected_feed_ids = {feed_id for feed_id, _ in find_missing_files(files)}
    expected = Counter()
    for _, feed_id, name, body in files:
        header, records = parse_csv(body)
        for record in (
            records
            if name == "stop_times.txt" and feed_id not in rejected_feed_ids
            else []
        ):
            stop_time = {
                column: dict(zip(header, record)).get(column) or None
                for column in FEED_SCHEMAS["stop_times"]
            }
            sequence_match = re.fullmatch(
                "[0-9]{1,9}", stop_time["stop_sequence"] or ""
            )
            stop_time["stop_sequence"] = (
                int(sequence_match[0]) if sequence_match else None
            )
            expected[(feed_id, *stop_time.values())] += len(record) <= len(header)
    assert count_rows(feed_csv_ingest(spark, folder)) == expected


def test_load_is_idempotent_across_failures_and_reruns(spark, tmp_path, monkeypatch):
    stops_csv = "stop_lon,stop_id,stop_lat\n8.5,007,north\n1,2,3,4\n"
    first_delivery = delivery(1, stops=stops_csv)
    second_delivery = delivery(2, stops=stops_csv)
    store = FeedStore(spark, str(tmp_path))
    original_write = AppendedTable.write
    store.load(make_df(spark, "feed_files", first_delivery + second_delivery[2:]))

    def fail_on_loaded_feeds_write(table, batch_id, df):
        if table.path.endswith("loaded_feeds"):
            raise OSError("storage is gone")
        original_write(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendedTable, "write", fail_on_loaded_feeds_write)
        store.load(make_df(spark, "feed_files", first_delivery + second_delivery))
    assert store.read("stops").collect() == [(1, "007", None, None, 8.5)]

    store.load(make_df(spark, "feed_files", first_delivery + second_delivery))
    assert sorted(store.read("stops").collect()) == [
        (feed_id, "007", None, None, 8.5) for feed_id in (1, 2)
    ]
    assert sorted(store.read("overlong_records").collect()) == [
        (feed_id, "stops.txt", 2, "1,2,3,4") for feed_id in (1, 2)
    ]
    assert store.read("rejected_feeds").collect() == [
        (2, ["agency.txt", "calendar.txt"])
    ]
