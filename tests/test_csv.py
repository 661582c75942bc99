"""Tests that CSV files preserve text and that CSV feeds behave the same as Parquet feeds."""

import csv
import io
import math
import random
import shutil
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, count_rows
from tests.feeds import make_df
from timepoint.jobs.audit import audit_feed
from timepoint.jobs.warehouse import export_stops
from timepoint.operators import quality, star
from timepoint.plans.coverage import stop_locations
from timepoint.sources import csv_records
from timepoint.sources.csv_files import read_export
from timepoint.sources.feeds import read_feed, write_feed
from timepoint.sources.schemas import FEED_SCHEMAS


def test_export_round_trips_special_characters(spark, tmp_path):
    # Synthetic names: random combinations of all the characters that CSV treats specially.
    rng = random.Random(2)
    fragments = [
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "\ufeff",
        "é",
        "🚌",
        "007",
    ]
    texts = [
        *fragments,
        "x" * 5000,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(800)),
    ]
    rows = [
        (a, b, rng.uniform(-500, 500), 1e-300) for a, b in zip(texts, reversed(texts))
    ]
    rows += [(None, None, None, None), ("a", None, math.inf, -math.inf)]
    export_stops(make_df(spark, "stops", [(1, "stale")]), str(tmp_path))
    export_stops(
        make_df(spark, "stops", [(n, *row) for n, row in enumerate([*rows, ("", "")])]),
        str(tmp_path),
    )
    assert count_rows(read_export(spark, str(tmp_path), "dim_stops")) == Counter(
        [*rows, (None,) * 4]
    )


def test_multi_file_export_preserves_line_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    line_numbers = random.Random(3).sample(range(1, 201), 200)
    export_stops(
        make_df(
            spark, "stops", [(line_no * 3, str(line_no)) for line_no in line_numbers]
        ),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("dim_stops.csv/*.csv"))) > 1
    exported_df = read_export(spark, str(tmp_path), "dim_stops", line_numbers=True)
    assert count_rows(exported_df, "line_no", "stop_id") == Counter(
        (line_no, str(line_no)) for line_no in line_numbers
    )


def test_feed_round_trips_through_csv(spark, messy_town, tmp_path):
    original_feed = read_feed(spark, messy_town)
    write_feed(spark, original_feed, str(tmp_path))
    for name, df in read_feed(spark, str(tmp_path)).items():
        assert_same_rows(df.drop("line_no"), original_feed[name].drop("line_no"))
    assert_same_rows(
        stop_locations(spark, str(tmp_path)), stop_locations(spark, messy_town)
    )


@pytest.fixture(scope="module")
def handwritten(tmp_path_factory):
    """Write a synthetic feed with a BOM, CRLF endings, reordered, unknown and missing columns, and an empty file."""
    feed_dir = tmp_path_factory.mktemp("handwritten")
    files = {name: ",".join(columns) + "\n" for name, columns in FEED_SCHEMAS.items()}
    files["stops"] = (
        '\ufeffstop_name,zone.id,stop_id,stop_lat\r\n"The ""Old"" Mill,\nEast",,007,1.5\r\nNA,z,7,x\r\n'
    )
    files["trips"] = "\ufeffroute_id,trip_id\nr,t\n"
    files["feed_info"] = ""
    for name, text in files.items():
        (feed_dir / f"{name}.txt").write_bytes(text.encode())
    return str(feed_dir)


def test_columns_are_resolved_by_name(spark, handwritten):
    feed = read_feed(spark, handwritten, ["stops", "trips"])
    assert set(
        count_rows(feed["stops"], "line_no", "stop_id", "stop_name", "stop_lat")
    ) == {
        (1, "007", 'The "Old" Mill,\nEast', 1.5),
        (2, "7", "NA", None),
    }
    assert star.build_trip_dimension(feed["trips"]).collect() == [
        ("t", "r", None, None, None, None)
    ]


def test_custom_null_values_are_read_as_null(spark, handwritten):
    stops_df = read_feed(spark, handwritten, ["stops"], null_words=["NA"])["stops"]
    assert stops_df.filter("stop_name IS NULL").first().stop_id == "7"


def test_audit_includes_unknown_columns_and_skips_missing_shape_id(spark, handwritten):
    findings = {
        row[:3]: row.result
        for row in quality.quality_report(read_feed(spark, handwritten)).collect()
    }
    assert (
        findings["nulls", "stops", "zone.id"]
        == findings["orphan_keys", "trips", "route_id"]
        == 1
    )
    assert (
        findings["rows", "feed_info", ""]
        == findings["duplicate_rows", "feed_info", ""]
        == 0
    )
    assert not [finding for finding in findings if finding[2] == "shape_id"]


def test_records_with_extra_fields_or_unclosed_quotes_are_rejected_not_truncated(
    spark, handwritten, tmp_path
):
    feed_dir = shutil.copytree(handwritten, tmp_path / "feed")
    # Synthetic records, two of which are deliberately malformed.
    records = [
        "stop_id,stop_name,stop_lat,stop_lon",
        "1,Main St, North,18.5,73.8",
        "2,Short,NaN",
        '3,"Open,1,2',
    ]
    (feed_dir / "stops.txt").write_text("\n".join(records))
    assert read_feed(spark, str(feed_dir), ["stops"])["stops"].drop(
        "stop_lat"
    ).collect() == [("2", "Short", None, 1)]
    findings = {
        row[:3]: row.result
        for row in audit_feed(spark, str(feed_dir), str(tmp_path)).collect()
    }
    assert (
        findings["rejected_records", "stops", ""],
        findings["nulls", "stops", "stop_lat"],
    ) == (2, 1)
    rejected_rows = spark.read.parquet(str(tmp_path / "rejected_records")).collect()
    assert sorted(rejected_rows) == [("stops", 1, records[1]), ("stops", 3, records[3])]


def test_unescaped_quotes_and_multiline_fields_are_read_in_parallel(
    spark, configure, tmp_path, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    configure("spark.sql.files.openCostInBytes", 1)
    rng = random.Random(4)
    original_pin = csv_records.pin
    pinned_dfs = []
    fields = [
        '5" gate',
        "plain",
        "",
        '"a,b"',
        '"\n"',
        '"x\r\n\n""y"",\nz"',
        '"\n,""\n"',
        '"' + "long\n" * 90 + '"',
    ]
    records = (
        ",".join([str(n), *rng.choices(fields, [9] * 7 + [1], k=2)]) for n in range(150)
    )
    text = "id,a,b\r\n" + "".join(
        record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records
    )
    (tmp_path / "wrapped.txt").write_bytes(text.encode())
    (tmp_path / "stray.txt").write_text("id,name\n" + '1,5" gate\n' * 100)

    monkeypatch.setattr(
        csv_records,
        "pin",
        lambda df: pinned_dfs.append(original_pin(df)) or pinned_dfs[-1],
    )
    valid_df, rejected_df = csv_records.read_published_csv(
        spark, str(tmp_path / "wrapped.txt"), line_numbers=True
    )
    expected_rows = list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
    assert count_rows(valid_df) == Counter(
        (*(field or None for field in row), n) for n, row in enumerate(expected_rows, 1)
    )
    assert rejected_df is None and pinned_dfs[-1].count() > 10

    unescaped_quotes_df = csv_records.read_published_csv(
        spark, str(tmp_path / "stray.txt")
    ).rows
    assert count_rows(unescaped_quotes_df) == {("1", '5" gate'): 100}
    assert len(count_rows(unescaped_quotes_df.selectExpr("spark_partition_id()"))) > 3


def test_read_feed_raises_on_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="agency.txt"):
        read_feed(spark, str(tmp_path))
