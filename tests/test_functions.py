import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tests.feeds import make_df
from timepoint.functions import geo, labels, times
from timepoint.operators.star import build_visit_facts


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"value {data_type}", [(v,) for v in values])
        .select(expression)
        .collect()
    ]


def test_parse_service_time_requires_three_digit_groups_and_does_not_wrap(spark):
    valid_times = {
        "25:10:00": 90600,
        "7:05:00": 25500,
        "07:75:00": 29700,
        " 7 : 5 :1 ": 25501,
    }
    valid_times["999999999:0:0"] = 999999999 * 3600
    invalid_times = [
        None,
        "",
        "07:05",
        "8.15.00",
        "1:2:3:4",
        "-1:00:00",
        "+1:00:00",
        "7:00:00\n",
        "\t7:00:00",
    ]
    invalid_times += ["\u0667:00:00", "1234567890:0:0", "7 7:0:0", "::"]
    cases = {**valid_times, **dict.fromkeys(invalid_times)}
    assert evaluate_expression(
        spark, "string", cases, times.parse_service_time("value")
    ) == list(cases.values())


@pytest.mark.parametrize("time", [None, "tbc"])
def test_build_visit_facts_raises_on_invalid_time_in_strict_mode(spark, time):
    with pytest.raises(SparkRuntimeException, match="Unreadable departure_time"):
        build_visit_facts(
            make_df(spark, "stop_times", [("t", "s", 1, "07:00:00", time)]), strict=True
        ).collect()


def test_hour_of_day_wraps_at_midnight(spark):
    assert evaluate_expression(
        spark, "bigint", [0, 3599, 86399, 90600, None], times.hour_of_day("value")
    ) == [0, 0, 23, 1, None]


def test_peak_window_id_is_unique_per_peak_and_day(spark):
    hours = [7, 9.99, 10, 17, 31.5]
    assert evaluate_expression(
        spark, "bigint", [int(h * 3600) for h in hours], times.peak_window_id("value")
    ) == [0, 0, None, 1, 2]


def test_service_date_is_null_for_invalid_dates(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(["20250229", "2025031", " 20250301", "00000101", None]),
    }
    assert evaluate_expression(
        spark, "string", cases, times.service_date("value")
    ) == list(cases.values())


def test_path_preview_adds_ellipsis_only_when_truncated(spark):
    paths_df = spark.sql(
        "SELECT split(text, '') AS names FROM VALUES 'abcde', 'abcdef', NULL AS paths(text)"
    )
    previews = [
        row[0] for row in paths_df.select(labels.path_preview("names")).collect()
    ]
    assert previews == ["a -> b -> c -> d -> e", "a -> b -> c -> d -> e ...", None]


def test_coordinates_are_valid_when_in_range_and_not_both_zero(spark):
    cases = {
        (90, -180): True,
        (0, 1): True,
        (0, 0): False,
        (91, 0): False,
        (None, 1): False,
        (math.nan, 1): False,
    }
    result_df = make_df(spark, "lat double, lon double", list(cases)).select(
        geo.has_valid_coordinates("lat", "lon")
    )
    assert [row[0] for row in result_df.collect()] == list(cases.values())


def test_distance_handles_antipodal_points_and_null_coordinates(spark):
    points_df = make_df(
        spark,
        "a double, b double, c double, d double",
        [(1, 2, 1, 2), (8, 20, -8, -160), (1, 2)],
    )
    distances = [row[0] for row in points_df.select(geo.distance_m(*"abcd")).collect()]
    assert distances == [0, pytest.approx(math.pi * geo.EARTH_RADIUS_M), None]
