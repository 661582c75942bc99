"""Expressions for service times: ``H:M:S`` since the start of the service day. Overnight trips can exceed hour 24."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Peaks = Sequence[tuple[int, int]]

# Morning and evening peak windows as half-open [start, end) hour ranges.
PEAKS: Peaks = ((7, 10), (17, 20))

# Three groups of ASCII digits, with spaces allowed around each. There is no range check.
SERVICE_TIME_PATTERN = r"\A *[0-9]{1,9} *: *[0-9]{1,9} *: *[0-9]{1,9} *\z"

# Eight ASCII digits, YYYYMMDD. Year 0000 is not a valid calendar year.
SERVICE_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def is_valid_service_time(time_col: str) -> Column:
    """Return whether a column holds a valid service time; false for null."""
    return F.coalesce(F.col(time_col).rlike(SERVICE_TIME_PATTERN), F.lit(False))


def parse_service_time(time_col: str, strict: bool = False) -> Column:
    """Parse a service time into seconds without wrapping at midnight: ``25:10:00`` becomes 90600.

    Null or malformed values return null, or fail the job if ``strict`` is set.
    """
    hours = F.substring_index(time_col, ":", 1).cast("bigint")
    minutes = F.substring_index(F.substring_index(time_col, ":", 2), ":", -1).cast(
        "bigint"
    )
    seconds = F.substring_index(time_col, ":", -1).cast("bigint")
    # The sum is never null. coalesce tells the optimizer so, letting IS NOT NULL filters evaluate only the regex.
    total_seconds = F.when(
        F.col(time_col).rlike(SERVICE_TIME_PATTERN),
        F.coalesce(hours * SECONDS_PER_HOUR + minutes * 60 + seconds, F.lit(0)),
    )
    return (
        total_seconds.otherwise(
            F.raise_error(F.format_string(f"Unreadable {time_col}: %s", time_col))
        )
        if strict
        else total_seconds
    )


def format_service_time(seconds_col: str) -> Column:
    """Format service seconds as ``HH:MM:SS``. Only supports times below 100 hours."""
    parts = (
        f"{seconds_col} div {SECONDS_PER_HOUR}",
        f"{seconds_col} div 60 % 60",
        f"{seconds_col} % 60",
    )
    return F.expr(" || ':' || ".join(f"lpad(string({part}), 2, '0')" for part in parts))


def hour_of_day(seconds_col: str) -> Column:
    """Return the hour of day, 0 to 23, for a time in service seconds."""
    return (F.col(seconds_col) % SECONDS_PER_DAY / SECONDS_PER_HOUR).cast("int")


def is_peak_hour(hour: Column, peaks: Peaks = PEAKS) -> Column:
    """Return whether an hour of day is in a peak window. Uses an IN list to allow Parquet predicate pushdown."""
    return hour.isin(
        [peak_hour for start, end in peaks for peak_hour in range(start, end)]
    )


def peak_window_id(seconds_col: str, peaks: Peaks = PEAKS) -> Column:
    """Return a unique ID for each day and peak window, or null for off-peak times."""
    hour = hour_of_day(seconds_col)
    peak_index = F.coalesce(
        *(F.when(is_peak_hour(hour, [peak]), index) for index, peak in enumerate(peaks))
    )
    return F.floor(F.col(seconds_col) / SECONDS_PER_DAY) * len(peaks) + peak_index


def second_of_day(timestamp_col: str) -> Column:
    """Return a timestamp's time of day in whole seconds."""
    return (
        F.hour(timestamp_col) * SECONDS_PER_HOUR
        + F.minute(timestamp_col) * 60
        + F.second(timestamp_col)
    ).cast("bigint")


def service_date(date_col: str) -> Column:
    """Parse a ``YYYYMMDD`` column as a date, returning null for invalid dates."""
    return F.when(
        F.col(date_col).rlike(SERVICE_DATE_PATTERN), F.try_to_date(date_col, "yyyyMMdd")
    )
