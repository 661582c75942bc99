"""Build the star schema, one row per source row. Duplicates, nulls and orphan keys are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.labels import route_type_label
from timepoint.functions.times import hour_of_day, parse_service_time
from timepoint.operators.relational import union_all
from timepoint.sources.schemas import FEED_SCHEMAS, WAREHOUSE_SCHEMAS, conform_to_schema

SOURCE_TABLES = ("stops", "routes", "calendar", "trips", "stop_times")


def build_stop_dimension(stops: DataFrame) -> DataFrame:
    """Build the stop dimension with each row's ID, name, ``latitude`` and ``longitude``."""
    return conform_to_schema(stops, FEED_SCHEMAS["stops"]).toDF(
        *WAREHOUSE_SCHEMAS["dim_stops"]
    )


def build_route_dimension(routes: DataFrame) -> DataFrame:
    """Build the route dimension with each row's ID, names and route type label."""
    labelled_routes = conform_to_schema(routes, FEED_SCHEMAS["routes"]).withColumn(
        "route_type_desc", route_type_label("route_type")
    )
    return labelled_routes.select(*WAREHOUSE_SCHEMAS["dim_routes"])


def build_calendar_dimension(calendar: DataFrame) -> DataFrame:
    """Build the calendar dimension from the source values, keeping dates as strings."""
    return conform_to_schema(calendar, WAREHOUSE_SCHEMAS["dim_calendar"])


def build_trip_dimension(trips: DataFrame) -> DataFrame:
    """Build the trip dimension, filling missing optional columns such as ``shape_id`` with nulls."""
    return conform_to_schema(trips, WAREHOUSE_SCHEMAS["dim_trips"])


def build_visit_facts(stop_times: DataFrame, strict: bool = False) -> DataFrame:
    """Build the stop visit fact table, adding times in seconds and the arrival hour. Supports streaming input.

    A null or unparseable time produces null seconds, or fails the job if ``strict`` is set.
    """
    time_columns = {
        "arrival_sec": parse_service_time("arrival_time", strict),
        "departure_sec": parse_service_time("departure_time", strict),
    }
    parsed_visits = conform_to_schema(
        stop_times, FEED_SCHEMAS["stop_times"]
    ).withColumns(time_columns)
    return parsed_visits.withColumn("hour_of_day", hour_of_day("arrival_sec"))


def build_star_schema(feed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four dimensions and the fact table from the feed's ``SOURCE_TABLES``, keyed by table name."""
    return {
        "dim_stops": build_stop_dimension(feed["stops"]),
        "dim_routes": build_route_dimension(feed["routes"]),
        "dim_calendar": build_calendar_dimension(feed["calendar"]),
        "dim_trips": build_trip_dimension(feed["trips"]),
        "fact_stop_times": build_visit_facts(feed["stop_times"]),
    }


def timetable(star: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the fact table to all four dimensions, leaving null attributes where there is no match.

    Trips are joined to routes first, so the much larger fact table is shuffled only for the join to stops. The small
    calendar is joined last, so its date columns and duplicate rows don't add to that shuffle.
    """
    trips = star["dim_trips"].join(star["dim_routes"], "route_id", "left")
    visits = (
        star["fact_stop_times"]
        .join(trips, "trip_id", "left")
        .join(star["dim_stops"], "stop_id", "left")
    )
    visits = visits.join(star["dim_calendar"], "service_id", "left")
    visit_columns = (
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_sec",
        "departure_sec",
        "stop_name",
    )
    trip_columns = ("route_id", "service_id", "trip_headsign", "direction_id")
    return visits.select(
        *visit_columns,
        *trip_columns,
        "route_short_name",
        "route_type_desc",
        "start_date",
        "end_date",
    )


def summarize_table_contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, column names and total null count."""
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(table.columns).alias("column_names"),
            F.expr(
                " + ".join(f"count_if({column} IS NULL)" for column in table.columns)
            ).alias("null_cells"),
        )
        for name, table in tables.items()
    )


def summarize_table_schemas(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's column names and types, row count, and distinct ID count in its first column."""
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.lit(table.columns).alias("column_names"),
            F.lit([dtype for _, dtype in table.dtypes]).alias("column_types"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.columns[0]).alias("distinct_ids"),
        )
        for name, table in tables.items()
    )


def route_types(dim_routes: DataFrame) -> DataFrame:
    """Count routes by type, most frequent first."""
    counts = dim_routes.groupBy("route_type_desc").agg(
        F.count("*").alias("route_count")
    )
    return counts.orderBy(F.desc("route_count"), "route_type_desc")
