"""Rebuild the star schema from a raw feed and register it for SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators.repairs import filter_unparseable_visits
from timepoint.operators.star import (
    build_route_dimension,
    build_star_schema,
    build_stop_dimension,
    timetable,
)
from timepoint.scratch import run_concurrently
from timepoint.sources.csv_files import write_export
from timepoint.sources.feeds import sort_by_line_number
from timepoint.sources.schemas import Feed
from timepoint.sources.warehouse import Warehouse, read_warehouse

TIMETABLE_VIEW = "timetable"


def export_stops(stops: DataFrame, folder: str) -> None:
    """Export the stop dimension in source file order, so readers can identify the last record for each stop."""
    write_export(build_stop_dimension(sort_by_line_number(stops)), folder, "dim_stops")


def export_routes(routes: DataFrame, folder: str) -> None:
    """Export the route dimension."""
    write_export(build_route_dimension(routes), folder, "dim_routes")


def build_warehouse(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    strict: bool = False,
    database: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the five warehouse tables and the stop and route exports; return the tables read back from storage.

    If ``strict``, a null or unparseable time aborts the build before anything is overwritten. If ``database`` is set,
    this build and all later builds are published under that name.
    """
    tables = build_star_schema(feed)
    if strict and (
        bad_row := filter_unparseable_visits(tables["fact_stop_times"]).first()
    ):
        raise ValueError(
            f"Trip {bad_row.trip_id!r} has an unreadable time: {bad_row.arrival_time!r} or {bad_row.departure_time!r}."
        )
    run_concurrently(
        spark,
        [
            lambda: Warehouse.write(spark, tables, folder, database),
            lambda: export_stops(feed["stops"], folder),
            lambda: export_routes(feed["routes"], folder),
        ],
    )
    return read_warehouse(spark, folder)


def open_timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Register the warehouse tables and the ``timetable`` temp view that joins them, and return the view."""
    read_warehouse(spark, folder)
    Warehouse.open(spark, folder).per_trip(timetable).createOrReplaceTempView(
        TIMETABLE_VIEW
    )
    return spark.table(TIMETABLE_VIEW)
