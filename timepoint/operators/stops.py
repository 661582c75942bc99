"""Stop name and location lookups. Duplicate IDs or names resolve to the last record in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.functions.geo import has_valid_coordinates
from timepoint.operators.ordering import with_row_number
from timepoint.operators.relational import filled
from timepoint.operators.skew import prepare_skew_lookup


def get_current_stops(stops: DataFrame) -> DataFrame:
    """Return the latest name and coordinates per stop ID, with a ``located`` flag for valid coordinates."""
    source_columns = {"stop_name": "stop_name", "lat": "stop_lat", "lon": "stop_lon"}
    latest_values = (
        F.max_by(column, "line_no").alias(name)
        for name, column in source_columns.items()
    )
    return (
        filled(stops, "stop_id")
        .groupBy("stop_id")
        .agg(*latest_values)
        .withColumn("located", has_valid_coordinates("lat", "lon"))
    )


def get_located_stops(stops: DataFrame) -> DataFrame:
    """Return ``stop_id``, ``lat`` and ``lon`` for stops with valid coordinates."""
    return get_current_stops(stops).filter("located").select("stop_id", "lat", "lon")


def get_names_by_id(stops: DataFrame) -> DataFrame:
    """Return the latest name for each stop ID."""
    return (
        filled(stops, "stop_id")
        .groupBy("stop_id")
        .agg(F.max_by("stop_name", "line_no").alias("stop_name"))
    )


def get_ids_by_name(stops: DataFrame) -> DataFrame:
    """Return the latest stop ID for each name and the number of distinct stops sharing that name."""
    return (
        filled(stops, "stop_name")
        .groupBy("stop_name")
        .agg(
            F.max_by("stop_id", "line_no").alias("stop_id"),
            F.count_distinct("stop_id").alias("stop_count"),
        )
    )


def build_name_directory(stops: DataFrame) -> DataFrame:
    """Build the stop name lookup, with each name's ``position`` in code-point order."""
    numbered_names = with_row_number(get_ids_by_name(stops), ["stop_name"], "position")
    return numbered_names.select("stop_name", "position", "stop_id", "stop_count")


def with_resolved_names(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``origin_id`` and ``dest_id`` for ``origin_name`` and ``dest_name``; null for unknown names."""
    id_lookup = prepare_skew_lookup(
        get_ids_by_name(stops).select("stop_name", "stop_id")
    )
    resolved_requests = requests
    for endpoint in ("origin", "dest"):
        resolved_requests = resolved_requests.join(
            id_lookup.toDF(f"{endpoint}_name", f"{endpoint}_id"),
            f"{endpoint}_name",
            "left",
        )
    return resolved_requests.select(*requests.columns, "origin_id", "dest_id")


def with_stop_names(df: DataFrame, stops: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``<prefix>stop_name`` by looking up ``<prefix>stop_id``, falling back to the ID if there is no name."""
    id_column = f"{prefix}stop_id"
    name_column = f"{prefix}stop_name"
    joined_df = df.join(
        prepare_skew_lookup(get_names_by_id(stops)).toDF(id_column, name_column),
        id_column,
        "left",
    )
    return joined_df.withColumn(name_column, F.coalesce(name_column, id_column))


def find_busiest_stop(stop_times: DataFrame) -> str | None:
    """Return the most visited stop ID, breaking ties by smallest ID, or None if no visit has a stop ID."""
    visit_counts = filled(stop_times, "stop_id").groupBy("stop_id").count()
    busiest_stop = visit_counts.orderBy(F.desc("count"), "stop_id").first()
    return busiest_stop.stop_id if busiest_stop else None
