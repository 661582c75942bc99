"""Schemas for every table that the library reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]
Feed = Mapping[str, DataFrame]

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# The eight files of a GTFS feed.
FEED_SCHEMAS: dict[str, Schema] = {
    "agency": {
        "agency_id": "string",
        "agency_name": "string",
        "agency_url": "string",
        "agency_timezone": "string",
        "agency_phone": "string",
        "agency_email": "string",
    },
    "calendar": {
        "service_id": "string",
        **dict.fromkeys(WEEKDAYS, "int"),
        "start_date": "string",
        "end_date": "string",
    },
    "feed_info": {
        "feed_publisher_name": "string",
        "feed_publisher_url": "string",
        "feed_lang": "string",
        "feed_start_date": "string",
        "feed_end_date": "string",
        "feed_contact_url": "string",
    },
    "routes": {
        "route_id": "string",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
    },
    "stops": {
        "stop_id": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
    },
    "trips": {
        "trip_id": "string",
        "route_id": "string",
        "service_id": "string",
        "trip_headsign": "string",
        "direction_id": "int",
        "shape_id": "string",
    },
    "stop_times": {
        "trip_id": "string",
        "stop_id": "string",
        "stop_sequence": "int",
        "arrival_time": "string",
        "departure_time": "string",
    },
    "shapes": {
        "shape_id": "string",
        "shape_pt_lat": "double",
        "shape_pt_lon": "double",
        "shape_pt_sequence": "int",
    },
}

# The stop_times columns and the table's expected unique key.
STOP_TIME_COLUMNS = list(FEED_SCHEMAS["stop_times"])
STOP_TIME_KEY = ["trip_id", "stop_sequence"]

# Input tables as stored in Parquet. Stops include their source line number so deduplication keeps the last record.
TABLE_SCHEMAS: dict[str, Schema] = {
    **FEED_SCHEMAS,
    "stops": {"line_no": "bigint", **FEED_SCHEMAS["stops"]},
    "feed_files": {
        "file_id": "bigint",
        "feed_id": "bigint",
        "file_name": "string",
        "body": "string",
    },
    "eta_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "origin_stop_id": "string",
        "dest_stop_id": "string",
        "origin_name": "string",
        "dest_name": "string",
    },
    "stop_time_changes": {
        "change_id": "bigint",
        "published_at": "timestamp_ntz",
        "change_type": "string",
        "trip_id": "string",
        "stop_sequence": "int",
        "stop_id": "string",
        "arrival_time": "string",
        "departure_time": "string",
    },
    "trip_loads": {
        "count_id": "bigint",
        "service_date": "date",
        "trip_id": "string",
        "max_load": "int",
        "capacity": "int",
    },
}

# The star schema: four dimensions and one fact table.
WAREHOUSE_SCHEMAS: dict[str, Schema] = {
    "dim_stops": {
        "stop_id": "string",
        "stop_name": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "dim_routes": {
        "route_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type_desc": "string",
    },
    "dim_calendar": FEED_SCHEMAS["calendar"],
    "dim_trips": FEED_SCHEMAS["trips"],
    "fact_stop_times": {
        **FEED_SCHEMAS["stop_times"],
        "arrival_sec": "bigint",
        "departure_sec": "bigint",
        "hour_of_day": "int",
    },
}

# CSV exports consumed by dashboards.
EXPORT_SCHEMAS: dict[str, Schema] = {
    "dim_stops": WAREHOUSE_SCHEMAS["dim_stops"],
    "dim_routes": WAREHOUSE_SCHEMAS["dim_routes"],
    "route_crowding_risk": {
        "route_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "avg_headway_min": "double",
        "headway_std": "double",
        "peak_trip_count": "bigint",
        "stops_served": "bigint",
        "headway_score": "double",
        "variability_score": "double",
        "crowding_risk_score": "double",
        "risk_rank": "bigint",
    },
    "stop_graph_edges": {"source": "string", "target": "string", "weight": "double"},
    "stop_graph_nodes": WAREHOUSE_SCHEMAS["dim_stops"],
}

# Stop times with their latest applied correction, and the travel time histogram used for median edge weights.
CORRECTED_STOP_TIMES_SCHEMA: Schema = {
    **FEED_SCHEMAS["stop_times"],
    "change_id": "bigint",
    "published_at": "timestamp_ntz",
    "deleted": "boolean",
}
TRAVEL_HISTOGRAM_SCHEMA: Schema = {
    "source": "string",
    "target": "string",
    "travel_sec": "bigint",
    "count": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns by name. Missing columns and values that fail to cast become null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).select(), schema)
