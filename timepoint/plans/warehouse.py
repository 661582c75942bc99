"""Query plans for the star schema, its CSV exports and the refresh job that produces them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs import dashboard
from timepoint.jobs.refresh import Refresh
from timepoint.jobs.warehouse import (
    build_warehouse,
    export_routes,
    export_stops,
    open_timetable,
)
from timepoint.operators import star
from timepoint.operators.service import summarize_trips
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path, run_concurrently
from timepoint.sources.csv_files import read_export, write_export
from timepoint.sources.feeds import read_feed
from timepoint.sources.warehouse import Warehouse


def star_schema_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and return each table's row count, column names and null count."""
    feed = read_feed(spark, folder, star.SOURCE_TABLES)
    return star.summarize_table_contents(
        build_warehouse(spark, feed, output or new_scratch_path(spark, "warehouse"))
    )


def fact_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stop times fact table, including times in seconds and the arrival hour."""
    return Dataset(spark, folder).fact


def dim_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip dimension with each trip's route, service, headsign, direction and shape."""
    return star.build_trip_dimension(Dataset(spark, folder)["trips"])


def export_dim_stops(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the stop dimension to CSV and read it back."""
    export_dir = output or new_scratch_path(spark, "exports")
    export_stops(Dataset(spark, folder)["stops"], export_dir)
    return read_export(spark, export_dir, "dim_stops")


def export_dim_routes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the route dimension, including route type labels, to CSV and read it back."""
    export_dir = output or new_scratch_path(spark, "exports")
    export_routes(Dataset(spark, folder)["routes"], export_dir)
    return read_export(spark, export_dir, "dim_routes")


def count_routes_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count routes by type, in descending order of count."""
    return star.route_types(
        star.build_route_dimension(Dataset(spark, folder)["routes"])
    )


def star_timetable_view(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse and return the SQL view that joins its fact table to the four dimensions."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    Warehouse.write(
        spark,
        star.build_star_schema(Dataset(spark, folder).tables(*star.SOURCE_TABLES)),
        warehouse_dir,
    )
    return open_timetable(spark, warehouse_dir)


def trip_summary_from_keyed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write stop times and trips bucketed by trip ID, then summarize each trip from the bucketed tables."""
    dataset = Dataset(spark, folder)
    trip_tables = {
        "fact_stop_times": dataset.fact,
        "dim_trips": star.build_trip_dimension(dataset["trips"]),
    }
    warehouse = Warehouse.write(
        spark, trip_tables, new_scratch_path(spark, "warehouse")
    )
    return warehouse.per_trip(
        lambda tables: summarize_trips(tables["fact_stop_times"], tables["dim_trips"])
    )


def warehouse_sql_access(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the warehouse to a new database and describe its tables from a separate Spark session."""
    database = f"timetable_{uuid4().hex[:12]}"
    tables = star.build_star_schema(read_feed(spark, folder, star.SOURCE_TABLES))
    Warehouse.write(
        spark, tables, output or new_scratch_path(spark, "warehouse"), database
    )
    reader_session = spark.newSession()
    table_names = [table.name for table in reader_session.catalog.listTables(database)]
    return star.summarize_table_schemas(
        {name: reader_session.table(f"{database}.{name}") for name in table_names}
    )


def build_dashboard_risk_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the risk ranking and build the dashboard's table of highest-risk routes using only that export."""
    export_dir = output or new_scratch_path(spark, "exports")
    write_export(Dataset(spark, folder).risk, export_dir, "route_crowding_risk")
    aliases = ("avg_wait_min", "wait_variability", "peak_trips", "risk_score")
    return dashboard.risk_table(spark, export_dir).withColumnsRenamed(
        dict(zip(dashboard.COLUMN_LABELS.values(), aliases))
    )


def build_dashboard_map_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the stops and return the dashboard's map coordinates and stop count using only that export."""
    export_dir = output or new_scratch_path(spark, "exports")
    export_stops(Dataset(spark, folder)["stops"], export_dir)
    return dashboard.read_stop_coordinates(spark, export_dir)


def compute_dashboard_metrics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the four CSV exports and compute the dashboard metrics using only those exports."""
    dataset = Dataset(spark, folder)
    export_dir = output or new_scratch_path(spark, "exports")
    run_concurrently(
        spark,
        [
            lambda: export_stops(dataset["stops"], export_dir),
            lambda: export_routes(dataset["routes"], export_dir),
            lambda: write_export(dataset.risk, export_dir, "route_crowding_risk"),
            lambda: write_export(dataset.edges, export_dir, "stop_graph_edges"),
        ],
    )
    return dashboard.figures(spark, export_dir)


def full_refresh_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh through the warehouse stage, resume from saved progress and return every stage's row counts."""
    output = new_scratch_path(spark, "refresh")
    Refresh(spark, folder, output).run(["audit", "warehouse"])
    resumed_refresh = Refresh(spark, folder, output)
    resumed_refresh.run()
    return resumed_refresh.row_counts()
