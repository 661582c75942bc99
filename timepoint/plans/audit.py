"""Data quality queries for a raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.audit import audit_feed, validate_visits
from timepoint.operators import quality, repairs
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path
from timepoint.sources.feeds import read_feed

LINKED_TABLES = ("stop_times", "trips", "stops", "routes", "calendar", "shapes")


def feed_quality_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return a report of row counts, nulls, duplicates, orphan keys and coverage for all eight tables."""
    return audit_feed(spark, folder, output or new_scratch_path(spark, "audit"))


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed table's row count and column names."""
    return quality.compute_table_shapes(read_feed(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed column's position, data type and non-null count."""
    return quality.profile_columns(read_feed(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count for each feed column that contains nulls."""
    return quality.count_nulls(read_feed(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicate rows in each feed table, excluding first occurrences."""
    return quality.duplicate_rows(read_feed(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with duplicate primary keys in stops, routes, trips and stop visits, excluding first occurrences."""
    return quality.duplicate_keys(Dataset(spark, folder).tables(*quality.PRIMARY_KEYS))


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List each duplicate key and whether its rows are exact duplicates or conflicting versions."""
    return quality.find_duplicate_keys(
        Dataset(spark, folder).tables(*quality.PRIMARY_KEYS)
    )


def link_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct keys and orphan keys for each foreign key relationship in the feed."""
    return quality.check_referential_integrity(read_feed(spark, folder, LINKED_TABLES))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List foreign key values missing from their parent table, with the affected row count for each."""
    return quality.orphan_keys(Dataset(spark, folder).tables(*LINKED_TABLES))


def unused_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List stops, trips, routes, services and shapes that are defined but never referenced."""
    return quality.find_unused_keys(Dataset(spark, folder).tables(*LINKED_TABLES))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct route, stop and trip counts, total visits and average visits per trip."""
    return quality.coverage(Dataset(spark, folder).tables(*quality.PRIMARY_KEYS))


def stop_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bounding box of all stops to help detect coordinate outliers."""
    return quality.compute_bounding_box(Dataset(spark, folder)["stops"])


def unreadable_times(spark: SparkSession, folder: str) -> DataFrame:
    """List unparseable time values that would fail a strict build, with affected row and trip counts."""
    return repairs.summarize_unparseable_times(Dataset(spark, folder)["stop_times"])


def stop_times_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split stop visits into accepted and quarantine tables, and return quarantined rows with rejection reasons."""
    dataset = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "screening")
    return validate_visits(
        dataset["stop_times"], dataset["trips"], dataset["stops"], output
    ).quarantined


def trip_timing_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips with zero, negative or missing travel times, or negative dwell times."""
    return repairs.find_timing_faults(Dataset(spark, folder).fact)


def stop_time_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """The stop visits with blank and unreadable times filled in from their trip's timed stops."""
    return repairs.interpolate_times(Dataset(spark, folder).fact)
