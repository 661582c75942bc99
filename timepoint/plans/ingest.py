"""Feed ingestion plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.comparison import compare_feeds
from timepoint.jobs.ingest import FeedStore
from timepoint.operators.deliveries import build_file_inventory
from timepoint.plans.dataset import Dataset
from timepoint.scratch import new_scratch_path


def feed_csv_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load complete feed deliveries into typed tables and return the stored ``stop_times`` table."""
    store = FeedStore(spark, output or new_scratch_path(spark, "feeds"))
    store.load(Dataset(spark, folder)["feed_files"])
    return store.read("stop_times")


def feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the present and missing files in each delivery, with their columns and record counts."""
    return build_file_inventory(Dataset(spark, folder)["feed_files"])


def feed_network_comparison(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load complete feed deliveries, write each one's risk ranking and stop graph, and compare their networks."""
    store = FeedStore(spark, output or new_scratch_path(spark, "feeds"))
    store.load(Dataset(spark, folder)["feed_files"])
    return compare_feeds(store, store.folder)
