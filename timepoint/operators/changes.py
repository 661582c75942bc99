"""Change data capture for stop visits. The latest change per visit wins, so merges are idempotent and order-independent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.operators.relational import union_all, with_bloom_filter_flag
from timepoint.operators.star import build_visit_facts
from timepoint.operators.stop_graph import EDGE_KEYS, hops, build_travel_histogram
from timepoint.scratch import pin, materialize_with_metrics
from timepoint.sources.schemas import STOP_TIME_COLUMNS, STOP_TIME_KEY

VALUE_COLUMNS = [column for column in STOP_TIME_COLUMNS if column not in STOP_TIME_KEY]


def normalise_changes(changes: DataFrame) -> DataFrame:
    """Convert upserts and deletes to full visit states. Value columns are null in ``deleted`` rows."""
    valid_changes = changes.filter("change_type IN ('upsert', 'delete')")
    value_exprs = (
        f"if(change_type = 'upsert', {column}, NULL) AS {column}"
        for column in VALUE_COLUMNS
    )
    return valid_changes.selectExpr(
        *STOP_TIME_KEY,
        "published_at",
        "change_id",
        "change_type = 'delete' AS deleted",
        *value_exprs,
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each visit's latest published state, breaking ties by highest ``change_id``. Supports streaming input."""
    state = F.struct("published_at", "change_id", "deleted", *VALUE_COLUMNS)
    return (
        states.groupBy(*STOP_TIME_KEY)
        .agg(F.max(state).alias("state"))
        .select(*STOP_TIME_KEY, "state.*")
    )


def to_initial_states(stop_times: DataFrame) -> DataFrame:
    """Convert published visits to the schema that ``merge_changes`` accepts and returns."""
    return stop_times.selectExpr(
        *STOP_TIME_COLUMNS,
        "bigint(NULL) AS change_id",
        "CAST(NULL AS timestamp_ntz) AS published_at",
        "false AS deleted",
    )


def merge_changes(visits: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all rows of each changed visit with its latest state.

    Deleted visits are kept as tombstones, so an older upsert in a later merge can't restore them. A Bloom filter
    limits the join's shuffle to the visits of trips that may have changed.
    """
    latest_states = pin(
        get_latest_states(
            normalise_changes(changes).unionByName(
                visits.filter("change_id IS NOT NULL")
            )
        )
    )
    base_visits = with_bloom_filter_flag(
        visits.filter("change_id IS NULL"), latest_states, ["trip_id"]
    )
    unchanged_dfs = base_visits.filter("NOT suspect"), base_visits.filter(
        "suspect"
    ).join(latest_states, STOP_TIME_KEY, "left_anti")
    return union_all(
        df.select(*visits.columns) for df in (*unchanged_dfs, latest_states)
    )


def get_active_visits(visits: DataFrame) -> DataFrame:
    """Return the non-deleted visits, each with the ``change_id`` that last updated it."""
    return visits.filter("NOT deleted").select(*STOP_TIME_COLUMNS, "change_id")


def apply_changes(stop_times: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the published visits and return the active rows."""
    return get_active_visits(merge_changes(to_initial_states(stop_times), changes))


def filter_to_matching_trips(visits: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the visits whose trip occurs in ``reference_df``. A range filter on ``trip_id`` enables file skipping."""
    trip_ids, bounds = materialize_with_metrics(
        reference_df.select("trip_id").distinct(),
        first=F.min("trip_id"),
        last=F.max("trip_id"),
    )
    return visits.filter(
        F.col("trip_id").between(bounds["first"], bounds["last"])
    ).join(trip_ids, "trip_id", "left_semi")


def merge_histograms(histograms: DataFrame) -> DataFrame:
    """Sum histograms and deltas, dropping travel times whose net count is zero."""
    return (
        histograms.groupBy(*EDGE_KEYS, "travel_sec")
        .agg(F.sum("count").alias("count"))
        .filter("count != 0")
    )


def compute_histogram_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the travel-time histogram delta from ``before`` to ``after``. Both must hold facts for complete trips."""
    retractions = build_travel_histogram(hops(before)).withColumn(
        "count", -F.col("count")
    )
    return merge_histograms(
        build_travel_histogram(hops(after)).unionByName(retractions)
    )


def compute_correction_delta(stop_times: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the travel-time histogram delta caused by the changes, recomputing hops only for affected trips."""
    affected_visits = pin(filter_to_matching_trips(stop_times, changes))
    return compute_histogram_delta(
        build_visit_facts(affected_visits),
        build_visit_facts(apply_changes(affected_visits, changes)),
    )


def diff_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the edges that were added, removed or retimed between two edge lists."""
    before = old.selectExpr(*EDGE_KEYS, "weight AS old_weight")
    after = new.selectExpr(*EDGE_KEYS, "weight AS new_weight")
    changed_edges = before.join(after, EDGE_KEYS, "full").filter(
        "NOT old_weight <=> new_weight"
    )
    status = (
        F.when(F.isnull("old_weight"), "added")
        .when(F.isnull("new_weight"), "removed")
        .otherwise("retimed")
    )
    return changed_edges.select(
        *EDGE_KEYS, status.alias("status"), "old_weight", "new_weight"
    )
