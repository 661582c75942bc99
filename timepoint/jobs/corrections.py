"""Apply published corrections to the stored visits and stop graph.

Each update writes a new table version, so a failed update leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators import changes
from timepoint.operators.star import build_visit_facts
from timepoint.operators.stop_graph import (
    build_edges_from_histogram,
    hops,
    build_travel_histogram,
)
from timepoint.sources.batches import VersionedTable
from timepoint.sources.schemas import (
    CORRECTED_STOP_TIMES_SCHEMA,
    EXPORT_SCHEMAS,
    TRAVEL_HISTOGRAM_SCHEMA,
)


class VisitStore:
    """Versioned table of stop visits that tracks the latest correction applied to each."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._visits = VersionedTable(
            spark, f"{folder}/visits", CORRECTED_STOP_TIMES_SCHEMA
        )

    def load(self, stop_times: DataFrame) -> None:
        """Replace the stored visits with a full load of a published feed."""
        self._visits.write(changes.to_initial_states(stop_times))

    def merge(self, corrections: DataFrame) -> None:
        """Merge corrections into the stored visits, tolerating duplicate and out-of-order changes."""
        self._visits.write(changes.merge_changes(self._visits.read(), corrections))

    def read(self) -> DataFrame:
        return changes.get_active_visits(self._visits.read())


class GraphStore:
    """Versioned edge list, plus the base feed's travel time histogram for updating exact medians incrementally."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._histogram = VersionedTable(
            spark, f"{folder}/published_histogram", TRAVEL_HISTOGRAM_SCHEMA
        )
        self._edges = VersionedTable(
            spark, f"{folder}/edges", EXPORT_SCHEMAS["stop_graph_edges"]
        )

    def load(self, stop_times: DataFrame) -> None:
        """Rebuild the histogram and edges from a published feed."""
        self._histogram.write(
            build_travel_histogram(hops(build_visit_facts(stop_times)))
        )
        self._edges.write(build_edges_from_histogram(self._histogram.read()))

    def refresh(self, stop_times: DataFrame, corrections: DataFrame) -> DataFrame:
        """Update the edges from the loaded feed and all corrections since the load, and return the changed edges."""
        previous_edges = self.read()
        histogram_delta = changes.compute_correction_delta(stop_times, corrections)
        self._edges.write(
            build_edges_from_histogram(
                changes.merge_histograms(
                    self._histogram.read().unionByName(histogram_delta)
                )
            )
        )
        return changes.diff_edges(previous_edges, self.read())

    def read(self) -> DataFrame:
        return self._edges.read()
