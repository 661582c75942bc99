"""The library's Spark configuration settings and a session builder with defaults tuned for its jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this may be split across tasks before sorting.
ROWS_PER_GROUP = Setting("spark.timepoint.groupRows", 250_000)

# Target rows per task for operations that hold an entire partition in memory.
TASK_ROWS = Setting("spark.timepoint.taskRows", 500_000)

# A connected component with more edges than this is searched with iterative joins, never in a single task.
# For journey options, this is also the approximate number of stop times per slice of a component's timetable.
MAX_COMPONENT_EDGES = Setting("spark.timepoint.islandEdges", 4_000_000)

# A join-based search fails if it hasn't converged after this many iterations.
MAX_SEARCH_STEPS = Setting("spark.timepoint.searchSteps", 10_000)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for an expensive stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def build_session(
    app_name: str = "timepoint", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and partition counts are left to ``spark-submit`` or ``options``."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(options or {})})
        .getOrCreate()
    )
