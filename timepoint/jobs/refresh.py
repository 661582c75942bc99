"""Run the end-to-end refresh from raw feed to exports, skipping completed stages on restart.

A stage's progress file is cleared before the stage starts. After the stage's last write, it records the row counts
and an input fingerprint, so partial output or output from a different feed is never treated as complete.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.jobs.audit import audit_feed
from timepoint.jobs.graph import export_graph
from timepoint.jobs.scoring import score_routes
from timepoint.jobs.warehouse import build_warehouse
from timepoint.operators.relational import row_counts, union_all
from timepoint.operators.star import SOURCE_TABLES
from timepoint.operators.stop_graph import hops
from timepoint.scratch import run_concurrently, short_lived
from timepoint.sources.csv_files import read_edges, read_export
from timepoint.sources.feeds import compute_feed_digest, read_feed
from timepoint.sources.files import read_json, write_json
from timepoint.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stages grouped by input: the feed or the warehouse. Stages in the same group run concurrently.
FROM_FEED = ("audit", "warehouse")
FROM_WAREHOUSE = ("scoring", "graph")
STAGES = (*FROM_FEED, *FROM_WAREHOUSE)

# SQL expression summed to compute each output's control total.
TOTALS = {
    "feed_quality_audit": "if(check_name = 'rows', result, NULL)",
    "fact_stop_times": "arrival_sec",
    "route_crowding_risk": "avg_headway_min",
    "graph_edges": "weight",
}


@dataclass(frozen=True)
class Refresh:
    """Pipeline that builds the report, warehouse and exports in ``folder`` from the feed in ``feed_folder``."""

    spark: SparkSession
    feed_folder: str
    folder: str
    strict: bool = False

    def run(self, stages: Collection[str] = STAGES, redo: bool = False) -> list[str]:
        """Run the given stages, skipping up-to-date ones unless ``redo`` is set. Return the stages that ran."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}.")
        executed = []
        for stage_group in (FROM_FEED, FROM_WAREHOUSE):
            sources = {
                stage: self._source(stage) for stage in stage_group if stage in stages
            }
            pending = [
                stage
                for stage, source in sources.items()
                if redo or self._finished(stage).get("source") != source
            ]
            run_concurrently(
                self.spark,
                [partial(self._run_stage, stage, sources[stage]) for stage in pending],
            )
            executed += pending
        return executed

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` of each ``dataset`` produced by the completed stages."""
        stage_counts = [self._finished(stage).get("counts", {}) for stage in STAGES]
        map_args = [
            F.lit(item)
            for counts in stage_counts
            for entry in counts.items()
            for item in entry
        ]
        return self.spark.tvf.explode(
            F.create_map(*map_args).cast("map<string, bigint>")
        ).toDF("dataset", "row_count")

    def control_totals(self) -> DataFrame:
        """Read back each stored ``dataset`` and return its ``row_count`` and, if defined, its control ``total``."""
        outputs = {
            "feed_quality_audit": self.spark.read.parquet(
                f"{self.folder}/quality_report"
            ),
            **Warehouse.open(self.spark, self.folder).tables,
            "route_crowding_risk": read_export(
                self.spark, self.folder, "route_crowding_risk"
            ),
            "graph_edges": read_edges(self.spark, self.folder),
        }
        return union_all(
            df.selectExpr(
                f"'{name}' dataset",
                "count(*) row_count",
                f"sum(double({TOTALS.get(name, 'NULL')})) total",
            )
            for name, df in outputs.items()
        )

    def _source(self, stage: str) -> dict[str, object]:
        """Return a fingerprint of the inputs and settings that the stage's output depends on."""
        if stage == "audit":
            return {"files": compute_feed_digest(self.spark, self.feed_folder)}
        if stage == "warehouse":
            return {
                "files": compute_feed_digest(
                    self.spark, self.feed_folder, SOURCE_TABLES
                ),
                "strict": self.strict,
            }
        return {"build": Warehouse.open(self.spark, self.folder).build.token}

    def _run_stage(self, stage: str, source: dict[str, object]) -> None:
        log.info("Running the %s stage into %s.", stage, self.folder)
        runners = {
            "audit": self._audit,
            "warehouse": self._warehouse,
            "scoring": self._scoring,
            "graph": self._graph,
        }
        write_json(self.spark, self._progress(stage), {})
        with short_lived(self.spark):
            write_json(
                self.spark,
                self._progress(stage),
                {"source": source, "counts": runners[stage]()},
            )

    def _progress(self, stage: str) -> str:
        return f"{self.folder}/progress/{stage}.json"

    def _finished(self, stage: str) -> dict:
        return read_json(self.spark, self._progress(stage))

    def _audit(self) -> dict[str, int]:
        return {
            "feed_quality_audit": audit_feed(
                self.spark, self.feed_folder, self.folder
            ).count()
        }

    def _warehouse(self) -> dict[str, int]:
        feed = read_feed(self.spark, self.feed_folder, SOURCE_TABLES)
        return dict(
            row_counts(
                build_warehouse(self.spark, feed, self.folder, self.strict), "dataset"
            ).collect()
        )

    def _scoring(self) -> dict[str, int]:
        tables = Warehouse.open(self.spark, self.folder).tables
        report = score_routes(
            tables["fact_stop_times"],
            tables["dim_trips"],
            tables["dim_routes"],
            self.folder,
        ).report
        return {
            "peak_stop_times": report["peak_visits"],
            "peak_headways": report["headways"],
            "route_crowding_risk": report["scored_routes"],
        }

    def _graph(self) -> dict[str, int]:
        warehouse = Warehouse.open(self.spark, self.folder)
        trip_hops = warehouse.per_trip(lambda tables: hops(tables["fact_stop_times"]))
        counts = export_graph(trip_hops, warehouse.tables["dim_stops"], self.folder)
        return {
            "stop_pairs": counts["hops"],
            "graph_nodes": counts["nodes"],
            "graph_edges": counts["edges"],
        }
