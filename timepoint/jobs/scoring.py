"""Score crowding risk, export the route ranking and write a summary report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from timepoint.operators.risk import (
    WEIGHTS,
    compute_network_median,
    aggregate_peak_headways,
    get_top_risk_routes,
    rank_routes_by_risk,
)
from timepoint.scratch import run_concurrently
from timepoint.sources.csv_files import write_export
from timepoint.sources.files import write_json


@dataclass(frozen=True)
class ScoringResult:
    """The route risk ranking and the contents of ``risk_report.json``."""

    risk: DataFrame
    report: dict


def score_routes(
    fact: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    folder: str,
    split_peaks: bool = False,
    weights: tuple[float, float] = WEIGHTS,
) -> ScoringResult:
    """Export ``route_crowding_risk`` in rank order, and write ``risk_report.json``.

    The report counts the peak visits, headways and scored routes, and gives the median and the top ten.
    """
    spark = fact.sparkSession
    observation = Observation()
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("peak_visits", "headways")
    )
    risk = rank_routes_by_risk(
        aggregate_peak_headways(fact, trips, routes, split_peaks).observe(
            observation, *sums
        ),
        weights,
    )
    _, network_stats, top_routes = run_concurrently(
        spark,
        [
            lambda: write_export(
                risk.orderBy("risk_rank"), folder, "route_crowding_risk"
            ),
            lambda: compute_network_median(risk).first(),
            lambda: get_top_risk_routes(risk).collect(),
        ],
    )
    report = {
        **observation.get,
        "scored_routes": network_stats.routes_analyzed,
        "network_median_min": network_stats.network_median_min,
        "top_routes": [route.asDict() for route in top_routes],
    }
    write_json(spark, f"{folder}/risk_report.json", report)
    return ScoringResult(risk, report)
