"""Model that predicts the travel time between two stops from their distance.

Short hops are dominated by stopping time and long ones are run by faster services, so the model learns a pace, in
seconds per metre, for each distance band. Medians minimise absolute error and are robust to outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.durations import exact_median
from timepoint.operators.relational import filled, compute_exact_median
from timepoint.operators.stop_graph import EDGE_KEYS, with_distance
from timepoint.sources.files import read_json, write_json

BANDS_PER_DOUBLING = 3
MIN_EDGES_PER_BAND = 5

# Log paces are rounded to this many decimal places to bound the size of each band's histogram.
LOG_PACE_DECIMALS = 3

# Split on the last character of an edge's smaller stop id, so both directions land in the same split.
HOLDOUT_ID_SUFFIXES = ("0", "5")


def build_examples(edges: DataFrame, stop_locations: DataFrame) -> DataFrame:
    """Return the edges between distinct stops with coordinates, with their distance and a ``held_out`` flag."""
    edge_distances = filled(
        with_distance(edges.filter("source != target"), stop_locations), "distance_m"
    )
    held_out = F.substring(F.least(*EDGE_KEYS), -1, 1).isin(*HOLDOUT_ID_SUFFIXES)
    return edge_distances.select(
        *EDGE_KEYS, "distance_m", "weight", held_out.alias("held_out")
    )


def _distance_band() -> Column:
    return F.floor(F.log2(F.col("distance_m") + 1) * BANDS_PER_DOUBLING)


@dataclass(frozen=True)
class EdgeTimeModel:
    """``bands`` holds the ``pace`` of each ``band``; ``overall_pace`` is the fallback for sparse or unseen bands."""

    bands: DataFrame
    overall_pace: float | None

    @classmethod
    def fit(cls, training: DataFrame) -> EdgeTimeModel:
        """Fit the model on edges with ``distance_m`` and ``weight`` columns."""
        # Add one metre to every distance to avoid dividing by zero for co-located stops.
        log_pace = F.round(
            F.log(F.expr("weight / (distance_m + 1)")), LOG_PACE_DECIMALS
        )
        by_band = training.select(
            _distance_band().alias("band"), log_pace.alias("log_pace")
        ).groupBy("band")
        bands = by_band.agg(
            F.count("*").alias("edges"), F.exp(exact_median("log_pace")).alias("pace")
        )
        paces = training.filter("distance_m > 0").selectExpr(
            "weight / distance_m AS pace"
        )
        overall_pace = compute_exact_median(paces, "pace").first()["median"]
        if overall_pace is None and not training.isEmpty():
            overall_pace = 0.0
        return cls(
            bands.filter(F.col("edges") >= MIN_EDGES_PER_BAND).drop("edges"),
            overall_pace,
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_sec`` and ``baseline_sec`` (overall pace only) to rows with a ``distance_m``."""
        baseline = F.col("distance_m") * F.lit(self.overall_pace).cast("double")
        predicted = F.coalesce(F.expr("(distance_m + 1) * pace"), baseline)
        pairs_with_pace = pairs.withColumn("band", _distance_band()).join(
            self.bands, "band", "left"
        )
        return pairs_with_pace.select(
            *pairs.columns,
            predicted.alias("predicted_sec"),
            baseline.alias("baseline_sec"),
        )

    def save(self, model_dir: str) -> None:
        self.bands.write.mode("overwrite").parquet(f"{model_dir}/bands")
        write_json(
            self.bands.sparkSession,
            f"{model_dir}/model.json",
            {"overall_pace": self.overall_pace},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> EdgeTimeModel:
        return cls(
            spark.read.parquet(f"{model_dir}/bands"),
            **read_json(spark, f"{model_dir}/model.json"),
        )
