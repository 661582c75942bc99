"""Model that predicts a trip's maximum passenger load from observed passenger counts.

The prediction is the overall mean times one factor each for the start hour, the weekday and the route. Each factor
is fitted in turn with the others held fixed, which is Poisson regression by coordinate descent. A pseudo-observation
at the mean load shrinks each factor towards 1, so a rare or unseen route stays near the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.times import hour_of_day
from timepoint.operators.relational import filled
from timepoint.operators.skew import prepare_skew_lookup
from timepoint.scratch import pin, materialize_with_metrics
from timepoint.sources.files import read_json, write_json

FEATURES = ("start_hour", "weekday", "route_id")
PRIOR_COUNTS = 1
NUM_ITERATIONS = 2
HOLDOUT_DAYS = 28

# Factors are rounded to this many decimal places, so summation order can't change a prediction.
FACTOR_DECIMALS = 6


def with_features(runs: DataFrame, fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Add model features to rows with a ``trip_id`` and ``service_date``, dropping trips with no departure time."""
    start_times = fact.groupBy("trip_id").agg(F.min("departure_sec").alias("start_sec"))
    start_hours = filled(start_times, "start_sec").select(
        "trip_id", hour_of_day("start_sec").alias("start_hour")
    )
    trip_routes = trips.groupBy("trip_id").agg(F.min("route_id").alias("route_id"))
    enriched_runs = runs.join(
        prepare_skew_lookup(start_hours.join(trip_routes, "trip_id", "left")), "trip_id"
    )
    return enriched_runs.withColumn("weekday", F.weekday("service_date"))


def examples(trip_loads: DataFrame, fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the valid passenger counts with their features, flagging the last four weeks as ``held_out``."""
    valid_counts = (
        trip_loads.filter("max_load >= 0")
        .select("count_id", "service_date", "trip_id", "max_load")
        .distinct()
    )
    dataset, metrics = materialize_with_metrics(
        with_features(valid_counts, fact, trips),
        last=F.max(F.unix_date("service_date")),
    )
    return dataset.withColumn(
        "held_out", F.lit(metrics["last"]) - F.unix_date("service_date") < HOLDOUT_DAYS
    )


def with_baseline(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``baseline_load``: the training mean for the row's start hour, falling back to the overall mean."""
    hourly_means = training.groupBy("start_hour").agg(
        F.avg("max_load").alias("baseline_load")
    )
    overall_mean = training.agg(F.avg("max_load")).scalar()
    return df.join(hourly_means, "start_hour", "left").withColumn(
        "baseline_load", F.coalesce("baseline_load", overall_mean)
    )


@dataclass(frozen=True)
class TripLoadModel:
    """``factors`` maps each feature to a lookup table of its values and their ``factor``."""

    factors: dict[str, DataFrame]
    mean_load: float | None

    @classmethod
    def fit(cls, training: DataFrame) -> TripLoadModel:
        """Fit on counts with features, pre-aggregating by feature combination so iterations read only the aggregates."""
        aggregates = training.groupBy(*FEATURES).agg(
            F.count("*").alias("counts"), F.sum("max_load").alias("load")
        )
        aggregates, metrics = materialize_with_metrics(
            aggregates, mean_load=F.try_divide(F.sum("load"), F.sum("counts"))
        )
        mean_load = metrics["mean_load"]
        prior = PRIOR_COUNTS * (mean_load or 1.0)
        factor = (F.sum("load") + prior) / (
            F.sum(F.col("counts") * F.col("predicted_load")) + prior
        )
        factors: dict[str, DataFrame] = {}
        for feature in FEATURES * NUM_ITERATIONS:
            factors.pop(feature, None)
            predictions = cls(factors, mean_load).predict(filled(aggregates, feature))
            factors[feature] = pin(
                predictions.groupBy(feature).agg(
                    F.round(factor, FACTOR_DECIMALS).alias("factor")
                )
            )
        return cls(factors, mean_load)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_load`` to rows from ``with_features``."""
        predictions = df.withColumn(
            "predicted_load", F.lit(self.mean_load).cast("double")
        )
        for feature, factor_table in self.factors.items():
            predictions = predictions.join(factor_table, feature, "left").selectExpr(
                *df.columns, "predicted_load * coalesce(factor, 1) AS predicted_load"
            )
        return predictions

    def save(self, model_dir: str) -> None:
        for feature, factor_table in self.factors.items():
            factor_table.write.mode("overwrite").parquet(f"{model_dir}/{feature}")
        write_json(
            self.factors["route_id"].sparkSession,
            f"{model_dir}/model.json",
            {"mean_load": self.mean_load},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TripLoadModel:
        factors = {
            feature: spark.read.parquet(f"{model_dir}/{feature}")
            for feature in FEATURES
        }
        return cls(factors, **read_json(spark, f"{model_dir}/model.json"))
