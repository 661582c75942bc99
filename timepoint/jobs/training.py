"""Train and save the models, and evaluate them on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.models.edge_times import EdgeTimeModel
from timepoint.models.service_clusters import cluster_centres, assign_clusters
from timepoint.models.trip_loads import TripLoadModel, with_baseline
from timepoint.scratch import pin, materialize_with_metrics
from timepoint.sources.files import write_json
from timepoint.sources.parquet import overwrite_table


def _write_evaluation(
    df: DataFrame, label_col: str, prediction_col: str, baseline_col: str, folder: str
) -> DataFrame:
    """Write the held-out mean absolute errors to ``evaluation.json``, and return the rows without the baseline."""
    mae_exprs = {
        f"{name}_error": F.expr(f"avg(if(held_out, abs({label_col} - {column}), NULL))")
        for name, column in (("model", prediction_col), ("baseline", baseline_col))
    }
    materialized, metrics = materialize_with_metrics(
        df, held_out_rows=F.count_if("held_out"), **mae_exprs
    )
    write_json(df.sparkSession, f"{folder}/evaluation.json", metrics)
    return materialized.drop(baseline_col)


def train_edge_times(examples: DataFrame, folder: str) -> DataFrame:
    """Train and save an ``EdgeTimeModel``, and return the saved model's predictions for all examples."""
    materialized = pin(examples)
    EdgeTimeModel.fit(materialized.filter("NOT held_out")).save(folder)
    predictions = EdgeTimeModel.load(examples.sparkSession, folder).predict(
        materialized
    )
    return _write_evaluation(
        predictions, "weight", "predicted_sec", "baseline_sec", folder
    )


def train_trip_loads(examples: DataFrame, folder: str) -> DataFrame:
    """Train and save a ``TripLoadModel``, and return the saved model's predictions for all examples."""
    train_df = examples.filter("NOT held_out")
    TripLoadModel.fit(train_df).save(folder)
    predictions = TripLoadModel.load(examples.sparkSession, folder).predict(
        with_baseline(examples, train_df)
    )
    return _write_evaluation(
        predictions, "max_load", "predicted_load", "baseline_load", folder
    )


def cluster_routes(profiles: DataFrame, folder: str) -> DataFrame:
    """Write each cluster's centroid and size to ``clusters``, and return the routes with their cluster assignments."""
    clustered = assign_clusters(profiles)
    overwrite_table(cluster_centres(clustered), f"{folder}/clusters")
    return clustered
