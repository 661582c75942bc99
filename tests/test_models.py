"""Test that models beat their baselines on holdout data, avoid label leakage, and can be reloaded."""

import itertools
import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import database, count_rows
from tests.feeds import make_df, read_rows
from timepoint.jobs import training
from timepoint.models import edge_times, trip_loads
from timepoint.models.service_clusters import refine_clusters, assign_clusters
from timepoint.plans import learning
from timepoint.plans.dataset import Dataset
from timepoint.plans.network_sql import CORRIDOR_SPEEDS
from timepoint.plans.shared_sql import FACT
from timepoint.scratch import IterationLimitError
from timepoint.settings import MAX_SEARCH_STEPS


def overwrite_holdout_labels(examples_df, label_col):
    return examples_df.withColumn(
        label_col, F.when(F.col("held_out"), 9999).otherwise(F.col(label_col))
    ).repartition(3)


def test_edge_time_model_beats_baseline_without_label_leakage_and_reloads(
    spark, city, tmp_path
):
    result_df = learning.edge_time_model(spark, city)
    scored_pdf = result_df.toPandas()
    edges_pdf = (
        database(city)
        .sql(
            f"FROM ({CORRIDOR_SPEEDS}) WHERE source != target AND distance_m IS NOT NULL"
        )
        .df()
    )
    assert sorted(zip(scored_pdf.source, scored_pdf.target)) == sorted(
        zip(edges_pdf.source, edges_pdf.target)
    )
    assert list(scored_pdf.held_out) == [
        min(endpoints)[-1] in "05"
        for endpoints in zip(scored_pdf.source, scored_pdf.target)
    ]
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    median_pace = (train_pdf.weight / train_pdf.distance_m)[
        train_pdf.distance_m > 0
    ].median()
    assert (holdout_pdf.weight - holdout_pdf.predicted_sec).abs().mean() < (
        holdout_pdf.weight - holdout_pdf.distance_m * median_pace
    ).abs().mean()

    retrained_df = training.train_edge_times(
        overwrite_holdout_labels(result_df.drop("predicted_sec"), "weight"),
        str(tmp_path),
    )
    assert count_rows(retrained_df.drop("weight")) == count_rows(
        result_df.drop("weight")
    )
    report = json.loads((tmp_path / "evaluation.json").read_text())
    assert report["model_error"] == pytest.approx(
        (9999 - holdout_pdf.predicted_sec).abs().mean()
    )
    assert report["baseline_error"] == pytest.approx(
        (9999 - holdout_pdf.distance_m * median_pace).abs().mean()
    )
    model = edge_times.EdgeTimeModel.load(spark, str(tmp_path))
    assert model.predict(
        make_df(spark, "distance_m double", [(1e6,)])
    ).first().predicted_sec == pytest.approx(1e6 * median_pace)


@pytest.mark.parametrize(("held_out", "predicted"), [(True, None), (False, 0.0)])
def test_edge_time_prediction_is_null_only_without_training_data(
    spark, held_out, predicted
):
    schema = "source string, target string, distance_m double, weight double, held_out boolean"
    examples_df = make_df(spark, schema, [("a", "b", 0.0, 60.0, held_out)])
    model = edge_times.EdgeTimeModel.fit(examples_df.where("NOT held_out"))
    assert model.predict(examples_df).first().predicted_sec == predicted


def test_trip_load_model_beats_hourly_mean_baseline(spark, city):
    scored_pdf = learning.trip_load_model(spark, city).toPandas()
    expected = database(city).sql(
        f"""SELECT DISTINCT count_id, start // 3600 % 24, max_load, max(service_date) OVER () - service_date < 28
            FROM trip_loads
            JOIN (SELECT trip_id, min(departure_sec) AS start FROM ({FACT}) GROUP BY ALL) USING (trip_id)
            WHERE max_load >= 0 AND start IS NOT NULL ORDER BY ALL"""
    )
    assert (
        sorted(row[:4] for row in scored_pdf.itertuples(index=False))
        == expected.fetchall()
    )
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    baseline = holdout_pdf.start_hour.map(
        train_pdf.groupby("start_hour").max_load.mean()
    ).fillna(train_pdf.max_load.mean())
    assert (scored_pdf.predicted_load >= 0).all()
    assert (holdout_pdf.max_load - holdout_pdf.predicted_load).abs().mean() < 0.8 * (
        holdout_pdf.max_load - baseline
    ).abs().mean()


def test_trip_load_model_ignores_holdout_labels_and_scores_unseen_routes(
    spark, messy_town, tmp_path
):
    dataset = Dataset(spark, messy_town)
    examples_df = trip_loads.examples(
        dataset["trip_loads"], dataset.fact, dataset["trips"]
    )
    expected = count_rows(
        training.train_trip_loads(examples_df, str(tmp_path)),
        "count_id",
        "predicted_load",
    )
    retrained_df = training.train_trip_loads(
        overwrite_holdout_labels(examples_df, "max_load"), str(tmp_path)
    )
    assert count_rows(retrained_df, "count_id", "predicted_load") == expected

    trip_runs = [(row[0], date(2025, 9, 1)) for row in read_rows(messy_town, "trips")]
    unlabelled_df = make_df(spark, "trip_id string, service_date date", trip_runs)
    features_df = trip_loads.with_features(
        unlabelled_df,
        dataset.fact,
        make_df(spark, "trips", [(run[0], "new") for run in trip_runs]),
    )
    predictions = (
        trip_loads.TripLoadModel.load(spark, str(tmp_path))
        .predict(features_df)
        .toPandas()
        .predicted_load
    )
    assert len(predictions) and (predictions > 0).all()


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_clustering_assigns_routes_to_nearest_centroid_deterministically(
    spark, city, tmp_path
):
    result_df = learning.route_service_clusters(spark, city)
    routes_pdf = result_df.toPandas()
    points = np.stack(routes_pdf.profile)
    labels = routes_pdf.cluster_id.to_numpy()
    centroids = np.stack([points[labels == cluster].mean(0) for cluster in range(4)])
    np.testing.assert_allclose(points.sum(1), 1)
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95

    assert count_rows(
        training.cluster_routes(
            result_df.drop("cluster_id").repartition(5), str(tmp_path)
        )
    ) == count_rows(result_df)
    saved_clusters = sorted(spark.read.parquet(str(tmp_path / "clusters")).collect())
    np.testing.assert_allclose(
        [cluster.centre for cluster in saved_clusters], centroids, atol=1e-9
    )
    assert [cluster.route_count for cluster in saved_clusters] == list(
        np.bincount(labels)
    )


@pytest.mark.parametrize("distinct", [0, 2, 7])
def test_clustering_is_optimal_for_few_profiles(spark, distinct):
    unique_profiles = np.random.default_rng(4).dirichlet(np.ones(8), distinct)
    repeats = np.arange(distinct) % 3 + 1
    points = np.repeat(unique_profiles, repeats, axis=0)
    profiles_df = make_df(
        spark, "route int, profile array<double>", list(enumerate(points.tolist()))
    )
    labels = np.array(
        [row.cluster_id for row in sorted(assign_clusters(profiles_df).collect())]
    )
    assert set(labels) == set(range(min(distinct, 4)))
    assignments = itertools.product(range(4), repeat=distinct)
    assert compute_inertia(points, labels) == pytest.approx(
        min(compute_inertia(points, np.repeat(a, repeats)) for a in assignments)
    )


def test_small_outlier_group_gets_own_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(6)
    sizes = [12_000, 8_000, 6_000, 3]
    points = np.concatenate(
        [
            rng.dirichlet(np.eye(8)[cluster] * 2000 + 5, size)
            for cluster, size in enumerate(sizes)
        ]
    )
    profiles_df = make_df(
        spark, "route int, profile array<double>", list(enumerate(points.tolist()))
    )
    labels = [
        row.cluster_id
        for row in sorted(assign_clusters(profiles_df).drop("profile").collect())
    ]
    assert [
        len(list(group)) for _, group in itertools.groupby(labels)
    ] == sizes and len(set(labels)) == 4


def test_refine_clusters_reseeds_empty_cluster_and_raises_if_not_converged(
    spark, configure
):
    unit_vectors = np.eye(8).tolist()
    routes_df = make_df(
        spark, "route int, profile array<double>", list(enumerate(unit_vectors[:2] * 2))
    )
    centroids = [[0.5, 0.5, *[0.0] * 6], unit_vectors[7]]
    assert sorted(
        count_rows(
            refine_clusters(routes_df, centroids, clusters=2), "cluster_id"
        ).items()
    ) == [((0,), 2), ((1,), 2)]
    configure(MAX_SEARCH_STEPS.key, 1)
    with pytest.raises(IterationLimitError):
        refine_clusters(routes_df, centroids, clusters=2)
