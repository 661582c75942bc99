"""K-means clustering of routes by their daily service profiles.

Profiles are first aggregated into grid cells, so even a small outlying group gets its own cell. Multiple
initialisations run in parallel on those cells, and the best is refined on the full set of routes until it
converges. Results are deterministic regardless of row order or partitioning.
"""

from __future__ import annotations

import math
import sys
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.operators.relational import select_distinct_non_null, filled
from timepoint.operators.skew import repartition_fixed
from timepoint.scratch import IterationLimitError, pin
from timepoint.settings import MAX_SEARCH_STEPS

# Pickle the initialisation code by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIODS_PER_DAY = 8
DEFAULT_NUM_CLUSTERS = 4

# Grid resolutions in steps per dimension. The finest with at most MAX_INIT_CELLS non-empty cells is used.
# Shares sum to 1, so the coarsest grid never has more than 495 non-empty cells.
GRID_RESOLUTIONS = (4, 6, 8, 12, 16, 24, 32, 64, 256, 4096, 1 << 40)
MAX_INIT_CELLS = 5000
NUM_INIT_RUNS = 48

# Refinement converges once no centre moves more than this fraction of the distance between the two closest centres.
CONVERGENCE_TOLERANCE = 1e-3
CENTRE_DECIMALS = 12

Centres = list[list[float]]


def build_daily_profiles(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each route's ``profile``: the share of its visits in each of eight three-hour periods from midnight."""
    timed_visits = filled(fact, "arrival_sec").withColumn(
        "period", F.expr(f"hour_of_day div {24 // PERIODS_PER_DAY}")
    )
    period_counts = (
        timed_visits.groupBy("trip_id", "period")
        .count()
        .join(select_distinct_non_null(trips, "trip_id", "route_id"), "trip_id")
    )
    shares = (
        F.expr(f"sum(if(period = {period}, count, 0)) / sum(count)")
        for period in range(PERIODS_PER_DAY)
    )
    return period_counts.groupBy("route_id").agg(F.array(*shares).alias("profile"))


def _run_local_kmeans(cells: pd.DataFrame, clusters: int) -> pd.DataFrame:
    """Run weighted k-means on the cells from one k-means++ initialisation until the cost stops decreasing."""
    points = np.stack(cells["profile"].to_list())
    order = np.lexsort(points.T)
    points, weights = points[order], cells["count"].to_numpy()[order]
    rng = np.random.default_rng(cells["seeding"].iloc[0])

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(2)

    centres, best_cost = rng.choice(points, 1, p=weights / weights.sum()), np.inf
    while True:
        while (
            point_costs := weights * squared_distances(centres).min(1)
        ).any() and len(centres) < clusters:
            centres = np.vstack(
                [centres, rng.choice(points, p=point_costs / point_costs.sum())]
            )
        if point_costs.sum() >= best_cost:
            return pd.DataFrame(
                {"cost": [point_costs.sum()], "centres": [sorted(centres.tolist())]}
            )
        labels = squared_distances(centres).argmin(1)
        best_cost = point_costs.sum()
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(1, keepdims=True)


def _mean_profile() -> Column:
    """Average the profiles using decimals, so the result doesn't depend on summation order."""
    shares = (
        F.col("profile")[period].cast(f"decimal(16, {CENTRE_DECIMALS})")
        for period in range(PERIODS_PER_DAY)
    )
    return F.array(*(F.avg(share).cast("double") for share in shares))


def _init_centres(routes: DataFrame, clusters: int) -> Centres:
    def cell_id(resolution: int) -> Column:
        return F.expr(
            f"xxhash64(transform(profile, share -> floor(share * {resolution})))"
        )

    cell_counts = routes.agg(
        *(
            F.approx_count_distinct(cell_id(resolution))
            for resolution in GRID_RESOLUTIONS
        )
    ).first()
    finest_resolution = max(
        resolution
        for resolution, count in zip(GRID_RESOLUTIONS, cell_counts)
        if count <= MAX_INIT_CELLS
    )
    cells = routes.groupBy(cell_id(finest_resolution).alias("cell"))
    cells = cells.agg(_mean_profile().alias("profile"), F.count("*").alias("count"))
    replicated_cells = repartition_fixed(
        cells.withColumn(
            "seeding", F.explode(F.sequence(F.lit(1), F.lit(NUM_INIT_RUNS)))
        ),
        ["seeding"],
    )
    schema = "cost double, centres array<array<double>>"
    init_runs = replicated_cells.groupBy("seeding").applyInPandas(
        lambda pdf: _run_local_kmeans(pdf, clusters), schema
    )
    best_run = init_runs.orderBy("cost", "centres").first()
    return best_run.centres if best_run else []


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and its index as ``cluster``."""

    def candidate_sql(cluster: int, centre: list[float]) -> str:
        distance = " + ".join(
            f"pow(profile[{period}] - {share!r}D, 2)"
            for period, share in enumerate(centre)
        )
        return f"struct({distance} AS distance, {cluster} AS cluster)"

    return F.expr(
        f"array_min(array({', '.join(candidate_sql(*indexed_centre) for indexed_centre in enumerate(centres))}))"
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's mean profile and route count."""
    return clustered.groupBy("cluster_id").agg(
        _mean_profile().alias("centre"), F.count("*").alias("route_count")
    )


def refine_clusters(
    routes: DataFrame, centres: Centres, clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Iterate to convergence and add ``cluster_id``. Missing or empty clusters are reseeded at the furthest route."""
    for _ in range(MAX_SEARCH_STEPS.get(routes.sparkSession)):
        assignments = routes.withColumn("nearest", _nearest_centre(centres))
        clustered = assignments.select(
            *routes.columns, F.col("nearest.cluster").alias("cluster_id")
        )
        new_centres = [
            row.centre for row in sorted(cluster_centres(clustered).collect())
        ]
        if len(new_centres) < clusters:
            reseed_candidates = assignments.where(
                F.sqrt("nearest.distance") > PERIODS_PER_DAY * 10.0**-CENTRE_DECIMALS
            )
            if furthest := reseed_candidates.orderBy(
                F.desc("nearest.distance"), "profile"
            ).first():
                centres = [*new_centres, furthest.profile]
                continue
        min_separation = min(
            (math.dist(*pair) for pair in combinations(new_centres, 2)), default=1
        )
        if (
            len(new_centres) == len(centres)
            and max(map(math.dist, new_centres, centres))
            <= CONVERGENCE_TOLERANCE * min_separation
        ):
            return clustered
        centres = new_centres
    raise IterationLimitError(
        f"The clusters haven't settled; raise {MAX_SEARCH_STEPS.key} to go on."
    )


def assign_clusters(
    profiles: DataFrame, clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Add ``cluster_id``. Clusters are never empty, so too few distinct profiles give fewer clusters than requested."""
    routes = pin(profiles)
    centres = _init_centres(routes, clusters)
    return (
        refine_clusters(routes, centres, clusters)
        if centres
        else routes.selectExpr("*", "int(NULL) AS cluster_id")
    )
