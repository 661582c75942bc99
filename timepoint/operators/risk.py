"""Crowding risk scoring. Routes with long, irregular peak headways accumulate the most waiting riders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.operators.headways import (
    ROUTE_COLUMNS,
    compute_peak_arrivals,
    join_trips_to_routes,
)
from timepoint.operators.ordering import nulls_last, with_row_number
from timepoint.operators.relational import (
    select_distinct_non_null,
    filled,
    compute_exact_median,
)
from timepoint.operators.skew import prepare_skew_lookup
from timepoint.scratch import pin, materialize_with_metrics

# The weights of the headway score and the variability score.
WEIGHTS = (0.7, 0.3)

# Added to the range in min-max scaling, so that a constant column scores 0.
SCALING_EPSILON = 1e-9

# Round to this many decimal places before ranking, so floating-point summation order doesn't affect ties.
RANKING_DECIMALS = 9

SCORE_SOURCE_COLUMNS = {
    "headway_score": "avg_headway_min",
    "variability_score": "headway_std",
}
MEASURES = ("crowding_risk_score", *SCORE_SOURCE_COLUMNS)


def aggregate_route_headways(
    arrivals: DataFrame,
    by: Sequence[str] = (),
    route_cols: Sequence[str] = ROUTE_COLUMNS,
) -> DataFrame:
    """Aggregate peak arrival counts and headway statistics per route, across all of its stops.

    Trip and stop counts include only arrivals that have a headway, so a route's first trip is often excluded.
    """
    has_headway = F.col("headway_min").isNotNull()
    return arrivals.groupBy(*by, *route_cols).agg(
        F.count("*").alias("peak_visits"),
        F.count("headway_min").alias("headways"),
        F.avg("headway_min").alias("avg_headway_min"),
        F.coalesce(F.stddev_samp("headway_min"), F.lit(0.0)).alias("headway_std"),
        F.count_distinct(F.when(has_headway, F.col("trip_id"))).alias(
            "peak_trip_count"
        ),
        F.count_distinct(F.when(has_headway, F.col("stop_id"))).alias("stops_served"),
    )


def aggregate_peak_headways(
    fact: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    split_peaks: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute peak arrivals and aggregate their headways per route. ``by`` lists grouping columns from ``trips``.

    Route names are far wider than a visit row, so visits carry a surrogate key and names are joined to the totals.
    """
    route_keys = ["route_id", "naming"]
    name_id = F.dense_rank().over(
        Window.partitionBy("route_id").orderBy(*nulls_last(*ROUTE_COLUMNS))
    )
    route_lookup = filled(routes, "route_id").select(
        *ROUTE_COLUMNS, name_id.alias("naming")
    )
    arrivals = compute_peak_arrivals(
        fact,
        join_trips_to_routes(trips, route_lookup, [*route_keys, *by]),
        split_peaks=split_peaks,
        by=by,
    )
    route_stats = aggregate_route_headways(arrivals, by, route_keys)
    return route_stats.join(route_lookup.distinct(), route_keys).select(
        *by, *ROUTE_COLUMNS, *route_stats.drop(*by, *route_keys).columns
    )


def _is_scorable() -> Column:
    return F.expr(
        " AND ".join(
            ["headways > 0", *(f"{column} IS NOT NULL" for column in ROUTE_COLUMNS)]
        )
    )


def filter_scorable_routes(route_stats: DataFrame) -> DataFrame:
    """Keep the routes with at least one headway and non-null short and long names."""
    return route_stats.filter(_is_scorable()).drop("peak_visits", "headways")


def compute_scaled_scores(route_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return scorable routes with headway and variability scores, min-max scaled to [0, 1) per ``by`` group."""
    values = {
        column: F.when(_is_scorable(), F.col(column))
        for column in SCORE_SOURCE_COLUMNS.values()
    }
    bounds = {f"least_{column}": F.min(value) for column, value in values.items()}
    bounds |= {f"most_{column}": F.max(value) for column, value in values.items()}
    if by:
        materialized = pin(route_stats)
        group_bounds = materialized.groupBy(*by).agg(
            *(bound.alias(name) for name, bound in bounds.items())
        )
        with_bounds = filter_scorable_routes(materialized).join(group_bounds, list(by))
    else:
        materialized, metrics = materialize_with_metrics(route_stats, **bounds)
        with_bounds = filter_scorable_routes(materialized).withColumns(
            {name: F.lit(value).cast("double") for name, value in metrics.items()}
        )

    def min_max_scale(column: str) -> Column:
        min_value = F.col(f"least_{column}")
        max_value = F.col(f"most_{column}")
        return (F.col(column) - min_value) / (max_value - min_value + SCALING_EPSILON)

    return with_bounds.withColumns(
        {name: min_max_scale(column) for name, column in SCORE_SOURCE_COLUMNS.items()}
    ).drop(*bounds)


def weighted_score(
    headway_weight: Column | float, variability_weight: Column | float
) -> Column:
    """Return the weighted risk score for a row from ``compute_scaled_scores``."""
    return (
        F.col("headway_score") * headway_weight
        + F.col("variability_score") * variability_weight
    )


def _with_rank(
    df: DataFrame, score_col: str, rank_col: str, by: Sequence[str]
) -> DataFrame:
    return with_row_number(
        df, [F.round(score_col, RANKING_DECIMALS).desc(), *ROUTE_COLUMNS], rank_col, by
    )


def rank_routes_by_risk(
    route_stats: DataFrame,
    weights: tuple[float, float] = WEIGHTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score and rank routes within each ``by`` group. Rank 1 is the highest risk."""
    scored = compute_scaled_scores(route_stats, by).withColumn(
        "crowding_risk_score", weighted_score(*weights)
    )
    return _with_rank(scored, "crowding_risk_score", "risk_rank", by)


def compute_network_median(risk: DataFrame) -> DataFrame:
    """Return one row with the number of scored routes and the median of their mean headways."""
    median_df = compute_exact_median(risk, "avg_headway_min")
    return median_df.selectExpr(
        "count AS routes_analyzed", "median AS network_median_min"
    )


def get_top_risk_routes(risk: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the report columns for the highest-risk routes, in rank order."""
    report_cols = (
        "avg_headway_min",
        "headway_std",
        "peak_trip_count",
        "crowding_risk_score",
    )
    return (
        risk.orderBy("risk_rank")
        .limit(top_n)
        .select("risk_rank", "route_short_name", "route_long_name", *report_cols)
    )


def with_network_stats(routes: DataFrame, risk: DataFrame) -> DataFrame:
    """Add the full ranking's route count and median headway to every row."""
    network_stats = compute_network_median(risk).select(F.struct("*")).scalar()
    return routes.withColumn("network", network_stats).select(
        *routes.columns, "network.*"
    )


def compute_weight_sensitivity(risk: DataFrame, steps: int = 10) -> DataFrame:
    """Return each route's best and worst rank as the headway weight goes from 0 to 1 in equal ``steps``."""
    step = F.col("step")
    trials = risk.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    score = weighted_score(step / steps, (steps - step) / steps)
    ranks = _with_rank(
        trials.select(*ROUTE_COLUMNS, "risk_rank", "step", score.alias("score")),
        "score",
        "rank",
        ["step"],
    )
    return ranks.groupBy(*ROUTE_COLUMNS, "risk_rank").agg(
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.count_if(F.col("rank") <= 10).cast("int").alias("top_ten_count"),
    )


def compare_risk_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare scores and ranks across two rankings. ``rank_change`` is positive when a route moves toward rank 1."""

    def select_with_suffix(risk: DataFrame, suffix: str) -> DataFrame:
        return risk.selectExpr(
            *ROUTE_COLUMNS,
            f"crowding_risk_score AS score_{suffix}",
            f"risk_rank AS rank_{suffix}",
        )

    joined = select_with_suffix(before, "before").join(
        select_with_suffix(after, "after"), list(ROUTE_COLUMNS), "full"
    )
    metric_cols = ("score_before", "score_after", "rank_before", "rank_after")
    return joined.selectExpr(
        *ROUTE_COLUMNS, *metric_cols, "rank_before - rank_after AS rank_change"
    )


def compute_route_load_factors(trip_loads: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each route's mean load factor (max load / capacity) over its valid passenger counts."""
    valid_loads = trip_loads.filter("max_load >= 0 AND capacity > 0")
    load_factors = valid_loads.selectExpr(
        "count_id", "trip_id", "max_load / capacity AS load"
    ).distinct()
    route_loads = load_factors.join(
        select_distinct_non_null(trips, "trip_id", "route_id"), "trip_id"
    )
    return route_loads.groupBy("route_id").agg(F.avg("load").alias("load"))


def _correlation(measure: str, suffix: str) -> Column:
    """Correlate a measure with load by ``value`` or ``rank``. The result is null if either side is constant."""
    has_variance = F.expr(
        f"min({measure}_rank) < max({measure}_rank) AND min(load_rank) < max(load_rank)"
    )
    measure_col = f"{measure}_{suffix}"
    load_col = f"load_{suffix}"
    return F.when(
        has_variance,
        F.try_divide(
            F.covar_pop(measure_col, load_col),
            F.stddev_pop(measure_col) * F.stddev_pop(load_col),
        ),
    )


def correlate_risk_with_load(risk: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each risk measure with observed route loads."""
    columns = [*MEASURES, "load"]
    unpivoted = risk.join(loads, "route_id").unpivot(
        list(ROUTE_COLUMNS), columns, "measure", "value"
    )
    # Rank all four columns in one sort; the constant offset this adds to each doesn't affect correlation.
    tie_keys = ["measure", "level"]
    numbered = with_row_number(
        unpivoted.withColumn("level", F.round("value", RANKING_DECIMALS)),
        [*tie_keys, *ROUTE_COLUMNS],
        "place",
    )
    ranked = numbered.join(
        prepare_skew_lookup(
            numbered.groupBy(*tie_keys).agg(F.avg("place").alias("rank"))
        ),
        tie_keys,
    )
    per_route = ranked.groupBy(*ROUTE_COLUMNS).pivot("measure", columns)
    pivoted = per_route.agg(F.max("value").alias("value"), F.max("rank").alias("rank"))
    correlations = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("route_count"),
            _correlation(measure, "value").alias("pearson"),
            _correlation(measure, "rank").alias("spearman"),
        )
        for measure in MEASURES
    )
    return pivoted.agg(F.array(*correlations).alias("findings")).select(
        F.inline("findings")
    )
