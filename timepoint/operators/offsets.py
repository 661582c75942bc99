"""Compute the distance from each stop to the shapes of the trips that serve it.

A bounding box hierarchy avoids comparing a stop with every arc of a long shape. Consecutive arcs are grouped into
nested boxes, and the search prunes any box that is farther from the stop than a known point on the shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.functions.geo import EARTH_RADIUS_M, to_cartesian
from timepoint.operators.coverage import POINT_COLUMNS, build_shape_segments
from timepoint.operators.ordering import with_row_number
from timepoint.operators.relational import select_distinct_non_null, filled
from timepoint.operators.skew import repartition_by_row_count
from timepoint.scratch import materialize_with_count, materialize_with_metrics

# Number of arcs or child boxes per bounding box.
BOX_SIZE = 64

# An arc whose endpoints are within this distance of being coincident or antipodal is treated as two points.
MIN_ARC_LENGTH_M = 0.01

AXES = "xyz"
EARTH_RADIUS_SQL = f"{EARTH_RADIUS_M}D"

# SQL expressions for the x, y and z components.
Vector = list[str]


def _point_columns(prefix: str) -> Vector:
    return [f"{prefix}_{axis}" for axis in AXES]


def _subtract(a: Vector, b: Vector) -> Vector:
    return [f"({p} - {q})" for p, q in zip(a, b)]


def _dot(a: Vector, b: Vector) -> str:
    return f"({' + '.join(f'{p} * {q}' for p, q in zip(a, b))})"


def _cross(a: Vector, b: Vector) -> Vector:
    return [f"({a[n - 2]} * {b[n - 1]} - {a[n - 1]} * {b[n - 2]})" for n in range(3)]


def _norm(a: Vector) -> str:
    return f"sqrt({_dot(a, a)})"


def _with_cartesian_coordinates(
    df: DataFrame, prefix: str, lat: str, lon: str
) -> DataFrame:
    return df.withColumns(
        dict(zip(_point_columns(prefix), to_cartesian(lat, lon).values()))
    )


STOP = _point_columns("stop")
START = _point_columns("start")
END = _point_columns("end")


def _distance_to_arc_sql() -> str:
    """Build SQL for the stop-to-arc distance in metres.

    Uses the cross-track distance if the stop projects onto the arc, otherwise the distance to the nearest endpoint.
    """
    normal = _cross(START, _subtract(END, START))
    from_start = _subtract(STOP, START)
    from_end = _subtract(STOP, END)
    chord = f"least({_norm(from_start)}, {_norm(from_end)})"
    return f"""if(
        {_norm(normal)} > {MIN_ARC_LENGTH_M}D * {EARTH_RADIUS_SQL}
            AND {_dot(from_start, _cross(normal, START))} >= 0 AND {_dot(from_end, _cross(normal, END))} <= 0,
        asin(least(abs({_dot(from_start, normal)}) / {_norm(normal)} / {EARTH_RADIUS_SQL}, 1)),
        2 * asin(least({chord} / 2 / {EARTH_RADIUS_SQL}, 1))) * {EARTH_RADIUS_SQL}"""


def _refine_candidate_boxes(
    stops: DataFrame, arcs: DataFrame, arcs_per_child: int
) -> DataFrame:
    """Replace each stop's ``box`` with the child boxes that may contain the nearest point on the shape."""
    # Upper bound on how far an arc deviates from its chord.
    padding = f"({_dot(_subtract(END, START), _subtract(END, START))} / 4 / {EARTH_RADIUS_SQL} + {MIN_ARC_LENGTH_M}D)"
    bounds = [
        F.expr(bound)
        for axis, a, b in zip(AXES, START, END)
        for bound in (
            f"min(least({a}, {b}) - {padding}) low_{axis}",
            f"max(greatest({a}, {b}) + {padding}) high_{axis}",
        )
    ]
    first_point = [F.min_by(start, "arc").alias(start) for start in START]
    child_boxes = arcs.groupBy(
        "shape_id", F.expr(f"arc div {arcs_per_child} AS part")
    ).agg(*bounds, *first_point)
    candidates = stops.join(
        child_boxes.withColumn("box", F.expr(f"part div {BOX_SIZE}")),
        ["shape_id", "box"],
    )
    upper_bound = F.min(F.expr(_norm(_subtract(STOP, START)))).over(
        Window.partitionBy("shape_id", "stop_id")
    )
    box_distance = _norm(
        [
            f"greatest(low_{axis} - stop_{axis}, stop_{axis} - high_{axis}, 0)"
            for axis in AXES
        ]
    )
    return (
        candidates.withColumns({"seen": upper_bound, "box": F.col("part")})
        .filter(f"{box_distance} <= seen")
        .select(*stops.columns)
    )


def compute_shape_offsets(
    stop_times: DataFrame,
    trips: DataFrame,
    stop_locations: DataFrame,
    shapes: DataFrame,
) -> DataFrame:
    """Return the trip count and minimum stop-to-shape distance for each shape and stop linked by a trip."""
    segments = build_shape_segments(shapes).withColumn(
        "next", F.coalesce("next", F.struct(*POINT_COLUMNS))
    )
    arcs = with_row_number(
        segments.distinct(), POINT_COLUMNS, "arc", by=["shape_id"]
    ).withColumn("arc", F.col("arc") - 1)
    arcs = _with_cartesian_coordinates(
        _with_cartesian_coordinates(arcs, "start", "lat", "lon"),
        "end",
        "next.lat",
        "next.lon",
    )
    arcs, metrics = materialize_with_metrics(
        arcs.select("shape_id", "arc", *START, *END),
        last=F.max("arc"),
        arcs=F.count("*"),
    )

    visits = filled(stop_times, "trip_id", "stop_id").select("trip_id", "stop_id")
    trip_stops = repartition_by_row_count(
        visits, ["trip_id"], stop_times.count()
    ).distinct()
    trip_shape_stops = trip_stops.join(
        select_distinct_non_null(trips, "trip_id", "shape_id"), "trip_id"
    )
    shape_stops = trip_shape_stops.groupBy("shape_id", "stop_id").agg(
        F.count("*").alias("trip_count")
    )
    stops, stop_count = materialize_with_count(
        _with_cartesian_coordinates(
            shape_stops.join(stop_locations, "stop_id"), "stop", "lat", "lon"
        )
    )
    stops = stops.selectExpr("*", "0L AS box")
    levels = next(
        level for level in range(64) if (metrics["last"] or 0) < BOX_SIZE ** (level + 1)
    )
    for level in range(levels, 0, -1):
        stops = _refine_candidate_boxes(stops, arcs, BOX_SIZE**level)
    join_keys = ["shape_id", "box"]
    row_count = stop_count + metrics["arcs"]
    indexed_arcs = arcs.withColumn("box", F.expr(f"arc div {BOX_SIZE}"))
    candidates = repartition_by_row_count(stops, join_keys, row_count).join(
        repartition_by_row_count(indexed_arcs, join_keys, row_count), join_keys
    )
    return candidates.groupBy(*shape_stops.columns).agg(
        F.min(F.expr(_distance_to_arc_sql())).alias("offset_m")
    )
