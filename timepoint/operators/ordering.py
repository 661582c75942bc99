"""Skew-tolerant window operations.

A window sends all rows of a key to one task, which fails for hot keys such as a central interchange or a
shuttle route. These operators detect hot keys from a small sample. Other keys use a regular window. Rows
with hot keys are sorted across the cluster and split into bounded slices, with values carried across slice
boundaries. Sampling only selects the strategy; both strategies give the same exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from timepoint.operators.skew import (
    prepare_skew_lookup,
    repartition_by_row_count,
    profile_keys,
    sample_for_skew,
)
from timepoint.scratch import pin, materialize_with_metrics
from timepoint.settings import ROWS_PER_GROUP

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index in its low bits and the partition ID in its high bits.
ROW_BITS = 33


def nulls_last(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in the given order, globally or within each ``by`` group.

    The rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding
    partitions. Only partition sizes are collected to the driver.
    """
    numbered = df.orderBy(*by, *order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    partition_id = F.shiftright(output_col, ROW_BITS)
    numbered, metrics = materialize_with_metrics(numbered, last=F.max(partition_id))
    row_number = F.col(output_col).bitwiseAND((1 << ROW_BITS) - 1) + 1
    if metrics["last"]:
        partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(index, 0) for index in range(metrics["last"])),
            initial=0,
        )
        row_number += F.get(
            F.from_json(F.lit(str(list(offsets))), "array<bigint>"),
            partition_id.cast("int"),
        )
    numbered = numbered.withColumn(output_col, row_number)
    if not by:
        return numbered
    grouped = numbered.withColumn("_group", F.struct(*by))
    group_starts = prepare_skew_lookup(
        grouped.groupBy("_group").agg(F.min(output_col).alias("_first"))
    )
    return grouped.join(group_starts, "_group").select(
        *df.columns, (F.col(output_col) - F.col("_first") + 1).alias(output_col)
    )


def _slice_sorted_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> tuple[DataFrame, Callable[[int], Column]]:
    """Return the rows with ``_position`` added, and a function mapping a relative row offset to its slice ID."""
    slice_size = ROWS_PER_GROUP.get(df.sparkSession)
    # A materialized tie-breaker lets the sort spread identical rows across partitions, consistently on task retries.
    with_tiebreaker = pin(df.withColumn("_tie", F.monotonically_increasing_id()))
    numbered = with_row_number(
        with_tiebreaker, [*keys, *order_by, "_tie"], "_position"
    ).drop("_tie")
    return numbered, lambda offset: F.expr(f"(_position + {offset}) div {slice_size}")


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    sample: DataFrame | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Add the one-row ``lag`` or ``lead`` columns from ``build_columns`` over each key's ordered rows.

    With no keys, the whole table is one group. ``sample`` is a cheaper substitute for ``sample_for_skew(df)``.
    ``together`` is a subset of ``keys`` to partition by: matching rows are co-located, except for hot keys, so they
    can be aggregated in the same task.
    """

    def apply_window(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_by))
        )

    def apply_sliced_window(rows: DataFrame) -> DataFrame:
        numbered, get_slice_id = _slice_sorted_rows(rows, keys, order_by)
        # Replicate boundary rows into the adjacent slice so that lag and lead can read them.
        replicated = numbered.withColumn(
            "_slice", F.explode(F.sequence(get_slice_id(-1), get_slice_id(1)))
        )
        windowed = replicated.withColumns(
            build_columns(Window.partitionBy(*keys, "_slice").orderBy("_position"))
        )
        return windowed.filter(F.col("_slice") == get_slice_id(0)).drop(
            "_slice", "_position"
        )

    return _apply_with_skew_split(
        df, keys, sample, apply_window, apply_sliced_window, together
    )


def with_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``before`` and ``after``: the nearest preceding and following non-null ``value`` within each key.

    Each is a struct of the ``value`` and its ``distance`` in rows. A row with a non-null value matches itself.
    """
    non_null_entry = F.when(
        value.isNotNull(), F.struct("_position", value.alias("value"))
    )

    def fill_both_directions(
        rows: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        running_window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, 0
        )
        last_non_null = F.last(non_null_entry, ignorenulls=True)
        return rows.withColumns(
            {
                "before": last_non_null.over(running_window.orderBy("_position")),
                "after": last_non_null.over(
                    running_window.orderBy(F.desc("_position"))
                ),
            }
        )

    def apply_window(rows: DataFrame) -> DataFrame:
        position = (
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint")
        )
        return fill_both_directions(rows.withColumn("_position", position), keys)

    def apply_sliced_window(rows: DataFrame) -> DataFrame:
        numbered, get_slice_id = _slice_sorted_rows(rows, keys, order_by)
        numbered = numbered.withColumn(
            "_slice",
            F.struct(F.struct(*keys).alias("key"), get_slice_id(0).alias("number")),
        )
        slice_window = Window.partitionBy("_slice.key").rowsBetween(
            Window.unboundedPreceding, -1
        )
        boundary_values = numbered.groupBy("_slice").agg(
            F.min(non_null_entry).alias("first"), F.max(non_null_entry).alias("last")
        )
        boundary_values = boundary_values.select(
            "_slice",
            F.max("last").over(slice_window.orderBy("_slice.number")).alias("_before"),
            F.min("first")
            .over(slice_window.orderBy(F.desc("_slice.number")))
            .alias("_after"),
        )
        joined = fill_both_directions(numbered, ["_slice"]).join(
            boundary_values, "_slice"
        )
        nearest_cols = {
            side: F.coalesce(side, f"_{side}") for side in ("before", "after")
        }
        return joined.withColumns(nearest_cols).drop("_slice", "_before", "_after")

    def with_distance(side: str) -> Column:
        distance = F.abs(F.col(f"{side}._position") - F.col("_position")).alias(
            "distance"
        )
        return F.when(F.col(side).isNotNull(), F.struct(f"{side}.value", distance))

    nearest = _apply_with_skew_split(
        df, keys, sample, apply_window, apply_sliced_window
    )
    return nearest.withColumns(
        {side: with_distance(side) for side in ("before", "after")}
    ).drop("_position")


def _apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    sample: DataFrame | None,
    apply_window: Callable[[DataFrame], DataFrame],
    apply_sliced_window: Callable[[DataFrame], DataFrame],
    together: Sequence[str] = (),
) -> DataFrame:
    if not keys:
        return apply_sliced_window(df)
    row_count, is_hot_key = profile_keys(
        sample_for_skew(df) if sample is None else sample, together or keys
    )
    non_skewed = df if is_hot_key is None else df.filter(~is_hot_key)
    windowed = apply_window(
        repartition_by_row_count(non_skewed, together, row_count)
        if together
        else non_skewed
    )
    return (
        windowed
        if is_hot_key is None
        else windowed.unionByName(apply_sliced_window(df.filter(is_hot_key)))
    )
