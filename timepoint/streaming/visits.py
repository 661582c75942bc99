"""Streaming jobs for stop visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.headways import peak_visits, join_trips_to_routes
from timepoint.operators.relational import filled, union_all
from timepoint.operators.star import build_visit_facts
from timepoint.scratch import pin
from timepoint.sources.batches import AppendedTable, KeyedTable, latest_by, summed_by
from timepoint.sources.schemas import (
    STOP_TIME_COLUMNS,
    STOP_TIME_KEY,
    WAREHOUSE_SCHEMAS,
    create_empty_df,
)
from timepoint.streaming.job import StreamJob
from timepoint.streaming.sightings import deduplicate_with_counts

# QualityMonitor keeps one state store entry per trip and stop_sequence range of this size.
SEQUENCES_PER_STATE_ENTRY = 1024


class FactLoad(StreamJob):
    """Appends every visit to the fact table, exactly once."""

    reads = "stop_times"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._fact = AppendedTable(
            spark, f"{folder}/fact_stop_times", WAREHOUSE_SCHEMAS["fact_stop_times"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return build_visit_facts(stream_df)

    def store(self, rows: DataFrame, batch: int) -> None:
        self._fact.write(batch, rows)

    def result(self) -> DataFrame:
        return self._fact.read()


def _build_row_key_sql(*columns: str) -> str:
    """Build a SQL expression that encodes the columns as a null-safe, collision-free string key."""
    return " || ".join(
        f"nvl(octet_length(string({column})) || ':' || {column}, '-')"
        for column in columns
    )


class QualityMonitor(StreamJob):
    """Maintains the data quality audit's counts of rows, nulls, duplicates and orphans.

    Duplicates are total rows minus distinct rows. Distinct rows are tracked per trip and sequence range, since one
    state store entry per row would be slow. Ids and rows with a null key column are encoded as string keys (``mark``)
    and deduplicated individually, so each id is looked up only when first seen.
    """

    reads = "stop_times"
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, trips: DataFrame, stops: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        reference_dfs = (
            df.selectExpr(
                f"'{column}' AS kind",
                f"{_build_row_key_sql(column)} AS id",
                "true AS listed",
            )
            for column, df in (("trip_id", trips), ("stop_id", stops))
        )
        self._listed = pin(union_all(reference_dfs).distinct())
        schema = {"check_name": "string", "result": "bigint"}
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, summed_by("check_name"), compact_every=1
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        has_full_key = " AND ".join(f"{column} IS NOT NULL" for column in STOP_TIME_KEY)
        # Row counts use the batch timestamp as their deduplication key, so every batch emits its own count.
        batch_ts = "string(unix_micros(current_timestamp()))"
        key_exprs = {
            "rows": batch_ts,
            "rows_with_nulls": f"if({' OR '.join(f'{column} IS NULL' for column in STOP_TIME_COLUMNS)}, {batch_ts}, NULL)",
            "distinct_rows": f"if({has_full_key}, NULL, {_build_row_key_sql(*STOP_TIME_COLUMNS)})",
            "distinct_keys": f"if({has_full_key}, NULL, {_build_row_key_sql(*STOP_TIME_KEY)})",
            "stop_id": _build_row_key_sql("stop_id"),
            "trip_id": _build_row_key_sql("trip_id"),
        }
        keys_df = stream_df.selectExpr(
            *(f"{expr} AS {kind}" for kind, expr in key_exprs.items())
        )
        new_keys_df = deduplicate_with_counts(
            filled(keys_df.unpivot([], list(key_exprs), "kind", "mark"), "mark")
        )
        increments_df = self._gains(stream_df.filter(has_full_key))
        return new_keys_df.withColumn("marks", F.lit(1)).unionByName(
            increments_df, allowMissingColumns=True
        )

    @staticmethod
    def _gains(visits_df: DataFrame) -> DataFrame:
        """Count the new distinct rows and keys, as ``marks``, for each trip and sequence range in the batch."""
        row_key_sql = _build_row_key_sql(
            *(column for column in STOP_TIME_COLUMNS if column != "trip_id")
        )
        visit_sql = f"struct(stop_sequence AS distinct_keys, {row_key_sql} AS distinct_rows, current_timestamp() AS seen) AS visit"
        binned_df = visits_df.selectExpr(
            "trip_id",
            f"stop_sequence div {SEQUENCES_PER_STATE_ENTRY} AS stretch",
            visit_sql,
        )
        state_df = binned_df.groupBy("trip_id", "stretch").agg(
            F.collect_set("visit").alias("visits")
        )
        with_prior_df = state_df.withColumn(
            "earlier",
            F.expr("filter(visits, visit -> visit.seen != current_timestamp())"),
        )
        increment_sql = "'{0}', size(array_distinct(visits.{0})) - size(array_distinct(earlier.{0}))".format
        return with_prior_df.selectExpr(
            f"stack(2, {increment_sql('distinct_rows')}, {increment_sql('distinct_keys')}) AS (kind, marks)"
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        groups = rows.groupBy(
            "kind", F.expr("if(kind IN ('stop_id', 'trip_id'), mark, NULL) AS id")
        )
        counts_df = groups.agg(
            F.sum("marks").alias("marks"), F.sum("count").alias("count")
        )
        self._counts.write(
            batch, self._checks(counts_df.join(self._listed, ["kind", "id"], "left"))
        )

    def result(self) -> DataFrame:
        if self._counts.numbers():
            return self._counts.read()
        return self._checks(
            create_empty_df(
                self.spark,
                dict(kind="string", marks="bigint", count="bigint", listed="boolean"),
            )
        )

    @staticmethod
    def _checks(counts_df: DataFrame) -> DataFrame:
        row_count_sql = "coalesce(sum(count) FILTER (WHERE kind = '{}'), 0)".format
        distinct_count_sql = "coalesce(sum(marks) FILTER (WHERE kind = '{}' AND listed IS NULL), 0)".format
        checks = {
            "rows": row_count_sql("rows"),
            "rows_with_nulls": row_count_sql("rows_with_nulls"),
            "duplicate_rows": f"{row_count_sql('rows')} - {distinct_count_sql('distinct_rows')}",
            "duplicate_keys": f"{row_count_sql('rows')} - {distinct_count_sql('distinct_keys')}",
            "orphan_stops": distinct_count_sql("stop_id"),
            "orphan_trips": distinct_count_sql("trip_id"),
        }
        metrics_df = counts_df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in checks.items())
        )
        return metrics_df.unpivot([], list(checks), "check_name", "result")


class RouteHeadways(StreamJob):
    """Maintains peak headway statistics per route and stop. A late-arriving record splits an existing gap.

    The state store holds each group's visit count and distinct arrival seconds, so state size is bounded by the
    length of the peak periods however busy the stop is. A batch updates only the groups it has rows for.
    """

    reads = "stop_times"
    output_mode = "update"

    SERIES = ["route_id", "stop_id"]

    def __init__(
        self, spark: SparkSession, folder: str, trips: DataFrame, routes: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._routed = join_trips_to_routes(trips, routes, ["route_id"])
        key_schema = dict.fromkeys(self.SERIES, "string")
        schema = {
            **key_schema,
            "gaps": "bigint",
            "avg_headway_min": "double",
            "headway_std": "double",
        }
        self._statistics = KeyedTable(
            spark, f"{folder}/statistics", schema, latest_by(*key_schema)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        visits_df = filled(
            peak_visits(build_visit_facts(stream_df), self._routed), "stop_id"
        )
        arrivals_df = visits_df.groupBy(*self.SERIES).agg(
            (F.count("*") - 1).alias("gaps"),
            F.sort_array(F.collect_set("arrival_sec")).alias("seconds"),
        )
        gaps = "zip_with(seconds, slice(seconds, 2, size(seconds)), (sec, next) -> coalesce(next - sec, 0))"
        sum_squares = f"aggregate({gaps}, 0D, (total, gap) -> total + pow(gap, 2))"
        span = "(array_max(seconds) - array_min(seconds))"
        return arrivals_df.filter("gaps > 0").selectExpr(
            *self.SERIES,
            "gaps",
            f"{span} / gaps / 60 AS avg_headway_min",
            f"sqrt(greatest({sum_squares} - pow({span}, 2) / gaps, 0) / greatest(gaps - 1, 1)) / 60 AS headway_std",
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self._statistics.write(batch, rows)

    def result(self) -> DataFrame:
        return self._statistics.read()
