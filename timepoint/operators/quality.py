"""Data quality checks for a raw feed.

Checks report issues without cleaning the data. String comparisons are exact, and equality is null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.operators.relational import filled, union_all, with_bloom_filter_flag
from timepoint.scratch import pin
from timepoint.sources.schemas import FEED_SCHEMAS, Feed, conform_to_schema

REPORT_COLUMNS = ("check_name", "table_name", "subject", "result")
FINDING_SCHEMA = (
    "struct<check_name: string, table_name: string, subject: string, result: double>"
)

PRIMARY_KEYS = {
    "stops": ("stop_id",),
    "routes": ("route_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_sequence"),
}

# Modulus for mapping a trip's sequence numbers to bitmap slots. A prime limits collisions for evenly spaced numbers.
SEQUENCE_SLOTS = 251


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references ``parent``. An optional foreign key may be null."""

    child: str
    parent: str
    column: str
    optional: bool = False


FOREIGN_KEYS = (
    ForeignKey("stop_times", "stops", "stop_id"),
    ForeignKey("stop_times", "trips", "trip_id"),
    ForeignKey("trips", "routes", "route_id"),
    ForeignKey("trips", "calendar", "service_id"),
    ForeignKey("trips", "shapes", "shape_id", optional=True),
)


def _normalize_feed(feed: Feed) -> dict[str, DataFrame]:
    """Drop ``line_no`` and replace NaN with null in every table."""

    def replace_nan_with_null(df: DataFrame) -> DataFrame:
        renamed = _rename_columns_by_position(df)
        exprs = (
            f"nanvl({column}, NULL)" if dtype == "double" else column
            for column, dtype in renamed.dtypes
        )
        return renamed.selectExpr(*exprs).toDF(*df.columns)

    return {
        name: replace_nan_with_null(df.drop("line_no")) for name, df in feed.items()
    }


def _select_feed_columns(feed: Feed, name: str, *columns: str) -> DataFrame:
    return conform_to_schema(
        feed[name], {column: FEED_SCHEMAS[name][column] for column in columns}
    )


def _table_name(name: str) -> Column:
    return F.lit(name).alias("table_name")


def compute_table_shapes(feed: Feed) -> DataFrame:
    """Return each table's row count and column names."""
    return union_all(
        df.agg(
            _table_name(name),
            F.count("*").alias("row_count"),
            F.lit(df.columns).cast("array<string>").alias("column_names"),
        )
        for name, df in _normalize_feed(feed).items()
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since CSV headers may contain arbitrary text."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def profile_columns(feed: Feed) -> DataFrame:
    """Return each column's position, data type and non-null count, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        renamed = _rename_columns_by_position(df)
        counts_sql = ", ".join(f"count({column})" for column in renamed.columns)
        counts = renamed.selectExpr(
            "count(*) AS row_count", f"array({counts_sql}) AS counts"
        )
        return counts.selectExpr(
            "posexplode(counts) AS (position, non_null_count)", "row_count"
        ).select(
            _table_name(name),
            F.get(F.lit(df.columns), "position").alias("column_name"),
            "position",
            F.get(F.lit([dtype for _, dtype in renamed.dtypes]), "position").alias(
                "data_type"
            ),
            "non_null_count",
            "row_count",
        )

    return union_all(
        profile_table(name, df) for name, df in _normalize_feed(feed).items()
    )


def count_nulls(feed: Feed) -> DataFrame:
    """Return the null count for each column that contains nulls."""
    profile = profile_columns(feed)
    counts = profile.selectExpr(
        "table_name", "column_name", "row_count - non_null_count AS null_count"
    )
    return counts.filter("null_count > 0")


def _count_duplicates_and_nulls(name: str, df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, duplicate count and per-column null counts, using a single scan."""
    renamed = _rename_columns_by_position(df)
    sum_sql = "coalesce(sum({}), 0)".format
    null_counts_sql = ", ".join(
        sum_sql(f"if({column} IS NULL, count, 0)") for column in renamed.columns
    )
    row_frequencies = renamed.groupBy(*renamed.columns).count()
    return row_frequencies.agg(
        _table_name(name),
        F.expr(sum_sql("count")).alias("row_count"),
        F.expr(sum_sql("greatest(count - 1, 0)")).alias("duplicates"),
        F.lit(df.columns).cast("array<string>").alias("column_names"),
        F.expr(f"CAST(array({null_counts_sql}) AS array<bigint>)").alias("nulls"),
    )


def _count_feed_duplicates_and_nulls(feed: Feed) -> DataFrame:
    return union_all(
        _count_duplicates_and_nulls(name, df)
        for name, df in _normalize_feed(feed).items()
    )


def duplicate_rows(feed: Feed) -> DataFrame:
    """Count exact duplicate rows per table, excluding first occurrences."""
    return _count_feed_duplicates_and_nulls(feed).select("table_name", "duplicates")


def duplicate_keys(feed: Feed) -> DataFrame:
    """Count rows with a duplicate primary key per table, excluding first occurrences."""
    key_stats = union_all(
        _count_duplicates_and_nulls(name, _select_feed_columns(feed, name, *key))
        for name, key in PRIMARY_KEYS.items()
    )
    return key_stats.selectExpr(
        "table_name", "array_join(column_names, ',') AS key_columns", "duplicates"
    )


def find_duplicate_keys(feed: Feed) -> DataFrame:
    """Return duplicated primary keys. ``versions`` is 1 for exact duplicates and higher for conflicting rows."""

    def find_table_duplicates(name: str, key: Sequence[str]) -> DataFrame:
        versions = (
            _select_feed_columns(feed, name, *FEED_SCHEMAS[name])
            .groupBy(*FEED_SCHEMAS[name])
            .count()
        )
        key_counts = versions.groupBy(*key).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("versions")
        )
        sequence = (
            F.col("stop_sequence")
            if "stop_sequence" in key
            else F.lit(None).cast("int")
        )
        return key_counts.filter("row_count > 1").select(
            _table_name(name),
            F.col(key[0]).alias("key_id"),
            sequence.alias("stop_sequence"),
            "row_count",
            "versions",
        )

    return union_all(
        find_table_duplicates(name, key) for name, key in PRIMARY_KEYS.items()
    )


def _get_foreign_keys(feed: Feed) -> list[ForeignKey]:
    return [
        fk
        for fk in FOREIGN_KEYS
        if not fk.optional or fk.column in feed[fk.child].columns
    ]


def _count_rows_per_foreign_key(feed: Feed) -> dict[ForeignKey, DataFrame]:
    """Count ``child_rows`` and ``parent_rows`` per ``key`` value for each foreign key in the feed.

    Aggregating both sides together takes a single shuffle and treats null as a regular key value.
    """

    def count_rows_by_key(fk: ForeignKey) -> DataFrame:
        child, parent = (
            _select_feed_columns(feed, name, fk.column).toDF("key")
            for name in (fk.child, fk.parent)
        )
        references = (filled(child, "key") if fk.optional else child).withColumn(
            "used", F.lit(True)
        )
        grouped = references.unionByName(
            parent.withColumn("used", F.lit(False))
        ).groupBy("key")
        return grouped.agg(
            F.count_if("used").alias("child_rows"),
            F.count_if(~F.col("used")).alias("parent_rows"),
        )

    return {fk: count_rows_by_key(fk) for fk in _get_foreign_keys(feed)}


def _foreign_key_tables_sql(fk: ForeignKey) -> list[str]:
    return [f"'{fk.child}' AS child_table", f"'{fk.parent}' AS parent_table"]


def _count_keys_by_status(feed: Feed) -> DataFrame:
    """Count distinct key values by foreign key (``link``) and status, scanning each table once.

    ``used`` keys appear in the child table, and ``unlisted`` keys are missing from the parent. A trip that may have
    duplicate sequence numbers gets its own row, with its ID in ``repeating``.
    """
    foreign_keys = _get_foreign_keys(feed)

    def unpivot_keys(name: str) -> DataFrame:
        table_fks = {
            index: fk
            for index, fk in enumerate(foreign_keys)
            if name in (fk.child, fk.parent)
        }
        sequence_cols = {"trip_id": "stop_sequence"} if name == "stop_times" else {}
        stack_args = ", ".join(
            f"{n}, {fk.column}, {name == fk.child}, {fk.optional}, {sequence_cols.get(fk.column, 'int(NULL)')}"
            for n, fk in table_fks.items()
        )
        df = _select_feed_columns(
            feed,
            name,
            *(fk.column for fk in table_fks.values()),
            *sequence_cols.values(),
        )
        return df.selectExpr(
            f"stack({len(table_fks)}, {stack_args}) AS (link, key, used, optional, sequence)"
        )

    key_values = union_all(
        map(
            unpivot_keys,
            dict.fromkeys(
                name for fk in foreign_keys for name in (fk.child, fk.parent)
            ),
        )
    )
    key_slots = key_values.filter("key IS NOT NULL OR NOT optional").withColumn(
        "slot", F.pmod("sequence", SEQUENCE_SLOTS)
    )
    words = range(SEQUENCE_SLOTS // 64 + 1)
    bit_count_sql = " + ".join(
        f"bit_count(bit_or(if(slot div 64 = {word}, shiftleft(1L, slot % 64), 0)))"
        for word in words
    )
    key_status = key_slots.groupBy("link", "key").agg(
        F.some("used").alias("used"),
        F.every("used").alias("unlisted"),
        F.expr(f"count(slot) > {bit_count_sql} AS repeats"),
    )
    return key_status.groupBy(
        "link", "used", "unlisted", F.expr("if(repeats, key, NULL) AS repeating")
    ).count()


def _summarize_foreign_keys(feed: Feed, key_counts: DataFrame) -> DataFrame:
    def build_summary_sql(index: int, fk: ForeignKey) -> str:
        count_sql = (
            f"coalesce(sum(count) FILTER (WHERE link = {index} AND {{}}), 0)".format
        )
        metrics = (
            f"{count_sql('used')} AS child_keys",
            f"{count_sql('used AND unlisted')} AS orphan_keys",
        )
        return f"struct({', '.join((*_foreign_key_tables_sql(fk), f"'{fk.column}' AS key_column", *metrics))})"

    return key_counts.selectExpr(
        f"inline(array({', '.join(build_summary_sql(*indexed_fk) for indexed_fk in enumerate(_get_foreign_keys(feed)))}))"
    )


def check_referential_integrity(feed: Feed) -> DataFrame:
    """Count distinct child keys and orphan keys for each foreign key, scanning each table once."""
    return _summarize_foreign_keys(feed, _count_keys_by_status(feed))


def orphan_keys(feed: Feed) -> DataFrame:
    """Return foreign key values missing from the parent table, with their child row counts."""
    return union_all(
        key_counts.filter("parent_rows = 0").selectExpr(
            *_foreign_key_tables_sql(fk), "key AS orphan_key", "child_rows"
        )
        for fk, key_counts in _count_rows_per_foreign_key(feed).items()
    )


def find_unused_keys(feed: Feed) -> DataFrame:
    """Return parent keys that are never referenced, with their parent row counts."""
    return union_all(
        filled(key_counts, "key")
        .filter("child_rows = 0")
        .selectExpr(
            f"'{fk.parent}' AS table_name", "key AS key_id", "parent_rows AS row_count"
        )
        for fk, key_counts in _count_rows_per_foreign_key(feed).items()
    )


def coverage(feed: Feed) -> DataFrame:
    """Return one row with distinct route, stop and trip counts, total visits, and visits per trip in ``trips``."""
    distinct_counts = {
        "route_count": _select_feed_columns(feed, "routes", "route_id").agg(
            F.count_distinct("route_id")
        ),
        "stop_count": _select_feed_columns(feed, "stops", "stop_id").agg(
            F.count_distinct("stop_id")
        ),
        "trip_count": _select_feed_columns(feed, "trips", "trip_id").agg(
            F.count_distinct("trip_id")
        ),
    }
    visits = feed["stop_times"].agg(F.count("*").alias("visits"))
    totals = visits.select(
        *(count.scalar().alias(name) for name, count in distinct_counts.items()),
        "visits",
    )
    return totals.withColumn("stops_per_trip", F.try_divide("visits", "trip_count"))


def compute_bounding_box(stops: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum stop coordinates, including invalid locations."""
    return conform_to_schema(stops, FEED_SCHEMAS["stops"]).selectExpr(
        *(
            f"{bound}(nanvl(stop_{axis}, NULL)) AS {bound}_{axis}"
            for axis in ("lat", "lon")
            for bound in ("min", "max")
        )
    )


def _finding_sql(fields: str) -> str:
    """Build SQL for a finding struct from its check, table, subject and result expressions."""
    return f"CAST(struct({fields}) AS {FINDING_SCHEMA})"


def _explode_findings(
    check_df: DataFrame, *findings: str, extra_findings: str = "array()"
) -> DataFrame:
    """Explode each check row into one row per finding, including those in the SQL array ``extra_findings``."""
    return check_df.selectExpr(
        f"inline(concat(array({', '.join(map(_finding_sql, findings))}), {extra_findings}))"
    )


def _audit_table(name: str, df: DataFrame, suspect_trips: DataFrame) -> DataFrame:
    """Compute a table's findings in one scan by grouping identical rows, then rolling up by primary key.

    ``suspect_trips`` lists trips that may have duplicate sequence numbers. A visit with a fully non-null key whose
    trip is ruled out by the Bloom filter is unique (``single``), so it is counted without being shuffled.
    """
    key = PRIMARY_KEYS.get(name, ())
    renamed = _rename_columns_by_position(df)
    aliases = {column: f"c{position}" for position, column in enumerate(df.columns)}

    def build_cast_sql(column: str) -> str:
        return (
            f"try_cast({aliases.get(column, 'NULL')} AS {FEED_SCHEMAS[name][column]})"
        )

    # Each measure is (aggregate function, input expression). The function must be able to re-aggregate its own output.
    measures = {
        "row_count": ("sum", "count"),
        "versions": ("sum", "if(single, count, 1)"),
    }
    measures |= {
        f"{alias}_nulls": ("sum", f"if({alias}_null, count, 0)")
        for alias in renamed.columns
    }
    results = {
        ("rows", ""): "nvl(row_count, 0)",
        ("duplicate_rows", ""): "nvl(row_count - versions, 0)",
    }
    results |= {
        ("nulls", column): f"{alias}_nulls" for column, alias in aliases.items()
    }
    for bound, axis in product(
        ("min", "max"), ("stop_lat", "stop_lon") if name == "stops" else ()
    ):
        measures[f"{bound}_{axis}"], results[bound, axis] = (
            bound,
            build_cast_sql(axis),
        ), f"{bound}_{axis}"

    rows = renamed.withColumn("single", F.lit(False))
    if name == "stop_times":
        flagged = with_bloom_filter_flag(
            renamed.withColumn("trip", F.expr(build_cast_sql("trip_id"))),
            suspect_trips.toDF("trip"),
            ["trip"],
        )
        has_complete_key = (
            f"trip IS NOT NULL AND {build_cast_sql('stop_sequence')} IS NOT NULL"
        )
        rows = flagged.withColumn(
            "single", F.expr(f"{has_complete_key} AND NOT suspect")
        )
    values = [f"if(single, NULL, {alias}) AS {alias}" for alias in renamed.columns]
    masked = rows.selectExpr(
        "single",
        *values,
        *(f"{alias} IS NULL AS {alias}_null" for alias in renamed.columns),
    )
    groups = masked.groupBy(*masked.columns).count()
    agg_exprs = [
        F.expr(f"{function}({value}) AS {measure}")
        for measure, (function, value) in measures.items()
    ]
    if key:
        groups = groups.groupBy(
            "single",
            *(F.expr(f"{build_cast_sql(column)} AS {column}") for column in key),
        ).agg(*agg_exprs)
        agg_exprs = [
            F.expr(f"{function}({measure}) AS {measure}")
            for measure, (function, _) in measures.items()
        ]
        agg_exprs += [
            F.expr("nvl(sum(if(single, row_count, 1)), 0) AS keys"),
            F.count(key[0]).alias("ids"),
        ]
        results["duplicate_keys", ",".join(key)] = "nvl(row_count, 0) - keys"
    if len(key) == 1:
        results["distinct_ids", ""] = "ids"
    values = f"posexplode(array({', '.join(f'double({result})' for result in results.values())})) AS (place, result)"
    check, subject = (F.get(F.lit(list(labels)), "place") for labels in zip(*results))
    return (
        groups.agg(*agg_exprs)
        .selectExpr(values)
        .select(check, F.lit(name), subject, "result")
        .toDF(*REPORT_COLUMNS)
    )


def quality_report(feed: Feed) -> DataFrame:
    """Run all checks and return a single table of findings.

    Each table is scanned at most twice: once in full and once for its foreign keys.
    """
    unpivot_sql = "stack(2, 'child_keys', child_keys, 'orphan_keys', orphan_keys) AS (check_name, result)"
    key_counts = pin(_count_keys_by_status(feed))
    fk_findings = _summarize_foreign_keys(feed, key_counts).selectExpr(
        unpivot_sql, "child_table AS table_name", "key_column AS subject"
    )
    suspect_trips = filled(key_counts, "repeating").select("repeating")
    findings = union_all(
        [
            *(
                _audit_table(*named_table, suspect_trips)
                for named_table in _normalize_feed(feed).items()
            ),
            fk_findings,
        ]
    )

    # There are only a few findings per column, so it is safe to collect them into one row to derive stops_per_trip.
    result_sql = (
        "max(result) FILTER (WHERE check_name = '{}' AND table_name = '{}')".format
    )
    ratio_sql = f"try_divide({result_sql('rows', 'stop_times')}, {result_sql('distinct_ids', 'trips')})"
    derived_finding = f"CAST(struct('stops_per_trip', 'stop_times', '', {ratio_sql}) AS {FINDING_SCHEMA})"
    report = findings.filter("check_name != 'nulls' OR result > 0")
    return report.selectExpr(
        f"inline(array_append(collect_list(struct({', '.join(REPORT_COLUMNS)})), {derived_finding}))"
    )
