"""Small test feeds. All data and injected data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from timepoint.sources.schemas import TABLE_SCHEMAS, Schema

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# Non-nullable columns by table. Rows with the same value in the first listed column are exact duplicates.
NON_NULL_COLUMNS = {
    "stops": ["line_no"],
    "feed_files": list(TABLE_SCHEMAS["feed_files"]),
    "eta_requests": ["request_id", "requested_at"],
    "stop_time_changes": [
        "change_id",
        "published_at",
        "change_type",
        "trip_id",
        "stop_sequence",
    ],
    "trip_loads": ["count_id", "service_date"],
}


def _to_arrow_table(schema: Schema, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table, padding missing trailing columns with nulls."""
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)


def make_df(spark: SparkSession, table_or_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of a named input table or a DDL string such as ``a int, b string``."""
    schema = TABLE_SCHEMAS.get(table_or_ddl) or dict(
        column.split() for column in table_or_ddl.split(",")
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[name], rows), path)


def write_tables(output_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write every input table as Parquet. Tables not given in ``rows`` are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_dirty_feed(source_dir: str, output_dir: Path) -> str:
    """Write a shuffled copy of a feed with injected nulls, duplicate rows and duplicate keys."""
    rng = random.Random(7)

    def inject_nulls(name: str, row: tuple, null_rate: float) -> tuple:
        required = NON_NULL_COLUMNS.get(name, ())
        return tuple(
            v if column in required or rng.random() > null_rate else None
            for column, v in zip(TABLE_SCHEMAS[name], row)
        )

    tables = {}
    for name in TABLE_SCHEMAS:
        source_rows = read_rows(source_dir, name)
        # Duplicates get the same nulls, because a redelivered request, change or count is always identical.
        corrupted = {row: inject_nulls(name, row, 0.02) for row in source_rows}
        rows = [corrupted[row] for row in source_rows]
        duplicates = rng.sample(rows, len(rows) // 20 + 1)
        if name == "stops":
            rows += [
                (10_000 + n, *inject_nulls(name, row, 0.3)[1:])
                for n, row in enumerate(duplicates)
            ]
        elif name not in NON_NULL_COLUMNS:
            rows += [inject_nulls(name, row, 0.1) for row in duplicates]
        elif name != "feed_files":
            rows += duplicates
        rng.shuffle(rows)
        tables[name] = rows
    return write_tables(output_dir, **tables)


def format_time(seconds: int | None) -> str | None:
    return (
        None
        if seconds is None
        else f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    )


def trip(trip_id: str, schedule: str) -> list[tuple]:
    """Parse a trip's ordered ``stop@arrival`` or ``stop@arrival/departure`` entries into ``stop_times`` rows."""
    stop_times = []
    for sequence, entry in enumerate(schedule.split(), start=1):
        stop, _, times = entry.partition("@")
        arrival, _, departure = times.partition("/")
        stop_times.append(
            (trip_id, stop, sequence, arrival or None, departure or arrival or None)
        )
    return stop_times


# 21 stop times, few enough to compute expected results by hand. Two stops are named Beta, and Island is never served.
SAMPLE_FEED = {
    "stops": [
        (number, str(number), name, 50 + number / 100, 8.0)
        for number, name in enumerate(
            ["Alpha", "Beta", "Gamma", "Delta", "Beta", "Island"], start=1
        )
    ],
    "routes": [
        (str(n), "A", f"R{n}", f"Line {n}", 1 if n == 30 else 3)
        for n in (10, 20, 30, 40)
    ],
    "calendar": [("daily", 1, 1, 1, 1, 1, 1, 1, "20250101", "20251231")],
    "trips": [
        (trip_id, route_id, "daily")
        for route_id, trip_ids in {
            "10": "a1 a2 a3",
            "20": "b1 b2",
            "30": "c1 c2",
            "40": "n1",
        }.items()
        for trip_id in trip_ids.split()
    ],
    "stop_times": [
        *trip("a1", "1@07:00:00 2@07:05:00 3@07:10:00"),
        *trip("a2", "1@07:20:00 2@07:26:00 3@07:31:00"),
        *trip("a3", "1@17:00:00 2@17:10:00 3@17:15:00"),
        *trip("b1", "3@08:00:00 4@08:04:00 5@08:04:00"),
        *trip("b2", "3@08:30:00 4@08:34:00/08:34:01 5@08:36:01"),
        *trip("c1", "1@09:00:00 3@09:15:00"),
        *trip("c2", "1@09:45:00 3@10:00:00"),
        *trip("n1", "5@24:50:00 4@25:10:00"),
    ],
}
