"""I/O for raw feeds, stored as a directory of Parquet tables (``stops.parquet``) or CSV with headers (``stops.txt``)."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.scratch import run_concurrently
from timepoint.sources.csv_files import write_csv
from timepoint.sources.csv_records import CsvTable, read_published_csv
from timepoint.sources.files import exists, compute_listing_digest
from timepoint.sources.schemas import (
    FEED_SCHEMAS,
    TABLE_SCHEMAS,
    Feed,
    conform_to_schema,
    to_ddl,
)

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet with its declared schema, falling back to CSV for feed tables."""
    if name in FEED_SCHEMAS and not exists(spark, f"{feed_dir}/{name}.parquet"):
        return conform_to_schema(
            read_feed(spark, feed_dir, [name])[name], TABLE_SCHEMAS[name]
        )
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{feed_dir}/{name}.parquet"
    )


def read_feed_and_rejects(
    spark: SparkSession,
    feed_dir: str,
    table_names: Collection[str] = FEED_SCHEMAS.keys(),
    null_words: Collection[str] = (),
) -> tuple[Feed, Feed]:
    """Return the raw feed tables and any rejected records, both keyed by table name. Raise if a table is missing.

    Missing columns are not added and unknown columns remain strings, so the audit can detect them. IDs are always
    strings. In CSV files, only empty fields and values in ``null_words`` (such as ``NA``) are read as null.
    """

    def read_raw_table(name: str) -> CsvTable:
        if exists(spark, f"{feed_dir}/{name}.parquet"):
            return CsvTable(spark.read.parquet(f"{feed_dir}/{name}.parquet"))
        path = f"{feed_dir}/{name}.txt"
        if not exists(spark, path):
            raise FileNotFoundError(
                f"The feed in {feed_dir} has neither {name}.txt nor {name}.parquet."
            )
        raw_df, rejected_df = read_published_csv(
            spark, path, line_numbers=name == "stops"
        )
        if rejected_df is not None:
            log.warning(
                "%s has overlong or unclosed records, which aren't loaded. The audit lists them.",
                path,
            )
        if null_words:
            raw_df = raw_df.replace(list(null_words), None)
        casts = {
            column: F.col(column).try_cast(FEED_SCHEMAS[name][column])
            for column in raw_df.columns
            if column in FEED_SCHEMAS[name]
        }
        return CsvTable(raw_df.withColumns(casts), rejected_df)

    tables = dict(
        zip(
            table_names,
            run_concurrently(
                spark, [partial(read_raw_table, name) for name in table_names]
            ),
        )
    )
    rejects = {
        name: table.set_aside
        for name, table in tables.items()
        if table.set_aside is not None
    }
    return {name: table.rows for name, table in tables.items()}, rejects


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table_names: Collection[str] = FEED_SCHEMAS.keys(),
    null_words: Collection[str] = (),
) -> Feed:
    """Return the tables from ``read_feed_and_rejects`` without the rejected records."""
    return read_feed_and_rejects(spark, feed_dir, table_names, null_words)[0]


def compute_feed_digest(
    spark: SparkSession,
    feed_dir: str,
    table_names: Collection[str] = FEED_SCHEMAS.keys(),
) -> str:
    """Return a digest that changes whenever any of the tables' files is added, removed or rewritten."""
    return compute_listing_digest(
        spark,
        (
            f"{feed_dir}/{name}.{ext}"
            for name in table_names
            for ext in ("parquet", "txt")
        ),
    )


def write_feed(spark: SparkSession, feed: Feed, feed_dir: str) -> None:
    """Write feed tables as CSV with headers, preserving the source order of stops."""

    def write_table(name: str) -> None:
        write_csv(
            sort_by_line_number(feed[name]).drop("line_no"), f"{feed_dir}/{name}.txt"
        )

    run_concurrently(spark, [partial(write_table, name) for name in feed])


def sort_by_line_number(df: DataFrame) -> DataFrame:
    """Sort by ``line_no`` if the column is present."""
    return df.orderBy("line_no") if "line_no" in df.columns else df
