"""Parsing of feed deliveries. The input has one row per CSV file, with ``feed_id``, ``file_name`` and ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    cast_text,
    unquoted,
)
from timepoint.sources.schemas import FEED_SCHEMAS

REQUIRED_FILES = [f"{name}.txt" for name in FEED_SCHEMAS]


def missing_files(files: DataFrame) -> DataFrame:
    """Return each delivery's missing required files as the array ``missing_files``."""
    required_file_name = F.when(
        F.col("file_name").isin(REQUIRED_FILES), F.col("file_name")
    )
    missing = F.array_except(F.lit(REQUIRED_FILES), F.collect_set(required_file_name))
    return files.groupBy("feed_id").agg(missing.alias("missing_files"))


def _with_header(files: DataFrame) -> DataFrame:
    split_files = files.select(
        "feed_id", "file_name", split_csv_records("body").alias("records")
    )
    header = F.transform(split_csv_fields(F.get("records", 0)), unquoted)
    return split_files.withColumn(
        "header", F.coalesce(header, F.array().cast("array<string>"))
    )


def _parse_records(
    files_with_header: DataFrame, *file_columns: Column | str
) -> DataFrame:
    """Explode to one row per record. The header is ``record_no`` 0; ``surplus`` is the field count minus the header's."""
    files = files_with_header.select(
        "feed_id",
        "file_name",
        F.array_size("header").alias("width"),
        *file_columns,
        "records",
    )
    records = files.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    ).drop("records")
    parsed_records = records.withColumn("fields", split_csv_fields(F.col("record")))
    return parsed_records.withColumn("surplus", F.array_size("fields") - F.col("width"))


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List every delivered file with its columns and record counts, plus every missing required file."""
    status = F.when(F.col("file_name").isin(REQUIRED_FILES), "present").otherwise(
        "extra"
    )
    records = _parse_records(
        _with_header(files),
        status.alias("status"),
        F.col("header").alias("column_names"),
    )
    delivered = records.groupBy("feed_id", "file_name", "status", "column_names").agg(
        F.count_if(F.col("record_no") > 0).alias("record_count"),
        F.count_if(F.col("surplus") < 0).alias("short_records"),
        F.count_if(F.col("surplus") > 0).alias("long_records"),
    )
    missing = missing_files(files).selectExpr(
        "feed_id", "explode(missing_files) AS file_name", "'missing' AS status"
    )
    return delivered.unionByName(missing, allowMissingColumns=True)


def parse_feed_records(files: DataFrame) -> DataFrame:
    """Parse the data records of the required files, mapping fields to schema columns by header name.

    ``field_0``, ``field_1`` and so on hold the text of the file's standard columns in schema order.
    ``overlong_record`` holds the raw record if it has more fields than the header.
    """
    columns_by_file = F.create_map(
        *(
            F.lit(item)
            for name in FEED_SCHEMAS
            for item in (f"{name}.txt", list(FEED_SCHEMAS[name]))
        )
    )
    header_positions = F.transform(
        columns_by_file[F.col("file_name")],
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    records = _parse_records(
        _with_header(files.filter(F.col("file_name").isin(REQUIRED_FILES))),
        header_positions.alias("places"),
    )
    field_indices = range(max(len(schema) for schema in FEED_SCHEMAS.values()))
    aligned_records = records.filter("record_no > 0").selectExpr(
        "feed_id",
        "file_name",
        "record_no",
        "if(surplus > 0, record, NULL) AS overlong_record",
        *(
            f"get(fields, get(places, {index})) AS field_{index}"
            for index in field_indices
        ),
    )
    return aligned_records.withColumns(
        {f"field_{index}": unquoted(F.col(f"field_{index}")) for index in field_indices}
    )


def build_typed_table(records: DataFrame, table_name: str) -> DataFrame:
    """Build one feed table from ``parse_feed_records`` output, with ``feed_id`` and the standard columns and types."""
    valid_records = records.filter(
        (F.col("file_name") == f"{table_name}.txt") & F.isnull("overlong_record")
    )
    columns = enumerate(FEED_SCHEMAS[table_name].items())
    return valid_records.select(
        "feed_id",
        *(
            cast_text(f"field_{index}", data_type).alias(column)
            for index, (column, data_type) in columns
        ),
    )
