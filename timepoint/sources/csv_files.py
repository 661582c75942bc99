"""CSV I/O with headers, preserving surrounding whitespace, quotes, backslashes, newlines and literals such as NA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.ordering import with_row_number
from timepoint.sources.schemas import EXPORT_SCHEMAS, conform_to_schema

# Comma-separated UTF-8 with a header row. Quotes are escaped by doubling, and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit the size of each output file.
RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files. Any sort order is preserved when the files are read in name order."""
    options = {
        **CSV_OPTIONS,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": RECORDS_PER_FILE,
    }
    df.write.mode("overwrite").options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, line_numbers: bool = False, **options: object
) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header row.

    Mismatched headers within a directory fail the read rather than misalign columns. ``line_numbers``
    adds ``line_no``, each record's position across the source files.
    """
    df = spark.read.options(**CSV_OPTIONS, enforceSchema=False, **options).csv(path)
    if not line_numbers:
        return df
    source_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return with_row_number(
        df.withColumn("_source", source_position), ["_source"], "line_no"
    ).drop("_source")


def write_export(df: DataFrame, export_dir: str, name: str) -> None:
    """Write the named export to ``export_dir``, overwriting any previous version."""
    write_csv(df.select(*EXPORT_SCHEMAS[name]), f"{export_dir}/{name}.csv")


def read_export(
    spark: SparkSession, export_dir: str, name: str, line_numbers: bool = False
) -> DataFrame:
    """Read the named export, resolving columns by name and casting them to the export schema."""
    df = read_csv(
        spark, f"{export_dir}/{name}.csv", line_numbers, multiLine=True, lineSep="\n"
    )
    return conform_to_schema(
        df,
        (
            {"line_no": "bigint", **EXPORT_SCHEMAS[name]}
            if line_numbers
            else EXPORT_SCHEMAS[name]
        ),
    )


def read_edges(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported edge list. Endpoints are never null, so an empty source or target is an empty-string ID."""
    return read_export(spark, export_dir, "stop_graph_edges").fillna(
        "", ["source", "target"]
    )
