"""Parallel parsing of third-party CSV files without truncating or dropping records.

Spark's CSV reader silently drops extra fields, and needs a single task per file when fields may contain newlines.
It is used only for files with neither extra nor multiline fields. Other files are read as splittable text, and the
lines are reassembled into records: each file block is evaluated for both initial quote states (inside and outside
quotes), then one pass over the per-block results resolves the actual state.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from timepoint.functions.csv_text import split_csv_fields, unquoted
from timepoint.operators.ordering import with_row_number
from timepoint.scratch import pin, materialize_with_metrics
from timepoint.sources.csv_files import read_csv

# A quote opens a quoted field only at the start of the field. Elsewhere, as in 5" gate, it is a literal character.
IN_QUOTES = r'"(?:[^"]++|"")*+'
PLAIN_FIELD = r'(?!")[^,]*+'
SOUND_FIELD = rf'(?:{IN_QUOTES}"|{PLAIN_FIELD})'
ENDS_IN_QUOTES = rf'\A(?:(?:{IN_QUOTES}"[^,]*+|{PLAIN_FIELD}),)*+{IN_QUOTES}\z'

STARTS = {"outside": False, "inside": True}


class CsvTable(NamedTuple):
    """Parsed ``rows`` as string columns, with any rejected records (``record_no``, ``record``) in ``set_aside``."""

    rows: DataFrame
    set_aside: DataFrame | None = None


def _compose_quote_states(
    segments_df: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Accumulate ``outside`` and ``inside``, which flag whether a segment ends in quotes given that initial state.

    Each segment preserves, toggles or resets the state, so only the last reset and the toggle parity matter.
    """
    parity_df = segments_df.withColumn(
        "flipped",
        F.count_if(F.expr("outside AND NOT inside")).over(running_window) % 2 == 1,
    )
    last_reset = F.last(
        F.expr("if(outside = inside, outside != flipped, NULL)"), ignorenulls=True
    ).over(running_window)
    end_states = {
        state: F.coalesce(last_reset, F.lit(in_quotes)) != F.col("flipped")
        for state, in_quotes in STARTS.items()
    }
    return parity_df.withColumns(end_states).drop("flipped")


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's records, numbered from 0. After an unclosed quote, lines stay separate with ``closed`` false."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.col("value").rlike(r"\S").alias("written"),
        F.col("value").rlike(ENDS_IN_QUOTES).alias("outside"),
        F.concat(F.lit('"'), "value").rlike(ENDS_IN_QUOTES).alias("inside"),
    )
    block_window = Window.partitionBy("file", "block").orderBy("line")
    end_counts = {
        f"ended_{state}": F.count_if(F.expr(f"written AND NOT {state}")).over(
            block_window
        )
        for state in STARTS
    }
    lines_df = pin(
        _compose_quote_states(lines_df, block_window).withColumns(end_counts)
    )

    file_window = Window.partitionBy("file").orderBy("block")
    record_count = F.expr("if(quoted, ended_inside, ended_outside)")
    blocks_df = lines_df.groupBy("file", "block").agg(
        *(F.max_by(name, "line").alias(name) for name in (*STARTS, *end_counts))
    )
    blocks_df = _compose_quote_states(blocks_df, file_window).withColumn(
        "quoted", F.lag("outside", default=False).over(file_window)
    )
    offset = F.sum(record_count).over(file_window) - record_count
    total = F.sum(record_count).over(Window.partitionBy("file"))
    blocks_df = pin(
        blocks_df.select(
            "file", "block", "quoted", offset.alias("before"), total.alias("total")
        )
    )

    ends_in_quotes = F.expr("if(quoted, inside, outside)")
    fragments_df = lines_df.join(blocks_df, ["file", "block"]).filter(
        F.col("written") | ends_in_quotes
    )
    fragments_df = fragments_df.withColumn(
        "record_no", F.col("before") + record_count - (~ends_in_quotes).cast("int")
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line", "value")))["value"], "\n"
    )
    records = fragments_df.groupBy(
        "file", "record_no", F.expr("if(record_no = total, line, NULL) AS loose_line")
    )
    records = records.agg(F.regexp_replace(record_text, r"\r\z", "").alias("record"))
    return records.selectExpr(
        "file", "record_no", "record", "loose_line IS NULL AS closed"
    )


def read_published_csv(
    spark: SparkSession, path: str, line_numbers: bool = False
) -> CsvTable:
    """Read a CSV file with a header, or a directory of files sharing one. Empty and missing trailing fields are null.

    Records with more fields than the header or with an unclosed quote are rejected and returned intact in ``set_aside``.
    """
    columns = read_csv(spark, path).columns
    valid_line_pattern = (
        rf"\A{SOUND_FIELD}(?:,{SOUND_FIELD}){{0,{max(len(columns) - 1, 0)}}}+\z"
    )
    if (
        spark.read.text(path)
        .filter(~F.col("value").rlike(valid_line_pattern))
        .isEmpty()
    ):
        return CsvTable(read_csv(spark, path, line_numbers))

    fields = split_csv_fields(F.col("record"))
    header = F.expr("if(record_no = 0, record, NULL)")
    records_df, metrics = materialize_with_metrics(
        _read_records(spark, path).withColumn(
            "sound", F.col("closed") & (F.size(fields) <= len(columns))
        ),
        unsound=F.count_if(~F.col("sound")),
        headers_differ=F.min(header) != F.max(header),
    )
    if metrics["headers_differ"]:
        raise ValueError(f"The files in {path} have different headers.")
    valid_df = records_df.filter("sound AND record_no > 0")
    if line_numbers:
        valid_df = with_row_number(valid_df, ["file", "record_no"], "line_no")
    position_columns = ["line_no"] if line_numbers else []
    field_exprs = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    )
    parsed_df = valid_df.withColumn("fields", F.transform(fields, unquoted)).select(
        *field_exprs, *position_columns
    )
    return CsvTable(
        parsed_df,
        (
            records_df.filter("NOT sound").select("record_no", "record")
            if metrics["unsound"]
            else None
        ),
    )
