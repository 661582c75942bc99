"""Helpers for reading documents and passing their columns through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with the Unicode replacement character so Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key(*extra_cols: str) -> Column:
    """Build a compact join ``key`` from ``doc_id`` and a content hash, so it works with null or duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("content")
    ).alias("key")


def nest_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_cols``, replacing any column of the same name in place."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_cols
            | {name: column.alias(name) for name, column in output_cols.items()}
        ).values()
    )


def join_rows_by_key(docs: DataFrame, selected: DataFrame, key: Column) -> DataFrame:
    """Join ``selected`` to one nested document ``row`` per ``key``. Duplicates are combined before the shuffle."""
    return nest_row(docs, key).dropDuplicates(["key"]).join(selected, "key")
