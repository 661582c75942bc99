"""Writer for plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the table at ``path``, including all existing partitions, and read it back."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
