"""Streaming deduplication that avoids skew from heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_with_counts(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch, with its ``count`` in that batch. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if its first-seen and last-seen batch timestamps are equal. Spark checkpoints
    the batch timestamp and reuses it on retry.
    """
    groups = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    counts_df = groups.agg(
        F.count("*").alias("count"), (F.min("_seen") == F.max("_seen")).alias("_new")
    )
    return counts_df.filter("_new").drop("_new")
