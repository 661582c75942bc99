"""Backfill by replaying a stored table, unchanged, through a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.scratch import new_scratch_path
from timepoint.sources.files import glob_paths, move
from timepoint.streaming.job import StreamJob, session_defaults

DEFAULT_NUM_BATCHES = 3

# Rows are assigned to batches in chunks of up to this size, so adjacent rows mostly stay together as in real files.
ROWS_PER_CHUNK = 1000


def _write_input_batches(df: DataFrame, num_batches: int) -> list[str]:
    """Write chunks of rows round-robin to at most ``num_batches`` staging directories and return their paths."""
    staging_path = new_scratch_path(df.sparkSession, "staging")
    chunk_size = max(1, min(ROWS_PER_CHUNK, df.count() // num_batches))
    batched_df = df.withColumn(
        "delivery",
        F.expr(f"monotonically_increasing_id() div {chunk_size} % {num_batches}"),
    )
    # With a concurrent writer for each output partition, tasks don't need to sort by the partition column first.
    with session_defaults(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)},
    ):
        batched_df.write.partitionBy("delivery").parquet(staging_path)
    return glob_paths(df.sparkSession, f"{staging_path}/delivery=*")


def replay(
    job: StreamJob, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Run all of ``df`` through the job in approximately ``num_batches`` micro-batches and return the result.

    The job stops after the first input batch and resumes from its checkpoint for the rest, so a job that
    can't be resumed fails early in a long backfill.
    """
    spark = job.spark
    input_path = new_scratch_path(job.spark, "inbox")
    pending = list(enumerate(_write_input_batches(df, num_batches)))
    for batches in filter(None, (pending[:1], pending[1:])):
        num_files = sum(
            len(glob_paths(spark, f"{batch_path}/*.parquet"))
            for _, batch_path in batches
        )
        for batch_index, batch_path in batches:
            move(spark, batch_path, f"{input_path}/{batch_index}")
        job.catch_up(input_path, files_per_batch=math.ceil(num_files / len(batches)))
    return job.result()
