"""Base class for streaming jobs with a file source, checkpointing and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from timepoint.scratch import short_lived
from timepoint.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl

# State grows with the input, so store it on disk in RocksDB rather than on the heap unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keep input partitions small: a task sorts all its rows before grouping by key, and 1 MB holds over 100,000 rows.
    "spark.sql.files.maxPartitionBytes": "8m",
}

_start_lock = Lock()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Streams Parquet files for the table named by ``reads``, storing checkpoints and results under ``folder``."""

    reads: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @property
    def input_schema(self) -> Schema:
        return TABLE_SCHEMAS[self.reads]

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch of output. Must be idempotent, as Spark retries the same batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, input_path: str, files_per_batch: int = 1000, **trigger: object
    ) -> StreamingQuery:
        """Start the query, resuming from any checkpoint, and watch ``input_path`` recursively for new files."""
        reader = self.spark.readStream.schema(to_ddl(self.input_schema))
        stream_df = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ).parquet(input_path)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        with _start_lock, session_defaults(self.spark, STATE_STORE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_path: str, files_per_batch: int = 1000) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(input_path, files_per_batch, availableNow=True).awaitTermination()

    def _store_batch(self, rows: DataFrame, batch: int) -> None:
        with short_lived(self.spark):
            self.store(rows, batch)
