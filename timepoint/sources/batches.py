"""Parquet tables updated in numbered batches, with one partition directory per batch.

Readers see only committed batches, and rewriting a batch overwrites only its partition. A failed
or retried write therefore never corrupts earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.sources.files import SUCCESS_MARKER, glob_paths
from timepoint.sources.schemas import Schema, to_ddl, create_empty_df

CombineFn = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> CombineFn:
    """Return a combine function that treats batches as upserts, keeping the latest row for each key."""

    def combine(rows: DataFrame) -> DataFrame:
        value_columns = [
            column for column in rows.columns if column not in (*keys, "batch")
        ]
        return rows.groupBy(*keys).agg(
            *(F.max_by(column, "batch").alias(column) for column in value_columns)
        )

    return combine


def summed_by(*keys: str) -> CombineFn:
    """Return a combine function that treats batches as increments, summing the values for each key."""

    def combine(rows: DataFrame) -> DataFrame:
        value_columns = [
            column for column in rows.columns if column not in (*keys, "batch")
        ]
        return rows.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in value_columns)
        )

    return combine


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: Schema

    def numbers(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        )

    def _put(self, batch_id: int, rows: DataFrame) -> None:
        writer = rows.select(*self.schema).write.option(SUCCESS_MARKER, True)
        writer.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _get(self, batch_ids: list[int]) -> DataFrame:
        schema = {**self.schema, "batch": "bigint"}
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )


@dataclass(frozen=True)
class VersionedTable(_BatchTable):
    """A table in which each batch is a full snapshot."""

    def write(self, rows: DataFrame) -> None:
        """Write the next version. ``rows`` may be derived from the current version."""
        self._put(max(self.numbers(), default=-1) + 1, rows)

    def read(self) -> DataFrame:
        batch_ids = self.numbers()
        if not batch_ids:
            raise FileNotFoundError(
                f"There is no completely written table in {self.path}."
            )
        return self._get(batch_ids[-1:]).drop("batch")


@dataclass(frozen=True)
class AppendedTable(_BatchTable):
    """A table in which each batch appends rows."""

    def write(self, batch_id: int, rows: DataFrame) -> None:
        self._put(batch_id, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self._get(
            [n for n in self.numbers() if before is None or n < before]
        ).drop("batch")


@dataclass(frozen=True)
class KeyedTable(_BatchTable):
    """A merge-on-read table whose batches contain only changed keys, so write cost scales with batch size.

    Compaction writes a full snapshot every ``compact_every`` batches, limiting how many batches a read must merge.
    """

    combine: CombineFn
    compact_every: int = 32

    def write(self, batch_id: int, rows: DataFrame) -> None:
        if batch_id and batch_id % self.compact_every == 0:
            batch_df = rows.select(*self.schema, F.lit(batch_id).alias("batch"))
            rows = self.combine(
                batch_df.unionByName(self._since_compaction(before=batch_id))
            )
        self._put(batch_id, rows)

    def read(self) -> DataFrame:
        """Return the current state by merging the latest snapshot with subsequent batches."""
        return self.combine(self._since_compaction()).select(*self.schema)

    def _since_compaction(self, before: int | None = None) -> DataFrame:
        batch_ids = [n for n in self.numbers() if before is None or n < before]
        last_compaction_id = max(
            (n for n in batch_ids if n % self.compact_every == 0), default=0
        )
        return self._get([n for n in batch_ids if n >= last_compaction_id])
