"""Ingest delivered CSV feeds into typed tables with exactly-once semantics.

Each run writes one numbered batch. The ``loaded_feeds`` table is written last and acts as the commit log, so a
failed run is invisible to readers and can safely be retried.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators.deliveries import (
    parse_feed_records,
    missing_files,
    build_typed_table,
)
from timepoint.operators.relational import filled
from timepoint.scratch import new_scratch_path, pin, run_concurrently
from timepoint.sources.batches import AppendedTable
from timepoint.sources.parquet import overwrite_table
from timepoint.sources.schemas import FEED_SCHEMAS, Schema

SCHEMAS: dict[str, Schema] = {
    **FEED_SCHEMAS,
    "overlong_records": {
        "file_name": "string",
        "record_no": "int",
        "overlong_record": "string",
    },
    "rejected_feeds": {"missing_files": "array<string>"},
    "loaded_feeds": {},
}


@dataclass(frozen=True)
class FeedStore:
    """The eight feed tables, ``overlong_records``, ``rejected_feeds`` and ``loaded_feeds``, each with ``feed_id``."""

    spark: SparkSession
    folder: str

    def load(self, files: DataFrame) -> None:
        """Load complete feeds that haven't been loaded yet. Rejected feeds are recorded and retried on every run."""
        batch_id = self._next_load()
        pending = pin(
            missing_files(files).join(self.read("loaded_feeds"), "feed_id", "left_anti")
        )
        accepted = pending.filter("size(missing_files) = 0")
        parsed = parse_feed_records(files.join(accepted, "feed_id", "left_semi"))
        records = overwrite_table(
            parsed, new_scratch_path(self.spark, "records"), partition_by=["file_name"]
        )
        outputs = {
            **{name: build_typed_table(records, name) for name in FEED_SCHEMAS},
            "overlong_records": filled(records, "overlong_record"),
            "rejected_feeds": pending.filter("size(missing_files) > 0").exceptAll(
                self.read("rejected_feeds")
            ),
        }
        run_concurrently(
            self.spark,
            [
                partial(self._table(name).write, batch_id, df)
                for name, df in outputs.items()
            ],
        )
        self._table("loaded_feeds").write(batch_id, accepted)

    def read(self, name: str) -> DataFrame:
        """Read all committed batches of the named table."""
        return self._table(name).read(before=self._next_load())

    def _table(self, name: str) -> AppendedTable:
        return AppendedTable(
            self.spark, f"{self.folder}/{name}", {"feed_id": "bigint", **SCHEMAS[name]}
        )

    def _next_load(self) -> int:
        return max(self._table("loaded_feeds").numbers(), default=-1) + 1
