"""Streaming job that upserts timetable corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.operators.changes import (
    VALUE_COLUMNS,
    normalise_changes,
    get_latest_states,
)
from timepoint.sources.batches import KeyedTable, latest_by
from timepoint.sources.schemas import CORRECTED_STOP_TIMES_SCHEMA, STOP_TIME_KEY
from timepoint.streaming.job import StreamJob


class TimetableUpsert(StreamJob):
    """Maintains the latest state of each corrected visit. Tombstones prevent late upserts from undoing deletes."""

    reads = "stop_time_changes"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._states = KeyedTable(
            spark,
            f"{folder}/states",
            CORRECTED_STOP_TIMES_SCHEMA,
            latest_by(*STOP_TIME_KEY),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_states(normalise_changes(stream_df))

    def store(self, rows: DataFrame, batch: int) -> None:
        self._states.write(batch, rows)

    def result(self) -> DataFrame:
        return self._states.read().select(
            *STOP_TIME_KEY, "change_id", "deleted", *VALUE_COLUMNS
        )
