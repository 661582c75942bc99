"""Audit a raw feed and quarantine invalid visits. Data quality issues never fail a run or modify the feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.quality import quality_report
from timepoint.operators.relational import union_all
from timepoint.operators.repairs import screened_visits
from timepoint.sources.feeds import read_feed_and_rejects
from timepoint.sources.files import exists, write_json
from timepoint.sources.parquet import overwrite_table
from timepoint.sources.schemas import create_empty_df

REJECTED_RECORDS_SCHEMA = {
    "table_name": "string",
    "record_no": "bigint",
    "record": "string",
}


def audit_feed(spark: SparkSession, feed_folder: str, output_folder: str) -> DataFrame:
    """Write the findings to ``quality_report`` and each table's columns to ``feed_columns.json``.

    CSV records that couldn't be loaded go to ``rejected_records``, and are counted by a check of that name.
    """
    feed, rejects = read_feed_and_rejects(spark, feed_folder)
    columns_by_table = {name: df.drop("line_no").columns for name, df in feed.items()}
    write_json(spark, f"{output_folder}/feed_columns.json", columns_by_table)
    report = quality_report(feed)
    rejects_path = f"{output_folder}/rejected_records"
    if rejects or exists(spark, rejects_path):
        tagged_rejects = (
            records.withColumn("table_name", F.lit(name))
            for name, records in rejects.items()
        )
        reject_counts = (
            overwrite_table(
                union_all(
                    [create_empty_df(spark, REJECTED_RECORDS_SCHEMA), *tagged_rejects]
                ),
                rejects_path,
            )
            .groupBy("table_name")
            .count()
        )
        report = report.union(
            reject_counts.selectExpr(
                "'rejected_records'", "table_name", "''", "double(count)"
            )
        )
    return overwrite_table(report, f"{output_folder}/quality_report")


@dataclass(frozen=True)
class VisitValidationResult:
    """Stored visits, split into accepted rows (unique by trip and sequence) and quarantined rows that failed a check."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_visits(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, output_folder: str
) -> VisitValidationResult:
    """Write accepted and quarantined visits in one pass, as the two partitions of ``screened_visits``."""
    status = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    validated_df = screened_visits(stop_times, trips, stops).withColumn(
        "verdict", status
    )
    stored_df = overwrite_table(
        validated_df, f"{output_folder}/screened_visits", partition_by=["verdict"]
    )
    return VisitValidationResult(
        accepted=stored_df.filter("verdict = 'accepted'").drop("verdict", "reason"),
        quarantined=stored_df.filter("verdict = 'quarantined'").drop("verdict"),
    )
