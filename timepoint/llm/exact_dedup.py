"""Exact deduplication by most-significant-digit radix partitioning. Texts are compared byte for byte, never by hash.

All documents start in one group. Each round splits every unresolved group by its members' next bytes, the *digit*.
A subgroup is resolved when it has one member or its texts are exhausted, so most documents are resolved in the first
round. The digit width grows each round, and bytes that have already been compared are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.documents import unnest_row, text_or_empty
from timepoint.operators.relational import union_all
from timepoint.operators.skew import salted_join_groups
from timepoint.scratch import materialize_with_metrics

FIRST_DIGIT_BYTES = 128
DIGIT_GROWTH = 16
WIDEST_DIGIT_BYTES = 1 << 20


def _split_groups_by_prefix(members: DataFrame, width: int) -> DataFrame:
    """Split each ``group`` by the first ``width`` bytes of ``rest``, setting ``rest`` to null for resolved subgroups.

    Subgroups are counted with a map-side combine and hot keys are salted, so no task ever holds a whole group.
    ``number`` breaks ties between equal ids. It is assigned in round one, so duplicates need at least two rounds.
    """
    digits = members.withColumns(
        {
            "digit": F.substring("rest", 1, width),
            "rest": F.substr("rest", F.lit(width + 1)),
        }
    )
    group_stats = digits.groupBy("group", "digit").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("doc_id", "number")).alias("keeper"),
    )
    candidate_groups = group_stats.filter("group_size > 1").withColumn(
        "part", F.monotonically_increasing_id()
    )
    subgroups = salted_join_groups(
        digits, candidate_groups, ["group", "digit"], salt="doc_id", how="left"
    )
    is_resolved = F.isnull("part") | (F.octet_length("digit") < width) & F.isnotnull(
        "number"
    )
    return subgroups.select(
        "row",
        "doc_id",
        F.coalesce("number", F.monotonically_increasing_id()).alias("number"),
        F.col("part").alias("group"),
        F.when(~is_resolved, F.col("rest")).alias("rest"),
        "keeper",
        "group_size",
    )


def exact_duplicate_groups(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` with its ``group_size``, its group's ``keep_id`` and a ``kept`` flag.

    Exactly one row is kept per group of identical texts: the one with the largest id, with ties broken arbitrarily.
    Null and empty texts are equal, and long texts are compared in full. Duplicate rows count towards the group size,
    and ``keep_id`` is null only if every id in the group is null. Empty input returns no rows. A passthrough column
    may have any name, but is replaced by an output column of the same name.
    """
    if first_digit_bytes < 1:
        raise ValueError("A digit needs at least one byte.")
    members = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        "doc_id",
        F.lit(None).cast("bigint").alias("number"),
        F.lit(0).cast("bigint").alias("group"),
        text_or_empty().cast("binary").alias("rest"),
    )
    resolved_dfs = []
    width = first_digit_bytes
    unresolved = True
    while unresolved:
        subgroups, metrics = materialize_with_metrics(
            _split_groups_by_prefix(members, width), open=F.count("rest")
        )
        resolved_dfs.append(subgroups.filter("rest IS NULL").drop("rest"))
        members = subgroups.filter("rest IS NOT NULL").select(*members.columns)
        unresolved = metrics["open"]
        width = min(width * DIGIT_GROWTH, WIDEST_DIGIT_BYTES)

    is_unique = F.isnull("keeper")
    return unnest_row(
        union_all(resolved_dfs),
        keep_id=F.when(is_unique, F.col("doc_id")).otherwise(F.col("keeper.doc_id")),
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=is_unique | (F.col("keeper.number") == F.col("number")),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the rows selected by ``exact_duplicate_groups`` with all columns unchanged."""
    return unnest_row(
        exact_duplicate_groups(docs, [F.struct("*").alias("row")]).filter("kept")
    )
