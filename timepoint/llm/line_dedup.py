"""Cross-document line deduplication for boilerplate such as menus, banners and footers. Built-in functions only.

Lines are shuffled as 128-bit hashes with their positions. Full texts are shuffled once, to join the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.llm.documents import (
    WHITESPACE,
    nest_row,
    document_key,
    unnest_row,
    text_or_empty,
)
from timepoint.llm.expressions import ascii_lower, let
from timepoint.operators.skew import salted_join_groups
from timepoint.scratch import pin

DIGEST_COLUMNS = ["high", "low"]


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the document ``key``, ``position`` and digest of each normalised line of at least ``min_length``."""
    lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: ascii_lower(F.btrim(line, F.lit(WHITESPACE))),
    )
    exploded = docs.select(document_key(), "text").select(
        "key", F.posexplode(lines).alias("position", "line")
    )
    return exploded.filter(F.length("line") >= min_length).select(
        "key",
        "position",
        F.xxhash64("line").alias("high"),
        F.xxhash64(F.lit(1), "line").alias("low"),
    )


def find_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    min_documents: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Return the ``key`` of each document with lines to drop, and their zero-based positions as ``dropped``."""
    lines = pin(_hash_lines(docs, min_length))
    per_doc_counts = lines.groupBy(*DIGEST_COLUMNS, "key.doc_id").agg(
        F.count("*").alias("lines")
    )
    line_stats = per_doc_counts.groupBy(*DIGEST_COLUMNS).agg(
        F.count("*").alias("documents"),
        F.min("doc_id").alias("owner"),
        F.sum("lines").alias("group_size"),
    )
    duplicates = salted_join_groups(
        lines,
        line_stats.filter(F.col("documents") >= min_documents),
        DIGEST_COLUMNS,
        salt="key",
    )
    if keep_first:
        duplicates = duplicates.filter("NOT key.doc_id <=> owner")
    return duplicates.groupBy("key").agg(F.collect_set("position").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 10,
    min_documents: int = 2,
    keep_first: bool = True,
    counted: bool = False,
) -> DataFrame:
    """Remove repeated lines from ``text``. If ``counted``, add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least ``min_length`` code points
    that appears in at least ``min_documents`` documents is removed from all of them. With ``keep_first``, it is
    retained in the document with the smallest ``doc_id``.

    Rows that share an ID count as one document, so duplicate rows alone don't cause removal. Null IDs sort last.
    Null or empty text counts as one empty line and is returned as an empty string, as is text with every line removed.
    Long texts and lines are not truncated. Empty input returns no rows. Other columns are preserved unless their
    names collide with a count column.
    """
    drop_positions = find_repeated_lines(docs, min_length, min_documents, keep_first)
    joined = nest_row(docs, document_key()).join(drop_positions, "key", "left")
    text = text_or_empty("row.text")
    dropped = F.col("dropped")

    def rebuild_text(lines):
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    count_columns = {
        "n_lines": F.size(F.split(text, "\n")).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint"),
    }
    cleaned = F.when(dropped.isNull(), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    return unnest_row(joined, text=cleaned, **(count_columns if counted else {}))
