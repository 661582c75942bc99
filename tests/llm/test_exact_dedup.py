"""Tests for exact text deduplication using radix partitioning."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    Doc,
    collect_and_check,
    documents,
)
from timepoint.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from timepoint.settings import ROWS_PER_GROUP

# Texts that end at or next to a radix digit boundary, differ only at the end, or share a suffix but not a prefix.
BOUNDARY_TEXTS = [
    *(
        "x" * length
        for length in (1, 2, 3, 33, 34, 35, 127, 128, 129, 2175, 2176, 2177)
    ),
    *(
        f"{char * 128}{suffix}"
        for char in "ab"
        for suffix in ("tail", "tail ", "tail\x00", "Tail")
    ),
    "é" * 64,
    "x" + "é" * 64,
    "x" + "é" * 63 + "è",
    "e\u0301",
    LONG_TEXT,
    LONG_TEXT[:-1] + "!",
]
DOCS = [
    *EDGE_CASE_DOCS,
    *(Doc(i, text) for i, text in enumerate(BOUNDARY_TEXTS * 2)),
    *(Doc(100 + i, "the same notice " * 20) for i in range(40)),
    *[Doc(500, "twice")] * 2,
    *[Doc(None, "nameless")] * 2,
]


@pytest.mark.parametrize(("first_digit_bytes", "group_rows"), [(128, 5), (2, 1000)])
def test_duplicate_groups_match_grouping_by_full_text(
    spark, configure, first_digit_bytes, group_rows
):
    configure(ROWS_PER_GROUP.key, group_rows)
    rows = exact_duplicate_groups(
        documents(spark, DOCS), ["doc_id", "text"], first_digit_bytes
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(doc[:2] for doc in DOCS)
    groups = defaultdict(list)
    for row in rows:
        groups[row.text or ""].append(row)
    for group in groups.values():
        max_doc_id = max(
            (row.doc_id for row in group if row.doc_id is not None), default=None
        )
        assert {(row.keep_id, row.group_size) for row in group} == {
            (max_doc_id, len(group))
        }
        assert [row.doc_id for row in group if row.kept is not False] == [max_doc_id]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "a", "de"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b")]
    )
    rows = collect_and_check(
        drop_exact_duplicates(docs.withColumn("kept", docs["lang"]))
    )
    assert Counter((row["doc_id"], row["kept"]) for row in rows) == Counter(
        [(2, "en"), (4, "en"), (None, "en")]
    )


def test_empty_input(spark):
    assert exact_duplicate_groups(documents(spark, [])).count() == 0
