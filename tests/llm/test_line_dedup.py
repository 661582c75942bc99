"""Tests for line deduplication against hand-computed results and a brute-force reference."""

from collections import Counter

import pytest

from tests.comparing import count_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    Doc,
    collect_and_check,
    documents,
    generate_text,
)
from timepoint.llm.line_dedup import drop_repeated_lines
from timepoint.settings import ROWS_PER_GROUP


def test_removes_duplicate_lines_across_documents(spark):
    docs = [
        (1, "Accept cookies\nshort one\nAccept cookies\nÉcole normale"),
        (
            2,
            " ACCEPT cookies\r\nshort one\nonly here, twice\nonly here, twice\nécole normale\n",
        ),
        (3, "accept cookies"),
    ]
    deduped_df = drop_repeated_lines(documents(spark, docs), counted=True)
    assert sorted(count_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped")) == [
        (1, docs[0][1], 4, 0),
        (2, "short one\nonly here, twice\nonly here, twice\nécole normale\n", 6, 1),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (3, False)])
def test_matches_brute_force_with_edge_cases_and_skew(
    spark, configure, min_documents, keep_first
):
    configure(ROWS_PER_GROUP.key, 10)
    docs = [
        *EDGE_CASE_DOCS,
        Doc(5000, f"A new first line\n{LONG_TEXT}"),
        *(
            Doc(i, f"{generate_text(i % 40, 30)}\n" + "Subscribe to our letter\n" * 40)
            for i in range(90)
        ),
    ]
    expected_lines = brute_force.remove_repeated_lines(docs, min_documents, keep_first)
    counts = [(doc.text or "").count("\n") + 1 for doc in docs]
    expected = [
        (doc.doc_id, "\n".join(lines), n, n - len(lines))
        for doc, lines, n in zip(docs, expected_lines, counts)
    ]
    rows = collect_and_check(
        drop_repeated_lines(
            documents(spark, docs), 10, min_documents, keep_first, counted=True
        )
    )
    assert Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    ) == Counter(expected)


def test_empty_input(spark):
    assert collect_and_check(drop_repeated_lines(documents(spark, []))) == []
