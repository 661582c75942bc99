"""Tests for exact text counts and quality filtering. Low-quality samples are deliberately corrupted prose."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_DOCS,
    Doc,
    as_doc,
    collect_and_check,
    documents,
    generate_text,
)
from timepoint.llm.documents import read_documents
from timepoint.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    fit_references,
    jensen_shannon,
    score_quality,
)
from timepoint.llm.text_counts import TextCounts

CLEAN_DOCS = [
    *(
        Doc(i, generate_text(i, 20 + i * 9, lang), lang)
        for i, lang in enumerate(["en", "de"] * 30)
    ),
    Doc(70, generate_text(70, 300, "de"), "en"),
    Doc(71, generate_text(71, 300), "too rare for a reference"),
]
LOW_QUALITY_DOCS = [
    Doc(100, generate_text(100, 200).upper()),
    Doc(101, generate_text(101, 200).replace(" ", " | ")),
    Doc(102, generate_text(102, 200).replace(" ", "### ")),
    Doc(
        103,
        " ".join(
            word for word in generate_text(103, 600).lower().split() if len(word) > 5
        ),
    ),
    Doc(104, " ".join(str(number**3) for number in range(100))),
    Doc(105, "\n".join([generate_text(105, 12)] * 9)),
]


@settings(derandomize=True, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a a ", "é#", "\n", "\x0b", "\u00a0"]),
            max_size=30,
        ),
        min_size=1,
    )
)
def test_counts_match_brute_force(fragments):
    texts = ["".join(parts) for parts in fragments]
    counts = TextCounts(pa.array(["skipped", *texts])[1:])
    actual = zip(*(getattr(counts, name).tolist() for name in COUNT_COLUMNS))
    assert list(actual) == [brute_force.quality_counts(text)[:-1] for text in texts]


def test_jensen_shannon_distance_matches_known_values():
    actual = jensen_shannon(np.array([[3, 0], [0, 5], [2, 2]]), np.array([7, 0]))
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


@pytest.fixture(scope="module")
def references(spark):
    """Fit language references on a corpus where a third of the rows duplicate one low-quality document."""
    return fit_references(
        documents(
            spark,
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + [LOW_QUALITY_DOCS[2]] * 16
            + [LOW_QUALITY_DOCS[2]._replace(lang="de")] * 16,
        )
    )


def test_references_contain_common_words_per_language(references):
    assert {lang: reference.words[0] for lang, reference in references.items()} == {
        "de": "der",
        "en": "the",
    }
    assert set(COMMON_WORDS["de"]) <= set(references["de"].words)


def test_drops_only_low_quality_documents(spark, references):
    filtered_rows = collect_and_check(
        drop_low_quality(
            documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS), references=references
        )
    )
    assert Counter(map(as_doc, filtered_rows)) == Counter(CLEAN_DOCS)


def test_scores_edge_case_documents(spark):
    rows = collect_and_check(score_quality(documents(spark, EDGE_CASE_DOCS)))
    assert Counter(map(as_doc, rows)) == Counter(EDGE_CASE_DOCS)
    for row in rows:
        assert tuple(
            row[name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == brute_force.quality_counts(row["text"])
        assert row["kept"] == (not row["base_failed"])
        assert row["nearest_lang"] == ("en" if row["n_words"] else None)
        assert (
            (row["word_distance"] is None)
            == (row["char_distance"] is None)
            == (not row["n_words"])
        )


def test_falls_back_to_base_rules_without_references(spark):
    assert [
        row["doc_id"]
        for row in collect_and_check(
            drop_low_quality(
                documents(spark, [LOW_QUALITY_DOCS[0], LOW_QUALITY_DOCS[5]])
            )
        )
    ] == [100]


def test_predictions_agree_with_held_out_labels(spark, city):
    scored_df = score_quality(read_documents(spark, city)).filter("n_words >= 20")
    confusion_matrix = Counter(
        scored_df.join(spark.read.parquet(f"{city}/labels.parquet"), "doc_id")[
            "quality", "kept"
        ].collect()
    )
    assert (
        confusion_matrix[1, True]
        >= 0.99 * (confusion_matrix[1, True] + confusion_matrix[1, False])
        > 0
    )
    assert (
        confusion_matrix[0, False]
        >= 0.9 * (confusion_matrix[0, True] + confusion_matrix[0, False])
        > 0
    )


def test_empty_input(spark):
    assert collect_and_check(score_quality(documents(spark, []))) == []
