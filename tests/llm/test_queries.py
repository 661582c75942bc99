"""End-to-end tests for the corpus queries and pipeline on a full documents table."""

import re
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    get_initial_plan,
    count_rows,
    watched_writes,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, as_doc, collect_and_check, documents
from timepoint.llm import queries, queries_sql
from timepoint.scratch import pin


@pytest.fixture(scope="module")
def docs(town):
    return [
        as_doc(row) for row in pq.read_table(f"{town}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize("name", ["line_losses", "exact_duplicates"])
def test_query_matches_reference_sql(spark, town, name):
    conn = duckdb.connect()
    conn.read_parquet(f"{town}/documents.parquet").create_view("documents")
    expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, town).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "line_losses",
        "source_mix",
        "secret_spans",
        "document_licenses",
        "pseudonymous_texts",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, town, docs, name):
    forbidden_operators = re.compile(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoop"
    )
    with watched_writes(forbidden_operators):
        result_df = getattr(queries, name)(spark, town)
    assert not forbidden_operators.search(get_initial_plan(result_df))
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(
        doc.doc_id for doc in docs
    )


@pytest.mark.parametrize("name", ["token_files", "exact_duplicates", "packed_pieces"])
def test_results_are_unchanged_by_write_task_retries(spark, town, monkeypatch, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    def write_with_forced_retry(writer, path):
        original_write(
            writer._df.mapInArrow(fail_first_attempt, writer._df.schema).write, path
        )

    expected_df = getattr(queries, name)(spark, town)
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_forced_retry)
    assert_same_rows(getattr(queries, name)(spark, town), expected_df)


def test_token_checksums(spark, town, docs):
    expected, start = [], 0
    for doc in sorted(docs):
        ids = brute_force.token_ids(doc.text)
        expected.append((doc.doc_id, start, len(ids), brute_force.checksum(ids)))
        start += len(ids)
    assert count_rows(queries.token_files(spark, town)) == Counter(expected)


def test_piece_checksums(spark, town, docs):
    expected = [
        (doc.doc_id, piece_index, start, len(ids), brute_force.checksum(ids))
        for doc in docs
        for piece_index, start, ids in brute_force.pieces(doc.text, 1024)
    ]
    assert count_rows(
        queries.packed_pieces(spark, town).drop("sequence_id", "offset")
    ) == Counter(expected)


def test_fingerprints_and_components(spark, town, docs):
    component_ids = brute_force.component_ids(docs)
    expected = [
        (doc.doc_id, f"{brute_force.simhash(doc.text):016x}", component_id)
        for doc, component_id in zip(docs, component_ids)
    ]
    assert count_rows(queries.near_duplicates(spark, town)) == Counter(expected)


def test_secret_digests(spark, town, docs):
    def summarize_secrets(doc):
        spans = brute_force.find_strong_secrets(doc.text)
        kind_counts = Counter(span[0] for span in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc.doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert count_rows(queries.secret_spans(spark, town)) == Counter(
        map(summarize_secrets, docs)
    )


def test_each_stage_processes_previous_stage_output(spark, town, docs):
    stage_dfs = [
        documents(spark, docs + EDGE_CASE_DOCS).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(pin(stage(spark, stage_dfs[-1], town)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    rows_by_stage = [collect_and_check(df) for df in stage_dfs[1:-1]]
    assert all(
        row["n_chars"] == len(row["text"]) for rows in rows_by_stage for row in rows
    )
    filtered, trimmed, deduplicated, mixed = (
        [as_doc(row) for row in rows] for rows in rows_by_stage
    )

    passing_base_rules = Counter(
        doc
        for doc in docs + EDGE_CASE_DOCS
        if not brute_force.quality_counts(doc.text)[-1]
    )
    assert (
        Counter(filtered) < passing_base_rules
        and len(filtered) > 0.75 * passing_base_rules.total()
    )
    retained_lines = brute_force.remove_repeated_lines(filtered)
    assert Counter(trimmed) == Counter(
        doc._replace(text="\n".join(lines))
        for doc, lines in zip(filtered, retained_lines)
    )
    canonical_docs = {
        doc
        for doc, component_id in zip(trimmed, brute_force.component_ids(trimmed))
        if doc.doc_id == component_id
    }
    assert Counter(deduplicated) == Counter(canonical_docs) != Counter(trimmed)
    assert set(mixed) <= set(deduplicated) and set(Counter(mixed).values()) == {1, 2}

    pieces = stage_dfs[-1].toArrow().to_pylist()
    expected = Counter(
        (doc.doc_id, *piece)
        for doc in mixed
        for piece in brute_force.pieces(doc.text, 1024)
    )
    assert (
        Counter(
            (row["doc_id"], row["piece"], row["start"], tuple(row["ids"]))
            for row in pieces
        )
        == expected
    )
    assert max(brute_force.sequence_lengths(pieces)) == 1024


@pytest.mark.parametrize("rows", [[], [Doc(1, None)]], ids=["no rows", "none kept"])
def test_pipeline_handles_empty_or_fully_filtered_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
