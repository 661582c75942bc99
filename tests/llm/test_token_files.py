"""Tests that token files round-trip tokenizer output and support predicate pushdown and column pruning."""

import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.comparing import explain_plan, count_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text
from timepoint.llm import batches
from timepoint.llm.token_files import (
    StorageLayout,
    read_index,
    read_token_range,
    read_tokens,
    write_tokens,
)
from timepoint.llm.tokens import Encoder

DOCS = [
    *EDGE_CASE_DOCS,
    *(Doc(i * 37 % 300, generate_text(i, 5 + i % 90)) for i in range(300)),
]

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'aé1ß",
    "  ",
    "'s",
    "'ll",
    "\u00a0",
    "\u2028",
    "\u0085",
    "\x1c",
    "漢",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def local_encoder():
    return Encoder.load()


@settings(derandomize=True, deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(local_encoder, texts):
    assert local_encoder.by_word
    assert local_encoder.encode(pa.array(texts)).to_pylist() == [
        list(brute_force.token_ids(text)) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    full_text_encoder = Encoder.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=7
    )
    expected = (
        brute_force.tokenizer("word_bpe_49k.json")
        .encode("Two  Words.", add_special_tokens=False)
        .ids
    )
    assert not full_text_encoder.by_word
    assert full_text_encoder.encode(pa.array(["Two  Words.", ""])).to_pylist() == [
        [*expected, 7],
        [7],
    ]


def test_slicing_batches_by_byte_size_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = ["ab", "cd", "", "too long", "e"]
    assert [
        texts[row_slice] for row_slice in batches.slice_text_batches(pa.array(texts))
    ] == [["ab", "cd", ""], ["too long"], ["e"]]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, encoder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / request.param)
    layout = StorageLayout(
        request.param, row_group_bytes=8192, page_bytes=1024, page_rows=8
    )
    write_tokens(documents(spark, DOCS), path, encoder, layout, shards=3)
    return path


def test_tokens_round_trip_in_doc_id_order(spark, written):
    rows = sorted(
        read_tokens(spark, written).toArrow().to_pylist(), key=lambda row: row["start"]
    )
    expected = Counter((doc.doc_id, brute_force.token_ids(doc.text)) for doc in DOCS)
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in rows) == expected
    assert [row["n_tokens"] for row in rows] == [len(row["ids"]) for row in rows]
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]

    sorted_doc_ids = sorted(
        (doc.doc_id for doc in DOCS), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    files = sorted(Path(written, "tokens").glob("*.parquet"))
    assert [row["doc_id"] for row in rows] == sorted_doc_ids
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == sorted_doc_ids


def test_files_have_configured_encoding_row_groups_and_page_indexes(written):
    file_metadata = [
        pq.read_metadata(file) for file in Path(written, "tokens").glob("*.parquet")
    ]
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    expected_encoding = (
        "RLE_DICTIONARY" if written.endswith("dictionary") else "DELTA_BINARY_PACKED"
    )
    assert len(file_metadata) == 3 < len(row_groups)
    assert all(
        expected_encoding in group.column(4).encodings
        for group in row_groups
        if group.num_rows > 4
    )
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )


def test_range_and_metadata_reads_use_pushdown_and_column_pruning(spark, written):
    rows = sorted(
        read_tokens(spark, written).toArrow().to_pylist(), key=lambda row: row["start"]
    )
    all_tokens = [token for row in rows for token in row["ids"]]
    for start, end in [
        (5000, 5003),
        (9000, 40_000),
        (len(all_tokens) - 2, 10**12),
        (7, 7),
    ]:
        range_df = read_token_range(spark, written, start, end)
        assert [
            token
            for _, ids in sorted(count_rows(range_df, "start", "ids"))
            for token in ids
        ] == all_tokens[start:end]
    assert "GreaterThan(end,5000)" in explain_plan(
        read_token_range(spark, written, 5000, 5003)
    )
    assert "ids#" not in explain_plan(read_tokens(spark, written).drop("ids"))


def test_writes_empty_corpus_and_rejects_overwrite(spark, encoder, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), encoder)
    assert (
        read_tokens(spark, str(tmp_path)).count()
        == read_index(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(documents(spark, [(1, "a")]), str(tmp_path), encoder)
