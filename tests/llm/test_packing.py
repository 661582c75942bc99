"""Tests that bin completion finds optimal packings and packed sequences contain every token exactly once."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text
from timepoint.llm.bin_completion import best_fit_decreasing, complete_bins
from timepoint.llm.packing import (
    split_documents,
    pack_documents,
    assign_sequences,
    assemble_sequences,
)
from timepoint.scratch import pin


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= capacity for bin_items in bins)


@settings(derandomize=True, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 12), max_size=9), st.integers(12, 15), st.integers(0, 12)
)
def test_packing_is_valid_and_no_worse_than_best_fit_for_any_step_limit(
    lengths, capacity, max_steps
):
    bins = complete_bins(lengths, capacity, max_steps)
    assert_valid_packing(bins, lengths, capacity)
    assert len(bins) <= len(best_fit_decreasing(lengths, capacity))


def test_completed_search_is_optimal():
    rng, improved_count = random.Random(8), 0
    for _ in range(300):
        capacity = rng.choice([20, 31, 130])
        lengths = sorted(
            (rng.randint(capacity // 6, capacity * 5 // 9) for _ in range(9)),
            reverse=True,
        )
        bins = complete_bins(lengths, capacity, 10**6)
        assert_valid_packing(bins, lengths, capacity)
        assert (len(bins) - 1) * capacity < sum(lengths) or len(
            bins
        ) == brute_force.min_bin_count(lengths, capacity)
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count > 10


def test_large_pool_packs_closer_to_lower_bound_than_best_fit():
    rng = random.Random(3)
    lengths = [int(rng.lognormvariate(6.5, 0.9)) % 1023 + 1 for _ in range(6000)]
    bins = complete_bins(lengths, 1024, 11_000)
    assert_valid_packing(bins, lengths, 1024)
    assert (
        len(bins) < len(best_fit_decreasing(lengths, 1024))
        and len(bins) <= 1.002 * sum(lengths) / 1024
    )


def test_sequences_contain_every_document_piece(spark, encoder):
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(i, generate_text(i, 1 + i % 170)) for i in range(400)),
        *[Doc(7, "a copy")] * 200,
    ]
    assigned_df = pin(
        assign_sequences(
            split_documents(documents(spark, docs), encoder, 128), 128, pool_pieces=250
        )
    )
    pieces = assigned_df.toArrow().to_pylist()
    expected = Counter(
        (doc.doc_id, *piece)
        for doc in docs
        for piece in brute_force.pieces(doc.text, 128)
    )
    assert (
        Counter(
            (row["doc_id"], row["piece"], row["start"], tuple(row["ids"]))
            for row in pieces
        )
        == expected
    )

    lengths = brute_force.sequence_lengths(pieces)
    assert max(lengths) == 128 and len(lengths) <= sum(lengths) / 128 + 8
    sequences_by_id = {
        row["sequence_id"]: row
        for row in assemble_sequences(assigned_df).toArrow().to_pylist()
    }
    for piece in pieces:
        sequence = sequences_by_id[piece["sequence_id"]]
        assert sequence["ids"][piece["offset"] :][: piece["length"]] == piece["ids"]
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


def test_empty_input(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).count() == 0
