"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

A full-length piece forms its own sequence and is never shuffled. Shorter pieces are hash-partitioned into pools of
bounded size, each a representative sample of the corpus. Each pool is packed by bin completion in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.llm.batches import slice_text_batches
from timepoint.llm.bin_completion import complete_bins
from timepoint.llm.documents import valid_utf8_text
from timepoint.llm.tokens import Encoder
from timepoint.operators.skew import repartition_fixed
from timepoint.scratch import materialize_with_metrics

DEFAULT_CAPACITY = 1024
PIECES_PER_POOL = 10_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"

# Each pool's search budget is one step per piece plus this many. The search always returns a complete packing.
EXTRA_SEARCH_STEPS = 5_000


class Payload(NamedTuple):
    """A piece's payload column: its name, its type and a function that computes it from a batch of token IDs."""

    name: str
    type: str
    of: Callable[[pa.ListArray], pa.Array]


TOKEN_IDS = Payload("ids", "array<int>", lambda token_ids: token_ids)


def _split_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, payload: Payload
) -> pa.RecordBatch:
    doc_lengths = np.diff(token_ids.offsets.to_numpy()).astype(np.int64)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    payload_values = payload.of(
        pa.ListArray.from_arrays(
            np.concatenate(([0], np.cumsum(lengths))), token_ids.values
        )
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        ends - lengths,
        lengths,
        payload_values,
    ]
    return pa.record_batch(
        columns, ["doc_id", "piece", "start", "length", payload.name]
    )


def split_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = DEFAULT_CAPACITY,
    payload: Payload = TOKEN_IDS,
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. The first piece may be shorter.

    Each row has the ``doc_id``, zero-based ``piece`` index, ``start`` offset in the document, ``length`` and payload.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token.")
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_text_batches(batch["text"]):
                yield _split_batch(
                    batch["doc_id"][row_slice],
                    broadcast_encoder.value.encode(batch["text"][row_slice]),
                    capacity,
                    payload,
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split, f"{PIECE_SCHEMA}, {payload.name} {payload.type}"
    )


def assign_sequences(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. ``length`` must be from 1 to ``capacity``."""
    is_short = F.col("length") < capacity
    # Each piece starts in its own sequence. Materialize the generated IDs so they are stable across task retries.
    unpacked = pieces.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("bigint"),
        }
    )
    unpacked, metrics = materialize_with_metrics(unpacked, short=F.count_if(is_short))
    n_pools = max(1, math.ceil(metrics["short"] / pool_pieces))
    columns = unpacked.columns

    def pack_pool(pool):
        lengths = pool["length"].to_numpy()
        bins = complete_bins(
            lengths.tolist(), capacity, len(lengths) + EXTRA_SEARCH_STEPS
        )
        slot_lengths = np.concatenate(bins)
        bin_counts = np.array([len(bin_items) for bin_items in bins])
        row_idx = np.empty(len(slot_lengths), np.int64)
        row_idx[np.argsort(slot_lengths, kind="stable")] = np.lexsort(
            (pool["sequence_id"].to_numpy(), lengths)
        )
        packed = pool.take(row_idx)
        first_idx = np.repeat(np.cumsum(bin_counts) - bin_counts, bin_counts)
        offsets = np.cumsum(slot_lengths) - slot_lengths
        updates = {
            "sequence_id": packed["sequence_id"].take(first_idx),
            "offset": offsets - offsets[first_idx],
        }
        return pa.table({name: updates.get(name, packed[name]) for name in columns})

    pooled = repartition_fixed(
        unpacked.filter(is_short).withColumn(
            "_pool", F.pmod(F.xxhash64("sequence_id"), n_pools)
        ),
        ["_pool"],
    )
    return unpacked.filter(~is_short).unionByName(
        pooled.groupBy("_pool").applyInArrow(pack_pool, unpacked.schema)
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = DEFAULT_CAPACITY,
    payload: Payload = TOKEN_IDS,
) -> DataFrame:
    """Split documents into pieces and assign each a ``sequence_id`` and ``offset``, packed contiguously from 0.

    Null or empty text produces one piece containing the end token, and long texts produce as many pieces as needed.
    Duplicate rows (e.g. from a mix) are each packed, and null document IDs are preserved. Sequence IDs are arbitrary,
    and pieces of equal length are interchangeable. Empty input returns no rows. Other columns are ignored,
    regardless of their names.
    """
    return assign_sequences(split_documents(docs, encoder, capacity, payload), capacity)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: token ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
