"""Slice Arrow batches to limit task memory usage regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slice_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``SLICE_BYTES`` of text. An oversized text gets its own slice."""
    offsets = np.concatenate(
        ([0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end
