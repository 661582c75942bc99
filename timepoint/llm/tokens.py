"""Encode texts as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import pickle
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

# Per-worker token cache limit, in bytes of distinct words. There is no eviction, since frequent words appear early.
TOKEN_CACHE_BYTES = 12 << 20

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Byte-level BPE never merges across a boundary where the left byte's rank exceeds the right byte's: a visible
# character followed by a space or newline, or a letter or digit followed by a period or comma.
LEFT_RANKS = bytes(
    2 if bytes([byte]).isalnum() else 0x20 < byte < 0x7F for byte in range(256)
)
RIGHT_RANKS = bytes(
    0 if byte in b" \n" else 1 if byte in b".," else 2 for byte in range(256)
)


def _find_word_boundaries(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their token ids, including the end offset."""
    raw, left, right = (
        np.frombuffer(data.translate(ranks), np.uint8)
        for ranks in (None, LEFT_RANKS, RIGHT_RANKS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = left[:-1] > right[1:]
    # These are the UTF-8 lead bytes of two-byte characters from U+00C0 onward, none of which is whitespace.
    is_boundary[2:-1] |= (raw[:-2] >= 0xC3) & (raw[:-2] <= 0xDF) & (right[2:] == 0)
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, where concatenating per-word ids gives the text's ids."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in definition["added_tokens"]
        )
    )


@dataclass
class _PickleByValue:
    """Unpickles as ``value``. A plain broadcast pickles the class by reference, and executors may not have it."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@dataclass
class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    When per-word encoding produces the same ids, only distinct words are tokenized, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool

    @classmethod
    def load(cls, path: str | None = None, end_id: int = END_ID) -> Encoder:
        """Read a tokenizer file, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        return cls(
            definition, end_id, _supports_per_word_encoding(json.loads(definition))
        )

    def broadcast(self, spark: SparkSession) -> Broadcast[Encoder]:
        """Broadcast the encoder so each worker loads the tokenizer once and reuses its token cache across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def __post_init__(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], TOKEN_IDS_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokenized(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for batch in batched(texts.to_pylist(), 256):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._tokenized(new_words)])
        if self._words.nbytes + new_words.nbytes <= TOKEN_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null."""
        if self.by_word:
            text_bytes = texts.cast(pa.large_binary()).to_pylist()
            data = b"".join(text_bytes)
            text_starts = np.cumsum([0, *map(len, text_bytes)])
            word_starts = _find_word_boundaries(data, text_starts)
            words = pa.LargeStringArray.from_buffers(
                len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
            )
            ids = self._word_ids(words)
            offsets = ids.offsets.to_numpy()[np.searchsorted(word_starts, text_starts)]
        else:
            ids = self._tokenized(texts)
            offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )
