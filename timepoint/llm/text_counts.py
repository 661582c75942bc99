"""Batch text statistics for the quality rules, computed as arrays with one row per text."""

from __future__ import annotations

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from timepoint.llm.documents import WHITESPACE

CHARACTER_CLASSES = (
    "space",
    "capital",
    "ASCII letter",
    "other letter",
    "digit",
    "stop",
    "punctuation",
    "symbol",
)

# Common prose punctuation, which is not treated as part of the adjacent word.
STOPS = ".,。，、"
PUNCTUATION = "!?:;'\"()-¡¿«»‘’‚“”„–—…"

SYMBOL_PATTERN = "[#*$%&|<>]"

# Sliding windows are compared at widths of 1, 2, 4 and then 8 words.
WINDOW_DOUBLINGS = 3


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category == "Lu":
        return "capital"
    if category[0] in "LM":
        return "ASCII letter" if character.isascii() else "other letter"
    if category[0] == "N":
        return "digit"
    return (
        "stop"
        if character in STOPS
        else "punctuation" if character in PUNCTUATION else "symbol"
    )


def _encode_repeated_labels(labels: np.ndarray) -> np.ndarray:
    """Dictionary-encode labels that occur more than once. Unique and negative labels map to -1."""
    valid_indices = np.flatnonzero(labels >= 0)
    codes = pa.array(labels[valid_indices]).dictionary_encode().indices.to_numpy()
    result = np.full(len(labels), -1)
    result[valid_indices] = np.where(np.bincount(codes)[codes] > 1, codes, -1)
    return result


class TextCounts:
    """Statistics for a batch of texts. For each word, ``rows`` indexes ``texts`` and ``codes`` indexes ``vocabulary``."""

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        words = word_lists.flatten().dictionary_encode()
        self.texts = texts
        self.vocabulary = words.dictionary
        self.rows = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        self.codes = words.indices.filter(is_nonempty).to_numpy()
        self.n_words = np.bincount(self.rows, minlength=len(texts))

    @cached_property
    def forms(self) -> pa.Array:
        """The normalized vocabulary: lowercased, with leading and trailing punctuation stripped."""
        return pc.utf8_lower(pc.utf8_trim(self.vocabulary, STOPS + PUNCTUATION))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by 8-grams repeated within each text. An n-gram can only repeat if both halves do."""
        labels = _encode_repeated_labels(self.rows * len(self.vocabulary) + self.codes)
        total_words = len(self.codes)
        for level in range(WINDOW_DOUBLINGS):
            left = labels[: -(1 << level)]
            right = labels[1 << level :]
            labels = _encode_repeated_labels(
                np.where((left >= 0) & (right >= 0), left * total_words + right, -1)
            )
        covered = np.zeros(total_words, bool)
        starts = np.flatnonzero(labels >= 0)
        for offset in range(1 << WINDOW_DOUBLINGS):
            covered[starts + offset] = True
        return np.bincount(self.rows[covered], minlength=len(self.texts))

    @property
    def word_chars(self) -> np.ndarray:
        lengths = pc.utf8_length(self.vocabulary).to_numpy()[self.codes]
        return np.bincount(self.rows, lengths, len(self.texts)).astype(np.int64)

    @property
    def n_symbols(self) -> np.ndarray:
        return (
            pc.count_substring_regex(self.texts, SYMBOL_PATTERN)
            .to_numpy()
            .astype(np.int64)
        )

    @property
    def n_dup_lines(self) -> np.ndarray:
        nonblank_lines = (
            [line for line in text.split("\n") if line.strip(WHITESPACE)]
            for text in self.texts.to_pylist()
        )
        return np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines], np.int64
        )

    def histogram(self, rows: np.ndarray, bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            rows * n_bins + bins, minlength=len(self.texts) * n_bins
        ).reshape(-1, n_bins)

    @cached_property
    def characters(self) -> np.ndarray:
        """Code point counts per text and character class."""
        code_points = np.frombuffer(
            "".join(self.texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        counts = np.bincount(code_points)
        observed = np.flatnonzero(counts)
        class_lookup = np.zeros(len(counts), np.uint8)
        class_lookup[observed] = [
            CHARACTER_CLASSES.index(character_class(chr(code_point)))
            for code_point in observed
        ]
        rows = np.repeat(
            np.arange(len(self.texts), dtype=np.int32), pc.utf8_length(self.texts)
        )
        return self.histogram(
            rows, class_lookup.take(code_points), len(CHARACTER_CLASSES)
        )
