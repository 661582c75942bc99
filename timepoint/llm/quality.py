"""Quality filtering by divergence from per-language character and common-word distributions.

The first pass over the corpus fits a reference for each language. The second compares each document's two histograms
with the references by Jensen-Shannon distance, without a shuffle. Short documents have more sampling noise, so the
thresholds loosen as length decreases, and each test is skipped below a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.batches import slice_text_batches
from timepoint.llm.documents import nest_row, valid_utf8_text, unnest_row
from timepoint.llm.text_counts import CHARACTER_CLASSES, TextCounts
from timepoint.scratch import pin

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCORE_SCHEMA = dict.fromkeys(COUNT_COLUMNS, "bigint") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "nearest_lang": "string",
    "char_distance": "double",
    "word_distance": "double",
}

# Character class proportions are quantized to this many steps, which makes an exact median cheap to compute.
SHARE_STEPS = 1000

# References are sent to every task, so inputs with more languages than this are rejected.
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. The distance limits apply to long documents and are relaxed for shorter ones."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    char_test_min_chars: int = 100
    word_test_min_words: int = 60
    # Number of out-of-distribution characters tolerated per document, e.g. from an address.
    stray_chars: int = 50
    common_words: int = 32
    min_reference_words: int = 2000

    def base_failed(self, counts: TextCounts) -> np.ndarray:
        is_repetitive = (
            100 * counts.n_repeat_words > self.max_repeat_percent * counts.n_words
        )
        return (counts.n_words < self.min_words) | is_repetitive

    def char_limits(self, n_chars: np.ndarray) -> np.ndarray:
        """Return character distance limits. A class absent from the reference adds half its share to the divergence."""
        tolerance = self.stray_chars / (2 * np.maximum(n_chars, 1))
        return np.where(
            n_chars < self.char_test_min_chars,
            np.inf,
            np.sqrt(self.max_char_distance**2 + tolerance),
        )

    def word_limits(self, n_words: np.ndarray) -> np.ndarray:
        """Return word distance limits, allowing for the expected divergence of ``n_words`` sampled from the reference."""
        tolerance = self.common_words / (8 * np.log(2) * np.maximum(n_words, 1))
        return np.where(
            n_words < self.word_test_min_words,
            np.inf,
            np.sqrt(self.max_word_distance**2 + tolerance),
        )


@dataclass(frozen=True)
class LanguageReference:
    """Reference histograms for a language. ``word_counts`` ends with an extra bin for words not in ``words``."""

    characters: list[float]
    words: list[str]
    word_counts: list[int]


def jensen_shannon(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance from the reference, from 0 (same distribution) to 1 (disjoint)."""
    p, q = (
        counts / np.maximum(counts.sum(-1, keepdims=True), 1)
        for counts in (histograms, reference)
    )

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(-1)

    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _count_frequencies(
    rules: QualityThresholds, lang: str, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield word counts, then document counts per (character class, share), for texts that pass the base rules."""
    counts = TextCounts(texts)
    passes_base = ~rules.base_failed(counts)

    def build_batch(
        words: pa.Array, cells: pa.Array, totals: np.ndarray
    ) -> pa.RecordBatch:
        batch = pa.record_batch(
            [pa.repeat(lang, len(totals)), words, cells, totals],
            ["lang", "word", "cell", "n"],
        )
        return batch.filter(totals > 0)

    # Non-alphabetic tokens can't be common words, so count them under the empty string.
    words = pc.if_else(
        pc.match_substring_regex(counts.forms, r"^[\pL\pM]+$"), counts.forms, ""
    )
    word_counts = np.bincount(
        counts.codes[passes_base[counts.rows]], minlength=len(words)
    )
    yield build_batch(words, pa.nulls(len(words), pa.int64()), word_counts)

    class_counts = counts.characters[passes_base]
    shares = (
        SHARE_STEPS * class_counts // np.maximum(class_counts.sum(1, keepdims=True), 1)
    )
    cells, doc_counts = np.unique(
        shares * len(CHARACTER_CLASSES) + np.arange(len(CHARACTER_CLASSES)),
        return_counts=True,
    )
    yield build_batch(pa.nulls(len(cells), words.type), pa.array(cells), doc_counts)


def _count_batch_frequencies(
    rules: QualityThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_text_batches(texts):
                yield from _count_frequencies(rules, lang.as_py(), texts[row_slice])


def fit_references(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` with enough words, using all its documents that pass the base rules.

    Each character class uses its median share, which is robust to low-quality outliers.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_batch_frequencies, rules),
        "lang string, word string, cell bigint, n bigint",
    )
    totals = pin(
        partial_counts.groupBy("lang", "word", "cell").agg(F.sum("n").alias("n"))
    )

    word_counts = totals.filter("word IS NOT NULL")
    lang_totals = (
        word_counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .filter(F.col("total") >= rules.min_reference_words)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words = (
        word_counts.filter("word != ''")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rules.common_words)
    )
    top_words = top_words.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(rank, word, n))) AS common")
    )

    cells = totals.filter("cell IS NOT NULL").withColumn(
        "class", F.col("cell") % len(CHARACTER_CLASSES)
    )
    medians = cells.groupBy("lang", "class").agg(
        F.expr(f"percentile(cell div {len(CHARACTER_CLASSES)}, 0.5, n) share")
    )
    medians = medians.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(class, share))).share AS shares")
    )

    lang_rows = (
        lang_totals.join(top_words, "lang")
        .join(medians, "lang")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} languages.")
    references = {}
    for row in lang_rows:
        _, words, frequencies = zip(*row.common)
        references[row.lang] = LanguageReference(
            row.shares, list(words), [*frequencies, row.total - sum(frequencies)]
        )
    return references


def _compute_distances(
    counts: TextCounts, references: Mapping[str, LanguageReference]
) -> np.ndarray:
    """Return distances with shape (2, n_languages, n_texts): character distances first, then word distances."""
    vocabulary = pa.array(
        sorted({word for reference in references.values() for word in reference.words}),
        pa.string(),
    )
    vocab_idx = (
        pc.index_in(counts.forms, vocabulary).fill_null(-1).to_numpy()[counts.codes]
    )
    row_idx = counts.rows[vocab_idx >= 0]
    vocab_idx = vocab_idx[vocab_idx >= 0]
    char_distances, word_distances = [], []
    for reference in references.values():
        bins = (
            pc.index_in(vocabulary, pa.array(reference.words))
            .fill_null(len(reference.words))
            .to_numpy()
        )
        word_histograms = counts.histogram(
            row_idx, bins[vocab_idx], len(reference.word_counts)
        )
        word_histograms[:, -1] += counts.n_words - word_histograms.sum(1)
        char_distances.append(
            jensen_shannon(counts.characters, np.array(reference.characters))
        )
        word_distances.append(
            jensen_shannon(word_histograms, np.array(reference.word_counts))
        )
    return np.array([char_distances, word_distances])


def _score_texts(
    texts: pa.Array,
    rules: QualityThresholds,
    references: Mapping[str, LanguageReference],
) -> pa.StructArray:
    counts = TextCounts(texts)
    base_failed = rules.base_failed(counts)
    has_no_words = counts.n_words == 0
    result_columns = [
        ~base_failed,
        pa.nulls(len(texts), pa.string()),
        *[pa.nulls(len(texts), pa.float64())] * 2,
    ]
    if references:
        distances = _compute_distances(counts, references)
        limits = np.array(
            [
                rules.char_limits(counts.characters.sum(1)),
                rules.word_limits(counts.n_words),
            ]
        )
        exceeds_limit = (distances > limits[:, None]).any(0)
        nearest_idx = np.lexsort((distances.sum(0), exceeds_limit), axis=0)[0]
        nearest_values = (
            np.array(list(references), object)[nearest_idx],
            *distances[:, nearest_idx, np.arange(len(texts))],
        )
        arrow_types = (pa.string(), pa.float64(), pa.float64())
        result_columns = [
            ~base_failed & ~exceeds_limit.all(0),
            *(
                pa.array(*pair, mask=has_no_words)
                for pair in zip(nearest_values, arrow_types)
            ),
        ]
    return pa.StructArray.from_arrays(
        [
            *(getattr(counts, name) for name in COUNT_COLUMNS),
            base_failed,
            *result_columns,
        ],
        list(SCORE_SCHEMA),
    )


def score_quality(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    references: Mapping[str, LanguageReference] | None = None,
) -> DataFrame:
    """Add text counts, the ``base_failed`` and ``kept`` flags, and distances to the nearest language to each row.

    A document is kept if it passes the base rules and is within both distance limits for at least one language, so a
    null or incorrect ``lang`` is not penalised. If ``references`` is omitted, they are fitted on ``docs``. If there
    are no references, only the base rules apply.

    Null, empty or blank text fails the base rules and has null distances. Long texts are not truncated. Rows are
    scored independently, regardless of IDs or duplicates. Ties between languages resolve to the first. Empty input
    returns no rows. Other columns are preserved unless their names collide with an output column.
    """
    references = fit_references(docs, rules) if references is None else references

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in SCORE_SCHEMA.items())
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_texts(texts[row_slice], rules, references)
                for row_slice in slice_text_batches(texts)
            ]
        )

    scored = nest_row(docs, score_batch(valid_utf8_text()).alias("scores"))
    return unnest_row(scored, **{name: F.col("scores")[name] for name in SCORE_SCHEMA})


def drop_low_quality(
    docs: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    references: Mapping[str, LanguageReference] | None = None,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with only their original columns."""
    references = fit_references(docs, rules) if references is None else references
    return unnest_row(
        score_quality(nest_row(docs, "text"), rules, references).filter("kept")
    )
