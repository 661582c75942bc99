"""Sentence-based license detection, computed per row without a shuffle.

Each text is split into sentences, which are normalised and mapped to the IDs of the sentence patterns they match.
The ID sequence is then matched against ordered rules (German, Manabe and Inoue, "A sentence-matching method for
automatic license identification of source code files", 2010). Merely mentioning a license does not match a rule.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.documents import nest_row, unnest_row, text_or_empty
from timepoint.llm.expressions import contains_any, let, extract_matches
from timepoint.llm.license_rules import (
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
)

# A period that doesn't end an abbreviation, or a line with no letters or digits. Other newlines count as line wrapping.
SENTENCE_END_PATTERN = r"\.(?<!\b(?:v|co|inc|ltd|corp)\.)\s|\n[^\n\p{L}\p{N}]*+\n"

UNKNOWN_SENTENCE = "?"

# Maximum number of unknown sentences (e.g. acknowledgement text) allowed between two sentences of a rule.
MAX_GAP_SENTENCES = 2


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(
        F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " "), r"[^\p{L}\p{N}.+]+", " "
    )
    return F.trim(F.replace(cleaned, F.lit("licenc"), F.lit("licens")))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the pattern IDs matched in a normalised sentence, in order, each as ``id=`` or ``id=-version``."""

    def match_pattern(name: str, pattern: str) -> Column:
        bounded_pattern = rf"\b(?:{pattern})(?![\p{{L}}\p{{N}}])"
        version = (
            F.regexp_extract(sentence, bounded_pattern, 1)
            if re.compile(pattern).groups
            else F.lit("")
        )
        suffix = F.regexp_replace(
            F.regexp_replace(version, r"^\d$", "$0.0"), "^.", "-$0"
        )
        position = F.regexp_instr(sentence, F.lit(bounded_pattern)).alias("place")
        return F.when(
            sentence.rlike(bounded_pattern),
            F.struct(position, F.concat(F.lit(f"{name}="), suffix).alias("token")),
        )

    matches = F.array_compact(
        F.array(
            *(
                match_pattern(name, pattern)
                for name, pattern in SENTENCE_PATTERNS.items()
            )
        )
    )
    return F.array_join(F.sort_array(matches)["token"], " ")


def sentence_sequence(text: Column) -> Column:
    """Convert text to a space-separated sequence of sentence IDs, with ``?`` for each unknown sentence."""

    def encode_sentence(sentence: Column) -> Column:
        matched_ids = F.when(
            contains_any(sentence, LICENSE_KEYWORDS),
            let(_normalise_sentence(sentence), _match_sentence_ids),
        )
        unknown_token = F.when(sentence.rlike(r"\p{L}"), UNKNOWN_SENTENCE)
        return let(
            matched_ids, lambda ids: F.when(ids != "", ids).otherwise(unknown_token)
        )

    def build_sequence(lower_text: Column) -> Column:
        tokens = F.array_join(
            F.transform(F.split(lower_text, SENTENCE_END_PATTERN), encode_sentence), " "
        )
        return F.when(contains_any(lower_text, LICENSE_KEYWORDS), tokens).otherwise("")

    return let(F.lower(text), build_sequence)


def _apply_license_rules(sequence: Column) -> Column:
    """Replace each run of sentence IDs that matches a rule with ``<license:terms>``."""
    for rule in RULES:
        pattern = rf" (?:\{UNKNOWN_SENTENCE} ){{0,{MAX_GAP_SENTENCES}}}".join(
            rf"{name}=(\S*)" for name in rule.sentences
        )
        if rule.quoted:
            pattern += rf"(?: \{UNKNOWN_SENTENCE}| (?:{'|'.join(rule.quoted)})=\S*)*+"
        sequence = F.regexp_replace(
            sequence,
            rf"(?<!\S){pattern}",
            f"<{rule.license.format('$1')}:{rule.terms}>",
        )
    return sequence


def _extract_licenses(sequence: Column) -> Column:
    def build_result(tagged: Column) -> Column:
        terms_by_strictness = (
            F.when(tagged.contains(f":{terms}>"), terms) for terms in reversed(TERMS)
        )
        unknown_terms = F.when(
            tagged.rlike(
                r"(?<!\S)(?!copyright=|rights-reserved=|as-is=|or-later=)\S+="
            ),
            "unknown",
        )
        reserved_terms = F.when(tagged.contains("rights-reserved="), "reserved")
        return F.struct(
            F.array_distinct(extract_matches(tagged, r"<(\S+):", 1)).alias("licenses"),
            F.coalesce(
                *terms_by_strictness, unknown_terms, reserved_terms, F.lit("none")
            ).alias("terms"),
            extract_matches(sequence, r"(\S+)=", 1).alias("license_sentences"),
        )

    return let(_apply_license_rules(sequence), build_result)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses`` (distinct SPDX identifiers, in order), ``terms`` and ``license_sentences`` to each row.

    ``terms`` is the strictest match among public-domain, permissive, copyleft and restricted. If no license is
    detected, it is "unknown" when license fragments match no rule, otherwise "reserved" when all rights are reserved,
    otherwise "none" (including for null or empty text).

    Long texts are not truncated. If two rules match the same sentences, the earlier rule takes precedence. Rows are
    scanned independently, regardless of IDs or duplicates. Empty input returns no rows. Other columns are preserved
    unless their names collide with an output column.
    """
    result_columns = F.inline(
        F.transform(F.array(sentence_sequence(text_or_empty())), _extract_licenses)
    )
    scanned = nest_row(docs, result_columns)
    return unnest_row(scanned, **{name: F.col(name) for name in scanned.columns[1:]})
