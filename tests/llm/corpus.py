"""Small synthetic corpora covering the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
SYLLABLES = {
    "en": "th er on an re he ed nd ha ing ly".split(),
    "de": "en ch ei sch ung ver ge keit ü ä".split(),
}

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row key line position dropped group rest size shard turn scores spans kinds fingerprint ids a.b".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic text that includes the language's common words, with twelve words per line."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return common_words[int(len(common_words) * rng.random() ** 2)]
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(3, 4)))

    lines = (
        " ".join(generate_word() for _ in range(min(12, num_words - start)))
        for start in range(0, num_words, 12)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


LONG_TEXT = generate_text(1000, 70_000)

EDGE_CASE_DOCS = [
    Doc(901, None),
    Doc(902, ""),
    Doc(903, " \t\x0b\x0c\r\n\n "),
    Doc(904, "One"),
    Doc(
        905,
        "ÉCOLE İstanbul ẞ 😀😀 no\u00a0break\x00 漢字。\r\nÉCOLE\u2028 it's\n\n\n  <|endoftext|> 1.5,2 é\u0085 x ",
    ),
    Doc(906, LONG_TEXT),
    Doc(-907, generate_text(907, 90), None, None),
    Doc(None, generate_text(908, 80)),
    Doc(None, generate_text(909, 80)),
    Doc(None, None, None, None),
    Doc(910, generate_text(910, 70)),
    Doc(910, generate_text(910, 70)),
    Doc(911, generate_text(911, 65)),
    Doc(911, generate_text(912, 65)),
    Doc(2**62, generate_text(909, 80)),
]


def documents(spark: SparkSession, docs: Iterable[Doc | tuple]) -> DataFrame:
    """Create a documents DataFrame, adding each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    rows = [Doc(*doc) for doc in docs]
    columns = {
        name: pa.array(
            [row[index] for row in rows],
            pa.int64() if name == "doc_id" else pa.string(),
        )
        for index, name in enumerate(Doc._fields)
    }
    return spark.createDataFrame(
        pa.table(
            columns | {name: pa.repeat(name, len(rows)) for name in CONFLICTING_COLUMNS}
        )
    )


def collect_and_check(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that the conflicting columns were passed through unchanged."""
    rows = df.toArrow().to_pylist()
    assert df.columns[: len(Doc._fields) + len(CONFLICTING_COLUMNS)] == [
        *Doc._fields,
        *CONFLICTING_COLUMNS,
    ]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def as_doc(row: dict) -> Doc:
    return Doc(*(row[name] for name in Doc._fields))
