"""Tests that strong secrets are always reported and weak ones only near a related match. All credentials are fake."""

import random
import re
from collections import Counter

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    Doc,
    as_doc,
    collect_and_check,
    documents,
)
from timepoint.llm.secret_scan import (
    SECRET_PATTERNS,
    PATTERN_NAMES,
    SCOPE_BREAK,
    find_secrets,
)

# Fake test credentials; they do not grant access to anything.
ACCESS_ID = "AKIA" + "MADEUP0123456789"
BLOB = "MadeUp0+" * 5
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    ACCESS_ID,
    "AKIASHORT",
    BLOB,
    HEX,
    "abcdef012345678",
    f'Token = "{HEX}"',
    "token=secret: aaaaaaaaaaaaaaz",
    "'API_KEY':'made-up.value/1'",
    "ſecret=abcdefghijklmnop",
    "pwd=hunter2",
    "password: short",
    "user=ann",
    "https://db.example/x",
    "host=db.example",
    "ASIA" + "MADEUP0123456789",
    "😀 é",
    "\n\n",
    "\n",
    "filler " * 3,
    "db://ann:made-up@db.example",
]


def brute_force_spans(text, max_distance):
    """Return the expected secret spans by comparing all pairs of candidate matches."""

    def find_spans(rules):
        return [
            (rule.name, *match.span())
            for rule in rules
            for match in re.finditer(rule.pattern, text or "", re.A)
        ]

    strong_spans = brute_force.find_strong_secrets(text) + find_spans(
        [SECRET_PATTERNS[PATTERN_NAMES.index("login")]]
    )
    weak_spans = find_spans(rule for rule in SECRET_PATTERNS if rule.partners)

    def is_confirmed_by(span, other):
        gap = (span[2], other[1]) if other[1] >= span[2] else (other[2], span[1])
        in_scope = 0 <= gap[1] - gap[0] <= max_distance and not re.search(
            SCOPE_BREAK.pattern, text[slice(*gap)]
        )
        return (
            in_scope
            and other[0] in SECRET_PATTERNS[PATTERN_NAMES.index(span[0])].partners
        )

    uncovered_spans = [
        span
        for span in weak_spans
        if not any(
            start <= span[1] and span[2] <= end for _, start, end in strong_spans
        )
    ]
    confirmed_spans = [
        span
        for span in uncovered_spans
        if any(is_confirmed_by(span, other) for other in strong_spans + weak_spans)
    ]
    return sorted(
        strong_spans + confirmed_spans,
        key=lambda span: (span[1], PATTERN_NAMES.index(span[0])),
    )


def test_finds_expected_secrets_in_known_examples(spark):
    expected = {
        "😀 Server=db;User=ann;Pwd=hunter2": [
            ("endpoint", "db"),
            ("account", "ann"),
            ("password", "hunter2"),
        ],
        f"{ACCESS_ID}\n{BLOB}": [("access", ACCESS_ID), ("blob", BLOB)],
        f"{ACCESS_ID}\n \n{BLOB}": [("access", ACCESS_ID)],
        f"user=ann {'far ' * 51} pwd=hunter2": [],
        f"user=ann https://example.org/ {HEX}": [("hex", HEX)],
        f"user=ann password={HEX}": [("account", "ann"), ("assign", HEX), ("hex", HEX)],
        "pwd=hunter2 pwd=hunter3": [],
        "db://ann:hunter2@db.example/x and https://example.org:8080/@ann": [
            ("login", "hunter2")
        ],
    }
    rows = collect_and_check(find_secrets(documents(spark, enumerate(expected))))
    actual = {
        row["text"]: [
            (span["kind"], row["text"][span["value_start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in rows
    }
    assert actual == expected


def test_spans_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        rng.choice([" ", " ", ""]).join(rng.choices(FRAGMENTS, k=12))
        for _ in range(200)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *(Doc(*row) for row in enumerate(texts)),
        Doc(0, texts[0]),
        Doc(0, texts[1]),
        Doc(None, texts[2]),
    ]
    docs.append(Doc(300, f"{LONG_TEXT} user=ann pwd=hunter2 {'a' * 50_000}"))
    rows = collect_and_check(find_secrets(documents(spark, docs), reach=22))
    assert Counter(map(as_doc, rows)) == Counter(docs)
    assert {span["kind"] for row in rows for span in row["secrets"]} == set(
        PATTERN_NAMES
    )
    for row in rows:
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["secrets"]
        ] == brute_force_spans(row["text"], 22)


def test_empty_input(spark):
    assert collect_and_check(find_secrets(documents(spark, []))) == []
