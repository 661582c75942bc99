"""Brute-force reference implementations used to verify the distributed corpus operators."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import xxhash
from tokenizers import Tokenizer

from tests.llm.corpus import Doc

ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)

STRONG_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def token_ids(text: str | None) -> tuple[int, ...]:
    return (*tokenizer().encode(text or "", add_special_tokens=False).ids, 2)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@cache
def simhash(text: str | None, width: int = 3) -> int:
    tokens = words((text or "").translate(ASCII_LOWER_TABLE))
    shingles = (
        [
            tokens[start : start + width]
            for start in range(max(1, len(tokens) - width + 1))
        ]
        if tokens
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_components(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Map each unsigned fingerprint to its connected component, linking pairs within the given Hamming distance."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def smallest(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def component_ids(docs: Sequence[Doc]) -> list[int | None]:
    components = hamming_components((simhash(doc.text) for doc in docs), 2)
    members = defaultdict(list)
    for doc in docs:
        members[components[simhash(doc.text)]].append(doc.doc_id)
    return [smallest(members[components[simhash(doc.text)]]) for doc in docs]


def remove_repeated_lines(
    docs: Sequence[Doc], min_documents: int = 2, keep_first: bool = True
) -> list[list[str]]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc.doc_id)

    def should_keep(line: str, doc_id: int | None) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 10
            or len(ids) < min_documents
            or keep_first
            and doc_id == smallest(ids)
        )

    return [
        [line for line in (doc.text or "").split("\n") if should_keep(line, doc.doc_id)]
        for doc in docs
    ]


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Allocate 1.5x the corpus size across sources, cycling through weights 5, 2, 1 and capping each at two epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2.0 * sizes[name]
                for name in uncapped
                if targets[name] > 2 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def find_strong_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in STRONG_SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def pieces(text: str | None, capacity: int) -> list[tuple[int, int, tuple[int, ...]]]:
    """Split the tokenized text into chunks and return the index, start offset and token IDs of each."""
    ids = token_ids(text)
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (index, start, ids[start:end])
        for index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def min_bin_count(lengths: Sequence[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:index], load + length, *loads[index + 1 :])))
            for loads in packings
            for index, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def sequence_lengths(chunks: Iterable[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its chunks have no gaps or overlaps."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())
