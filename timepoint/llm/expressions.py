"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it in every lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, (text.contains(substring) for substring in substrings))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``values``."""
    parts = F.zip_with(
        F.split(text, pattern),
        values,
        lambda part, value: F.concat_ws("", part, value.cast("string")),
    )
    return F.array_join(parts, "")
