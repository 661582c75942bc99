"""Format-preserving PII pseudonymization. Uses only built-in functions and requires no shuffle.

Each pseudonym is a keyed permutation of the original value. The mapping is therefore consistent across documents
and runs and free of collisions, and there is no lookup table that could leak.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.documents import nest_row, unnest_row
from timepoint.llm.expressions import let, extract_matches, replace_matches
from timepoint.llm.feistel import permuted
from timepoint.llm.pii_formats import get_pii_formats

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in get_pii_formats()))

# A match must not be part of a longer word or dotted number. A date may be followed by an ISO 8601 time.
BEFORE = r"(?<![A-Za-z0-9])(?<!\d\.)"
AFTER = r"(?!(?!T\d\d:)[A-Za-z0-9]|\.\d)"


def _rewrite_pii(
    docs: DataFrame, key: str, day_first: bool, backwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    pii_formats = get_pii_formats(day_first)
    text = F.col("text").cast("string")
    pattern = f"{BEFORE}(?:{'|'.join(fmt.pattern for fmt in pii_formats)}){AFTER}"

    def build_replacement(match: Column) -> Column:
        """Return ``(kind, old, new)`` for the first matching format. ``new`` is null if validation fails."""
        cases = []
        for kind, format_pattern, rewrite in pii_formats:
            permute = partial(
                permuted,
                key=F.lit(sha256(f"{kind}:{key}".encode()).hexdigest()),
                backwards=backwards,
            )
            replacement = F.struct(
                F.lit(kind).alias("kind"),
                match.alias("old"),
                rewrite(match, permute).alias("new"),
            )
            cases.append(F.when(match.rlike(f"^(?:{format_pattern})$"), replacement))
        return F.coalesce(*cases)

    def apply_replacements(replacements: Column) -> Column:
        values = F.transform(replacements, lambda x: F.coalesce(x["new"], x["old"]))
        rewritten_text = F.when(
            F.size(replacements) > 0, replace_matches(text, pattern, values)
        ).otherwise(text)
        kinds = F.filter(replacements, lambda x: x["new"].isNotNull())["kind"]
        return F.struct(rewritten_text.alias("changed"), kinds.alias("kinds"))

    candidates = F.when(text.rlike("[0-9@]"), extract_matches(text, pattern)).otherwise(
        F.array()
    )
    rewritten_docs = nest_row(
        docs,
        F.inline(
            F.array(let(F.transform(candidates, build_replacement), apply_replacements))
        ),
    )
    return unnest_row(rewritten_docs, text=F.col("changed"), replaced=F.col("kinds"))


def pseudonymize(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the kind of each replacement, in order, in ``replaced``.

    Card numbers, IBANs, social security numbers, IPv4 addresses, phone numbers, dates and email addresses are replaced
    with valid values of the same format and length (dates with month names may change length). Values that fail
    validation (e.g. a wrong check digit or February 30) and all other text are unchanged. If two formats match at the
    same position, the earlier one in ``get_pii_formats`` takes precedence.

    Null and empty texts are unchanged, and long texts are not truncated. Rows are processed independently of their
    IDs, so duplicate rows remain identical. Empty input returns no rows. Other columns are preserved unless their
    names collide with an output column.

    Keys derived from ``key`` appear in the query plan, so Spark logs are as sensitive as the key itself.
    """
    return _rewrite_pii(docs, key, day_first, backwards=False)


def reidentify(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_pii(docs, key, day_first, backwards=True)
