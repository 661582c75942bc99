"""Finding secrets, with weak candidates reported only beside another part of a credential. Built-in functions only.

A user name, a short password or an address means little alone. Together they let someone in. So a weak candidate
counts when a part that complements it stands within reach in the same paragraph. Only spans are shuffled for that
interval join, and it compares each candidate with a fixed number of summaries however crowded the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.documents import nest_row, document_key, unnest_row, text_or_empty
from timepoint.llm.expressions import contains_any, let, extract_matches
from timepoint.scratch import pin

MAX_PAIR_DISTANCE = 200


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose leftmost, non-overlapping matches are spans.

    A match is dropped if its ``group``, which must end it, is shorter than ``min_length``. The pattern is tried only
    on texts with one of the ``cues``, if it has any. A kind with ``partners`` is weak, and needs one of them near.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    cues: tuple[str, ...] = ()
    partners: tuple[str, ...] = ()


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT_OPERATORS = (":", "=")

# The shapes of secrets and of the other parts of credentials. Spans that start together are listed in this order.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        12,
        ASSIGNMENT_OPERATORS,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=18, cues=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{16,}"),
    # An address that carries a name and a password is a whole credential by itself.
    SecretPattern(
        "login",
        r"(?<=://)[^\s:/@]{1,64}:([^\s/@]{1,256})(?=@\w)",
        group=1,
        cues=("://",),
    ),
    SecretPattern(
        "account",
        rf"(?i)(?<![a-z])(?:user_?(?:name|id)?|uid|login|(?:client|account|app)_?s?id){ASSIGNMENT_PATTERN}([\w.@+-]{{2,}})",
        group=1,
        cues=ASSIGNMENT_OPERATORS,
        partners=("assign", "password", "blob"),
    ),
    SecretPattern(
        "session",
        r"(?<!\w)ASIA[A-Z0-9]{16}(?!\w)",
        cues=("ASIA",),
        partners=("assign", "password", "blob"),
    ),
    SecretPattern(
        "password",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){ASSIGNMENT_PATTERN}([^\s"';,&]{{4,}})""",
        group=1,
        cues=ASSIGNMENT_OPERATORS,
        partners=("access", "account", "session", "endpoint"),
    ),
    SecretPattern(
        "blob",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))(?=.{0,39}[A-Z])(?=.{0,39}[a-z])(?=.{0,39}\d).{40}",
        cues=("AKIA", "ASIA", *ASSIGNMENT_OPERATORS),
        partners=("access", "account", "session"),
    ),
    SecretPattern(
        "endpoint",
        rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,15}}://|(?:host|server|endpoint){ASSIGNMENT_PATTERN})([^\s"'<>;,?]+)""",
        group=1,
        cues=ASSIGNMENT_OPERATORS,
        partners=("assign", "password"),
    ),
)
PATTERN_NAMES = [kind.name for kind in SECRET_PATTERNS]
WEAK_PATTERN_INDICES = [
    number for number, kind in enumerate(SECRET_PATTERNS) if kind.partners
]

# A blank line ends a scope.
SCOPE_BREAK = SecretPattern("break", r"\n[\x20\t\r]*\n")


def _find_matches(text: Column, kind: SecretPattern, number: int) -> Column:
    """A kind's matches in order. Each knows its ``advance``: how far its end lies beyond that of the one before."""

    def part(match: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"),
            ordinal.alias("ordinal"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("length"),
            F.length(match["value"]).alias("value_length"),
        )

    def described(whole: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern), 1, F.size(whole))
        values = extract_matches(text, kind.pattern, kind.group)
        zipped = F.arrays_zip(gaps, whole, values).cast(
            "array<struct<gap string, whole string, value string>>"
        )
        return F.when(F.size(whole) > 0, F.transform(zipped, part))

    found = let(extract_matches(text, kind.pattern), described)
    return F.coalesce(
        F.when(contains_any(text, kind.cues), found) if kind.cues else found, F.array()
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Every span that is long enough, with its document's ``key``, its ``scope`` and whether it is ``covered``."""
    text = F.col("text")

    def with_breaks(parts: Column) -> Column:
        needs_scopes = F.exists(
            parts, lambda part: part["kind"].isin(WEAK_PATTERN_INDICES)
        )
        return F.when(
            needs_scopes,
            F.concat(parts, _find_matches(text, SCOPE_BREAK, len(SECRET_PATTERNS))),
        ).otherwise(parts)

    parts = let(
        F.concat(
            *(
                _find_matches(text, kind, number)
                for number, kind in enumerate(SECRET_PATTERNS)
            )
        ),
        with_breaks,
    )
    rows = docs.select(document_key(), text_or_empty().alias("text")).select(
        "key", F.inline(parts)
    )
    rows = rows.distinct().repartition("key")
    rows = rows.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("ordinal")),
    )
    rows = rows.selectExpr(
        "key",
        "kind",
        "end - length AS start",
        "end - value_length AS value_start",
        "end",
    )

    kind = F.col("kind")
    so_far = Window.partitionBy("key").orderBy("start", "kind")
    shortest = F.lit([each.min_length for each in (*SECRET_PATTERNS, SCOPE_BREAK)])[
        kind
    ]
    strong_end = F.max(
        F.when(~kind.isin(*WEAK_PATTERN_INDICES, len(SECRET_PATTERNS)), F.col("end"))
    ).over(so_far)
    return (
        rows.filter(F.col("end") - F.col("value_start") >= shortest)
        .withColumn("scope", F.count_if(kind == len(SECRET_PATTERNS)).over(so_far))
        .withColumn("covered", F.coalesce(strong_end >= F.col("end"), F.lit(False)))
        .filter(kind < len(SECRET_PATTERNS))
    )


def _filter_paired_candidates(
    weak: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """The weak candidates with a partner that ends within ``reach`` before them or starts within it after them.

    The stretch searched is as wide as a cell, so it covers an edge of each cell that it touches. The first and last
    partner of a cell therefore tell whether any lies in the stretch.
    """
    cell = reach + 1
    ends = "stack(2, true, end, false, start) AS (before, at)"
    edges = candidates.selectExpr("key", "scope", "kind AS partner", ends)
    cells = edges.groupBy(
        "key", "scope", "partner", "before", F.expr(f"at div {cell}").alias("cell")
    )
    cells = cells.agg(F.min("at").alias("first"), F.max("at").alias("last"))

    partners = F.array(
        *(
            F.lit([PATTERN_NAMES.index(name) for name in kind.partners]).cast(
                "array<int>"
            )
            for kind in SECRET_PATTERNS
        )
    )
    stretches = f"stack(2, true, start - {reach}, start, false, end, end + {reach}) AS (before, low, high)"
    probes = (
        weak.withColumn("partner", F.explode(partners[F.col("kind")]))
        .selectExpr("*", stretches)
        .withColumn(
            "cell", F.explode(F.expr(f"sequence(low div {cell}, high div {cell})"))
        )
    )
    met = probes.join(cells, ["key", "scope", "partner", "before", "cell"])
    return (
        met.filter("first BETWEEN low AND high OR last BETWEEN low AND high")
        .select(*weak.columns)
        .distinct()
    )


def find_secrets(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Every row with its ``secrets``: an array of ``kind``, ``start``, ``value_start`` and ``end``, by start and kind.

    Places count code points from 0 and ends are exclusive. A span is the whole match; the part worth masking begins
    at ``value_start``. A weak candidate inside a strong span isn't reported again.

    A null or empty text has no secrets, and a very long one is searched to its end. Rows that repeat, or share or
    lack an id, each get those of their own text. An empty table gives no rows. Other columns stay as they are,
    except that one named ``secrets`` is replaced.
    """
    if reach < 0:
        raise ValueError("The reach can't be negative.")
    candidates = pin(_find_candidates(docs))
    weak = F.col("kind").isin(WEAK_PATTERN_INDICES)
    linked = _filter_paired_candidates(
        candidates.filter(weak & ~F.col("covered")), candidates, reach
    )

    def named(span: Column) -> Column:
        places = (span[place].alias(place) for place in ("start", "value_start", "end"))
        return F.struct(F.lit(PATTERN_NAMES)[span["kind"]].alias("kind"), *places)

    in_order = F.sort_array(
        F.collect_list(F.struct("start", "kind", "value_start", "end"))
    )
    spans = (
        candidates.filter(~weak)
        .unionByName(linked)
        .groupBy("key")
        .agg(F.transform(in_order, named).alias("spans"))
    )
    return unnest_row(
        nest_row(docs, document_key()).join(spans, "key", "left"),
        secrets=F.coalesce("spans", F.array()),
    )
