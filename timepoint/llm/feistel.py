"""A keyed permutation of arrays of small numbers, each with its own radix. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.llm.expressions import let

ROUNDS = 10


def permuted(
    values: Column, radices: Column, key: Column, backwards: bool = False
) -> Column:
    """Map ``values`` one-to-one to others below the same ``radices``, or map them back.

    This is an alternating Feistel network whose halves are the even and the odd places. Each round adds a SHA-256
    of the key and one half to the other half, place by place, which subtracting in the reverse order undoes.
    """

    def one_round(state: Column, number: Column) -> Column:
        resting = F.filter(state, lambda _, place: (place + number) % 2 == 1).cast(
            "array<string>"
        )

        def changed(seed: Column, value: Column, place: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", seed, place.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            moved = F.pmod(
                value - shift if backwards else value + shift, radices[place]
            )
            return F.when((place + number) % 2 == 0, moved).otherwise(value)

        seed = F.concat_ws(
            ":", key, F.size(state).cast("string"), number.cast("string"), resting
        )
        return let(
            seed,
            lambda bound: F.transform(
                state, lambda value, place: changed(bound, value, place)
            ),
        )

    rounds = list(range(ROUNDS))
    return F.aggregate(
        F.lit(rounds[::-1] if backwards else rounds),
        values.cast("array<bigint>"),
        one_round,
    )
