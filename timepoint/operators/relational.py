"""General-purpose DataFrame operations shared across analyses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy used to bound the median. The relative rank error is at most 1 / accuracy.
MEDIAN_BOUNDS_ACCURACY = 100_000

# Maximum size of the Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = 1 << 18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def filled(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, using a filter that supports predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def select_distinct_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of the given columns, excluding any that contain a null."""
    return filled(df, *columns).select(*columns).distinct()


def with_bloom_filter_flag(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``suspect`` flag for rows whose ``keys`` may be in ``lookup_df``, using a Bloom filter.

    There are no false negatives, and false positives are rare while the lookup is small. Only flagged rows need to
    be shuffled for an exact join. The broadcast size is bounded regardless of the lookup size.
    """
    slot = F.pmod(
        F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys)),
        64 * BLOOM_FILTER_WORDS,
    )
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    set_bits = lookup_df.select(word_index.alias("_word"), bit_index.alias("bit"))
    bloom_filter = set_bits.groupBy("_word").agg(
        F.expr("bit_or(shiftleft(1L, bit)) AS _bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(
        *df.columns, F.getbit("_bits", bit_index).eqNullSafe(1).alias("suspect")
    )


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table with its name in ``name_col`` and its ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def compute_exact_median(df: DataFrame, value_col: str) -> DataFrame:
    """Return one row with a materialized table's row ``count`` and the exact ``median`` of a high-cardinality column.

    Spark's built-in median would collect every distinct value in one task, so approximate percentiles first bound
    the median. Clamping to those bounds preserves it and leaves fewer than 1 in 10,000 values distinct.
    """
    margin = 2 / MEDIAN_BOUNDS_ACCURACY
    bounds = df.agg(
        F.percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], MEDIAN_BOUNDS_ACCURACY
        )
    ).scalar()
    clamped = F.when(
        F.isnotnull(value_col),
        F.least(F.greatest(value_col, F.col("_bracket")[0]), F.col("_bracket")[1]),
    )
    return df.withColumn("_bracket", bounds).agg(
        F.median(clamped).alias("median"), F.count("*").alias("count")
    )
