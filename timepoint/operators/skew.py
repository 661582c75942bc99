"""Data skew mitigation for tables dominated by a hot key, such as a central interchange."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.scratch import materialize_with_metrics
from timepoint.settings import ROWS_PER_GROUP, TASK_ROWS, parallelism

log = logging.getLogger(__name__)

# Expected number of sampled rows for a key at the group size limit.
SAMPLED_ROWS_AT_LIMIT = 200


def _sampling_rate(df: DataFrame) -> float:
    return min(1.0, SAMPLED_ROWS_AT_LIMIT / ROWS_PER_GROUP.get(df.sparkSession))


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. Sample a table before joining it to keep detection cheap."""
    return df.sample(_sampling_rate(df), seed=0)


def profile_keys(sample: DataFrame, keys: Sequence[str]) -> tuple[int, Column | None]:
    """Return the source table's estimated row count and a predicate for its hot keys, or None if it has none.

    A key is hot if it exceeds both the size limit and one task's fair share of all rows, so there are
    no more hot keys than tasks. Keys are matched by hash; a collision only causes another key to be treated as hot.
    """
    spark = sample.sparkSession
    num_tasks = parallelism(spark)
    rate = _sampling_rate(sample)
    key_counts = sample.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
    large_groups = key_counts.filter(
        F.isnull("key") | (F.col("count") > ROWS_PER_GROUP.get(spark) * rate)
    )
    top_counts = dict(large_groups.orderBy(F.desc("count")).take(num_tasks + 1))
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        key_hash
        for key_hash, count in top_counts.items()
        if count * num_tasks >= sample_size
    ]
    if hot_hashes:
        log.info("Found %d hot values of %s.", len(hot_hashes), ", ".join(keys))
    return round(sample_size / rate), (
        F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else None
    )


def detect_hot_keys(sample: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if there are none."""
    return profile_keys(sample, keys)[1]


def prepare_skew_lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed table.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle, and an aggregate is
    already partitioned by its keys. A coalesce that keeps the partition count makes Spark discard that partitioning.
    """
    return lookup_df.coalesce(parallelism(lookup_df.sparkSession))


def salted_join_groups(
    df: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its own aggregate, ``group_stats``, which holds each key's row count in ``group_size``.

    Rows with a hot key are sharded by the hash of ``salt``, and the aggregate is replicated to each shard. Only hot
    key hashes are broadcast: each hot key exceeds one task's share of the rows, so there are fewer than tasks.
    """
    spark = df.sparkSession
    group_stats, metrics = materialize_with_metrics(
        group_stats, largest=F.max("group_size"), total=F.sum("group_size")
    )
    rows_per_shard = max(
        ROWS_PER_GROUP.get(spark), (metrics["total"] or 0) // parallelism(spark)
    )
    if (metrics["largest"] or 0) <= rows_per_shard:
        return df.join(group_stats, list(keys), how)

    hot_keys = group_stats.filter(F.col("group_size") > rows_per_shard).groupBy(
        F.xxhash64(*keys).alias("_hot")
    )
    hot_keys = F.broadcast(
        hot_keys.agg(F.ceil(F.max("group_size") / rows_per_shard).alias("_shares"))
    )
    num_shards = F.coalesce("_shares", F.lit(1))

    def with_shard(input_df: DataFrame, shard_id: Column) -> DataFrame:
        with_shard_counts = input_df.withColumn("_hot", F.xxhash64(*keys)).join(
            hot_keys, "_hot", "left"
        )
        return with_shard_counts.withColumn("_share", shard_id).drop("_hot", "_shares")

    replicated_stats = with_shard(
        group_stats, F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        with_shard(df, F.pmod(F.xxhash64(salt), num_shards))
        .join(replicated_stats, [*keys, "_share"], how)
        .drop("_share")
    )


def salt_join_inputs(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    num_shards: Column,
    salt: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Salt two tables for a join on ``keys`` and ``shard``, spreading each hot key across tasks.

    ``num_shards`` is an aggregate over each key's rows in ``skewed_df``. Those rows are distributed across that many
    shards by the hash of ``salt``, and the key's rows in ``replicated_df`` are copied to every shard.
    """
    shard_counts = prepare_skew_lookup(
        skewed_df.groupBy(*keys).agg(num_shards.cast("bigint").alias("shards"))
    )

    def with_shard(df: DataFrame, shard_id: Column) -> DataFrame:
        return (
            df.join(shard_counts, list(keys))
            .withColumn("shard", shard_id)
            .drop("shards")
        )

    return (
        with_shard(skewed_df, F.pmod(F.xxhash64(*salt), "shards")),
        with_shard(replicated_df, F.explode(F.expr("sequence(0L, shards - 1)"))),
    )


def repartition_fixed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions, ahead of an operation with high fan-out.

    AQE would otherwise coalesce the small input partitions into a few slow tasks. Using several partitions per
    core makes it unlikely that two large groups land in the same one.
    """
    return df.repartition(3 * parallelism(df.sparkSession), *keys)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for the estimated ``row_count``, with at least one per core.

    Spark sizes tasks by compressed bytes, which puts millions of narrow rows in each. With row-based sizing, downstream
    sorts and aggregations on these keys need no further shuffle, and per-task memory stays flat as the table grows.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(row_count / TASK_ROWS.get(spark)),
        ),
        *keys,
    )
