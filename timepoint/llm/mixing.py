"""Weighted source mixing into shards that each approximate the overall mix. Built-in functions only.

Each source's documents are ordered pseudo-randomly and repeated until the source reaches its target. That stream is
split into blocks of equal word count, a splitting tree assigns disjoint block ranges to shards, and each shard's
documents are randomly ordered. Planning uses only document sizes; text is not shuffled until the plan is applied.
All randomness comes from seeded hashes, so results are deterministic regardless of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.documents import (
    join_rows_by_key,
    document_key,
    unnest_row,
    text_or_empty,
)
from timepoint.llm.shard_quotas import split_quotas
from timepoint.scratch import pin, materialize_with_count, materialize_with_metrics

# A mix should have few sources. Rejecting more than this bounds the size of broadcasts and splitting tree nodes.
MOST_SOURCES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix. Sizes are measured in words.

    ``weights`` is either a mapping by source name (omitted sources get zero) or a sequence cycled over the sources
    in code point order, nulls last. ``budget`` is the mix size as a multiple of the corpus size. Each source is
    capped at ``max_epochs`` passes, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_words: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "A recipe needs weights, and neither they nor the budget may be negative."
            )
        if self.max_epochs < 1 or not 1 <= self.block_words <= self.shard_words:
            raise ValueError(
                "A recipe needs at least one epoch, and shards of at least one block."
            )

    def weight(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(weight) for weight in self.weights])[
            rank % len(self.weights)
        ]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``draws`` has one row per sample: the document ``key``, its ``shard`` and sort key ``turn``."""

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``size``, its source's ``source_size`` and ``target``, and words sampled (``taken``)."""
        doc_shards = self.draws.groupBy("key").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        joined = self.sizes.join(doc_shards, "key", "left").join(
            F.broadcast(self.sources), "source_id"
        )
        joined = joined.withColumn("shards", F.coalesce("shards", F.array()))
        return joined.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * size(shards) AS taken",
            "source",
            "shards",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, once per draw. Each shard is contiguous within a single partition."""
        return unnest_row(self._dealt(docs))

    def write_shards(self, docs: DataFrame, path: str) -> None:
        """Write the sampled rows to a new directory, one Parquet file per ``shard=N`` partition, sorted by ``turn``.

        Empty shards produce no file. Existing ``shard`` and ``turn`` columns are overwritten.
        """
        sharded = unnest_row(
            self._dealt(docs), shard=F.col("shard"), turn=F.col("turn")
        )
        sharded.write.partitionBy("shard").parquet(path)

    def _dealt(self, docs: DataFrame) -> DataFrame:
        sampled = join_rows_by_key(docs, self.draws, document_key("source"))
        return sampled.repartition("shard").sortWithinPartitions("shard", "turn")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")
    sizes = docs.select(
        document_key("source"),
        "source",
        F.xxhash64("source").alias("source_id"),
        word_count.alias("size"),
    )
    return pin(sizes.distinct())


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weighted water-filling: each source gets ``weight * level``, up to its epoch cap.

    Each candidate level assumes that the sources with lower cap-to-weight ratios are saturated. Every candidate is a
    lower bound on the true level and one is exact, so the maximum is used.
    """
    totals = sizes.groupBy("source_id", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    totals, n_sources = materialize_with_count(totals)
    if n_sources > MOST_SOURCES:
        raise ValueError(
            f"{n_sources} sources are more than the {MOST_SOURCES} that a recipe can weigh; group them first."
        )

    weight = F.col("weight")
    cap = F.col("source_size").cast("double") * config.max_epochs
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_id"
    )
    global_window = Window.partitionBy()
    remaining_budget = config.budget * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(saturation_window) - cap
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(saturation_window) - weight
    )
    return (
        totals.withColumn("weight", config.weight(F.col("source"), rank))
        .withColumn(
            "level",
            F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight)),
        )
        .withColumn(
            "target",
            F.least(
                cap, weight * F.coalesce(F.max("level").over(global_window), F.lit(0))
            ),
        )
        .select("source_id", "source_size", "n_docs", "target")
        .withColumn("blocks", F.ceil(F.col("target") / config.block_words))
    )


def _assign_shuffled_offsets(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return each non-empty document with its word offset (``before``) in its source's pseudo-random order.

    The prefix sum over n documents is split into sqrt(n) buckets, so no single task processes all of a large source.
    """
    sort_key = F.xxhash64(F.lit(seed), "key")
    docs = sizes.filter("size > 0").join(F.broadcast(sources), "source_id")
    docs = docs.select(
        "source_id",
        "key",
        "size",
        F.pmod(sort_key, F.ceil(F.sqrt("n_docs"))).alias("lane"),
    )
    buckets = docs.groupBy("source_id", "lane").agg(F.sum("size").alias("words"))
    buckets = buckets.withColumn(
        "lane_end", F.sum("words").over(Window.partitionBy("source_id").orderBy("lane"))
    )
    running_size = F.sum("size").over(
        Window.partitionBy("source_id", "lane").orderBy(sort_key, "key")
    )
    joined = docs.join(buckets, ["source_id", "lane"])
    return pin(
        joined.select(
            "source_id",
            "key",
            "size",
            (F.col("lane_end") - running_size).alias("before"),
        )
    )


def _build_source_streams(doc_offsets: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per document draw, with the ``position`` of its first word in its source's stream.

    Whole documents are taken while they fit within the target. Among the final epoch's remaining documents, the one
    that best fills the gap is then added if it brings the total closer to the target.
    """
    with_epochs = doc_offsets.join(
        F.broadcast(sources.filter("target > 0")), "source_id"
    ).selectExpr("*", "ceil(target / source_size) - 1 AS last_epoch")
    candidates = with_epochs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), "last_epoch"))
    )
    candidates = candidates.withColumn(
        "position", F.expr("epoch * source_size + before")
    )
    fits_target = F.expr("position + size <= target")
    stream_ends = candidates.groupBy("source_id").agg(
        F.min(F.when(~fits_target, F.col("position"))).alias("filled")
    )

    remaining = candidates.filter(
        ~fits_target & (F.col("epoch") == F.col("last_epoch"))
    ).join(F.broadcast(stream_ends), "source_id")
    best_fit = F.expr(
        "min(struct(abs(filled + size - target) AS miss, before, key, filled AS position)) AS closest"
    )
    final_draws = (
        remaining.filter("size < 2 * (target - filled)")
        .groupBy("source_id")
        .agg(best_fit)
    )
    selected = candidates.filter(fits_target).select("source_id", "key", "position")
    return selected.unionByName(
        final_draws.select("source_id", "closest.key", "closest.position")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how many times each document is sampled and which shards receive it. Documents are never split.

    Each source's total is within half a document of its target, even for very long documents. A null ``source`` is
    treated as a separate source, and null IDs are allowed. Null, empty or blank texts are never sampled. Rows are
    deduplicated by ID, source and text, and ties are broken by the seeded order. Empty input returns an empty plan.
    Other columns are ignored here and returned unchanged by ``MixPlan.documents``, regardless of their names.
    """
    sizes = _compute_document_sizes(docs)
    sources, metrics = materialize_with_metrics(
        _compute_source_targets(sizes, config), blocks=F.sum("blocks")
    )
    n_blocks = metrics["blocks"] or 0
    n_shards = max(1, math.ceil(n_blocks * config.block_words / config.shard_words))
    block_ranges = pin(split_quotas(sources, n_blocks, n_shards, config.seed))
    block_shards = block_ranges.selectExpr(
        "shard",
        "source_id",
        "explode(sequence(first_block, first_block + blocks - 1)) AS block",
    )

    streams = _build_source_streams(
        _assign_shuffled_offsets(sizes, sources, config.seed), sources
    )
    with_blocks = streams.withColumn(
        "block", F.expr(f"position div {config.block_words}")
    )
    # Force a sort-merge join: Spark estimates the size from before the explode and would otherwise broadcast.
    draws = with_blocks.join(block_shards.hint("merge"), ["source_id", "block"])
    sort_key = F.xxhash64(F.lit(config.seed), "position", "key").alias("turn")
    return MixPlan(sizes, sources, draws.select("key", "shard", sort_key))
