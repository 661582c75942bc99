"""Allocate each source's blocks to shards as a uniform permutation would, without shuffling them. Built-ins only.

The root of a binary tree holds every source's block quota. Each node samples exactly as many blocks as its left child
needs, without replacement, which is a multivariate hypergeometric draw. As a result, quotas sum exactly, shard sizes
differ by at most one block, and the nodes at each level can be processed as independent rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.expressions import let
from timepoint.settings import parallelism

# Outcomes more than TAIL_DEVIATIONS * (standard deviation + 1) from the mean have probabilities below double precision.
TAIL_DEVIATIONS = 10

# Number of tree levels to expand between repartitions.
LEVELS_PER_STAGE = 6


def _uniform(*seeds: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / 2.0**53


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement. Deterministic for a given ``seed``.

    Uses single-pass weighted reservoir sampling over the outcomes, deriving each weight from the previous one.
    """
    n_total, n_successes, n_draws = (
        count.cast("double") for count in (population, successes, draws)
    )
    mean = F.try_divide(n_draws * n_successes, n_total)
    max_deviation = TAIL_DEVIATIONS * (F.sqrt(mean) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + max_deviation))

    def build_state(weight: Column, total: Column, sample: Column) -> Column:
        return F.struct(
            weight.alias("weight"), total.alias("total"), sample.alias("pick")
        )

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        total = acc["total"] + acc["weight"]
        sample = F.when(
            _uniform(seed, outcome) * total < acc["weight"], outcome
        ).otherwise(acc["pick"])
        ratio = (
            (n_successes - outcome)
            * (n_draws - outcome)
            / ((outcome + 1) * (n_total - n_successes - n_draws + outcome + 1))
        )
        return build_state(acc["weight"] * ratio, total, sample)

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        build_state(F.lit(1.0), F.lit(0.0), lower_bound),
        update_reservoir,
    )["pick"]


def _quota_struct(source_id: Column, first_block: Column, blocks: Column) -> Column:
    return F.struct(
        source_id.alias("source_id"),
        first_block.alias("first_block"),
        blocks.alias("blocks"),
    )


def _sample_multivariate_hypergeometric(
    quotas: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample a block count per source using univariate draws, each conditioned on the preceding sources."""

    def build_state(
        remaining_blocks: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            remaining_blocks.alias("left"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        count = sample_hypergeometric(
            acc["left"],
            quota["blocks"],
            acc["wanted"],
            F.xxhash64(seed, quota["source_id"]),
        )
        remaining_blocks = acc["left"] - quota["blocks"]
        return let(
            count,
            lambda n: build_state(
                remaining_blocks, acc["wanted"] - n, F.array_append(acc["counts"], n)
            ),
        )

    return F.aggregate(
        quotas,
        build_state(population, draws, F.array().cast("array<bigint>")),
        sample_source,
    )["counts"]


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign each (``shard``, ``source_id``) a non-overlapping range of ``blocks`` starting at ``first_block``.

    ``quotas`` must contain a bounded number of sources, and its ``blocks`` column must sum to ``n_blocks``.
    """
    start = F.col("shard")
    end = F.col("end")
    node_quotas = F.col("quotas")
    left_counts = F.col("drawn")
    midpoint = F.shiftright(start + end, 1)

    def count_blocks_before(shard: Column) -> Column:
        remainder = F.lit(n_blocks % n_shards)
        return (
            (shard - start) * (n_blocks // n_shards)
            + F.least(shard, remainder)
            - F.least(start, remainder)
        )

    def build_child(low: Column, high: Column, child_quotas: Column) -> Column:
        nonempty = F.filter(child_quotas, lambda quota: quota["blocks"] > 0)
        return F.struct(low.alias("shard"), high.alias("end"), nonempty.alias("quotas"))

    sampled_counts = _sample_multivariate_hypergeometric(
        node_quotas,
        count_blocks_before(end),
        count_blocks_before(midpoint),
        F.xxhash64(F.lit(seed), start, end),
    )
    left_quotas = F.zip_with(
        node_quotas,
        left_counts,
        lambda quota, n: _quota_struct(quota["source_id"], quota["first_block"], n),
    )
    right_quotas = F.zip_with(
        node_quotas,
        left_counts,
        lambda quota, n: _quota_struct(
            quota["source_id"], quota["first_block"] + n, quota["blocks"] - n
        ),
    )
    children = F.inline(
        F.array(
            build_child(start, midpoint, left_quotas),
            build_child(midpoint, end, right_quotas),
        )
    )

    zero = F.lit(0).cast("bigint")
    root_quotas = F.sort_array(
        F.collect_list(_quota_struct(F.col("source_id"), zero, F.col("blocks")))
    )
    nodes = quotas.filter("blocks > 0").agg(
        zero.alias("shard"), (zero + n_shards).alias("end"), root_quotas.alias("quotas")
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("drawn", sampled_counts)
            .select(children)
            .filter(start < end)
        )
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(parallelism(quotas.sparkSession), "shard")
    return nodes.select("shard", F.inline("quotas"))
