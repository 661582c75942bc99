"""Tests that source mixing meets its targets and that shard assignment matches a uniform random shuffle."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import count_rows
from tests.feeds import make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    as_doc,
    collect_and_check,
    documents,
    generate_text,
)
from timepoint.llm import mixing
from timepoint.llm.mixing import MixConfig, plan_mix
from timepoint.llm.shard_quotas import sample_hypergeometric, split_quotas

RECIPE = MixConfig(
    (5, 2, 1), budget=1.5, max_epochs=2, block_words=64, shard_words=16_384
)
SOURCES = ["big", "big", "big", "Zeta", "alpha", "émigré", None]
DOCS = [
    *EDGE_CASE_DOCS,
    Doc(999, "", source="wordless"),
    *(
        Doc(i, generate_text(i, 5 + i * 7 % 120), source=SOURCES[i % 7])
        for i in range(700)
    ),
]


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(population, successes, draws, num_samples):
        params = (
            F.lit(count).cast("bigint") for count in (population, successes, draws)
        )
        return [
            row[0]
            for row in spark.range(num_samples)
            .select(sample_hypergeometric(*params, F.col("id")))
            .collect()
        ]

    observed = Counter(draw_samples(20, 14, 9, 10_000))
    for outcome in range(10):
        expected = (
            10_000
            * math.comb(14, outcome)
            * math.comb(6, 9 - outcome)
            / math.comb(20, 9)
        )
        assert abs(observed[outcome] - expected) <= 4 * math.sqrt(expected)

    large_population_samples = draw_samples(4 * 10**6, 10**6, 2 * 10**6, num_samples=60)
    z_scores = [
        (count - 500_000) / math.sqrt(10**6 * 0.25 * 0.75)
        for count in large_population_samples
    ]
    assert abs(sum(z_scores)) / 60 < 0.5 < sum(z**2 for z in z_scores) / 60 < 1.7


@pytest.mark.parametrize("shards", [1, 7, 70])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {11: 3000, 12: 1000, 13: 3, 14: 0}
    rows = split_quotas(
        make_df(spark, "source_id bigint, blocks bigint", quotas.items()),
        4003,
        shards,
        seed=1,
    ).collect()
    assigned_blocks = sorted(
        (row.source_id, row.first_block + offset)
        for row in rows
        for offset in range(row.blocks)
    )
    assert assigned_blocks == [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in rows for _ in range(row.blocks))
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert all(
        abs(row.blocks - 1000 / shards) < 4 * math.sqrt(1000 / shards)
        for row in rows
        if row.source_id == 12
    )


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, DOCS), RECIPE)


@pytest.fixture(scope="module")
def report(mix):
    return mix.report().collect()


def test_sampled_sizes_are_within_half_a_document_of_targets(report):
    expected = Counter(
        (doc.doc_id, doc.source, len(brute_force.words(doc.text))) for doc in set(DOCS)
    )
    assert Counter((row.doc_id, row.source, row.size) for row in report) == expected
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    targets = brute_force.source_targets(sizes)
    assert {targets[source] == 2 * size for source, size in sizes.items() if size} == {
        True,
        False,
    }
    for source, rows in by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        epoch_counts = {row.taken / row.size for row in rows if row.size}
        assert epoch_counts <= {0, 1} or epoch_counts <= {1, 2}


def test_mixed_rows_match_plan_and_are_shuffled(spark, mix, report):
    mixed_docs = [
        as_doc(row) for row in collect_and_check(mix.documents(documents(spark, DOCS)))
    ]
    assert set(mixed_docs) <= set(DOCS)
    assert Counter(doc.doc_id for doc in mixed_docs) == Counter(
        row.doc_id for row in report for _ in row.shards
    )
    assert len({shard for row in report for shard in row.shards}) > 5
    assert len(list(groupby(doc.source for doc in mixed_docs))) > len(mixed_docs) / 2


def test_writes_one_file_per_shard_in_shuffled_order(spark, mix, report, tmp_path):
    mix.write_shards(documents(spark, DOCS), f"{tmp_path}/mix")
    files = list(tmp_path.glob("mix/shard=*/*.parquet"))
    written_counts = Counter()
    for file in files:
        columns = pq.ParquetFile(file).read().to_pydict()
        assert columns["turn"] == sorted(set(columns["turn"]))
        written_counts.update(
            (doc_id, file.parent.name) for doc_id in columns["doc_id"]
        )
    assert written_counts == Counter(
        (row.doc_id, f"shard={shard}") for row in report for shard in row.shards
    )
    assert len(files) == len({file.parent for file in files})


def test_plan_is_independent_of_row_order_and_partitioning(spark, mix):
    assert count_rows(
        plan_mix(documents(spark, DOCS[::-1]).repartition(5), RECIPE).draws
    ) == count_rows(mix.draws)


def test_weights_by_source_name(spark):
    docs = [
        Doc(i, "four words of text", source=["a", None, "unlisted"][i % 3])
        for i in range(60)
    ]
    report = plan_mix(
        documents(spark, docs), MixConfig({"a": 3, None: 1}, budget=0.5)
    ).report()
    assert dict(report.groupBy("source").sum("taken").collect()) == {
        "a": 80,
        None: 40,
        "unlisted": 0,
    }


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
    monkeypatch.setattr(mixing, "MOST_SOURCES", 1)
    with pytest.raises(ValueError, match="group them"):
        plan_mix(
            documents(spark, [Doc(1, "a", source="x"), Doc(2, "b", source="y")]), RECIPE
        )


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), RECIPE).report().count() == 0
