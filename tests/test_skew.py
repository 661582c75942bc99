"""Test that splitting hot keys does not change results."""

import random
import statistics

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import explain_plan, count_rows
from tests.feeds import make_df
from timepoint import scratch
from timepoint.operators.ordering import (
    with_row_number,
    with_nearest_non_null,
    with_lag_lead,
)
from timepoint.operators.relational import compute_exact_median
from timepoint.operators.skew import (
    detect_hot_keys,
    prepare_skew_lookup,
    sample_for_skew,
)
from timepoint.settings import ROWS_PER_GROUP

ORDER = ["turn", "value"]


@pytest.fixture
def skewed(spark, configure):
    """Build a DataFrame with many small groups and three hot keys, one null and one with only duplicate rows."""
    configure(ROWS_PER_GROUP.key, 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    keys = ["hub"] * 150 + [None] * 100 + [f"k{rng.randrange(40)}" for _ in range(100)]
    rows = [
        (key, rng.choice([None, *range(60)]), n if n % 23 == 0 else None)
        for n, key in enumerate(keys)
    ]
    return make_df(
        spark, "key string, turn int, value int", rows + [("copy", 1, 1)] * 100
    )


def test_detect_hot_keys_flags_only_large_dominant_keys(skewed, configure):
    assert set(
        count_rows(
            skewed.filter(detect_hot_keys(sample_for_skew(skewed), ["key"])), "key"
        )
    ) == {("hub",), (None,), ("copy",)}
    configure(ROWS_PER_GROUP.key, 200)
    assert detect_hot_keys(sample_for_skew(skewed), ["key"]) is None


def test_lag_lead_matches_plain_window_with_bounded_partition_size(skewed):
    def build_columns(window):
        return {
            "before": F.lag("turn").over(window),
            "after": F.lead("value").over(window),
        }

    def build_columns_with_size(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {**build_columns(window), "size": F.count("*").over(unbounded_window)}

    result_df = with_lag_lead(skewed, ["key"], ORDER, build_columns_with_size)
    assert count_rows(result_df.drop("size")) == count_rows(
        skewed.withColumns(build_columns(Window.partitionBy("key").orderBy(ORDER)))
    )
    assert result_df.agg(F.max("size")).first()[0] <= 12


def test_nearest_non_null_propagates_across_hot_key_splits(skewed, configure):
    split_result = count_rows(
        with_nearest_non_null(skewed, ["key"], ORDER, F.col("value"))
    )
    configure(ROWS_PER_GROUP.key, 1000)
    assert split_result == count_rows(
        with_nearest_non_null(skewed, ["key"], ORDER, F.col("value"))
    )


def test_write_task_retries_do_not_drop_or_duplicate_rows(skewed, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    def build_columns(window):
        return {"before": F.lag("turn").over(window)}

    original_store = scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, *args: original_store(
            df.mapInArrow(fail_first_attempt, df.schema), *args
        ),
    )
    expected_df = skewed.withColumns(
        build_columns(Window.partitionBy("key").orderBy(ORDER))
    )
    assert count_rows(
        with_lag_lead(skewed, ["key"], ORDER, build_columns)
    ) == count_rows(expected_df)
    assert scratch.materialize_with_count(skewed)[1] == skewed.count()


@pytest.mark.parametrize("by", [[], ["key"]])
def test_with_row_number_matches_builtin_without_window_operator(skewed, by):
    order_cols = [*ORDER, "key"]
    numbered_df = with_row_number(skewed, order_cols, "place", by)
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy(*by).orderBy(order_cols))
    )
    assert count_rows(numbered_df) == count_rows(expected_df)
    assert "Window" not in explain_plan(numbered_df)


@pytest.mark.parametrize(
    "values",
    [
        [],
        [4.0],
        [9.0, 1.0, 1.0, 2.0],
        [5.0, 3.0, 8.0],
        [n**0.5 for n in range(300_000)],
    ],
)
def test_exact_median_averages_middle_values(spark, values):
    result = compute_exact_median(
        make_df(spark, "id int, value double", list(enumerate(values))), "value"
    ).first()
    assert (result["count"], result["median"]) == (
        len(values),
        statistics.median(values) if values else None,
    )


def test_skew_lookup_enables_aqe_skew_join_against_own_aggregate(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )

    def uses_skew_join(counts_df):
        joined_df = skewed_df.join(counts_df, "key")
        assert joined_df.toArrow().num_rows == 60_000
        return "skew=true" in explain_plan(joined_df)

    assert uses_skew_join(prepare_skew_lookup(skewed_df.groupBy("key").count()))
    assert not uses_skew_join(skewed_df.groupBy("key").count())
