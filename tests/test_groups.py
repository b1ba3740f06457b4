"""Tests for grouped operations across group sizes, including null keys."""

import pytest
from pyspark.sql import functions as F

from pixelvet.operators import auc, groups, outputs
from pixelvet.plans import evaluation, runs
from pixelvet.runtime import create_literal_df, pin, stage
from tests.support.compare import assert_same, collect_rows

GROUP_SIZES = {None: 40, 1: 30, 2: 3}


@pytest.mark.parametrize("max_listed", [groups.MAX_LISTED_GROUPS, 1])
def test_skewed_null_key_uses_large_group_strategy(
    spark, tiny_limits, monkeypatch, max_listed
):
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", max_listed)
    rows = [
        (key, position) for key, size in GROUP_SIZES.items() for position in range(size)
    ]

    def add_position(df, strategy):
        return strategy.with_position(df, ["place"], "position").withColumn(
            "is_large", F.lit(strategy.are_large)
        )

    actual = groups.apply_by_group_size(
        create_literal_df(spark, rows, "key INT, place INT"),
        ["key"],
        "place",
        add_position,
    ).collect()
    expected = [
        (key, position, position, key != 2 or max_listed == 1) for key, position in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("pass_size", [1_000, 400_000])
def test_apply_per_pass_keeps_partition_size_bounded(spark, pass_size):
    columns = [
        "1 AS epoch",
        "'val' AS split",
        "id AS sample_index",
        "0 AS true_index",
        "array(0F, 1F) AS logits",
    ]
    outputs_df = stage(
        spark.range(1_200_000).selectExpr(f"id DIV {pass_size} AS run_id", *columns)
    )

    def count_by_partition(scored_df, _):
        return (
            scored_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )

    partition_sizes = [
        count
        for _, count in outputs.apply_per_pass(
            outputs_df, 2, count_by_partition
        ).collect()
    ]
    assert sum(partition_sizes) == 1_200_000
    assert max(partition_sizes) < 160_000


@pytest.mark.parametrize("are_large", [False, True])
def test_auc_histogram_partitions_are_not_coalesced(spark, monkeypatch, are_large):
    df = spark.range(400).selectExpr(
        "id DIV 10 key", "id", "int(id % 2) true_index", "array(0F, id % 2) logits"
    )
    strategy = groups.Groups(["key"], "id", are_large, partitions=7)
    pinned_dfs = []
    monkeypatch.setattr(
        auc,
        "pin",
        lambda estimates_df: pinned_dfs.append(pin(estimates_df)) or pinned_dfs[-1],
    )
    actual = auc.estimated_macro_auc(
        outputs.with_predictions(strategy.deal(df), 2), strategy
    ).collect()
    assert sorted(actual) == [(key, 10, 1) for key in range(40)]
    assert [estimates_df.rdd.getNumPartitions() for estimates_df in pinned_dfs] == [7]


@pytest.mark.parametrize(
    "query",
    [
        evaluation.auc_approximate,
        evaluation.global_metrics,
        evaluation.metrics_without_logits,
        runs.early_stop_replay,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_independent_of_partition_count(
    spark, awkward_dir, monkeypatch, query
):
    expected = collect_rows(query(spark, awkward_dir))
    monkeypatch.setattr(groups, "_partitions_for", lambda *_: 7)
    assert_same(query(spark, awkward_dir), expected)
