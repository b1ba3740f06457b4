"""Tests for metrics, using small hand-computed cases, and for the reports built on them."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelvet.jobs import reports
from pixelvet.learning.shards import merge_sums
from pixelvet.learning.tallies import metrics_from_sums, compute_metric_sums
from pixelvet.operators import auc, metrics
from pixelvet.operators.comparison import union_results
from pixelvet.operators.groups import Groups
from pixelvet.operators.outputs import (
    REJECTION_REASONS,
    count_samples,
    with_predictions,
)
from pixelvet.plans import evaluation, evaluation_sql, runs
from pixelvet.runtime import create_literal_df
from pixelvet.sources.releases import latest_release
from pixelvet.sources.tables import read_table
from tests.support import plain
from tests.support.awkward import CLASSES
from tests.support.compare import (
    assert_same,
    read_csv_rows,
    read_json_rows,
    collect_rows,
    run_sql,
)

GROUP_KEYS = ["model"]


def make_confusion_cells(spark, matrix):
    rows = [
        ("m", label, pred, n, None)
        for label, counts in enumerate(matrix)
        for pred, n in enumerate(counts)
        if n
    ]
    return create_literal_df(
        spark,
        rows,
        "model STRING, true_index INT, predicted_index INT, n BIGINT, loss_sum DOUBLE",
    )


def make_predictions(spark, labels, logits):
    rows = [
        ("m", index, int(label), list(values))
        for index, (label, values) in enumerate(zip(labels, logits))
    ]
    return with_predictions(
        create_literal_df(
            spark, rows, "model STRING, id INT, true_index INT, logits ARRAY<DOUBLE>"
        ),
        len(logits[0]),
    )


def test_all_metrics_match_hand_computed_values(spark):
    probs = [[0.7, 0.2, 0.1], [0.2, 0.5, 0.3], [0.1, 0.6, 0.3], [0.3, 0.4, 0.3]]
    [row] = collect_rows(
        metrics.compute_all_metrics(
            make_predictions(spark, [0, 1, 2, 1], np.log(probs)), GROUP_KEYS, 3, "id"
        ).drop("auc_macro_ovr")
    )
    assert row == pytest.approx(
        {
            "model": "m",
            "loss": -math.log(0.7 * 0.5 * 0.3 * 0.4) / 4,
            "accuracy": 3 / 4,
            "balanced_accuracy": 2 / 3,
            "precision_macro": 5 / 9,
            "recall_macro": 2 / 3,
            "f1_macro": 0.6,
            "precision_weighted": 7 / 12,
            "recall_weighted": 3 / 4,
            "f1_weighted": 0.65,
            "sensitivity_macro": 2 / 3,
            "specificity_macro": 5 / 6,
            "num_classes": 3,
            "num_samples": 4,
        }
    )


@pytest.mark.parametrize(
    ("probabilities", "num_classes", "expected_auc"),
    [
        (None, 2, None),
        ([[0.9, 0.1], [0.4, 0.6], [0.4, 0.6]], 2, 0.75),
        ([[0.9, 0.2], [0.4, 0.6], [0.4, 0.6]], 2, None),
        ([[0.9, 0.1, 0.0], [0.4, 0.6, 0.0], [0.4, 0.6, 0.0]], 3, None),
    ],
    ids=["no probabilities", "sound", "sum is not 1", "absent class"],
)
def test_unvalidated_predictions_have_auc_only_when_defined(
    spark, probabilities, num_classes, expected_auc
):
    rows = zip("mmm", range(3), [0, 0, 1], [0, 1, 1], probabilities or [None] * 3)
    df = create_literal_df(
        spark,
        rows,
        "model STRING, id INT, true_index INT, predicted_index INT, probabilities ARRAY<DOUBLE>",
    )
    row = metrics.validate_and_evaluate_predictions(
        df if probabilities else df.drop("probabilities"), GROUP_KEYS, "id"
    ).first()
    assert (row.accuracy, row.num_classes, row.auc_macro_ovr) == (
        2 / 3,
        num_classes,
        expected_auc,
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, None)], [(0, 0), (-1, 0)]],
    ids=["empty", "null", "negative"],
)
def test_invalid_predictions_are_rejected(spark, labels):
    df = create_literal_df(
        spark, labels, "true_index INT, predicted_index INT"
    ).selectExpr("*", "'m' AS model", "0 AS id")
    with pytest.raises(ValueError, match="label"):
        metrics.validate_and_evaluate_predictions(df, GROUP_KEYS, "id")


def test_prediction_groups_are_evaluated_independently(spark):
    correct_rows = [
        ("a", label, label, label, np.eye(3)[label].tolist()) for label in range(3)
    ]
    schema = "model STRING, id INT, true_index INT, predicted_index INT, probabilities ARRAY<DOUBLE>"
    df = create_literal_df(
        spark,
        [
            *correct_rows,
            correct_rows[0],
            ("b", 0, 4, 4, None),
            ("c", 0, 0, 10**9 - 1, [1.0]),
        ],
        schema,
    )
    metric_columns = ("f1_macro", "auc_macro_ovr", "num_classes", "num_samples")
    grouped_df = metrics.validate_and_evaluate_predictions(df, GROUP_KEYS, "id").select(
        "model", *metric_columns
    )
    assert sorted(grouped_df.collect()) == [
        ("a", 1, 1, 3, 3),
        ("b", 1 / 5, None, 5, 1),
        ("c", 0, None, 10**9, 1),
    ]
    ungrouped_df = metrics.validate_and_evaluate_predictions(
        df.filter("model = 'a'"), [], "id"
    )
    assert ungrouped_df.select(*metric_columns).collect() == [(1, 1, 3, 3)]
    with pytest.raises(ValueError, match="keys"):
        metrics.validate_and_evaluate_predictions(
            df.withColumn("model", F.nullif("model", F.lit("b"))), GROUP_KEYS, "id"
        )


def test_per_class_metrics(spark):
    report = sorted(
        metrics.per_class_report(
            make_confusion_cells(spark, [[3, 1, 0], [0, 2, 2], [1, 0, 1]]),
            GROUP_KEYS,
            list("abc"),
        ).collect()
    )
    assert [row.precision for row in report] == pytest.approx([3 / 4, 2 / 3, 1 / 3])
    assert [row.sensitivity for row in report] == pytest.approx([3 / 4, 1 / 2, 1 / 2])
    assert [row.specificity for row in report] == pytest.approx([5 / 6, 5 / 6, 3 / 4])
    assert [(row.class_name, row.support) for row in report] == [
        ("a", 4),
        ("b", 4),
        ("c", 2),
    ]


def test_absent_class_counts_in_macro_averages_but_not_in_balanced_accuracy(spark):
    cells_df = make_confusion_cells(spark, [[2, 0, 0], [1, 1, 0], [0, 0, 0]])
    row = metrics.compute_confusion_metrics(cells_df, GROUP_KEYS, 3).first()
    assert (row.recall_macro, row.balanced_accuracy, row.loss) == (0.5, 0.75, None)
    normalized_df = metrics.build_wide_confusion_matrix(
        cells_df, GROUP_KEYS, ["A", "B b", "C"], normalize=True, by_name=True
    )
    assert normalized_df.columns[-3:] == ["pred_A", "pred_B b", "pred_C"]
    assert [row[2:] for row in sorted(normalized_df.collect())] == [
        ("true_A", 2, 1, 0, 0),
        ("true_B b", 2, 0.5, 0.5, 0),
        ("true_C", 0, 0, 0, 0),
    ]


def test_large_logits_give_finite_loss_and_ties_resolve_to_lower_index(spark):
    row = make_predictions(spark, [0], [[-1000.0, 1000.0, 1000.0]]).first()
    assert (row.predicted_index, row.probabilities, row.loss) == (
        1,
        [0, 0.5, 0.5],
        pytest.approx(2000 + math.log(2)),
    )


@pytest.mark.parametrize("num_classes", [2, 70])
def test_metrics_match_pairwise_reference_when_ties_span_partitions(
    spark, either_route, fixed_partitions, num_classes
):
    rng = np.random.default_rng(5)
    labels = np.arange(700) % num_classes
    logits = rng.normal(size=(3, num_classes))[rng.integers(0, 3, 700)]
    actual_df = metrics.compute_all_metrics(
        make_predictions(spark, labels, logits), GROUP_KEYS, num_classes, "id"
    ).drop("model", "loss")
    assert_same(actual_df, [plain.metrics(labels, plain.softmax(logits))])


def test_samples_are_counted_once_across_bitmap_word_boundaries(spark):
    indexes = [
        0,
        0,
        1,
        31,
        32,
        62,
        63,
        63,
        64,
        127,
        128,
        2**40,
        2**40 + 64,
        2**63 - 1,
        2**63 - 1,
    ]
    df = create_literal_df(spark, zip(indexes), "sample_index BIGINT").selectExpr(
        "*", "1 run_id", "1 epoch", "'val' split"
    )
    assert count_samples(df).select("n", "copies").collect() == [
        (len(set(indexes)), len(indexes))
    ]


def test_estimated_auc_is_within_tolerance(spark, data_dir):
    exact_metrics = {
        (row["run_id"], row["epoch"], row["split"]): row
        for row in run_sql(data_dir, evaluation_sql.PASS_METRICS)
    }
    estimates = evaluation.auc_approximate(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact_metrics)
    for row in estimates:
        assert row.num_samples == exact_metrics[row[:3]]["num_samples"]
        assert row.auc_estimate == pytest.approx(
            exact_metrics[row[:3]]["auc_macro_ovr"],
            abs=0.005 if row.num_samples >= 1000 else 0.05,
        )


def test_scores_below_histogram_resolution_are_ranked_exactly(spark):
    labels = np.arange(1_200) % 2
    predictions_df = make_predictions(
        spark, labels, [[0.123, 1e-9 * label] for label in labels]
    )
    assert (
        auc.estimated_macro_auc(
            predictions_df, Groups(GROUP_KEYS, "id", are_large=True)
        )
        .first()
        .auc_estimate
        == 1
    )


def test_estimated_auc_is_independent_of_group_strategy(spark):
    rng = np.random.default_rng(3)
    predictions_df = make_predictions(
        spark, rng.integers(0, 3, 1_200), rng.normal(size=(1_200, 3))
    )
    small, large = (
        auc.estimated_macro_auc(
            predictions_df, Groups(GROUP_KEYS, "id", are_large)
        ).first()
        for are_large in (False, True)
    )
    assert small.auc_estimate == pytest.approx(large.auc_estimate, abs=1e-12)


def test_auc_from_sums_distinguishes_high_confidence_scores():
    logits = np.array([[0.0, 25.0], [0.0, 20.0]])
    assert (
        metrics_from_sums(compute_metric_sums(logits, np.array([1, 0]), np.ones(2)))[
            "auc_macro_ovr"
        ]
        == 1
    )


def test_metrics_from_sums_match_exact_metrics():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 4, 900)
    weights = np.array([1, 2, 3, 0.5])
    logits = rng.normal(size=(900, 4)) + np.eye(4)[labels]
    actual = metrics_from_sums(
        merge_sums(
            compute_metric_sums(logits[shard], labels[shard], weights)
            for shard in (slice(300), slice(300, None))
        )
    )
    expected = plain.metrics(labels, plain.softmax(logits))
    assert actual.pop("loss") == pytest.approx(
        np.average(
            -np.log(plain.softmax(logits)[range(900), labels]), weights=weights[labels]
        )
    )
    assert actual.pop("auc_macro_ovr") == pytest.approx(
        expected.pop("auc_macro_ovr"), abs=1e-3
    )
    assert actual == pytest.approx(expected)
    assert (
        metrics_from_sums(compute_metric_sums(logits, labels % 3, weights))[
            "auc_macro_ovr"
        ]
        is None
    )


def test_union_of_different_schemas_puts_standard_columns_first(spark):
    first_df = spark.range(1).selectExpr(
        "'slow' AS notes", "0.5D AS f1_macro", "'a' AS model"
    )
    union_df = union_results(
        [
            first_df,
            spark.range(1).selectExpr("'b' AS model", "double('nan') AS accuracy"),
        ]
    )
    assert union_df.columns == ["model", "accuracy", "f1_macro", "notes"]
    unpivoted_rows = metrics.unpivot_metrics(
        union_df.drop("notes"), GROUP_KEYS
    ).collect()
    assert [row.value for row in unpivoted_rows] == [None, 0.5, None, None]


def test_validation_quarantines_each_rejected_row_once(spark, awkward_tables, tmp_path):
    counts_df = reports.validate_outputs(
        read_table(spark, awkward_tables, "model_outputs"), 7, tmp_path
    )
    quarantine_counts_df = (
        spark.read.parquet(f"{latest_release(spark, tmp_path)}/quarantine")
        .groupBy("reason")
        .count()
    )
    assert (
        dict(quarantine_counts_df.collect())
        == counts_df.agg(*(F.sum(name).alias(name) for name in REJECTION_REASONS))
        .first()
        .asDict()
    )


def test_exported_predictions_have_one_column_per_class(
    spark, awkward_tables, tmp_path
):
    predictions = reports.export_predictions(
        read_table(spark, awkward_tables, "model_outputs"), CLASSES, tmp_path
    ).collect()
    csv_rows = read_csv_rows(f"{latest_release(spark, tmp_path)}/predictions")
    columns = [
        "prob_apex",
        "prob_apex_veil-1",
        "prob_apex_veil-2",
        "prob_ring.mark",
        "prob_b`ack",
        "prob_dense_",
        "prob_éclat",
    ]
    assert sorted([float(row[name]) for name in columns] for row in csv_rows) == sorted(
        row.probabilities for row in predictions
    )


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_exported_predictions_have_one_row_per_valid_sample(spark, tmp_path, copies):
    rows = [
        (1, 1, "val", 0, 1, [1000.0, 1000.0]),
        (1, 1, "", 0, 1, [0.0, 1000.0]),
        (1, None, None, None, 0, [1000.0, 0.0]),
        (1, None, None, None, 1, [0.0, 0.0]),
        (1, 1, "val", 1, None, [0.0, 1.0]),
        (1, 1, "val", 2, 2, [0.0, 1.0]),
        *(
            (1, 1, "val", 3, 0, logits)
            for logits in (None, [], [0.0], [0.0, None], [0.0, math.nan])
        ),
    ]
    schema = "run_id BIGINT, epoch INT, split STRING, sample_index BIGINT, true_index INT, logits ARRAY<FLOAT>"
    predictions_df = reports.export_predictions(
        create_literal_df(spark, rows * copies, schema), ["a", "b"], tmp_path
    )
    expected = [
        (1, 1, "", 0, 1, "b", 1, "b", True, 1.0, [0.0, 1.0]),
        (1, 1, "val", 0, 1, "b", 0, "a", False, 0.5, [0.5, 0.5]),
        (1, None, None, None, 1, "b", 0, "a", False, 1.0, [1.0, 0.0]),
    ]
    assert sorted(map(tuple, predictions_df.collect()), key=str) == (
        expected if copies else []
    )
    assert (
        len(read_csv_rows(f"{latest_release(spark, tmp_path)}/predictions"))
        == predictions_df.count()
    )


def test_rerun_replaces_metric_export(spark, awkward_tables, tmp_path):
    outputs_df = read_table(spark, awkward_tables, "model_outputs")
    reports.export_metrics(outputs_df, 7, tmp_path)
    assert (
        reports.export_metrics(outputs_df.filter("run_id = 99"), 7, tmp_path).count()
        == 14
    )
    release_dir = Path(latest_release(spark, tmp_path))
    [record] = read_json_rows(release_dir / "metrics_json")
    assert record["metrics"]["auc_macro_ovr"] is None
    assert {
        row["metric"]: float(row["value"]) if row["value"] else None
        for row in read_csv_rows(release_dir / "metrics_csv/split=val")
    } == record["metrics"]


def test_comparison_selects_epochs_by_val_f1_and_ranks_runs_by_test_f1(
    spark, data_dir, tmp_path
):
    metrics_by_pass = {
        (row["run_id"], row["epoch"], row["split"]): row
        for row in run_sql(data_dir, evaluation_sql.PASS_METRICS)
    }
    settings_by_run = {
        row["run_id"]: row
        for row in collect_rows(runs.resolve_run_configs(spark, data_dir))
    }
    best_by_run = {}
    for (run_id, epoch, split), row in sorted(
        metrics_by_pass.items(),
        key=lambda item: (round(item[1]["f1_macro"], 9), -item[0][1]),
    ):
        if split == "val" and (run_id, epoch, "test") in metrics_by_pass:
            config, test_metrics = (
                settings_by_run.get(run_id, {}),
                metrics_by_pass[run_id, epoch, "test"],
            )
            best_by_run[run_id] = {
                "run_id": run_id,
                "model": config.get("model_name"),
                "input_size": config.get("img_size"),
            }
            best_by_run[run_id] |= {
                name: test_metrics[name] for name in metrics.COMPARISON_METRICS
            } | {"epoch": epoch, "val_f1_macro": row["f1_macro"]}
    ranking = sorted(
        best_by_run.values(),
        key=lambda row: (-round(row["f1_macro"], 9), row["run_id"]),
    )

    tables = (
        read_table(spark, data_dir, name) for name in ("model_outputs", "run_configs")
    )
    assert_same(
        reports.compare_experiments(*tables, 7, tmp_path),
        (row | {"run_rank": rank} for rank, row in enumerate(ranking, 1)),
    )
    assert [
        int(row["run_id"])
        for row in read_csv_rows(f"{latest_release(spark, tmp_path)}/comparison")
    ] == [row["run_id"] for row in ranking]
