"""Tests that compare classifier heads trained on feature vectors with exact reference solutions."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelvet.jobs import heads as jobs
from pixelvet.learning import heads
from pixelvet.plans import models
from pixelvet.sources.releases import latest_release
from pixelvet.sources.tables import read_table
from tests.support import plain
from tests.support.compare import (
    assert_same,
    distinct_by,
    collect_rows,
    read_table_rows,
)


def read_valid_rows(data_dir):
    rows = distinct_by(read_table_rows(data_dir, "image_features"), "image_id")
    return sorted(
        (row for row in rows if plain.is_finite_list(row["features"], 32)),
        key=lambda row: row["image_id"],
    )


def design_matrix(rows):
    return np.array([[*row["features"], 1.0] for row in rows])


def part(data_dir, *splits):
    rows = [
        row
        for row in read_valid_rows(data_dir)
        if row["split"] in splits and row["class_index"] in range(7)
    ]
    return design_matrix(rows), np.array([row["class_index"] for row in rows])


def fit_reference_weights(inputs, labels, weight_decay, balanced=False):
    """Solve for the optimal softmax weights with Newton's method. The last row holds the unregularized biases."""
    sample_weights = (
        1 / np.bincount(labels)[labels] if balanced else np.ones(len(labels))
    )
    sample_weights = sample_weights / sample_weights.sum()
    penalty = np.repeat([weight_decay] * 32 + [1e-10], 7)
    weights = np.zeros((33, 7))
    for _ in range(15):
        p = plain.softmax(inputs @ weights)
        gradient = (
            inputs.T @ ((p - np.eye(7)[labels]) * sample_weights[:, None])
        ).ravel() + penalty * weights.ravel()
        outer = (inputs[:, :, None] * p[:, None, :]).reshape(len(inputs), -1)
        diag_term = np.einsum(
            "ijk,kl->ikjl",
            ((inputs.T * sample_weights) @ outer).reshape(33, 33, 7),
            np.eye(7),
        ).reshape(231, 231)
        weights -= np.linalg.solve(
            diag_term - (outer.T * sample_weights) @ outer + np.diag(penalty), gradient
        ).reshape(33, 7)
    assert np.abs(gradient).max() < 1e-8
    return weights


def reference_probabilities(rows):
    probabilities = np.array([row.probabilities for row in rows])
    assert [row.predicted_index for row in rows] == probabilities.argmax(
        axis=1
    ).tolist()
    assert probabilities.min() >= 0
    assert probabilities.sum(axis=1) == pytest.approx(1)
    return probabilities


def test_softmax_head_matches_reference_on_all_valid_rows(spark, sample_dir, tmp_path):
    features_df = read_table(spark, sample_dir, "image_features")
    scored = (
        jobs.train_softmax_head(features_df, 7, 32, tmp_path)
        .orderBy("image_id")
        .collect()
    )
    valid_rows = read_valid_rows(sample_dir)
    assert [row[:3] for row in scored] == [
        tuple(row.values())[:3] for row in valid_rows
    ]
    expected = plain.softmax(
        design_matrix(valid_rows)
        @ fit_reference_weights(*part(sample_dir, "train"), 0.0001)
    )
    assert np.abs(reference_probabilities(scored) - expected).max() < 0.005
    release = latest_release(spark, tmp_path)
    quarantined_df = spark.read.parquet(f"{release}/quarantine")
    assert quarantined_df.count() == features_df.select(
        "image_id"
    ).distinct().count() - len(valid_rows)


def test_weighted_head_matches_class_weighted_reference(spark, sample_dir):
    scored = sorted(models.class_weighted_head_train(spark, sample_dir).collect())
    (x_train, y_train), (x_holdout, y_holdout) = part(sample_dir, "train"), part(
        sample_dir, "val", "test"
    )
    expected = plain.softmax(
        x_holdout @ fit_reference_weights(x_train, y_train, 0.0001, balanced=True)
    )
    assert np.abs(reference_probabilities(scored) - expected).max() < 0.005
    assert [row.class_weight for row in scored] == pytest.approx(
        len(y_train) / (7 * np.bincount(y_train)[y_holdout])
    )


def test_resampled_head_balances_classes_and_meets_recall_threshold(spark, sample_dir):
    scored = sorted(models.resampled_head_train(spark, sample_dir).collect())
    draws = {row.class_index: row.class_draws for row in scored}
    total = len(part(sample_dir, "train")[1])
    assert sum(draws.values()) == total
    assert all(abs(n - total / 7) <= 5 * math.sqrt(total / 7) for n in draws.values())
    assert (
        plain.metrics(
            part(sample_dir, "val", "test")[1], reference_probabilities(scored)
        )["recall_macro"]
        >= 0.65
    )


def test_class_without_training_rows_raises_or_gets_zero_probability(
    spark, awkward_tables
):
    data = jobs.FeatureSet.of(
        read_table(spark, awkward_tables, "image_features").filter("class_index != 3"),
        7,
        32,
    )
    score_by_centroid = lambda feature_set: heads.score_by_centroid(
        feature_set.part("train"), feature_set.vectors, 7
    )
    for train_fn in (
        jobs.train_weighted_head,
        jobs.train_resampled_head,
        score_by_centroid,
    ):
        with pytest.raises(ValueError, match="no train sample: 3"):
            train_fn(data)
    head = heads.fit_family("naive_bayes", data.part("train"), data.train_counts, 32)
    scored = head.score(data.part("train")).collect()
    assert not reference_probabilities(scored)[:, 3].any()
    assert np.mean([row.predicted_index == row.class_index for row in scored]) > 0.8


def test_every_model_family_beats_majority_class_baseline(spark, sample_dir):
    rows = collect_rows(
        models.model_family_comparison(spark, sample_dir).orderBy(
            F.desc("f1_macro"), "model"
        )
    )
    support = np.bincount(part(sample_dir, "test")[1])
    assert [row["model_rank"] for row in rows] == [1, 2, 3, 4]
    assert {row["model"] for row in rows} == set(heads.MODEL_FAMILIES)
    for row in rows:
        y_true, y_pred = np.divmod(np.repeat(range(49), row["confusion"]), 7)
        expected_metrics = plain.metrics(y_true, np.eye(7)[y_pred])
        assert np.bincount(y_true).tolist() == support.tolist()
        assert all(
            row[name] == pytest.approx(expected_metrics[name])
            for name in expected_metrics.keys() & row.keys() - {"auc_macro_ovr"}
        )
        assert row["accuracy"] >= support.max() / support.sum() + 0.1
        assert row["auc_macro_ovr"] > 0.75


def test_grid_search_saves_and_tests_only_best_candidate(spark, sample_dir, tmp_path):
    data = jobs.FeatureSet.of(read_table(spark, sample_dir, "image_features"), 7, 32)
    rows, (x_val, y_val) = jobs.select_by_validation(data, tmp_path).collect(), part(
        sample_dir, "val"
    )
    assert [row[:3] for row in rows] == [
        (1, 1e-4, False),
        (2, 0.01, False),
        (3, 1, False),
        (4, 1e-4, True),
        (5, 0.01, True),
        (6, 1, True),
    ]
    for row in rows:
        expected = plain.softmax(
            x_val
            @ fit_reference_weights(
                *part(sample_dir, "train"), row.weight_decay, row.use_class_weights
            )
        )
        assert row.val_f1_macro == pytest.approx(
            plain.metrics(y_val, expected)["f1_macro"], abs=0.02
        )
    best = max(rows, key=lambda row: row.val_f1_macro)
    assert (
        [row for row in rows if row.is_best]
        == [best]
        == [row for row in rows if row.test_f1_macro is not None]
    )
    with open(f"{latest_release(spark, tmp_path)}/head.json") as head_file:
        assert json.load(head_file)["val_f1_macro"] == best.val_f1_macro


def test_full_batch_history_matches_single_process_reference(spark, data_dir):
    (x_train, y_train), (x_val, y_val) = part(data_dir, "train"), part(data_dir, "val")
    weights, velocity, best_f1, expected = np.zeros((33, 7)), 0, -1, []

    def compute_loss(inputs, labels):
        return -np.log(
            plain.softmax(inputs @ weights)[range(len(labels)), labels]
        ).mean()

    while len(expected) < 30 and (
        len(expected) < 8 or any(row["improved"] for row in expected[-8:])
    ):
        learning_rate = (
            1e-6 + (0.5 - 1e-6) * (1 + math.cos(math.pi * len(expected) / 30)) / 2
        )
        gradient = (
            x_train.T
            @ (plain.softmax(x_train @ weights) - np.eye(7)[y_train])
            / len(y_train)
        )
        velocity = (
            0.9 * velocity
            + gradient * min(1, 5 / np.linalg.norm(gradient))
            + 0.0001 * weights
        )
        weights = weights - learning_rate * velocity
        f1 = plain.metrics(y_val, x_val @ weights)["f1_macro"]
        losses = {
            "train_loss": compute_loss(x_train, y_train),
            "val_loss": compute_loss(x_val, y_val),
        }
        expected.append(
            {
                "epoch": len(expected) + 1,
                "rate_used": learning_rate,
                **losses,
                "val_f1_macro": f1,
                "improved": round(f1, 9) > best_f1,
            }
        )
        best_f1 = max(best_f1, round(f1, 9))
    assert_same(models.head_epoch_history(spark, data_dir), expected)


def test_resumed_run_continues_from_checkpoint_weights(spark, sample_dir):
    log = sorted(models.train_resume_job(spark, sample_dir).collect())
    sizes = tuple(len(part(sample_dir, split)[1]) for split in ("train", "val"))
    assert [row[:4] for row in log] == [
        (attempt, epoch, *sizes) for attempt in (1, 2) for epoch in range(1, 6)
    ]
    assert [row.val_loss_before for row in log[1:]] == [
        row.val_loss for row in log[:-1]
    ]
    assert log[-1].val_loss < log[0].val_loss_before
    for row in log:
        assert row.best_score == max(
            other.val_f1_macro
            for other in log
            if other.attempt == row.attempt and other.epoch <= row.epoch
        )


def test_resume_appends_to_log_and_overwrites_history(spark, awkward_tables, tmp_path):
    features_df = read_table(spark, awkward_tables, "image_features")
    data = jobs.FeatureSet.of(features_df, 7, 32)
    settings = replace(models.MINI_BATCH_HEAD, epochs=2)
    checkpoint = f"{tmp_path}/checkpoints/last.npz"
    with pytest.raises(FileNotFoundError):
        jobs.train_mini_batch_head(data, settings, tmp_path, resume=checkpoint)
    jobs.train_mini_batch_head(data, settings, tmp_path)
    initial_log = (tmp_path / "logs/training_log.jsonl").read_text().splitlines()
    with pytest.raises(ValueError, match="another shape"):
        jobs.train_mini_batch_head(
            jobs.FeatureSet.of(features_df, 5, 32),
            settings,
            tmp_path,
            resume=checkpoint,
        )
    jobs.train_mini_batch_head(
        data, replace(settings, epochs=1), tmp_path, resume=checkpoint
    )
    assert (tmp_path / "logs/training_log.jsonl").read_text().splitlines()[
        :-1
    ] == initial_log
    assert [
        line[:4]
        for line in (tmp_path / "training_history.csv").read_text().splitlines()
    ] == ["atte", "2,1,"]


def test_builtin_head_queries_return_one_row_per_key(spark, awkward_tables):
    scored_df = models.softmax_head_train(spark, awkward_tables)
    grid_df = models.validation_grid_selection(spark, awkward_tables)
    assert {"image_id", "predicted_index", "probabilities"} <= set(scored_df.columns)
    assert scored_df.count() == scored_df.select("image_id").distinct().count() > 0
    assert [row.candidate for row in grid_df.collect()] == [1, 2, 3, 4, 5, 6]
