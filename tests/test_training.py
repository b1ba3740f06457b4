"""Tests for image classifier training and the downstream jobs that use the trained model."""

import json
import math
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from pixelvet.imaging.arrays import unpack_matrix
from pixelvet.jobs import train
from pixelvet.jobs.evaluate import evaluate_checkpoint
from pixelvet.jobs.explain import capture_layers
from pixelvet.jobs.train import train_classifier, train_then_evaluate
from pixelvet.learning import control, linear, shards
from pixelvet.operators import ordering
from pixelvet.plans import models
from pixelvet.runtime import create_literal_df
from pixelvet.sources.checkpoints import load_checkpoint, open_models
from pixelvet.sources.configs import RunSettings, load_settings
from pixelvet.sources.tables import SCHEMAS, read_table
from tests.support import pictures, plain
from tests.support.synthetic import CORNERS, write_patch_dataset

SETTINGS = RunSettings(
    model_name="linear",
    optimizer="sgd",
    img_size=8,
    epochs=3,
    learning_rate=0.01,
    use_weighted_sampler=True,
)
STEPS = 2


@pytest.fixture(scope="module")
def patches(spark, tmp_path_factory):
    """Return the directory of a learnable synthetic dataset and the result of training a model on it."""
    dataset_dir = tmp_path_factory.mktemp("patches")
    return dataset_dir, train_classifier(
        spark,
        SETTINGS,
        write_patch_dataset(dataset_dir),
        dataset_dir / "run",
        steps_per_epoch=STEPS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(4, 5))
    labels = np.array([0, 2, 2, 1])
    weights = rng.random(4)
    parameters = {
        name: rng.normal(size=values.shape)
        for name, values in linear.init_zero_parameters(5, 3).items()
    }
    gradients = linear.compute_gradients(
        inputs, linear.compute_logits(parameters, inputs), labels, weights
    )

    def compute_loss(model):
        return (
            -weights
            @ linear.log_softmax(linear.compute_logits(model, inputs))[range(4), labels]
        )

    for name, values in parameters.items():
        perturbation = 1e-7 * rng.normal(size=values.shape)
        loss_delta = compute_loss(
            parameters | {name: values + perturbation}
        ) - compute_loss(parameters)
        assert loss_delta == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        )


def test_optimizer_applies_gradient_clipping_weight_decay_and_momentum():
    optimizer = control.MomentumOptimizer(
        {"w": np.array([1.0, 1.0])}, RunSettings(weight_decay=0.5, momentum=0.5)
    )
    optimizer.step({"w": np.array([30.0, -40.0])}, 0.1)
    assert optimizer.parameters["w"] == pytest.approx([0.65, 1.35])
    optimizer.step({"w": np.zeros(2)}, 0.1)
    assert optimizer.parameters["w"] == pytest.approx(
        [0.65 * 0.95 - 0.175, 1.35 * 0.95 + 0.175]
    )


def test_early_stopping_treats_tied_and_null_scores_as_no_improvement():
    early_stopping = control.EarlyStopping(patience=3)
    decisions = [
        (early_stopping.improves(epoch, score), early_stopping.should_stop(epoch))
        for epoch, score in enumerate([0.0, 0.5, 0.5, None, 0.4], 1)
    ]
    assert decisions == [
        (True, False),
        (True, False),
        (False, False),
        (False, False),
        (False, True),
    ]


@pytest.mark.parametrize(
    "flaw",
    [
        {"optimizer": "adamw"},
        {"scheduler": "step"},
        {"monitor_metric": "F1"},
        {"seed": None},
        {"dropout": 1.0},
        {"model_name": "resnet18"},
    ],
    ids=str,
)
def test_invalid_settings_fail_before_writing_output(spark, patches, tmp_path, flaw):
    with pytest.raises(ValueError):
        train_classifier(
            spark,
            replace(SETTINGS, **flaw),
            patches[0] / "split_files.parquet",
            tmp_path,
        )
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("name", ["nested.yaml", "linear.json"])
def test_example_configs_are_valid(spark, name):
    control.validate_settings(
        load_settings(spark, Path(__file__).parents[1] / "examples" / name)
    )


def test_training_fits_dataset_and_writes_run_artifacts(spark, patches):
    dataset_dir, result = patches
    artifacts = {
        path.stem: json.loads(path.read_text())
        for path in (dataset_dir / "run").glob("*.json")
    }
    assert artifacts["test_metrics"] == result.test_metrics
    assert result.test_metrics["f1_macro"] > 0.9
    assert artifacts["dataset_summary"]["counts"] == {
        "train": [90, 90, 91],
        "val": [30] * 3,
        "test": [30] * 3,
    }
    assert (
        {record["val_num_samples"] for record in result.history}
        == {90}
        == {result.test_metrics["num_samples"]}
    )
    assert artifacts["dataset_summary"]["class_weights"] == pytest.approx(
        [271 / 270, 271 / 270, 271 / 273]
    )
    assert artifacts["training_summary"]["best_epoch"] == result.best_epoch
    assert [
        json.loads(line) for line in result.run.log.read_text().splitlines()
    ] == result.history
    _, best_metadata = load_checkpoint(spark, result.run.best_checkpoint.path)
    assert best_metadata == {
        "classes": CORNERS,
        "settings": artifacts["config_used"],
        "epoch": result.best_epoch,
        "best_score": result.history[-1]["best_score"],
    }
    assert load_checkpoint(spark, result.run.last_checkpoint.path)[1]["epoch"] == 3
    assert (
        spark.read.parquet(f"{dataset_dir}/run/unreadable/*/quarantine")
        .first()
        .relative_path
        == "train/top/broken.png"
    )


def test_weights_are_reproducible_and_independent_of_test_labels(
    spark, patches, tmp_path
):
    source = write_patch_dataset(tmp_path, relabel_test=True)
    rerun = train_classifier(
        spark,
        SETTINGS,
        source,
        tmp_path / "run",
        steps_per_epoch=STEPS,
        test_at_end=False,
    )
    baseline_params, rerun_params = (
        load_checkpoint(spark, result.run.last_checkpoint.path)[0]
        for result in (patches[1], rerun)
    )
    assert all(
        (baseline_params[name] == rerun_params[name]).all() for name in baseline_params
    )


@pytest.mark.parametrize("partitions", [1, 8, 32])
def test_training_history_is_independent_of_partitioning(
    spark, patches, tmp_path, monkeypatch, partitions
):
    dataset_dir, baseline = patches
    monkeypatch.setattr(train, "spread", lambda df, _: df.repartition(partitions))
    monkeypatch.setattr(shards, "FAN_IN", 16)
    source = dataset_dir / "split_files.parquet"
    repartitioned = train_classifier(
        spark, SETTINGS, source, tmp_path, steps_per_epoch=STEPS, test_at_end=False
    )
    for actual, expected in zip(repartitioned.history, baseline.history, strict=True):
        assert actual == pytest.approx(
            expected | {"epoch_time_seconds": actual["epoch_time_seconds"]}
        )


def test_metrics_are_unchanged_when_val_split_spans_multiple_tasks(
    spark, patches, tmp_path, monkeypatch
):
    dataset_dir, baseline = patches
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 16)
    source = dataset_dir / "split_files.parquet"
    settings = replace(SETTINGS, early_stopping_patience=0)
    (actual,) = train_classifier(
        spark, settings, source, tmp_path, steps_per_epoch=STEPS, test_at_end=False
    ).history
    assert actual == pytest.approx(
        baseline.history[0] | {"epoch_time_seconds": actual["epoch_time_seconds"]}
    )


def test_epoch_does_not_scan_cached_images_from_other_splits(
    spark, patches, tmp_path, monkeypatch, capsys
):
    scanned_row_counts = {}

    def count_cached_rows(data, *_):
        for split in ("train", "val"):
            data.part(split).explain("cost")
            scanned_row_counts[split] = re.search(
                r"InMemoryRelation .*rowCount=(\d+)", capsys.readouterr().out
            )[1]
        return []

    monkeypatch.setattr(train, "fit", count_cached_rows)
    train_classifier(spark, SETTINGS, patches[0] / "split_files.parquet", tmp_path)
    assert scanned_row_counts == {"train": "271", "val": "90"}


def test_unreadable_images_in_all_splits_are_quarantined_before_training(
    spark, patches, tmp_path
):
    # Synthetic corrupt files created for this test.
    corrupt_rows = [
        (10**6 + index, f"{split}/top/cut.png", b"\x89PNG", None)
        for index, split in enumerate(["val", "test"])
    ]
    files_df = read_table(spark, patches[0], "split_files")
    files_df.union(
        create_literal_df(spark, corrupt_rows, SCHEMAS["split_files"])
    ).write.parquet(f"{tmp_path}/files.parquet")
    train_classifier(
        spark, replace(SETTINGS, epochs=0), tmp_path / "files.parquet", tmp_path / "run"
    )
    quarantined_rows = spark.read.parquet(
        f"{tmp_path}/run/unreadable/*/quarantine"
    ).collect()
    assert sorted(row.relative_path for row in quarantined_rows) == [
        "test/top/cut.png",
        "train/top/broken.png",
        "val/top/cut.png",
    ]


@pytest.mark.parametrize("column_type", [pa.binary(), pa.large_binary()], ids=str)
def test_unpack_matrix_is_zero_copy(column_type):
    values = np.arange(20, dtype=np.float32).reshape(5, 4)
    column = pa.array([row.tobytes() for row in values], column_type)
    matrix = unpack_matrix(column[2:4], np.float32)
    assert matrix.tolist() == values[2:4].tolist()
    assert (
        np.shares_memory(matrix, np.frombuffer(column.buffers()[2], np.uint8))
        and not matrix.flags.writeable
    )


def test_next_learning_rate_is_known_unless_pending_score_could_reduce_it():
    scheduler = control.LearningRateScheduler(
        RunSettings(learning_rate=1.0, scheduler="plateau", scheduler_patience=1)
    )
    next_rates = []
    for epoch, score in enumerate([0.5, 0.4, 0.4, 0.4], 1):
        next_rates.append(scheduler.sure_rate(epoch))
        scheduler.finish_epoch(epoch, score)
    assert next_rates == [1.0, 1.0, None, scheduler.rate] and scheduler.rate < 1


def test_overlapping_training_and_validation_matches_sequential_run(
    spark, patches, tmp_path, monkeypatch
):
    dataset_dir, baseline = patches
    monkeypatch.setattr(control.LearningRateScheduler, "sure_rate", lambda *_: None)
    source = dataset_dir / "split_files.parquet"
    sequential = train_classifier(
        spark, SETTINGS, source, tmp_path, steps_per_epoch=STEPS, test_at_end=False
    )
    for actual, expected in zip(sequential.history, baseline.history, strict=True):
        assert actual == pytest.approx(
            expected | {"epoch_time_seconds": actual["epoch_time_seconds"]}, rel=1e-12
        )
    baseline_params, sequential_params = (
        load_checkpoint(spark, result.run.best_checkpoint.path)[0]
        for result in (baseline, sequential)
    )
    assert all(
        (baseline_params[name] == sequential_params[name]).all()
        for name in baseline_params
    )


def test_logged_metrics_match_checkpoint_evaluation(spark, patches, tmp_path):
    dataset_dir, result = patches
    source = dataset_dir / "split_files.parquet"
    evaluation = evaluate_checkpoint(
        spark, source, result.run.last_checkpoint.path, tmp_path, "val"
    )
    metrics = evaluation.metrics.drop("checkpoint_id").first().asDict()
    assert {
        name: result.history[-1][f"val_{name}"] for name in metrics
    } == pytest.approx(metrics, rel=1e-12)


def test_rejects_invalid_checkpoint_files(spark, tmp_path):
    np.savez(tmp_path / "bare.npz", **linear.init_zero_parameters(12, 2))
    (tmp_path / "cut.npz").write_bytes((tmp_path / "bare.npz").read_bytes()[:100])
    with pytest.raises(ValueError, match="bare weights"):
        open_models(spark, tmp_path / "bare.npz")
    with pytest.raises(ValueError, match="no .npz checkpoint"):
        open_models(spark, tmp_path / "cut.npz")


def test_layer_captures_contain_inputs_and_predicted_class_weights(
    spark, patches, tmp_path
):
    dataset_dir, result = patches
    checkpoint_path = result.run.best_checkpoint.path
    captures_df = capture_layers(
        spark, dataset_dir / "split_files.parquet", checkpoint_path, tmp_path
    ).orderBy("capture_id")
    assert (
        captures_df.schema.simpleString()
        == spark.createDataFrame([], SCHEMAS["layer_captures"]).schema.simpleString()
    )
    weights = load_checkpoint(spark, checkpoint_path)[0][linear.WEIGHT]
    for row, sample in zip(captures_df.take(20), plain.samples(dataset_dir)[1:]):
        assert np.allclose(
            row.activations,
            pictures.tensor(pictures.resize(pictures.decode(sample["content"]), 8)),
        )
        assert np.allclose(row.input_gradients, weights[np.argmax(row.logits)])


def test_baseline_history_follows_early_stopping_rule(spark, sample_dir):
    history = models.train_classifier_job(spark, sample_dir).collect()
    scores = [row.val_f1_macro for row in history]
    best_epoch = scores.index(max(scores)) + 1
    assert [row.epoch for row in history] == list(range(1, min(30, best_epoch + 8) + 1))
    assert [row.improved for row in history] == [
        score > max(scores[:index], default=-1) for index, score in enumerate(scores)
    ]
    assert (
        [row.epoch for row in history if row.is_best]
        == [best_epoch]
        == [row.epoch for row in history if row.test_f1_macro is not None]
    )
    assert history[best_epoch - 1].test_f1_macro >= 0.55
    assert all(math.isfinite(row.train_loss + row.val_loss) for row in history)


def test_train_then_evaluate_uses_saved_checkpoint(spark, awkward_tables, tmp_path):
    (tmp_path / "run.json").write_text(
        '{"model": {"name": "linear"}, "optimizer": "SGD", "img_size": 4, "epochs": 2}'
    )
    source = f"{awkward_tables}/split_files.parquet"
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError):
        train_then_evaluate(spark, tmp_path / "missing.yaml", source, output_dir)
    predictions = train_then_evaluate(
        spark, tmp_path / "run.json", source, output_dir, steps_per_epoch=STEPS
    ).scored.collect()
    contents = {
        row["file_id"]: row["content"] for row in plain.samples(awkward_tables, "test")
    }
    assert sorted(row.file_id for row in predictions) == [
        file_id
        for file_id, content in contents.items()
        if pictures.decode(content) is not None
    ]
    assert len(
        {(contents[row.file_id], tuple(row.probabilities)) for row in predictions}
    ) == len({contents[row.file_id] for row in predictions})
    expected_metrics = plain.metrics(
        [row.true_index for row in predictions],
        [row.probabilities for row in predictions],
    )
    assert json.loads((output_dir / "test_metrics.json").read_text())[
        "f1_macro"
    ] == pytest.approx(expected_metrics["f1_macro"])
    artifact_paths = [
        Path(path) for path in json.loads((output_dir / "outputs.json").read_text())
    ]
    assert all(path.exists() for path in artifact_paths)
    assert {"best.npz", "per_class_report"} <= {path.name for path in artifact_paths}


def test_train_then_evaluate_job_predicts_every_test_image(spark, patches, monkeypatch):
    monkeypatch.setattr(
        models, "PIXEL_BASELINE", replace(models.PIXEL_BASELINE, epochs=2)
    )
    rows = sorted(models.train_then_evaluate_job(spark, patches[0]).collect())
    samples = plain.samples(patches[0], "test")
    assert [(row.file_id, row.true_label) for row in rows] == [
        (row["file_id"], row["class_name"]) for row in samples
    ]
    assert all(row.confidence == max(row.probabilities) for row in rows)


def test_evaluation_is_skipped_without_best_checkpoint(spark, patches, tmp_path):
    with pytest.warns(UserWarning, match="no best checkpoint"):
        result = train_then_evaluate(
            spark,
            replace(SETTINGS, epochs=0),
            patches[0] / "split_files.parquet",
            tmp_path,
        )
    assert result is None
