"""Jobs that train an image classifier on a prepared dataset."""

from __future__ import annotations

import platform
import warnings
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pixelvet.imaging.arrays import unpack_matrix
from pixelvet.imaging.transforms import augment, normalize, resize
from pixelvet.jobs.evaluate import EvaluationResult, evaluate_checkpoint
from pixelvet.learning import linear
from pixelvet.learning.control import validate_settings
from pixelvet.learning.shards import CachedShards
from pixelvet.learning.training import (
    DEFAULT_STEPS_PER_EPOCH,
    MetricsDict,
    TrainingData,
    fit,
    make_split_evaluator,
)
from pixelvet.operators import images, layout
from pixelvet.operators.balance import compute_inverse_frequency_weights
from pixelvet.runtime import spread
from pixelvet.sources.checkpoints import load_matching_weights, load_trained_checkpoint
from pixelvet.sources.collections import FileCollection
from pixelvet.sources.configs import RunSettings, load_settings
from pixelvet.sources.releases import latest_release, publish
from pixelvet.sources.reports import write_quarantine
from pixelvet.sources.run_folder import RunFolder
from pixelvet.sources.storage import Location

# float32 is enough for training pixels, which are randomly augmented. Val and test match evaluation precision.
_PIXEL_DTYPE_BY_SPLIT = {"train": np.float32, "val": np.float64, "test": np.float64}


@dataclass(frozen=True)
class TrainingResult:
    """A completed run's folder, epoch history, best epoch and, if available, the best model's test metrics."""

    run: RunFolder
    history: list[MetricsDict]
    best_epoch: int
    test_metrics: MetricsDict | None


def _settings(spark: SparkSession, config: str | RunSettings) -> RunSettings:
    settings = (
        config if isinstance(config, RunSettings) else load_settings(spark, config)
    )
    validate_settings(settings)
    return settings


def _decode_split(
    files_df: DataFrame, dataset: layout.DatasetLayout, split: str, size: int
) -> DataFrame:
    """Return each sample in a split with its ``image_error`` or its resized ``pixels``, packed as floats.

    Val and test pixels do not change between epochs, so they are normalised once here.
    """

    def preprocess_batch(decoded_images: list[np.ndarray], _: pa.RecordBatch):
        resized = resize(decoded_images, size)
        pixels = np.ascontiguousarray(
            resized if split == "train" else normalize(resized),
            _PIXEL_DTYPE_BY_SPLIT[split],
        )
        yield [[image.tobytes() for image in pixels]]

    samples_df = spread(layout.samples(files_df, [split]), "relative_path").withColumn(
        "class_index", dataset.class_index()
    )
    return images.map_images(
        samples_df, "pixels BINARY", preprocess_batch, 3 * size * size
    )


def _to_inputs(rows: pa.RecordBatch) -> np.ndarray:
    """Unpack one split's ``pixels`` into model inputs, applying per-row augmentation to training rows."""
    split = rows["split"][0].as_py()
    pixels = unpack_matrix(rows["pixels"], _PIXEL_DTYPE_BY_SPLIT[split])
    if split != "train":
        return pixels
    image_batch = pixels.reshape(len(rows), round((pixels.shape[1] / 3) ** 0.5), -1, 3)
    return (
        normalize(augment(image_batch, rows)).reshape(len(rows), -1).astype(np.float64)
    )


def _build_summary(
    settings: RunSettings, parameters: linear.Parameters, history: list[MetricsDict]
) -> dict[str, Any]:
    return {
        "experiment_name": settings.experiment_name,
        "model_name": settings.model_name,
        "num_parameters": sum(values.size for values in parameters.values()),
        "img_size": settings.img_size,
        "batch_size": settings.batch_size,
        "monitor_metric": settings.monitor_metric,
        "epochs_requested": settings.epochs,
        "epochs_completed": len(history),
        "best_epoch": max(
            (record["epoch"] for record in history if record["improved"]), default=0
        ),
        "best_validation_score": history[-1]["best_score"] if history else None,
        "total_seconds": round(
            sum(record["epoch_time_seconds"] for record in history), 2
        ),
    }


def train_classifier(
    spark: SparkSession,
    config: str | RunSettings,
    source: str,
    output: str,
    resume: str | None = None,
    steps_per_epoch: int = DEFAULT_STEPS_PER_EPOCH,
    test_at_end: bool = True,
) -> TrainingResult:
    """Train on the ``train`` split with early stopping on ``val``, then test the best model.

    ``config`` is a YAML or JSON file path, or a ``RunSettings``. ``resume`` is a checkpoint to warm-start
    from; only its weights are restored. Each epoch divides all training images across ``steps_per_epoch``
    updates; the configured batch size applies to the val and test loss. Every image is decoded once. The
    effective settings, dataset summary, log, history, both checkpoints, training summary and test metrics
    are written to ``output``, and unreadable images are quarantined there.
    """
    settings = _settings(spark, config)
    run = RunFolder(spark, output)
    collection = FileCollection(spark, source)
    dataset = layout.require_layout(collection.entries)
    class_weights = compute_inverse_frequency_weights(
        dataset.classes, dataset.counts["train"]
    )
    parameters = linear.init_zero_parameters(
        3 * settings.img_size**2, len(dataset.classes)
    )
    if resume:
        parameters = load_matching_weights(spark, parameters, resume)
    (run.root / "config_used.json").write_json(asdict(settings))
    (run.root / "dataset_summary.json").write_json(
        asdict(dataset) | {"class_weights": class_weights}
    )

    def cache_split(split: str) -> CachedShards:
        return CachedShards(
            _decode_split(collection.files, dataset, split, settings.img_size)
        )

    def build_training_data(**splits: CachedShards) -> TrainingData:
        readable_splits = {
            split: shards.view(images.readable) for split, shards in splits.items()
        }
        order = layout.sample_order()
        augmentation_params = images.sample_augmentation_params(settings.seed)
        return TrainingData(
            readable_splits,
            "relative_path",
            order,
            dataset.classes,
            class_weights,
            _to_inputs,
            augmentation_params,
        )

    # Only validate the test images for now, so their pixels do not occupy the cache during training.
    with cache_split("train") as train, cache_split("val") as val:
        test_files_df = spread(
            layout.samples(collection.files, ["test"]), "relative_path"
        )
        checked_dfs = train.rows, val.rows, images.with_image_error(test_files_df)
        unreadable_dfs = (
            images.unreadable(df, "file_id", "relative_path") for df in checked_dfs
        )
        with publish(spark, (run.root / "unreadable").path) as release:
            write_quarantine(reduce(DataFrame.union, unreadable_dfs), release)
        history = fit(
            build_training_data(train=train, val=val),
            parameters,
            settings,
            run,
            steps_per_epoch,
        )

    versions = {
        "python": platform.python_version(),
        "spark": spark.version,
        "numpy": np.__version__,
    }
    run_metadata = {
        "steps_per_epoch": steps_per_epoch,
        "classes": dataset.classes,
        "versions": versions,
    }
    summary = _build_summary(settings, parameters, history) | run_metadata
    (run.root / "training_summary.json").write_json(summary)
    test_metrics = None
    if test_at_end and summary["best_epoch"]:
        with cache_split("test") as test:
            if evaluator := make_split_evaluator(
                build_training_data(test=test), "test", settings
            ):
                test_metrics = evaluator(
                    load_trained_checkpoint(spark, run.best_checkpoint.path)[0]
                )
                (run.root / "test_metrics.json").write_json(test_metrics)
    return TrainingResult(run, history, summary["best_epoch"], test_metrics)


def train_then_evaluate(
    spark: SparkSession,
    config: str | RunSettings,
    source: str,
    output: str,
    resume: str | None = None,
    steps_per_epoch: int = DEFAULT_STEPS_PER_EPOCH,
) -> EvaluationResult | None:
    """Train, then evaluate the best checkpoint on the test split, writing reports to the ``evaluation`` subfolder.

    ``outputs.json`` lists the generated artifacts. If training produced no best checkpoint, the evaluation is
    skipped with a warning.
    """
    settings = _settings(spark, config)
    training_result = train_classifier(
        spark, settings, source, output, resume, steps_per_epoch
    )
    run, evaluation = training_result.run, None
    folders = [run.root, run.root / "checkpoints", run.root / "logs"]
    if training_result.best_epoch:
        reports_path = (run.root / "evaluation").path
        evaluation = evaluate_checkpoint(
            spark, source, run.best_checkpoint.path, reports_path
        )
        folders.append(Location(spark, latest_release(spark, reports_path)))
    else:
        warnings.warn(
            "Training left no best checkpoint, so the evaluation is skipped.",
            stacklevel=2,
        )
    (run.root / "outputs.json").write_json(
        [f"{folder.path}/{name}" for folder in folders for name in folder.names()]
    )
    return evaluation
