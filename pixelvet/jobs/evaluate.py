"""Evaluate saved models on one split of a prepared dataset."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions.paths import SPLITS
from pixelvet.learning.scoring import with_logits
from pixelvet.operators import layout, metrics
from pixelvet.operators.balance import compute_inverse_frequency_weights
from pixelvet.operators.images import readable, unreadable
from pixelvet.operators.losses import compute_weighted_losses
from pixelvet.operators.outputs import (
    build_prediction_table,
    with_predictions,
    with_probability_columns,
)
from pixelvet.runtime import create_literal_df, pin, run_concurrently, spread
from pixelvet.sources.checkpoints import ModelMetadata, ModelSet, open_models
from pixelvet.sources.collections import FileCollection
from pixelvet.sources.configs import RunSettings, load_settings
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import write_csv, write_json, write_quarantine
from pixelvet.sources.storage import Location

_MODEL_KEYS = ["checkpoint_id"]


@dataclass(frozen=True)
class EvaluationResult:
    """Per-model metrics, the scored images they were computed from, and the unreadable images."""

    metrics: DataFrame
    scored: DataFrame
    unreadable: DataFrame


def score_splits(
    files_df: DataFrame,
    dataset: layout.DatasetLayout,
    models: ModelSet,
    splits: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Score the splits with each model and return the indexed predictions and the unreadable samples."""
    if not splits or not set(splits) <= set(SPLITS):
        raise ValueError(
            f"The split must be one of {SPLITS}, not {', '.join(splits)!r}."
        )
    outputs_df = pin(with_logits(spread(layout.samples(files_df, splits)), models))
    indexed_df = layout.with_sample_index(readable(outputs_df), [*_MODEL_KEYS, "split"])
    scored_df = pin(
        with_predictions(
            indexed_df.withColumn("true_index", dataset.class_index()),
            len(dataset.classes),
        )
    )
    return scored_df, unreadable(outputs_df, "file_id", "relative_path").distinct()


def evaluate_split(
    files_df: DataFrame,
    dataset: layout.DatasetLayout,
    models: ModelSet,
    split: str,
    batch_size: int,
    use_class_weights: bool,
) -> EvaluationResult:
    """Evaluate a split in one pass over its images. The loss is computed per batch in deterministic sample order."""
    classes = dataset.classes
    weights = (
        compute_inverse_frequency_weights(classes, dataset.counts["train"])
        if use_class_weights
        else [1.0] * len(classes)
    )
    scored_df, rejected_df = score_splits(files_df, dataset, models, [split])
    loss_df = compute_weighted_losses(
        scored_df, _MODEL_KEYS, weights, batch_size
    ).selectExpr(*_MODEL_KEYS, "batch_weighted_loss AS loss")
    other_metrics_df = metrics.compute_all_metrics(
        scored_df, _MODEL_KEYS, len(classes), "sample_index"
    ).drop("loss")
    metrics_df = pin(
        other_metrics_df.join(loss_df, _MODEL_KEYS).select(
            *_MODEL_KEYS, *metrics.METRICS
        )
    )
    return EvaluationResult(metrics_df, scored_df, rejected_df)


def _build_csv_reports(
    result: EvaluationResult, classes: Sequence[str]
) -> dict[str, DataFrame]:
    id_columns = [*_MODEL_KEYS, "sample_index", "file_id", "relative_path"]
    predictions_df = with_probability_columns(
        build_prediction_table(result.scored, id_columns, classes), classes
    )
    cells_df = metrics.compute_confusion_cells(result.scored, _MODEL_KEYS)
    return {
        "metrics_csv": metrics.unpivot_metrics(result.metrics, _MODEL_KEYS),
        "predictions": predictions_df,
        "errors": predictions_df.filter("NOT is_correct").orderBy(
            *_MODEL_KEYS, F.desc("confidence"), "sample_index"
        ),
        "confusion_matrix": metrics.build_wide_confusion_matrix(
            cells_df, _MODEL_KEYS, classes, by_name=True
        ),
        "per_class_report": metrics.per_class_report(cells_df, _MODEL_KEYS, classes),
    }


def build_metric_records(
    figures: DataFrame, models: ModelSet, dataset: layout.DatasetLayout
) -> DataFrame:
    """Nest each row's metrics in a struct and add model and dataset metadata, preserving other columns."""
    metadata_df = create_literal_df(
        figures.sparkSession,
        [
            (card.checkpoint_id, card.img_size, json.dumps(card.metadata))
            for card in models.cards
        ],
        "checkpoint_id BIGINT, img_size INT, metadata STRING",
    )
    return figures.join(metadata_df, _MODEL_KEYS).select(
        *(name for name in figures.columns if name not in metrics.METRICS),
        "img_size",
        F.lit(dataset.classes).alias("classes"),
        F.lit(dataset.counts["train"]).alias("train_images_per_class"),
        F.parse_json("metadata").alias("checkpoint_metadata"),
        F.struct(*metrics.METRICS).alias("metrics"),
    )


def _resolve_run_settings(
    spark: SparkSession, config: str | None, saved_models: ModelSet
) -> RunSettings:
    """Load settings from ``config``, falling back to a single checkpoint's training settings, then the defaults."""
    if config:
        return load_settings(spark, config)
    return (
        RunSettings(**saved_models.cards[0].metadata.get("settings", {}))
        if len(saved_models.cards) == 1
        else RunSettings()
    )


def _get_mismatch_reason(
    card: ModelMetadata, num_classes: int, img_size: int | None
) -> str | None:
    if card.num_outputs != num_classes:
        return f"{card.num_outputs} outputs for {num_classes} classes"
    return (
        None
        if img_size in (None, card.img_size)
        else f"inputs of size {card.img_size}, not {img_size}"
    )


def evaluate_checkpoint(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    split: str = "test",
    batch_size: int | None = None,
    use_class_weights: bool | None = None,
    config: str | None = None,
) -> EvaluationResult:
    """Evaluate every model at ``checkpoint`` that has one output per class folder, and publish the reports.

    The reports are the metrics (JSON and CSV), predictions, misclassifications by descending confidence,
    confusion matrix and per-class report. Unreadable images are quarantined and incompatible models are
    listed as skipped. Fails if the splits' classes differ or no image can be read.

    Batch size and class weighting default to the values in the YAML or JSON ``config``, which also sets
    the required input size. Without a config, they default to the checkpoint's training settings.
    """
    collection = FileCollection(spark, source)
    saved_models = open_models(spark, checkpoint)
    dataset = layout.require_layout(collection.entries)
    settings = _resolve_run_settings(spark, config, saved_models)
    batch_size = settings.batch_size if batch_size is None else batch_size
    if batch_size is None or batch_size < 1:
        raise ValueError("The batch size must be positive.")
    is_weighted = bool(
        settings.use_class_weights if use_class_weights is None else use_class_weights
    )
    mismatch_reason = partial(
        _get_mismatch_reason,
        num_classes=len(dataset.classes),
        img_size=settings.img_size if config else None,
    )
    models = saved_models.only(lambda card: not mismatch_reason(card))
    result = evaluate_split(
        collection.files, dataset, models, split, batch_size, is_weighted
    )
    if result.unreadable.count() == sum(dataset.counts[split]):
        raise ValueError(f"The {split} split has no readable image.")

    skipped = [
        {"checkpoint_id": card.checkpoint_id, "reason": mismatch_reason(card)}
        for card in saved_models.cards
        if mismatch_reason(card)
    ]
    settings_columns = {
        "split": F.lit(split),
        "batch_size": F.lit(batch_size),
        "use_class_weights": F.lit(is_weighted),
    }
    records_df = build_metric_records(
        result.metrics.withColumns(settings_columns), models, dataset
    )
    reports = _build_csv_reports(result, dataset.classes)
    with publish(spark, output) as release:
        run_concurrently(
            spark,
            [
                *(
                    partial(write_csv, df, f"{release}/{name}")
                    for name, df in reports.items()
                ),
                partial(write_json, records_df, f"{release}/metrics_json"),
                partial(write_quarantine, result.unreadable, release),
            ],
        )
        Location(spark, f"{release}/skipped_checkpoints.json").write_json(skipped)
    return result
