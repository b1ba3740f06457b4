"""Inference with saved models on a table of files. Weights are sent to the executors to avoid shuffling images."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.functions.scores import softmax
from pixelvet.imaging.transforms import normalize, resize
from pixelvet.learning.linear import WEIGHT, Parameters, compute_logits
from pixelvet.operators.images import map_images
from pixelvet.operators.joins import broadcast_if_small
from pixelvet.operators.outputs import top_predictions
from pixelvet.runtime import create_literal_df
from pixelvet.sources.checkpoints import ModelMetadata, ModelSet

DEFAULT_TOP_K = 3
# Approximate number of copies of each input value held in memory during resizing and scoring.
_WORKING_COPIES = 8
_NOT_AN_IMAGE_REASON = "the file has no image extension"

ModelGroup = list[tuple[ModelMetadata, Parameters]]


def _estimate_working_values(img_sizes: list[int]) -> int:
    return _WORKING_COPIES * 3 * max(img_sizes, default=0) ** 2


def with_logits(files_df: DataFrame, models: ModelSet) -> DataFrame:
    """Return one row per file and model, with ``checkpoint_id`` and ``logits``.

    Within each model group, an image is decoded once and resized once per input size.
    """

    def score_batch(group: ModelGroup, images: list[np.ndarray], _: pa.RecordBatch):
        for size in {meta.img_size for meta, _ in group}:
            inputs = normalize(resize(images, size))
            for meta, parameters in group:
                if meta.img_size == size:
                    yield [meta.checkpoint_id] * len(images), compute_logits(
                        parameters, inputs
                    )

    output_schema = "checkpoint_id BIGINT, logits ARRAY<DOUBLE>"
    logits_dfs = (
        map_images(
            files_df,
            output_schema,
            partial(score_batch, group),
            _estimate_working_values([meta.img_size for meta, _ in group]),
        )
        for group in models.loads()
    )
    return reduce(DataFrame.union, logits_dfs)


def score_deliveries(
    deliveries_df: DataFrame, models: ModelSet, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Score each file with the model identified by its ``checkpoint_id``. Supports streaming DataFrames.

    All rows are preserved; rows that cannot be scored have a ``reason`` and no prediction.
    """

    def score_batch(group: ModelGroup, images: list[np.ndarray], batch: pa.RecordBatch):
        checkpoint_ids = batch["checkpoint_id"].to_numpy()
        logits = [None] * len(images)
        for meta, parameters in group:
            if len(row_indices := np.flatnonzero(checkpoint_ids == meta.checkpoint_id)):
                model_logits = compute_logits(
                    parameters,
                    normalize(resize([images[i] for i in row_indices], meta.img_size)),
                )
                for i, row_logits in zip(row_indices, model_logits):
                    logits[i] = row_logits
        yield [logits]

    model_groups = list(models.only(lambda meta: meta.fits).loads())
    group_by_checkpoint = {
        meta.checkpoint_id: group_id
        for group_id, group in enumerate(model_groups)
        for meta, _ in group
    }
    metadata_df = broadcast_if_small(
        create_literal_df(
            deliveries_df.sparkSession,
            [
                (
                    meta.checkpoint_id,
                    meta.classes,
                    meta.fits,
                    group_by_checkpoint.get(meta.checkpoint_id),
                )
                for meta in models.cards
            ],
            "checkpoint_id BIGINT, classes ARRAY<STRING>, fits BOOLEAN, load INT",
        )
    )
    rejection_reason = (
        F.when(~paths.has_extension(), _NOT_AN_IMAGE_REASON)
        .when(F.isnull("fits"), "the checkpoint is missing or unknown")
        .when(~F.col("fits"), "the checkpoint's class list does not fit its weights")
    )
    checked_df = deliveries_df.join(
        metadata_df.drop("classes"), "checkpoint_id", "left"
    ).withColumn("refusal", rejection_reason)
    checked_df = checked_df.withColumn(
        "content", F.when(F.isnull("refusal"), F.col("content"))
    ).fillna(0, "load")
    logits_dfs = (
        map_images(
            checked_df.filter(F.col("load") == group_id),
            "logits ARRAY<DOUBLE>",
            partial(score_batch, group),
            _estimate_working_values([meta.img_size for meta, _ in group]),
        )
        for group_id, group in enumerate(model_groups)
    )
    passthrough_cols = [name for name in deliveries_df.columns if name != "content"]
    return _format_predictions(
        reduce(DataFrame.union, logits_dfs), metadata_df, passthrough_cols, top_k
    )


def score_with_all_models(
    images_df: DataFrame, models: ModelSet, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like ``score_deliveries``, but score each file with every model whose class list matches its weights.

    Each image is decoded once per model group.
    """
    valid_models = models.only(lambda meta: meta.fits)
    if not valid_models.cards:
        raise ValueError("No checkpoint has a class list that fits its weights.")
    metadata_rows = [(meta.checkpoint_id, meta.classes) for meta in valid_models.cards]
    metadata_df = broadcast_if_small(
        create_literal_df(
            images_df.sparkSession,
            metadata_rows,
            "checkpoint_id BIGINT, classes ARRAY<STRING>",
        )
    )
    is_image = paths.has_extension()
    checked_df = images_df.withColumns(
        {
            "refusal": F.when(~is_image, _NOT_AN_IMAGE_REASON),
            "content": F.when(is_image, images_df.content),
        }
    )
    passthrough_cols = [
        "checkpoint_id",
        *(name for name in images_df.columns if name != "content"),
    ]
    return _format_predictions(
        with_logits(checked_df, valid_models), metadata_df, passthrough_cols, top_k
    )


def _format_predictions(
    logits_df: DataFrame,
    metadata_df: DataFrame,
    passthrough_cols: list[str],
    top_k: int,
) -> DataFrame:
    joined_df = logits_df.join(
        metadata_df.select("checkpoint_id", "classes"), "checkpoint_id", "left"
    )
    scored_df = joined_df.withColumn("probabilities", softmax(F.col("logits")))
    return scored_df.withColumn(
        "top_predictions", top_predictions(F.col("classes"), top_k)
    ).selectExpr(
        *passthrough_cols,
        "ifnull(refusal, image_error) AS reason",
        "top_predictions[0].class_index AS predicted_index",
        "top_predictions[0].class_name AS predicted_class",
        "top_predictions[0].probability AS confidence",
        "top_predictions",
        "probabilities",
    )


def capture_gradients(
    files_df: DataFrame,
    parameters: Parameters,
    img_size: int,
    target_class: int | None = None,
) -> DataFrame:
    """Capture activations and gradients for the logit of ``target_class`` (default: the predicted class).

    A linear model has only the input layer to capture, where the gradient equals the class's weights. The
    output follows the ``layer_captures`` table schema.
    """

    def capture_batch(images: list[np.ndarray], _: pa.RecordBatch):
        inputs = normalize(resize(images, img_size))
        logits = compute_logits(parameters, inputs)
        gradients = parameters[WEIGHT][
            (
                logits.argmax(axis=1)
                if target_class is None
                else [target_class] * len(images)
            )
        ]
        yield logits, [("input", *inputs.shape[1:])] * len(
            images
        ), inputs, gradients, gradients

    output_schema = (
        "logits ARRAY<FLOAT>, layer STRUCT<name: STRING, channels: INT, height: INT, width: INT>, "
        "activations ARRAY<FLOAT>, gradients ARRAY<FLOAT>, input_gradients ARRAY<FLOAT>"
    )
    annotated_df = files_df.withColumns(
        {"img_size": F.lit(img_size), "target_class": F.lit(target_class).cast("int")}
    )
    return map_images(
        annotated_df, output_schema, capture_batch, _estimate_working_values([img_size])
    )
