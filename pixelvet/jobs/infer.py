"""Run batch inference on new, unlabelled images."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelvet.functions import paths
from pixelvet.functions.scores import flatten_top_predictions
from pixelvet.learning.scoring import (
    DEFAULT_TOP_K,
    score_deliveries,
    score_with_all_models,
)
from pixelvet.operators.audit import require_images
from pixelvet.operators.outputs import with_probability_columns
from pixelvet.runtime import pin, run_concurrently, spread
from pixelvet.sources import folders
from pixelvet.sources.checkpoints import ModelMetadata, ModelSet, open_models
from pixelvet.sources.collections import is_table, open_collection
from pixelvet.sources.releases import publish
from pixelvet.sources.reports import write_csv, write_json, write_quarantine
from pixelvet.sources.storage import Location
from pixelvet.sources.tables import SCHEMAS

_DELIVERY_COLUMNS = ("delivery_id", "checkpoint_id", "relative_path")


def _score_source(
    spark: SparkSession, source: str, models: ModelSet, top_k: int
) -> DataFrame:
    """Score each file in an inbox table with its assigned model, or any other collection with every model."""
    if is_table(source) and "delivery_id" in spark.read.parquet(str(source)).columns:
        deliveries_df = (
            spark.read.schema(SCHEMAS["inbox_files"])
            .parquet(str(source))
            .select(*_DELIVERY_COLUMNS, "content")
        )
        require_images(deliveries_df)
        # Deduplicate deliveries after scoring, when the rows no longer contain image bytes.
        return score_deliveries(spread(deliveries_df), models, top_k).dropDuplicates(
            list(_DELIVERY_COLUMNS)
        )
    files_df = open_collection(spark, source).withColumnRenamed(
        "file_id", "delivery_id"
    )
    require_images(files_df)
    return score_with_all_models(spread(files_df), models, top_k)


def _write_predictions_csv(
    predictions: DataFrame, card: ModelMetadata, top_k: int, release: str
) -> None:
    model_predictions_df = with_probability_columns(
        predictions.filter(F.col("checkpoint_id") == card.checkpoint_id), card.classes
    )
    flattened_df = model_predictions_df.select(
        "*", *flatten_top_predictions(min(top_k, card.num_outputs))
    ).drop("top_predictions")
    write_csv(
        flattened_df, f"{release}/predictions_csv/checkpoint-{card.checkpoint_id}"
    )


def _build_summary(models: ModelSet, image_counts: Mapping[int, int]) -> dict[str, Any]:
    checkpoint_summaries = [
        {
            "checkpoint_id": card.checkpoint_id,
            "num_images": image_counts.get(card.checkpoint_id, 0),
            "img_size": card.img_size,
            "classes": list(card.classes),
            "classes_fit_weights": card.fits,
            "metadata": card.metadata,
        }
        for card in models.cards
    ]
    return {
        "num_images": sum(image_counts.values()),
        "checkpoints": checkpoint_summaries,
    }


def infer(
    spark: SparkSession,
    checkpoint: str,
    output: str,
    image: str | None = None,
    folder: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    default_classes: Sequence[str] = (),
) -> DataFrame:
    """Score one ``image`` or a ``folder`` (a directory tree or a table of files) and return the predictions.

    Publishes them as nested JSON and, since models differ in their classes, as one flat CSV per model,
    with a summary. Files that cannot be scored are quarantined. Fails if there are no image files.
    """
    if (image is None) == (folder is None):
        raise ValueError("Give exactly one of a single image and a folder.")
    if image is not None and not folders.is_file(spark, image):
        raise FileNotFoundError(f"No such image: {image}")
    models = open_models(spark, checkpoint, default_classes)
    results_df = pin(_score_source(spark, image or folder, models, top_k))
    prediction_columns = (
        "predicted_index",
        "predicted_class",
        "confidence",
        "top_predictions",
        "probabilities",
    )
    predictions_df = results_df.filter("reason IS NULL").select(
        *_DELIVERY_COLUMNS, paths.file_name().alias("file_name"), *prediction_columns
    )
    image_counts = dict(predictions_df.groupBy("checkpoint_id").count().collect())
    used_cards = [card for card in models.cards if card.checkpoint_id in image_counts]

    with publish(spark, output) as release:
        run_concurrently(
            spark,
            [
                partial(write_json, predictions_df, f"{release}/predictions_json"),
                partial(
                    write_quarantine,
                    results_df.filter("reason IS NOT NULL").select(
                        *_DELIVERY_COLUMNS, "reason"
                    ),
                    release,
                ),
                *(
                    partial(
                        _write_predictions_csv, predictions_df, card, top_k, release
                    )
                    for card in used_cards
                ),
            ],
        )
        Location(spark, f"{release}/summary.json").write_json(
            _build_summary(models, image_counts)
        )
    return predictions_df
